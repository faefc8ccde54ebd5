"""Column expressions built from Spark's own functions (JVM side, codegen friendly)."""
