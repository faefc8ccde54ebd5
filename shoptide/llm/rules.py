"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects a document when a share (symbols per word, repeated lines,
and so on) exceeds a cutoff. Labelled documents decide the cutoffs: a cutoff is
certified when an exact binomial test shows that it rejects at most a given
share of the good documents of the stratum. Strata without enough labelled
documents certify nothing, and their documents are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.staging import staged
from shoptide.llm.tables import read_table
from shoptide.llm.textblocks import TextBlock, byte_table, column, mix64, text_blocks

#: At most this share of a stratum's good documents may be rejected, by all rules together ...
MAX_FALSE_REJECTION = 0.1
#: ... with at least this confidence, over all rules and strata together.
CONFIDENCE = 0.95

#: Rules: share of a text, and the cutoffs to test, from lenient to strict.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
GRIDS = {
    "symbols_per_word": [3.0, 2.5, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05],
    "chars_per_word": [60.0, 40.0, 30.0, 25.0, 20.0, 18.0, 16.0, 14.0, 12.0, 11.0, 10.0],
    "repeated_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "repeated_words": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "capitals": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
IS_SYMBOL = byte_table(b"#*$%&|<>")
IS_CAPITAL = byte_table(bytes(range(65, 91)))
NOT_BREAK = byte_table(b"\n")
STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Counts of each text of a block, by the names in ``COUNTS``."""
    n, words = len(block), block.words()
    size = _per_text(STARTS_CHAR[block.data], block.offsets)
    spaces = _per_text(byte_table(b" \t\n\v\f\r")[block.data], block.offsets)

    lines = block.words(NOT_BREAK)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    of = lines.text[worded]
    different = np.unique(np.column_stack((of.astype(np.uint64), lines.hashes[worded])), axis=0)[:, 0] if len(of) else of
    n_lines = np.bincount(of, minlength=n)

    at, runs = words.runs(3)
    keys = mix64(runs + mix64(words.text[at].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[repeated + k] = True

    return {
        "n_words": words.counts,
        "word_chars": size - spaces,
        "n_symbols": _per_text(IS_SYMBOL[block.data], block.offsets),
        "n_dup_lines": n_lines - np.bincount(different.astype(np.int64), minlength=n),
        "n_repeat_words": np.bincount(words.text[covered], minlength=n),
        "n_lines": n_lines,
        "n_capitals": _per_text(IS_CAPITAL[block.data], block.offsets),
    }


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``COUNTS`` in place of their text; a null text has only zeros."""
    kept = [f for f in docs.schema.fields if f.name != text and f.name not in COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_counts(b) for b in text_blocks(column(batch, text))]
            found = [pa.array(np.concatenate([p[c] for p in parts] or [np.empty(0)]).astype(np.int64)) for c in COUNTS]
            yield pa.RecordBatch.from_arrays([column(batch, f.name) for f in kept] + found, names=[f.name for f in kept] + list(COUNTS))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{c} long" for c in COUNTS])
    return docs.select(*[f"`{f.name}`" for f in kept], f"`{text}`").mapInArrow(count, schema)


def share(rule: str) -> Column:
    part, whole = SHARES[rule]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def at_most(successes: int, trials: int, probability: float) -> float:
    """Exact probability that a binomial variable is at most ``successes``."""
    if successes >= trials:
        return 1.0
    logs = [
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        + k * math.log(probability) + (trials - k) * math.log1p(-probability)
        for k in range(successes + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def certified_cutoff(
    grid: list[float], good: list[int], bad: list[int], n_good: int, n_bad: int, max_rate: float, error: float
) -> float | None:
    """The most useful certified cutoff of one rule in one stratum, or None.

    ``good[i]`` and ``bad[i]`` count labelled documents beyond ``grid[i]``. The
    tests go from lenient to strict and stop at the first that fails, so their
    joint error is ``error`` however many cutoffs there are. Among the cutoffs
    that pass, the one that best separates bad from good documents is taken,
    the more lenient at a tie.
    """
    best, gain = None, 0.0
    for cutoff, g, b in zip(grid, good, bad):
        if at_most(g, n_good, max_rate) > error:
            break
        if b / max(n_bad, 1) - g / max(n_good, 1) > gain:
            best, gain = cutoff, b / max(n_bad, 1) - g / max(n_good, 1)
    return best


def choose_cutoffs(
    labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE
) -> dict[tuple[str | None, str], float]:
    """Cutoffs by (stratum, rule) from rows of ``stratum``, ``good`` (boolean) and ``COUNTS``.

    Allowed rejection is split evenly over the rules, allowed error over rules
    and strata (Bonferroni). Only the counts of each stratum reach the driver.
    """
    beyond = [
        F.sum((share(rule) > F.lit(c)).cast("long")).alias(f"{rule}_{i}") for rule in SHARES for i, c in enumerate(GRIDS[rule])
    ]
    rows = labelled.where("good is not null").groupBy("stratum", "good").agg(F.count("*").alias("n"), *beyond).collect()
    counts = {(r["stratum"], r["good"]): r for r in rows}
    strata = {r["stratum"] for r in rows}
    cutoffs = {}
    for stratum in strata:
        good, bad = counts.get((stratum, True)), counts.get((stratum, False))
        if not good or not bad:
            continue
        for rule, grid in GRIDS.items():
            found = certified_cutoff(
                grid,
                [good[f"{rule}_{i}"] for i in range(len(grid))],
                [bad[f"{rule}_{i}"] for i in range(len(grid))],
                good["n"],
                bad["n"],
                max_false_rejection / len(SHARES),
                (1 - confidence) / (len(SHARES) * len(strata)),
            )
            if found is not None:
                cutoffs[stratum, rule] = found
    return cutoffs


def with_verdict(counted: DataFrame, stratum: str, cutoffs: dict[tuple[str | None, str], float]) -> DataFrame:
    """Adds ``broken``, the names of the rules that a document breaks."""
    spark = counted.sparkSession
    strata = sorted({s for s, _ in cutoffs}, key=str)
    table = spark.createDataFrame(
        [(s, *[cutoffs.get((s, rule)) for rule in SHARES]) for s in strata],
        "cut_stratum string, " + ", ".join(f"cut_{rule} double" for rule in SHARES),
    )
    broken = F.array_compact(F.array(*[F.when(share(rule) > F.col(f"cut_{rule}"), F.lit(rule)) for rule in SHARES]))
    joined = counted.join(table, F.col(stratum).eqNullSafe(F.col("cut_stratum")), "left")
    return joined.withColumn("broken", broken).drop(*table.columns)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdict of every document; languages are the strata.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, broken``. Documents under 50 words or
    with over half of their words in repeated passages fail outright; null or
    empty texts are among them. Labels that are null or name no document are ignored.
    """
    counted = staged(with_counts(read_table(spark, base_dir, "documents").select("doc_id", "lang", "text")), "rule-counts")
    labels = read_table(spark, base_dir, "labels").select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good"))
    labelled = counted.join(labels, F.col("doc_id") == F.col("labelled")).withColumnRenamed("lang", "stratum")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        with_verdict(counted, "lang", choose_cutoffs(labelled))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .select("doc_id", *COUNTS[:5], "base_failed", "kept", "broken")
    )
