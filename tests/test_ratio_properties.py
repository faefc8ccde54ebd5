"""Half-up ratio arithmetic against Python's decimal rounding, on random counts."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptide.functions.ratios import bounce_rate, pages_per_visit, visit_seconds

counts = st.integers(min_value=0, max_value=10**12)
positive = st.integers(min_value=1, max_value=10**9)


def half_up(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(counts, counts, counts, positive), min_size=50, max_size=50))
def test_ratios_match_decimal_rounding(spark, rows):
    df = spark.createDataFrame(rows, "uj bigint, pv bigint, dur bigint, sv bigint")
    got = df.select(
        bounce_rate(F.col("uj"), F.col("sv")).alias("br"),
        pages_per_visit(F.col("pv"), F.col("sv")).alias("ppv"),
        visit_seconds(F.col("dur"), F.col("sv")).alias("vs"),
    ).collect()
    for (uj, pv, dur, sv), r in zip(rows, got):
        assert r["br"] == half_up(Decimal(100 * uj) / Decimal(sv), "0.01")
        assert r["ppv"] == half_up(Decimal(pv) / Decimal(sv), "0.01")
        ms = half_up(Decimal(dur) / Decimal(sv), "1")
        assert r["vs"] == half_up(ms / Decimal(1000), "0.1")
