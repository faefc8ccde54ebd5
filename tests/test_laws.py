"""Laws that must hold between jobs, checked on the sample tables."""

import pytest
from pyspark.sql import functions as F

from sample_data import data_dir
from shoptide.plans import jobs

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_split_keeps_every_message_once(spark, scale):
    base = data_dir(scale)
    split = jobs.log_split(spark, base)
    kinds = {r["kind"]: r["count"] for r in split.groupBy("kind").count().collect()}
    payloads = spark.read.parquet(f"{base}/app_log.parquet").select("payload").distinct().count()
    assert sum(kinds.values()) == payloads == split.select("msg_id").distinct().count()
    assert kinds.get("start", 0) == jobs.start_log(spark, base).count()
    assert kinds.get("page", 0) == jobs.page_log(spark, base).count()
    assert kinds.get("reject", 0) == jobs.log_rejects(spark, base).count()


@pytest.mark.parametrize("scale", SCALES)
def test_visitor_measures_are_nested(spark, scale):
    base = data_dir(scale)
    daily = jobs.visitors_by_new_flag(spark, base).groupBy("day").agg(
        F.sum("uv_ct").alias("uv"), F.sum("sv_ct").alias("sv"), F.sum("uj_ct").alias("uj"), F.sum("pv_ct").alias("pv")
    )
    for r in daily.collect():
        assert r["uv"] <= r["sv"] <= r["pv"] and r["uj"] <= r["sv"]
    visits = jobs.unique_visit(spark, base).groupBy("visit_date").count()
    uv = {str(r["day"]): r["uv"] for r in daily.collect()}
    assert {str(r["visit_date"]): r["count"] for r in visits.collect()} == uv


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_and_ten_second_stats_agree_per_day(spark, scale):
    base = data_dir(scale)

    def per_day(df):
        return {
            (r["d"]): tuple(r[c] for c in ("uv", "pv", "sv", "uj", "dur"))
            for r in df.groupBy(F.substring("stt", 1, 10).alias("d")).agg(
                F.sum("uv_ct").alias("uv"), F.sum("pv_ct").alias("pv"), F.sum("sv_ct").alias("sv"),
                F.sum("uj_ct").alias("uj"), F.sum("dur_sum").alias("dur"),
            ).collect()
        }

    assert per_day(jobs.visitor_stats_hourly(spark, base)) == per_day(jobs.visitor_stats(spark, base))


@pytest.mark.parametrize("scale", SCALES)
def test_enrichment_keeps_lines_and_totals_agree(spark, scale):
    base = data_dir(scale)
    assert jobs.order_wide(spark, base).count() == jobs.order_lines(spark, base).count()
    gmv = {str(r["day"]): r["gmv"] for r in jobs.gmv_day(spark, base).collect()}
    wide = jobs.order_wide(spark, base).filter(F.col("sku_id").isNotNull())
    by_day = {
        r["d"]: r["a"]
        for r in wide.groupBy(F.substring("create_time", 1, 10).alias("d")).agg(F.sum("split_total_amount").alias("a")).collect()
        if r["d"] is not None
    }
    for day, amount in by_day.items():
        assert gmv[day] == amount
    prov = jobs.province_amounts_day(spark, base).groupBy("day").agg(F.sum("order_amount").alias("a"))
    all_lines = {
        r["d"]: r["a"]
        for r in jobs.order_wide(spark, base).groupBy(F.substring("create_time", 1, 10).alias("d")).agg(F.sum("split_total_amount").alias("a")).collect()
        if r["d"] is not None
    }
    assert {str(r["day"]): r["a"] for r in prov.collect()} == {d: a for d, a in all_lines.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_bounces_never_grow_with_timeout(spark, scale):
    rows = jobs.bounce_timeout_sweep(spark, data_dir(scale)).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["day"], []).append((r["timeout_ms"], r["bounces"], r["entries"]))
    for vals in by_day.values():
        vals.sort()
        assert all(b <= e for _, b, e in vals)
        assert [b for _, b, _ in vals] == sorted([b for _, b, _ in vals], reverse=True)
