"""Spark jobs against independent DuckDB statements of the same results (sf0.01)."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from sample_data import data_dir
from shoptide.plans import jobs
from shoptide.plans import reference_sql as R

CASES = {
    "log_split": R.LOG_SPLIT_SQL,
    "log_rejects": R.LOG_REJECTS_SQL,
    "new_flag_repair": R.NEW_FLAG_REPAIR_SQL,
    "visit_entries": R.VISIT_ENTRIES_SQL,
    "unique_visit": R.UNIQUE_VISIT_SQL,
    "user_jump_detail": R.USER_JUMP_DETAIL_SQL,
    "bounce_timeout_sweep": R.BOUNCE_TIMEOUT_SWEEP_SQL,
    "late_log_events": R.LATE_LOG_EVENTS_SQL,
    "visitors_by_new_flag": R.VISITORS_BY_NEW_FLAG_SQL,
    "visitors_by_hour": R.VISITORS_BY_HOUR_SQL,
    "pv_total_day": R.PV_TOTAL_DAY_SQL,
    "uv_total_day": R.UV_TOTAL_DAY_SQL,
    "change_rejects": R.CHANGE_REJECTS_SQL,
    "order_facts": R.ORDER_FACTS_SQL,
    "order_detail_facts": R.ORDER_DETAIL_FACTS_SQL,
    "order_lines": R.ORDER_LINES_SQL,
    "order_lines_tolerance": R.ORDER_LINES_TOLERANCE_SQL,
    "unjoined_order_lines": R.UNJOINED_ORDER_LINES_SQL,
    "start_log": R.START_LOG_SQL,
    "page_log": R.PAGE_LOG_SQL,
    "display_log": R.DISPLAY_LOG_SQL,
    "search_phrases": R.SEARCH_PHRASES_SQL,
    "change_clean": R.CHANGE_CLEAN_SQL,
    "change_routing": R.CHANGE_ROUTING_SQL,
    "dim_provision": R.DIM_PROVISION_SQL,
    "payment_facts": R.PAYMENT_FACTS_SQL,
    "favor_facts": R.FAVOR_FACTS_SQL,
    "cart_facts": R.CART_FACTS_SQL,
    "refund_facts": R.REFUND_FACTS_SQL,
    "comment_facts": R.COMMENT_FACTS_SQL,
    "order_wide": R.ORDER_WIDE_SQL,
    "dim_lookup_misses": R.DIM_LOOKUP_MISSES_SQL,
    "payment_wide": R.PAYMENT_WIDE_SQL,
    "unmatched_payments": R.UNMATCHED_PAYMENTS_SQL,
    "province_amounts_day": R.PROVINCE_AMOUNTS_DAY_SQL,
    "hourly_series": R.HOURLY_SERIES_SQL,
    "top_spu_day": R.TOP_SPU_DAY_SQL,
    "top_category_day": R.TOP_CATEGORY_DAY_SQL,
    "top_trademark_day": R.TOP_TRADEMARK_DAY_SQL,
    "visitor_scorecard": R.VISITOR_SCORECARD_SQL,
    "gmv_day": R.GMV_DAY_SQL,
    "orders_current": R.ORDERS_CURRENT_SQL,
    "order_status_day": R.ORDER_STATUS_DAY_SQL,
    "dim_sku_current": R.DIM_SKU_CURRENT_SQL,
    "dim_user_current": R.DIM_USER_CURRENT_SQL,
    "log_ingest": R.LOG_INGEST_SQL,
}

# Jobs whose rows carry an emission time: compared on every other column.
WITHOUT_TS = {
    "visitor_stats": R.VISITOR_STATS_WITHOUT_TS_SQL,
    "visitor_stats_hourly": R.VISITOR_STATS_HOURLY_WITHOUT_TS_SQL,
    "province_stats": R.PROVINCE_STATS_WITHOUT_TS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    df = getattr(jobs, name)(spark, base)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(base), CASES[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITHOUT_TS))
def test_windowed_job_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    df = getattr(jobs, name)(spark, base).drop("ts")
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(base), WITHOUT_TS[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
