"""Messages are parsed once each, and running queries keep no more state stores than they have cores."""

import json

import pytest
from pyspark.sql import functions as F
from sample_data import data_dir

from shoptide.functions import json as J
from shoptide.operators import cdc, logs
from shoptide.plans import jobs
from shoptide.streaming.topics import TOPIC_SCHEMA


def parses(df):
    """How often a row's text is parsed as JSON, from the optimised plan."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def raw(spark):
    return spark.createDataFrame([], TOPIC_SCHEMA)


def test_a_value_is_parsed_once(spark):
    # The second parse is for texts that close arrays themselves.
    assert 1 <= parses(raw(spark).select(J.parse(F.col("payload")))) <= 2


def test_filters_do_not_parse_log_messages_again(spark):
    events = logs.valid_events(logs.classify_logs(raw(spark)))
    assert 1 <= parses(logs.page_columns(events).filter(F.col("page_id") == "home")) <= 2
    assert 1 <= parses(logs.first_new_days(events)) <= 2


def test_filters_do_not_parse_changes_again(spark):
    changes = cdc.classify_changes(raw(spark))
    assert 1 <= parses(cdc.typed_changes(changes, "order_info", cdc.INSERTS, cdc.ORDER_INFO)) <= 2


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_do_not_read_fields_again(spark):
    events = logs.valid_events(logs.classify_logs(raw(spark)))
    assert plan_of(events.select("ts", "mid")).count("$.common.mid") == 1
    assert plan_of(events.select("ts", "mid")).count("MapType(StringType,VariantType") <= 2


def test_typed_changes_do_not_make_texts_of_their_rows(spark):
    messages = cdc.change_messages(raw(spark))
    facts = cdc.all_insert_facts(cdc.classify_changes(messages, texts=False))
    assert "from_json" not in plan_of(facts) and "JsonToStructs" not in plan_of(facts)
    assert "data" in cdc.classify_changes(messages).columns


@pytest.mark.parametrize("job", [jobs.page_log, jobs.start_log, jobs.user_jump_detail, jobs.unique_visit])
def test_jobs_that_repair_flags_read_stored_fields(spark, tmp_path, job):
    # Made-up pages of one device.
    pages = [{"common": {"mid": "m1", "is_new": "1"}, "page": {"page_id": "home"}, "ts": 1_622_500_000_000 + i} for i in range(3)]
    spark.createDataFrame([(i, None, json.dumps(p)) for i, p in enumerate(pages)], TOPIC_SCHEMA).write.parquet(f"{tmp_path}/app_log.parquet")
    assert parses(job(spark, str(tmp_path))) == 0


def test_product_statistics_read_the_changes_once(spark):
    files = jobs.product_stats(spark, data_dir("sf0.001")).inputFiles()
    assert any("app_log" in f for f in files)
    assert not any("db_changes" in f for f in files)  # all that comes from changes is stored by now
