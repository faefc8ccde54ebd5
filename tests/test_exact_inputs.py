"""Exact parsing, rounding and versions on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptide.functions import json as J
from shoptide.functions import ratios
from shoptide.operators import cdc, orders


def test_ratios_round_only_once(spark):
    row = spark.range(1).select(
        ratios.pages_per_visit(F.lit(1_005_001), F.lit(1_001_000)).cast("string").alias("low"),
        ratios.pages_per_visit(F.lit(1_004_999), F.lit(1_000_001)).cast("string").alias("edge"),
        ratios.pages_per_visit(F.lit(201), F.lit(200)).cast("string").alias("half"),
        ratios.visit_seconds(F.lit(1_049), F.lit(1)).cast("string").alias("seconds"),
    ).first()
    assert tuple(row) == ("1.00", "1.00", "1.01", "1.00")


def test_text_after_an_object_makes_it_unusable(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} trailing', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "[1]", "", "null", None, '{"a"']
    df = spark.createDataFrame([(t,) for t in texts], "payload string").withColumn("v", J.parse(F.col("payload")))
    got = [r[0] for r in df.select(F.coalesce(J.is_object_text(F.col("payload"), F.col("v")), F.lit(False))).collect()]
    assert got == [True, True] + [False] * 8


def test_closing_brackets_in_a_text_hide_nothing(spark):
    good = ['{"a":[[1]]}', '{"a":[{"b":[[]]}] }', '{"a":"]] x"}']
    bad = ['{"a":1}] {"x":1}', '{"a":1}],[{"x":1}', '{"a":1}]] {"x":1}', '{"a":1}],"x":{}', '{"a":1}} {"x":1}', '{"a":1}]],[[{"x":1}', '{"a":1,"a":2}']
    df = spark.createDataFrame([(t,) for t in good + bad], "payload string").withColumn("v", J.parse(F.col("payload")))
    got = [r[0] for r in df.select(J.is_object_text(F.col("payload"), F.col("v"))).collect()]
    assert got == [True] * 3 + [False] * 7


def test_numbers_keep_their_text(spark):
    payload = '{"data":{"p":1.50,"q" : 12345678.90,"n":": 5.50, \\"k\\": 1.20","z":-0.10,"e":1E5,"i":7,"o":{"w":2.5},"l":[1.5],"s":"1.10","b":true,"x":null}}'
    row = spark.createDataFrame([(payload,), ('{"data":{"i":1}}',)], "payload string").select(cdc.row_texts(F.col("payload"))).collect()
    assert row[0][0] == {
        "p": "1.50", "q": "12345678.90", "n": ': 5.50, "k": 1.20', "z": "-0.10", "e": "1E5", "i": "7", "o": '{"w":2.5}', "l": "[1.5]", "s": "1.10", "b": "true", "x": None,
    }
    assert row[1][0] == {"i": "1"}


def test_age_is_as_of_the_given_day(spark):
    lines = spark.createDataFrame([(1, 7, 2, 3)], "detail_id long, user_id long, province_id long, sku_id long").selectExpr("*", "'n' as sku_name", "'2021-06-01 10:00:00' as create_time")
    users = spark.createDataFrame([(7, "F", dt.date(1990, 1, 1))], "id long, gender string, birthday date")
    provinces = spark.createDataFrame([], "id long, name string, area_code string, iso_code string, iso_3166_2 string")
    products = spark.createDataFrame([], "sku_id long, dim_sku_name string, _sku_hit boolean")
    wide = orders.enrich_lines(lines, provinces, users, products, F.lit(dt.date(2021, 1, 1)))
    assert wide.select("user_age").first()[0] == 31
