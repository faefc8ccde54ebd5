"""The layered build equals the individual jobs and resumes from committed layers."""

import os

from sample_data import data_dir
from compare import diff, rows_of_spark
from shoptide.plans import jobs
from shoptide.plans.warehouse import build_layers


def test_layers_match_jobs_and_resume(spark, scratch_dir):
    base = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "warehouse")
    first = build_layers(spark, base, out)
    assert first.reused == [] and "ads/top_trademark_day" in first.built
    for name, job in (("ads/top_trademark_day", jobs.top_trademark_day), ("ads/hourly_series", jobs.hourly_series),
                      ("dwm/user_jump_detail", jobs.user_jump_detail), ("dwm/payment_wide", jobs.payment_wide)):
        stored = spark.read.parquet(first.path(name))
        direct = job(spark, base)
        cols = direct.columns
        assert diff(rows_of_spark(stored, cols), rows_of_spark(direct, cols)) == ([], []), name
    again = build_layers(spark, base, out)
    assert again.built == [] and len(again.reused) == len(first.built)
