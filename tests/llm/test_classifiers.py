"""Held-out accuracy of the text classifiers on invented prose, and odd inputs."""

import random

from pyspark.sql import functions as F
from samples import junk, prose

from shoptide.llm import languages, neighbours

ODD = [(9000, None), (9001, ""), (9002, "123 ..."), (9003, "ka"), (9004, "ka lo mi " * 30_000), (None, "ka lo")]


def test_quality_votes(spark, scratch_dir):
    draw = random.Random(4)
    docs = [(i, (junk if i % 5 == 0 else prose)(draw, words=draw.randint(30, 200)), "clash") for i in range(600)]
    spark.createDataFrame(docs + [(*r, None) for r in ODD], "doc_id long, text string, score string").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i % 5 != 0)) for i in range(600)] + [(None, 0), (9000, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    got = neighbours.quality_scores(spark, scratch_dir).collect()
    assert len(got) == 606 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(held) > 100
    assert sum(r.predicted == (r.doc_id % 5 != 0) for r in held) >= 0.97 * len(held)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = neighbours.quality_model(docs, none)
    assert [r.score for r in neighbours.with_score(docs, model).collect()] == [0.5]
    assert neighbours.with_score(docs.limit(0), model).count() == 0


def test_languages(spark, scratch_dir):
    draw = random.Random(6)
    docs = [(i, prose(draw, "xa" if i % 3 else "xb", draw.randint(5, 300)), "xa" if i % 3 else "xb") for i in range(500)]
    odd = [(*r, None) for r in ODD]
    spark.createDataFrame(docs + odd, "doc_id long, text string, lang string").withColumn("lettered", F.lit("clash")).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in languages.document_languages(spark, scratch_dir).collect()}
    assert len(got) == 506 and all(0 <= r.score <= 1 for r in got.values())
    held = [r for r in got.values() if r.held_out and r.doc_id < 500]
    assert len(held) > 50 and sum(r.lang_pred == ("xa" if r.doc_id % 3 else "xb") for r in held) >= 0.97 * len(held)
    assert {got[k].lang_pred for k in (9000, 9001, 9002)} == {"und"} and got[9004].lang_pred == "xa"


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert languages.predict(docs, None).collect()[0].lang_pred == "und"
    assert languages.train(docs.withColumn("lang", F.lit(None).cast("string"))) is None
