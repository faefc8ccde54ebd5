"""The pipeline's stages over small invented documents."""

import random

from samples import junk, prose

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    draw = random.Random(9)
    item = prose(draw, words=40)
    good = [(i, prose(draw, words=120)) for i in range(300)]
    bad = [(1000 + i, junk(draw, words=120)) for i in range(100)]
    copies = [(2000 + i, good[i][1] + " end") for i in range(50)]
    leaks = [(3000 + i, prose(draw, words=90) + " " + item) for i in range(5)]
    rows = [(i, t, "xa", f"s{i % 3}", len(t)) for i, t in good + bad + copies + leaks] + [(4000, None, None, None, None), (4001, "", "xa", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", "'own' AS quality_score").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1) for i, _ in good[:200]] + [(i, 0) for i, _ in bad[:70]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "quality_score"]
        assert docs.where("quality_score = 'own'").count() == docs.count()
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    scored = left["quality_classifier"]
    assert len(scored & {i for i, _ in good}) >= 297 and len(scored & {i for i, _ in bad}) <= 3
    assert not left["near_duplicates"] & {i for i, _ in copies} or len(left["near_duplicates"] & {i for i, _ in copies}) <= 3
    assert left["near_duplicates"] - left["decontamination"] == {i for i, _ in leaks}
    out = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in out.select("doc_id").collect()} == left["source_mix"]
