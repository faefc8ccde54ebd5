"""Mixing: targets against a plain water-filling loop, copies against their rates."""

import random

from shoptide.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, copies int"


def plain_targets(sizes, weights=(5, 2, 1), budget=1.5):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), budget * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = 2.0 * sizes[s]
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


def rows(sizes, docs=40):
    out = []
    for source, size in sizes.items():
        for k in range(docs):
            out.append((len(out), source, " ".join(["w"] * (size // docs)), "clash", 7))
    return out


def test_targets_match_plain_loop(spark):
    draw = random.Random(5)
    for _ in range(4):
        sizes = {s: draw.choice([0, 1, 50, 400, 9000]) for s in ["a", "B", "é", "zz", "", None, "a1"]}
        df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
        got = {r.source: r.target for r in mixing.source_targets(df).collect()}
        want = plain_targets(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


def test_mix_emits_whole_copies_near_the_target(spark):
    sizes = {"a": 8000, "b": 8000, "c": 8000, None: 400}
    docs = spark.createDataFrame(rows(sizes, 200), SCHEMA)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(counts.values()) <= 2
    want = plain_targets(sizes)
    for i, source in enumerate(sizes):
        taken = sum(counts.get(k, 0) for k in range(200 * i, 200 * i + 200)) * (sizes[source] // 200)
        assert abs(taken - want[source]) < 0.15 * want[source] + 1
    again = {r.doc_id: r["count"] for r in mixing.mix_sources(docs.repartition(7)).groupBy("doc_id").count().collect()}
    assert again == counts


def test_empty_and_null_inputs(spark, scratch_dir):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(1, None, None, None, None), (None, "a", "x y", None, None), (2, "a", "", None, None), (2, "a", "", None, None)]
    spark.createDataFrame(odd, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    got = mixing.mixed_sizes(spark, scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.size) for r in got) == [(0, 2), (1, 0), (2, 0), (2, 0)]
    assert all(r.taken <= 2 * r.size for r in got)
