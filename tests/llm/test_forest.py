"""Near duplicates against a comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import prose

from shoptide.llm.components import components
from shoptide.llm import forest
from shoptide.llm.forest import Likeness, first_of_each, near_duplicates
from shoptide.llm.textblocks import text_blocks


def plain_components(nodes, edges):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def plain_sets(rows, width):
    out = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        out[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    return out


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=40))
def test_components(spark, edges):
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    edges = [e for e in edges if e[0] != e[1]]
    want = plain_components({n for e in edges for n in e}, edges)
    assert got == want


def test_shingles_are_distinct_and_in_order():
    texts = ["b a b a b a b a", None, "one", "z y x w v u", "", "one two", "ONE", " \n", "z y x w v u", "a b a b a b a"]
    for width in (3, 5):
        likeness, found = Likeness(width), {}
        for block in text_blocks(pa.array(texts), lower=True, max_texts=7):
            text, hashes = likeness.shingles(block)
            assert list(zip(text, hashes)) == sorted(set(zip(text, hashes)))
            found |= {block.first_row + i: hashes[text == i] for i in range(len(block))}
        sets = plain_sets(enumerate(texts), width)
        assert {i: len(x) for i, x in found.items()} == {i: len(x) for i, x in sets.items()}
        for (i, a), (j, b) in itertools.combinations(found.items(), 2):
            common, total = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            assert len(np.intersect1d(a, b)) == common
            assert likeness.alike(a, b) == (100 * common >= likeness.percent * total)


def test_matches_all_pairs(spark):
    draw = random.Random(12)
    texts = [prose(draw, words=draw.randint(30, 300)) for _ in range(60)]
    for base in texts[:30]:
        for _ in range(draw.randint(1, 8)):
            words = base.split()
            for _ in range(draw.randint(0, max(1, len(words) // 25))):
                words[draw.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    crowd = prose(draw, words=200).split()
    for _ in range(150):
        k = draw.randrange(190)
        texts.append(" ".join([*crowd[:k], "x%d" % k, *crowd[k + 1 :]]))
    draw.shuffle(texts)
    rows = list(enumerate([*texts, None, "", " \n", "one", "ONE", "one two", "one two", "w " * 30_000]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as set_key", "1 as component_id")
    for likeness in (Likeness(3, 85), Likeness()):
        sets = plain_sets(rows, likeness.width)
        edges = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= likeness.percent * len(sets[a] | sets[b])]
        want = plain_components(sets, edges)
        got = {r.doc_id: r for r in near_duplicates(docs, likeness).collect()}
        assert {k: r.component_id for k, r in got.items()} == want
        assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    kept = first_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_crowds_lose_no_link(spark, monkeypatch):
    draw = random.Random(3)
    base, rows = prose(draw, words=150).split(), []
    for i in range(120):
        words = list(base)
        for k in draw.sample(range(150), draw.randint(2, 4)):
            words[k] = f"edit{draw.randrange(40)}"
        rows.append((i, " ".join(words)))
    likeness, sets = Likeness(3, 85), plain_sets(rows, 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = forest.signatures(docs, likeness).cache()
    keys = {r.doc_id: bytes(r.set_key) for r in signed.collect()}
    edges = [
        (keys[a], keys[b])
        for a, b in itertools.combinations(sets, 2)
        if keys[a] != keys[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    want = plain_components(set(keys.values()), edges)
    assert len(edges) > 50 and len(set(want.values())) > 1
    classes = signed.withColumnRenamed("doc_id", "first_id").dropDuplicates(["set_key"])
    unlinked = spark.createDataFrame([], "node binary, root binary")
    for crowd, shingles in ((4_000, 4_000_000), (50, 4_000_000), (4_000, 6_000)):
        monkeypatch.setattr(forest, "CROWD", crowd)
        monkeypatch.setattr(forest, "BLOCK_SHINGLES", shingles)
        links = [(bytes(r.a), bytes(r.b)) for r in forest.crowd_links(classes, unlinked, docs, likeness).collect()]
        assert {frozenset(x) for x in links} <= {frozenset(x) for x in edges}
        assert plain_components(set(keys.values()), links) == want


def test_crowds_compare_pairs_with_unlucky_sketches(spark):
    words = prose(random.Random(4), words=150).split()
    docs = spark.createDataFrame([(i, " ".join([*words[:-1], f"edit{i}"])) for i in range(8)], "doc_id long, text string")
    likeness = Likeness(3, 85)
    signed = forest.signatures(docs, likeness).orderBy("doc_id").collect()
    usual, keys = bytes(signed[0].sketch), [bytes(r.set_key) for r in signed]
    # A made-up sketch: 40 of 60 minima equal, about 4 standard deviations under the 51 expected at the limit.
    sketches = [usual] * 7 + [usual[:40] + bytes(b ^ 1 for b in usual[40:])]
    rows = [(r.doc_id, r.n_shingles, k, bytes(r.signature), s) for r, k, s in zip(signed, keys, sketches)]
    classes = spark.createDataFrame(rows, "first_id long, n_shingles long, set_key binary, signature binary, sketch binary")
    linked = spark.createDataFrame([(k, keys[0]) for k in keys[:7]], "node binary, root binary")
    links = forest.crowd_links(classes, linked, docs, likeness).collect()
    assert links and all(keys[7] in (bytes(r.a), bytes(r.b)) for r in links)


def test_long_texts_take_more_blocks(spark):
    regions = spark.createDataFrame([(10, 3_000), (9_000, 900_000), (100, 20_000_000), (2, 100_000_000)], "members long, shingles long")
    assert [r.n for r in regions.select(forest.block_count(regions.members, regions.shingles).alias("n")).collect()] == [1, 3, 5, 2]


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
