"""Greedy string tiling against a plain search, and planted passages."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from samples import prose

from shoptide.llm import tiling


def plain_tiles(a, b):
    """Mark the longest common unmarked run, again and again."""
    used_a, used_b, sizes = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in used_a and j + k not in used_b:
                    k += 1
                best = max(best, (k, -i, -j))
        if best[0] < tiling.MIN_MATCH:
            return sizes
        sizes.append(best[0])
        used_a.update(range(-best[1], -best[1] + best[0]))
        used_b.update(range(-best[2], -best[2] + best[0]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 2), max_size=25))
def test_tiles_match_plain_search(a, b):
    k = tiling.MIN_MATCH
    seeds = [(i, j) for i in range(len(a) - k + 1) for j in range(len(b) - k + 1) if a[i : i + k] == b[j : j + k]]
    got = []
    if seeds:
        x, y = np.array(seeds).T
        half = x < len(a) // 2  # runs that are found in two parts join again
        parts = [tiling.join_runs(*np.zeros((2, m.sum()), int), x[m], y[m], np.ones(m.sum(), int)) for m in (half, ~half)]
        got = tiling.tiles(*tiling.join_runs(*(np.concatenate(v) for v in zip(*parts)))[2:])
    assert [t[2] for t in got] == plain_tiles(a, b)
    assert all(a[x : x + n] == b[y : y + n] for x, y, n in got)


def test_planted_passages(spark):
    draw = random.Random(8)
    items = [(i, prose(draw, words=40)) for i in range(5)] + [(5, None), (6, ""), (7, "ka lo"), (None, prose(draw, words=30))]
    words = items[2][1].split()
    reordered = " ".join(words[20:40] + ["tu"] + words[:20])
    docs = [(i, prose(draw, words=100), "clash") for i in range(20)]
    docs += [(100, prose(draw) + "\n" + items[1][1].upper().replace(" ", ", ") + prose(draw), None), (101, prose(draw) + " " + reordered, None)]
    docs += [(102, prose(draw) + " " + " ".join(words[:12]), None), (103, None, None), (104, "", None), (None, items[3][1], None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in tiling.contaminated(docs, benchmark).collect()}
    assert got.keys() == {(100, 1), (101, 2), (None, 3)}
    assert got[101, 2].coverage >= 0.95 and got[101, 2].tiles == 2
    clean = tiling.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
    assert tiling.contaminated(docs, benchmark.limit(0)).count() == 0
    assert tiling.without_contaminated(docs.limit(0), benchmark).count() == 0


def test_any_punctuation_and_script():
    """Made-up passages in curly quotes, with dashes and in a script without spaces."""
    draw = random.Random(3)
    words = prose(draw, words=20).split()
    chinese = "春天的河水慢慢流过安静的村庄"
    items = tiling.Items.of([1, 2], [" ".join(words), chinese])
    texts = ["“" + "”—“".join(words) + "”", f"昨天他说：“{chinese[:7]}，{chinese[7:]}。”", "河水春天村庄安静", None, ""]
    got = [(text, item, sum(t[2] for t in cover)) for text, item, cover in tiling.matches(pa.array(texts), items)]
    assert got == [(0, 0, 20), (1, 1, len(chinese))]


def test_long_repeated_words_stay_small():
    """Half a million equal words against an item of equal words: 28 million pairs of seeds, one tile."""
    items = tiling.Items.of([1], ["ka " * 60])
    tracemalloc.start()
    got = list(tiling.matches(pa.array(["ka " * 500_000]), items))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(text, item, [t[2] for t in cover]) for text, item, cover in got] == [(0, 0, [60])]
    assert peak < 1_000_000_000
