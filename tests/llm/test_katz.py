"""The distributed model against one in plain dictionaries."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from samples import prose

from shoptide.llm import katz


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), 2]


def plain_scores(rows, order):
    """Scores, and the sum of probabilities over the vocabulary after some histories."""
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    counts = {n: Counter() for n in range(1, order + 1)}
    for i, text in rows:
        sequence = [1, *tokens(text)]
        for n in counts:
            if not held[i]:
                counts[n].update(tuple(sequence[p - n + 1 : p + 1]) for p in range(n - 1, len(sequence)))
    words = {g: c for g, c in counts[1].items() if g != (1,)}
    total = sum(words.values())
    factors = {}
    for n, grams in counts.items():
        seen = Counter(min(c, katz.RELIABLE + 2) for c in (words if n == 1 else grams).values())
        factors[n] = katz.discounts([seen[r] for r in range(katz.RELIABLE + 3)])

    def discounted(n, c):
        return c - katz.HIGH_COUNT_LOSS if c > katz.RELIABLE else factors[n][c] * c

    unknown = 1 - sum(discounted(1, c) for c in words.values()) / total
    weights, after = {}, {}
    for n in range(2, order + 1):
        for gram in counts[n]:
            after.setdefault(gram[:-1], []).append(gram[-1])

    def p(history, word):
        if not history:
            c = words.get((word,), 0)
            return discounted(1, c) / total if c else unknown
        c, n = counts[len(history) + 1][(*history, word)], len(history) + 1
        if c:
            return discounted(n, c) / counts[n - 1][history]
        if history not in after:
            return p(history[1:], word)
        if history not in weights:
            used = sum(discounted(n, counts[n][(*history, w)]) / counts[n - 1][history] for w in after[history])
            weights[history] = (1 - used) / (1 - sum(p(history[1:], w) for w in after[history]))
        return weights[history] * p(history[1:], word)

    scores = {}
    for i, text in rows:
        sequence = [1, *tokens(text)]
        scores[i] = sum(math.log10(p(tuple(sequence[max(0, k - order + 1) : k]), sequence[k])) for k in range(1, len(sequence)))
    sums = [sum(p(h, w[0]) for w in words) + p(h, None) for h in list(after)[:20]]
    return scores, sums, words, total


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_plain_model(spark, order, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_TEXT", 4000)
    monkeypatch.setattr(katz, "KEYS_PER_TASK", 3000)
    draw = random.Random(order)
    rows = [(i, prose(draw, words=draw.randint(1, 80)).replace("ka", "KA", 1)) for i in range(150)] + [(200, None), (201, ""), (202, "new words only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "crc32(cast(doc_id as string)) % 10 <> 0 as train")
    blocks = katz.staged(katz.pack_blocks(docs), "blocks")
    model = katz.train(blocks, order)
    got = {r.doc_id: r for r in katz.score(blocks, model).collect()}
    want, sums, words, total = plain_scores(rows, order)
    assert all(abs(s - 1) < 1e-9 for s in sums)
    assert (model.train_tokens, model.vocabulary) == (total, len(words))
    assert got.keys() == want.keys() and all(abs(got[i].score - want[i]) < 1e-6 for i in want)
    for i, text in rows:
        base = [math.log10((words.get((t,), 0) + 0.1) / (total + 0.1 * (len(words) + 1))) for t in tokens(text)]
        assert abs(got[i].base_score - sum(base)) < 1e-6 and got[i].n_tokens == len(base)
        assert got[i].n_known == sum((t,) in words for t in tokens(text))


def test_query_scores_words_after_two_others(spark, scratch_dir):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices("abcd", k=30))) for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in katz.document_scores(spark, scratch_dir).collect()}
    want = plain_scores(rows, 3)[0]
    assert any(r.held_out for r in got.values()) and all(abs(got[i].score - want[i]) < 1e-6 for i in want)


def test_query_and_empty_table(spark, scratch_dir):
    for name, rows in (("some", [(1, "a b", "x"), (1, "a b", "x"), (None, "a", None), (2, None, None)]), ("none", [])):
        spark.createDataFrame(rows, "doc_id long, text string, train string").write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        got = katz.document_scores(spark, f"{scratch_dir}/{name}").collect()
        assert len(got) == len(rows) and all(r.score < 0 for r in got)
