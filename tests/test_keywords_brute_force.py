"""Keyword tokens of every real search phrase against a plain Python tokenizer."""

import unicodedata

import regex

from sample_data import data_dir
from shoptide.plans import jobs

TOKEN = regex.compile(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", regex.V1)


def python_tokens(text):
    if not text:
        return []
    return TOKEN.findall(unicodedata.normalize("NFKC", text).lower())


def test_extract_keywords_matches_python(spark):
    base = data_dir("sf0.01")
    phrases = {r["msg_id"]: r["fullword"] for r in jobs.search_phrases(spark, base).collect()}
    got = {}
    for r in jobs.extract_keywords(spark, base).collect():
        got.setdefault(r["msg_id"], []).append((r["pos"], r["keyword"]))
    want = {m: list(enumerate(python_tokens(t), start=1)) for m, t in phrases.items()}
    want = {m: t for m, t in want.items() if t}
    got = {m: sorted(t) for m, t in got.items()}
    assert got == want


def test_dictionary_cut_matches_python(spark):
    base = data_dir("sf0.01")
    words = {unicodedata.normalize("NFKC", r["word"]).lower() for r in spark.read.parquet(f"{base}/word_dict.parquet").collect()}
    longest = max(len(w) for w in words)
    phrases = {r["msg_id"]: r["fullword"] for r in jobs.search_phrases(spark, base).collect()}

    def cut(tok):
        if not regex.fullmatch(r"\p{Han}+", tok):
            return [tok]
        out, i = [], 0
        while i < len(tok):
            for n in range(min(longest, len(tok) - i), 0, -1):
                if n == 1 or tok[i:i + n] in words:
                    out.append(tok[i:i + n])
                    i += n
                    break
        return out

    want = {}
    for m, t in phrases.items():
        pieces = [p for tok in python_tokens(t) for p in cut(tok)]
        if pieces:
            want[m] = list(enumerate(pieces, start=1))
    got = {}
    for r in jobs.extract_keywords_dict(spark, base).collect():
        got.setdefault(r["msg_id"], []).append((r["pos"], r["keyword"]))
    assert {m: sorted(t) for m, t in got.items()} == want
