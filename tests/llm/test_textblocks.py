"""Array word splitting and hashing against Python's own string functions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.textblocks import hash_spans, text_blocks

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aBé \n\t \x1c漢😀.", max_size=25)), max_size=12)


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_words_and_runs(texts, size):
    found, pairs = [], []
    for block in text_blocks(pa.array(texts, pa.string()), lower=True, max_bytes=size):
        words = block.words()
        raw = block.data.tobytes()
        spans = [raw[a:b].decode() for a, b in zip(words.starts, words.ends)]
        found += [spans[words.first[i] : words.first[i + 1]] for i in range(len(block))]
        at, hashes = words.runs(2)
        pairs += list(zip([tuple(spans[k : k + 2]) for k in at], hashes.tolist()))
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("B", "b")) for t in texts]
    assert found == split
    assert sorted(p for p, _ in pairs) == sorted(p for w in split for p in zip(w, w[1:]))
    assert len(set(pairs)) == len({p for p, _ in pairs}) == len({h for _, h in pairs})


def test_long_words_hash_apart():
    data = np.frombuffer(b"a" * 3000 + b"b" + b"a" * 3000 + b"c", np.uint8)
    got = hash_spans(data, np.array([0, 3001]), np.array([3001, 6002]))
    assert got[0] != got[1]
