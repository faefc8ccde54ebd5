"""Token files: the tokenizers library on whole texts, optimal codes, exact round trips."""

import heapq
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptide.llm import huffman, tokenfiles
from shoptide.llm.textblocks import text_blocks
from shoptide.llm.tokenizing import PieceEncoder, forget_pieces, vocabulary_text


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t\r\x1c\x85\xa0 　’'saB1é漢.<|endoftext|>", max_size=30), max_size=5))
def test_pieces_give_the_ids_of_whole_texts(whole, texts):
    encoder = PieceEncoder.of(vocabulary_text())
    got = []
    for block in text_blocks(pa.array(texts, pa.string()), max_bytes=40):
        ids, starts = encoder.encode(block)
        got += [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert got == [whole(t) for t in texts]


@pytest.mark.parametrize("end", ["\n", " \n", "\t", " x\u3000", " x\xa0"])
def test_white_space_at_the_end_stays_apart_from_new_pieces(whole, end):
    texts = [f"Some{end}", *(f"One\n\n{word}" for word in ("The", "A", "It", "We", "12", "(so"))]
    encoder = PieceEncoder(vocabulary_text())
    for _ in range(2):
        (block,) = text_blocks(pa.array(texts))
        ids, starts = encoder.encode(block)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole(t) for t in texts]


def test_special_tokens_in_a_text(whole):
    special = "<|endoftext|>"
    texts = [special, f"a {special} b", f"a  {special}  b", f"x{special}\n\ny", f"{special}{special} z\n", f"\n {special}", "a b"]
    assert len(whole(special)) == 1
    (block,) = text_blocks(pa.array(texts))
    ids, starts = PieceEncoder(vocabulary_text()).encode(block)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole(t) for t in texts]


def plain_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        a = heapq.heappop(heap) + heapq.heappop(heap)
        cost += a
        heapq.heappush(heap, a)
    return cost


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=60), st.integers(6, 20))
def test_code_lengths(counts, limit):
    lengths = huffman.code_lengths(np.array(counts), limit).astype(int)
    assert lengths.max() <= limit and sum(2.0**-lengths) == 1
    cost = int((lengths * counts).sum())
    assert cost >= plain_cost(counts)
    if limit == 20:
        assert cost == plain_cost(counts) or max(counts) > 10**4


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 70000), max_size=50), min_size=1, max_size=8), st.integers(1, 90))
def test_file_round_trip(texts, repeat):
    texts = [t * repeat for t in texts]
    ids, counts = np.unique(np.concatenate([np.array(t, np.int64) for t in texts]), return_counts=True)
    book, file = huffman.Codebook.from_counts(ids, counts), io.BytesIO()
    huffman.write_header(file, book)
    names = [None, *range(1, len(texts))]
    half = len(texts) // 2
    for part in (slice(0, half), slice(half, None)):
        if texts[part]:
            huffman.write_segment(file, book, names[part], [np.array(t, "<u4") for t in texts[part]])
    file.seek(0)
    assert [(d, t.tolist()) for d, t in huffman.read_documents(file)] == list(zip(names, texts))


def test_documents_come_back_in_order(spark, whole):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(["the", "Ünd", "x\n", "  y", "12"], k=draw.randint(0, 90)))) for i in range(120)]
    rows += [(500, None), (501, ""), (501, ""), (502, "word " * 50_000), (None, "no id")]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as ids", "1 as start").repartition(3)
    got = sorted(tokenfiles.token_files(docs, ids_per_file=20_000).collect(), key=lambda r: r.start)
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*whole(text), 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    assert tokenfiles.token_files(docs.limit(0)).count() == 0


def test_pieces_are_forgotten_and_encode_the_same_again():
    encoder = PieceEncoder.of(vocabulary_text())
    block = next(text_blocks(pa.array(["some words", "and some more words"])))
    before = encoder.encode(block)[0].tolist()
    assert encoder.known
    forget_pieces()
    assert not encoder.known and encoder.encode(block)[0].tolist() == before
