"""Token ids in files, as canonical Huffman codes of limited length.

A file holds a table of the ids and their code lengths, then segments of whole
documents. Codes follow each other without gaps; the bit offset of every
``BLOCK``-th id is stored, so blocks decode independently, and here side by
side: one table look-up per id, for all blocks of a segment at once.

Layout, little-endian: ``MAGIC``; uint32 number of ids in the table, their
uint32 values and uint8 code lengths; then per segment uint32 documents, uint32
blocks, uint64 32-bit words of codes, uint8 null flags and int64 document ids,
uint32 id counts, uint64 bit offsets, and the codes as big-endian words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import numpy as np

MAGIC = b"TOKHUF01"
BLOCK = 1024
MAX_LENGTH = 18


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    limit = max(limit, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    merged, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((leaves, packages))
        place = np.argsort(both, kind="stable")
        merged = both[place]
        is_leaf.append(place < n)
    lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for flags in reversed(is_leaf):
        from_leaves = int(flags[:taken].sum())
        lengths[:from_leaves] += 1
        taken = 2 * (taken - from_leaves)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


@dataclass
class Codebook:
    """Ids in ascending order and the lengths of their codes, which fix the codes themselves."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray, limit: int = MAX_LENGTH) -> Codebook:
        order = np.argsort(ids)
        return cls(ids[order].astype("<u4"), code_lengths(counts[order], limit))

    @cached_property
    def width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def canonical(self) -> tuple[np.ndarray, np.ndarray]:
        """Order of the ids by code, and how many ``width``-bit values start with each code."""
        order = np.argsort(self.lengths, kind="stable")
        return order, np.int64(1) << (self.width - self.lengths[order].astype(np.int64))

    @cached_property
    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length by id."""
        order, spans = self.canonical
        size = int(self.ids.max(initial=0)) + 1
        codes, lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        codes[self.ids[order]] = ((np.cumsum(spans) - spans) // spans).astype(np.uint64)
        lengths[self.ids] = self.lengths
        return codes, lengths

    @cached_property
    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length by the next ``width`` bits."""
        order, spans = self.canonical
        ids, lengths = np.zeros(1 << self.width, "<u4"), np.ones(1 << self.width, np.int64)
        ids[: spans.sum()] = np.repeat(self.ids[order], spans)
        lengths[: spans.sum()] = np.repeat(self.lengths[order], spans)
        return ids, lengths

    def pack(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bit offsets of the blocks, and the codes as 32-bit words."""
        codes, lengths = (table[ids] for table in self.encoder)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word = starts >> 5
        shifted = codes << (64 - (starts & 31) - lengths).astype(np.uint64)
        total = int(-(-ends[-1] // 32)) + 1 if len(ids) else 0
        # Codes never overlap, so sums of their bits are exact in a double.
        high = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), total)
        low = np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), total + 1)
        return starts[::BLOCK], (high + low[:total]).astype(np.uint32)

    def unpack(self, words: np.ndarray, offsets: np.ndarray, total: int) -> np.ndarray:
        """All ids of a segment, decoded block by block side by side."""
        ids, lengths = self.decoder
        padded = np.concatenate((words, np.zeros(BLOCK * self.width // 32 + 3, np.uint32))).astype(np.uint64)
        pairs = (padded[:-1] << np.uint64(32)) | padded[1:]
        at = offsets.astype(np.int64)
        out = np.empty((min(BLOCK, total), len(at)), "<u4")
        mask = np.uint64((1 << self.width) - 1)
        for k in range(len(out)):
            ahead = (pairs[at >> 5] >> (64 - self.width - (at & 31)).astype(np.uint64)) & mask
            out[k] = ids[ahead]
            at = at + lengths[ahead]
        return out.T.reshape(-1)[:total]


def write_header(file: BinaryIO, book: Codebook) -> None:
    file.write(MAGIC + np.array([len(book.ids)], "<u4").tobytes() + book.ids.tobytes() + book.lengths.tobytes())


def write_segment(file: BinaryIO, book: Codebook, doc_ids: list[int | None], texts: list[np.ndarray]) -> int:
    """Write the token ids of some documents; returns the number of ids."""
    ids = np.concatenate(texts)
    offsets, words = book.pack(ids)
    file.write(np.array([len(texts), len(offsets)], "<u4").tobytes() + np.array([len(words)], "<u8").tobytes())
    file.write(np.array([d is None for d in doc_ids], np.uint8).tobytes())
    file.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
    file.write(np.array([len(t) for t in texts], "<u4").tobytes())
    file.write(offsets.astype("<u8").tobytes())
    file.write(words.astype(">u4").tobytes())
    return len(ids)


def read_documents(file: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids of a file, segment by segment, in the order written."""

    def take(kind: str, n: int) -> np.ndarray:
        raw = file.read(np.dtype(kind).itemsize * n)
        if len(raw) < np.dtype(kind).itemsize * n:
            raise ValueError("the file of token ids ends too early")
        return np.frombuffer(raw, kind)

    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a file of token ids")
    n = int(take("<u4", 1)[0])
    book = Codebook(take("<u4", n), take("u1", n))
    while head := file.read(8):
        docs, blocks = np.frombuffer(head, "<u4").tolist()
        words = int(take("<u8", 1)[0])
        nulls, doc_ids, counts = take("u1", docs), take("<i8", docs), take("<u4", docs)
        offsets = take("<u8", blocks)
        ends = np.cumsum(counts.astype(np.int64))
        ids = book.unpack(take(">u4", words), offsets, int(ends[-1]))
        for null, doc_id, end, count in zip(nulls, doc_ids, ends, counts):
            yield None if null else int(doc_id), ids[end - count : end]
