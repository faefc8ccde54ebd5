"""Whole texts as numpy arrays inside Arrow tasks.

Texts arrive in Arrow batches. ``text_blocks`` cuts a batch into blocks of a
few megabytes (a longer text is a block of its own), so memory stays bounded by
the longest text. A block's words are found and hashed with array operations;
no text is cut and no word becomes a Python object.

Hashes are 64-bit sums of random byte values times powers of an odd number,
mixed at the end. Different words share one with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_table(chars: bytes) -> np.ndarray:
    """256 flags, true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


IS_SPACE = byte_table(SPACES)
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the non-empty, ordered, disjoint byte spans of ``data``."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)))
    place = np.arange(first[-1]) - np.repeat(first[:-1], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    values = _BYTE_VALUES[data[place + np.repeat(starts, lengths)]]
    values *= powers[place]
    return mix64(np.add.reduceat(values, first[:-1]) + lengths.astype(np.uint64))


def join_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; run i starts at word i."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix64(total * _BASE + words[k : k + n])
    return total


@dataclass
class TextBlock:
    """Some texts of a batch, end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, separators: np.ndarray = IS_SPACE) -> Words:
        inside = ~separators[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[self.offsets < len(self.data)]
        opens[edges] = inside[edges]
        edges = self.offsets[self.offsets > 0] - 1
        closes[edges] = inside[edges]
        starts = np.flatnonzero(opens)
        return Words(self, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Word spans of a block; text i has the words ``first[i]`` up to ``first[i + 1]``."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.block.data, self.starts, self.ends)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.block)), self.counts)

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``width`` words that lie within one text."""
        hashes = join_hashes(self.hashes, width)
        inside = np.flatnonzero(self.text[: len(hashes)] == self.text[width - 1 :])
        return inside, hashes[inside]


def text_blocks(texts: pa.Array, lower: bool = False, max_bytes: int = BLOCK_BYTES, max_texts: int = 10_000) -> Iterator[TextBlock]:
    """Blocks of a string column, in order; null counts as empty. ``lower`` turns A-Z into a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        stop = min(row + max_texts, n, max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1))
        part = data[ends[row] : ends[stop]]
        yield TextBlock(row, LOWER_ASCII[part] if lower else part, ends[row : stop + 1] - ends[row])
        row = stop


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
