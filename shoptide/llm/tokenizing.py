"""Token ids of whole texts with a byte-level BPE vocabulary.

Such a vocabulary splits a text before white space that follows a word, and
never merges over that split. So each distinct piece is encoded once by the
tokenizers library and remembered by the worker; texts are put together from
the ids of their pieces.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shoptide.llm.textblocks import IS_SPACE, SPACES, TextBlock, hash_spans

VOCABULARY = "byte_bpe_50k.json"
#: Pieces that a worker remembers before it starts afresh (about 150 bytes each).
REMEMBERED = 700_000

_encoders: dict[int, PieceEncoder] = {}


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def forget_pieces() -> None:
    """Free what this worker remembers of encoded pieces, for steps that no longer encode."""
    for encoder in _encoders.values():
        encoder.known = {}


def return_freed_memory() -> None:
    """Give memory that this worker has freed back to the system, where its C library can.

    Workers outlive a step, and what a step has freed would otherwise stay with them.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def piece_starts(block: TextBlock) -> np.ndarray:
    """Where pieces start: at texts, and at white space after a word.

    After control characters and the characters from U+0080 to U+00BF and
    U+1000 to U+3FFF, some of which are white space themselves, no piece starts.
    """
    data = block.data
    if not len(data):
        return np.empty(0, np.int64)
    space = IS_SPACE[data]
    opens = np.zeros(len(data), bool)
    opens[1:] = space[1:] & ~space[:-1] & (data[:-1] > 32)
    opens[2:] &= data[:-2] != 0xC2
    opens[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    opens[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    return np.flatnonzero(opens)


def can_be_joined(piece: bytes) -> bool:
    """Whether a piece keeps its ids between others of its kind: ``piece_starts`` would split before and after it.

    The last piece of a text may end in white space, which would run into that of a next piece.
    """
    return piece[0] in SPACES and piece[-1] > 32 and piece[-2:-1] != b"\xc2" and not b"\xe1" <= piece[-3:-2] <= b"\xe3"


class PieceEncoder:
    """Encodes blocks of texts. ``kind`` is the numpy type of its ids: 16 bits where the vocabulary fits."""

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        vocabulary_ids = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary_ids.values()) + 1, np.int64)
        self.lengths[list(vocabulary_ids.values())] = [len(token) for token in vocabulary_ids]
        self.known: dict[int, bytes] = {}

    @classmethod
    def of(cls, vocabulary: str) -> PieceEncoder:
        """The worker's encoder for a vocabulary, which lasts over tasks."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(vocabulary)
        if key not in _encoders:
            _encoders[key] = cls(vocabulary)
        return _encoders[key]

    def learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        """Encode new pieces, those that can be joined in one go.

        Tokens of a byte-level vocabulary have one character per byte, so their
        lengths tell where each piece ends.
        """
        joined = [can_be_joined(p) for p in pieces]
        order = sorted(range(len(pieces)), key=lambda i: not joined[i])
        ordered = [pieces[i] for i in order]
        texts = [b"".join(ordered[: sum(joined)]).decode(), *(p.decode() for p in ordered[sum(joined) :])]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, self.kind) for e in found])
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(p) for p in ordered]))
        raw, size, start = ids.tobytes(), ids.itemsize, 0
        for i, end in zip(order, ((ends + 1) * size).tolist()):
            self.known[hashes[i]] = raw[start:end]
            start = end

    def pieces(self, hashes: list[int], text: Callable[[int], bytes]) -> list[bytes]:
        """Ids of pieces, given by distinct hashes; ``text`` gives the bytes of the i-th."""
        new = [i for i, h in enumerate(hashes) if h not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(range(len(hashes)))
        if new:
            self.learn([hashes[i] for i in new], [text(i) for i in new])
        return [self.known[h] for h in hashes]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block's texts, end to end, and where each text starts in them."""
        starts = piece_starts(block)
        ends = np.append(starts[1:], len(block.data))
        hashes, first, which = np.unique(hash_spans(block.data, starts, ends), return_index=True, return_inverse=True)
        raw, spans = block.data.tobytes(), list(zip(starts[first].tolist(), ends[first].tolist()))
        found = self.pieces(hashes.tolist(), lambda i: raw[spans[i][0] : spans[i][1]])
        flat = np.frombuffer(b"".join(found), self.kind)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // flat.itemsize
        length = sizes[which]
        stops = np.concatenate(([0], np.cumsum(length)))
        shift = (np.cumsum(sizes) - sizes)[which] - stops[:-1]
        return flat[np.arange(stops[-1]) + np.repeat(shift, length)], stops[np.searchsorted(starts, block.offsets)]
