"""Katz backoff language model over whole corpora.

The probability of a word after its history is its discounted n-gram count over
the history's count where training saw the n-gram, and the history's backoff
weight times the probability after the shorter history elsewhere. Discounts are
Good-Turing's; backoff weights make the probabilities of every history sum to 1.

Neither counts nor weights ever meet in one place. Documents are packed into
blocks. A block names the distinct n-grams it needs, sorted by hash; tasks that
own a range of hashes add up what all blocks send and answer each block in the
same order. The answers are tables partitioned by block, and a block reads its
own parts of them. So a frequent n-gram costs one entry per block, whatever its
count, and no text or token is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.staging import new_folder, open_store, short_lived_shuffles, staged
from shoptide.llm.tables import in_fold, read_table
from shoptide.llm.textblocks import column, join_hashes, text_blocks

ORDER = 3
BLOCK_TEXT = 6_000_000
KEYS_PER_TASK = 2_000_000
#: Counts are exchanged in this many passes over parts of the hashes, so only one part's shuffle files exist at a time.
PASSES = 3
#: Good-Turing discounts apply to counts up to this one ...
RELIABLE = 5
#: ... and higher counts lose this part of one count, so that every history keeps weight for new words.
HIGH_COUNT_LOSS = 0.05

START, END = np.uint64(1), np.uint64(2)


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, with bytes of equal rank side by side."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Rows of many documents: ``block, doc_ids, train, sizes, words, tokens``.

    ``docs`` has ``doc_id``, ``text`` and ``train``. Words are hashes, tokens
    index them; each document has a start mark, its words and an end token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(column(batch, "text"), lower=True, max_bytes=BLOCK_TEXT):
                words, n = block.words(), len(block)
                starts = words.first[:-1] + 2 * np.arange(n)
                sequence = np.empty(len(words.starts) + 2 * n, np.uint64)
                sequence[starts], sequence[starts + words.counts + 1] = START, END
                sequence[np.arange(len(words.starts)) + 2 * words.text + 1] = words.hashes
                different, tokens = np.unique(sequence, return_inverse=True)
                row = {
                    "block": block_id,
                    "doc_ids": column(batch, "doc_id").slice(block.first_row, n).to_pylist(),
                    "train": column(batch, "train").slice(block.first_row, n).to_pylist(),
                    "sizes": (words.counts + 2).tolist(),
                    "words": pack(different),
                    "tokens": pack(tokens.astype(np.uint32)),
                }
                yield pa.RecordBatch.from_pylist([row], schema=schema)
                block_id += 1

    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary())])
    kinds = "block long, doc_ids array<long>, train array<boolean>, sizes array<long>, words binary, tokens binary"
    return docs.select(F.col("doc_id").cast("long"), "text", "train").mapInArrow(run, kinds)


@dataclass
class Grams:
    """A block's n-grams of one length: distinct sorted keys, and which one ends at each of ``places``."""

    keys: np.ndarray
    which: np.ndarray
    places: np.ndarray


def owner(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of hashes each key lies in."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


class Block:
    """One row of ``pack_blocks``, with its n-grams: all, or those of one pass."""

    def __init__(self, row: dict, order: int, only_pass: int | None = None) -> None:
        self.row = row
        self.sizes = np.array(row["sizes"], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        sequence = unpack(row["words"], np.uint64)[unpack(row["tokens"], np.uint32)]
        nth = np.arange(len(sequence)) - np.repeat(self.first, self.sizes)
        self.is_token = nth > 0
        self.train = np.repeat(np.array(row["train"], bool), self.sizes)
        self.grams = {}
        for n in range(1, order + 1):
            places = np.flatnonzero(nth >= n - 1)
            hashes = join_hashes(sequence, n)[places - n + 1]
            if only_pass is not None:
                chosen = owner(hashes, PASSES) == only_pass
                places, hashes = places[chosen], hashes[chosen]
            keys, which = np.unique(hashes, return_inverse=True)
            self.grams[n] = Grams(keys, which, places)

    def at(self, n: int, answers: np.ndarray) -> np.ndarray:
        """Answers for the n-gram that ends at each place; 0 where there is none."""
        out = np.zeros(len(self.is_token))
        out[self.grams[n].places] = answers[self.grams[n].which]
        return out


def exchange(blocks: DataFrame, ask: Callable[[dict], Iterator[tuple[int, np.ndarray, np.ndarray]]], answer: Callable[[np.ndarray, np.ndarray], np.ndarray], total_keys: int, folder: str) -> None:
    """Combine what blocks know about shared keys; adds the answers to a folder.

    ``ask`` gives ``(n, sorted keys, values)`` of a block, values with one row
    per key. ``answer`` gets the sums for each distinct key and the first
    position that holds it, and gives one number per key. A task takes about
    ``KEYS_PER_TASK`` keys, so its memory does not grow with the corpus.
    """
    ranges = PASSES * max(1, -(-total_keys // (KEYS_PER_TASK * PASSES)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                for n, keys, values in ask(row):
                    cuts = np.searchsorted(owner(keys, ranges), np.arange(ranges + 1))
                    rows = [{"n": n, "part": p, "block": row["block"], "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))), "sums": pack(np.ascontiguousarray(values[a:b]).reshape(-1))} for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_pylist(rows, schema=asked)

    def combine(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
        ends = np.cumsum([len(x) for x in lists])
        values = np.concatenate([unpack(x, np.float64) for x in table["sums"].to_pylist()]).reshape(ends[-1], -1)
        distinct, first, which = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
        sums = np.column_stack([np.bincount(which, v, len(distinct)) for v in values.T])
        found = answer(sums, first, which)
        parts = [pack(x) for x in np.split(found, ends[:-1])]
        return pa.table([table["block"], table["n"], table["part"], pa.array(parts, pa.binary())], names=["block", "n", "part", "answers"])

    asked = pa.schema([("n", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("sums", pa.binary())])
    sent = blocks.mapInArrow(send, "n int, part int, block long, keys binary, sums binary")
    answers = sent.groupBy("n", "part").applyInArrow(combine, "block long, n int, part int, answers binary")
    with short_lived_shuffles(blocks.sparkSession):
        answers.repartition("block").write.mode("append").partitionBy("block").parquet(folder)


def answers_for(folder: str, block: int, lengths: Iterable[int]) -> dict[int, np.ndarray]:
    """A block's answers by n-gram length, in the order of its keys; short texts may have no long n-grams."""
    store, path = open_store(folder)
    rows = pq.read_table(f"{path}/block={block}", filesystem=store, partitioning=None).sort_by([("n", "ascending"), ("part", "ascending")]).to_pylist()
    return {n: np.concatenate([np.empty(0), *(unpack(r["answers"], np.float64) for r in rows if r["n"] == n)]) for n in lengths}


def counted(told: np.ndarray) -> np.ndarray:
    """Training counts in the answers that ``train`` stores for n-grams."""
    return np.floor(np.abs(told))


def can_back_off(told: np.ndarray) -> np.ndarray:
    """Which n-grams need a backoff weight: known histories in held-out documents.

    Training has seen what follows a history in its own documents.
    """
    return np.abs(told) % 1 > 0


def discounts(seen: np.ndarray) -> np.ndarray:
    """Factors for counts 0 to ``RELIABLE`` from how many n-grams have each count (Katz, 1987).

    Where the sample gives no factor between 0 and 1, half a count is taken off.
    """
    factors = np.ones(RELIABLE + 1)
    top = (RELIABLE + 1) * seen[RELIABLE + 1] / max(seen[1], 1)
    for r in range(1, RELIABLE + 1):
        raw = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 0.0
        factor = (raw - top) / (1 - top) if top < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


@dataclass
class Model:
    """What is global: corpus size, vocabulary, discounts; and where counts and weights are stored."""

    order: int
    train_tokens: int
    vocabulary: int
    factors: dict[int, np.ndarray]
    unknown: float
    counts: str
    weights: dict[int, str]

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        low = self.factors[n][np.minimum(counts, RELIABLE).astype(np.int64)] * counts
        return np.where(counts > RELIABLE, counts - HIGH_COUNT_LOSS, low)

    def backoff_weights(self, block: Block, told: np.ndarray, n: int) -> np.ndarray:
        """Weights of a block's histories of ``n``-grams; 1 where none is needed."""
        needed = can_back_off(told)
        weights = np.ones(len(told))
        if needed.any():
            weights[needed] = answers_for(self.weights[n], block.row["block"], [n - 1])[n - 1]
        return weights

    def probabilities(self, block: Block, told: dict[int, np.ndarray], upto: int) -> np.ndarray:
        """Probability at each token, by recursion over the length of its history."""
        counts = {n: counted(v) for n, v in told.items()}
        word = block.at(1, counts[1])
        result = np.where(word > 0, self.discounted(1, word) / max(self.train_tokens, 1), self.unknown)
        for n in range(2, upto + 1):
            seen, history = block.at(n, counts[n]), np.roll(block.at(n - 1, counts[n - 1]), 1)
            weight = np.roll(block.at(n - 1, self.backoff_weights(block, told[n - 1], n)), 1)
            backed = np.where(history > 0, weight, 1.0) * result
            result = np.where(seen > 0, self.discounted(n, seen) / np.maximum(history, 1), backed)
        return result


def train(blocks: DataFrame, order: int = ORDER) -> Model:
    """Count n-grams of the training documents and find the backoff weight of every history."""
    sizes = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)), F.sum(F.size("sizes"))).first()
    keys = int(sizes[0] or 0)

    def ask_counts(row: dict, only_pass: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        block = Block(row, order, only_pass)
        for n, g in block.grams.items():
            used = block.train[g.places]
            yield n, g.keys, np.column_stack([np.bincount(g.which, x, len(g.keys)) for x in ((used, ~used) if n < order else (used,))])

    def answer_counts(sums: np.ndarray, first: np.ndarray, which: np.ndarray) -> np.ndarray:
        found = sums[:, 0]
        if sums.shape[1] > 1:
            found = found + 0.5 * ((found > 0) & (sums[:, 1] > 0))  # the half tells that held-out documents have it too
        out = found[which]
        out[first] *= -1  # one block is told by the sign that the n-gram is its own to report
        return out

    counts = new_folder(blocks.sparkSession, "ngram-counts")
    for only_pass in range(PASSES if keys else 0):
        exchange(blocks, partial(ask_counts, only_pass=only_pass), answer_counts, keys, counts)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = -unpack(row["answers"], np.float64)
                found = np.bincount(np.minimum(own[own > 0], RELIABLE + 2).astype(np.int64), minlength=RELIABLE + 3)
                yield pa.RecordBatch.from_arrays([pa.array([row["n"]] * len(found), pa.int32()), pa.array(np.arange(len(found)), pa.int32()), pa.array(found, pa.int64())], names=["n", "r", "seen"])

    table = blocks.sparkSession.read.schema("n int, answers binary").parquet(counts) if keys else None
    rows = table.mapInArrow(tally, "n int, r int, seen long").groupBy("n", "r").agg(F.sum("seen").alias("seen")).collect() if keys else []
    seen = {n: np.zeros(RELIABLE + 3) for n in range(1, order + 1)}
    for row in rows:
        seen[row.n][row.r] = row.seen
    marked = blocks.select(F.explode(F.arrays_zip("train", "sizes")).alias("d")).where("d.train").agg(F.count("*"), F.sum(F.col("d.sizes") - 1)).first()
    if marked[0]:  # the start mark is a history, not a word
        seen[1][min(marked[0], RELIABLE + 2)] -= 1
    total, vocabulary = int(marked[1] or 0), int(seen[1].sum())
    factors = {n: discounts(s) for n, s in seen.items()}
    r = np.arange(RELIABLE + 1)
    left = ((1 - factors[1]) * r * seen[1][: RELIABLE + 1]).sum() + HIGH_COUNT_LOSS * seen[1][RELIABLE + 1 :].sum()
    model = Model(order, total, vocabulary, factors, left / total if total else 1.0, counts, {})

    for n in range(2, order + 1):

        def ask_weights(row: dict, n: int = n) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            block = Block(row, n)
            told = answers_for(counts, row["block"], range(1, n + 1))
            shorter = model.probabilities(block, told, n - 1)
            grams, histories = block.grams[n], block.grams[n - 1]
            own = np.flatnonzero(told[n] < 0)
            place = np.empty(len(grams.keys), np.int64)
            place[grams.which] = grams.places
            place, count = place[own], counted(told[n][own])
            index = np.full(len(block.is_token), -1)
            index[histories.places] = histories.which
            history = index[place - 1]
            shares = model.discounted(n, count) / counted(told[n - 1])[history]
            size, needed = len(histories.keys), can_back_off(told[n - 1])
            yield n - 1, histories.keys[needed], np.column_stack((np.bincount(history, shares, size), np.bincount(history, shorter[place], size)))[needed]

        def answer_weights(sums: np.ndarray, first: np.ndarray, which: np.ndarray) -> np.ndarray:
            return ((1 - sums[:, 0]) / np.maximum(1 - sums[:, 1], 1e-12))[which]

        model.weights[n] = new_folder(blocks.sparkSession, "backoff-weights")
        if keys:
            exchange(blocks, ask_weights, answer_weights, keys, model.weights[n])
    return model


SCORES = "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"


def score(blocks: DataFrame, model: Model) -> DataFrame:
    """Per document: tokens, known tokens, and log10 probability by the model and by smoothed word counts."""
    names = [field.split()[0] for field in SCORES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block(batch.slice(k, 1).to_pylist()[0], model.order)
                told = answers_for(model.counts, block.row["block"], range(1, model.order + 1))
                word = block.at(1, counted(told[1]))
                base = np.log10((word + 0.1) / (model.train_tokens + 0.1 * (model.vocabulary + 1)))
                full = np.log10(model.probabilities(block, told, model.order))
                sums = [np.add.reduceat(np.where(block.is_token, x, 0), block.first) for x in (word > 0, base, full)]
                arrays = [pa.array(block.row["doc_ids"], pa.int64()), pa.array(block.row["train"], pa.bool_()), pa.array(block.sizes - 1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return blocks.mapInArrow(run, SCORES)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language model score of every document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    One document in ten is held out of training. Each word is scored after the
    two words before it. A null text has only the end token.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", (~in_fold(F.col("doc_id"), 10, 0)).alias("train"))
    blocks = staged(pack_blocks(docs), "token-blocks")
    model = train(blocks)
    return score(blocks, model).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
