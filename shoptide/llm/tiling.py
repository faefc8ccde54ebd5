"""Benchmark passages in documents, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds.
From them the longest matches are marked first, and no word is marked twice;
matches may lie in any order, so reordered passages count in full. A document
is contaminated when its tiles cover a large enough share of an item.

Words are runs of letters and digits in lower case, and single characters in
scripts that put no spaces between words: punctuation of any script and line
breaks do not hide a passage. Items under five words have no seeds and match
nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.tables import read_table
from shoptide.llm.textblocks import byte_table, column, text_blocks

MIN_MATCH = 5
MIN_COVERAGE = 0.5
#: Benchmark characters that are matched in one pass over the documents; more items take more passes.
CHARS_PER_PASS = 8_000_000
#: Pairs of equal seeds that are held at once.
PAIRS_AT_ONCE = 4_000_000

NOT_WORD = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
#: What separates words beyond ASCII, and the scripts whose characters count as words.
OTHER_MARKS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def spaced(texts: pa.Array) -> pa.Array:
    """Texts in lower case whose words are separated by ASCII characters."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()))
    return pc.replace_substring_regex(pc.replace_substring_regex(lower, OTHER_MARKS, " "), UNSPACED, r" \1 ")


@dataclass
class Items:
    """Benchmark items: word hashes end to end, and the seeds in order of their hashes."""

    ids: list[int | None]
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None]) -> Items:
        words, first, seeds, items, places, done = [np.empty(0, np.uint64)], [0], [], [], [], 0
        for block in text_blocks(spaced(pa.array(texts, pa.string()))):
            found = block.words(NOT_WORD)
            at, hashes = found.runs(MIN_MATCH)
            words.append(found.hashes)
            first += (found.first[1:] + first[done]).tolist()
            seeds.append(hashes)
            items.append(found.text[at] + done)
            places.append(at - found.first[found.text[at]])
            done += len(block)
        joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (seeds, items, places)]
        order = np.argsort(joined[0], kind="stable")
        return cls(ids, np.concatenate(words), np.array(first), *(x[order] for x in joined))


def join_runs(text: np.ndarray, item: np.ndarray, x: np.ndarray, y: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of seeds that go on where another ends, in both the text and the item, as one.

    ``x`` and ``y`` are a run's first places in text and item; the result is in order of text and item.
    """
    order = np.lexsort((x, x - y, item, text))
    text, item, x, y, size = (v[order] for v in (text, item, x, y, size))
    goes_on = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(x - y) == 0) & (x[:-1] + size[:-1] == x[1:])
    begins = np.flatnonzero(np.append(True, ~goes_on)[: len(x)])
    return text[begins], item[begins], x[begins], y[begins], np.add.reduceat(size, begins) if len(x) else size


def tiles(text_places: np.ndarray, item_places: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiles of one text and item from their runs of seeds: place in text, place in item, words.

    The longest match is marked first; what marks leave of a shorter one is
    tried again as long as it has ``MIN_MATCH`` words. It ends when too few of
    the item's matched words are left.
    """
    words = sizes + MIN_MATCH - 1
    edges = np.zeros(int((item_places + words).max()) + 1, np.int64)
    np.add.at(edges, item_places, 1)
    np.add.at(edges, item_places + words, -1)
    coverable = np.count_nonzero(np.cumsum(edges))
    heap = list(zip((-words).tolist(), text_places.tolist(), item_places.tolist()))
    heapq.heapify(heap)
    in_text, in_item, out = set(), set(), []
    while heap and coverable - len(in_item) >= MIN_MATCH:
        size, x, y = heapq.heappop(heap)
        free = [x + k not in in_text and y + k not in in_item for k in range(-size)]
        if all(free):
            out.append((x, y, -size))
            in_text.update(range(x, x - size))
            in_item.update(range(y, y - size))
            continue
        start = None
        for k, good in enumerate([*free, False]):
            if good and start is None:
                start = k
            elif not good and start is not None:
                if k - start >= MIN_MATCH:
                    heapq.heappush(heap, (start - k, x + start, y + start))
                start = None
    return out


def matches(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """Text index, item index and tiles of every pair with a shared seed."""
    for block in text_blocks(spaced(texts)):
        found = block.words(NOT_WORD)
        at, hashes = found.runs(MIN_MATCH)
        left = np.searchsorted(items.seeds, hashes, "left")
        count = np.searchsorted(items.seeds, hashes, "right") - left
        hit = np.flatnonzero(count)
        if not len(hit):
            continue
        # Repeated words pair with each other in every combination, so pairs become runs a part at a time.
        part = np.cumsum(count[hit]) // PAIRS_AT_ONCE
        runs = []
        for few in np.split(hit, np.flatnonzero(np.diff(part)) + 1):
            n = count[few]
            seed = np.repeat(left[few] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            place = np.repeat(at[few], n)
            runs.append(join_runs(found.text[place], items.seed_item[seed], place, items.seed_place[seed], np.ones_like(place)))
        text, item, x, y, size = join_runs(*(np.concatenate(v) for v in zip(*runs)))
        cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(text)]):
            i = int(text[start])
            yield block.first_row + i, int(item[start]), tiles(x[start:stop] - found.first[i], y[start:stop], size[start:stop])


def item_passes(benchmark: DataFrame) -> Iterator[Items]:
    """Benchmark items in parts of about ``CHARS_PER_PASS`` characters, each small enough to broadcast."""
    rows = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // CHARS_PER_PASS)
    for part in range(parts):
        picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield Items.of([r.item_id for r in picked], [r.text for r in picked])


FOUND = "doc_id long, item_id long, item_words long, matched_words long, coverage double, tiles long, longest_tile long"


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents and the items they contain: one row per pair at or above the coverage."""
    spark = docs.sparkSession
    names = [field.split()[0] for field in FOUND.split(", ")]
    found = spark.createDataFrame([], FOUND)
    for items in item_passes(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                doc_ids, rows = column(batch, "doc_id"), []
                for text, item, cover in matches(column(batch, "text"), items):
                    words, sizes = int(items.first[item + 1] - items.first[item]), [t[2] for t in cover]
                    if sum(sizes) >= min_coverage * words:
                        rows.append((doc_ids[text].as_py(), items.ids[item], words, sum(sizes), sum(sizes) / words, len(sizes), max(sizes)))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

        schema = pa.schema([(n, pa.float64() if n == "coverage" else pa.int64()) for n in names])
        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    for items in item_passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for text, item, cover in matches(column(batch, "text"), items):
                    if sum(t[2] for t in cover) >= min_coverage * (items.first[item + 1] - items.first[item]):
                        keep[text] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the item and how much of it they cover.

    Returns ``doc_id, item_id, item_words, matched_words, coverage, tiles,
    longest_tile``; clean documents and null texts have no row.
    """
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
