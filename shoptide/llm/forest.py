"""Near-duplicate documents with an LSH forest of MinHash signatures.

A document is the set of its word shingles; equal sets form one class. Every
tree of the forest sorts the classes by its own part of their signatures, so
similar ones stand together. Neighbours there share the longest prefixes: how
deep a prefix must reach follows from how crowded the region is. In a crowd
every class is also paired with those nearest to the crowd's typical
signature, which links edited copies to their original. Candidates are
confirmed on the full sets, and links join into components.

What neighbours miss in crowds is found afterwards: where classes of several
components share a region, those outside its largest component are compared
with all of the region. Regions too large for that are first cut deeper.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.components import components
from shoptide.llm.staging import staged
from shoptide.llm.tables import read_table
from shoptide.llm.textblocks import TextBlock, column, join_hashes, mix64, text_blocks

TREES = 10
DEPTH = 6
#: Prefix that neighbours share at least, and how many places apart they may stand.
MIN_DEPTH = 2
REACH = 5
#: Typical members of a crowd that all others are paired with.
HUBS = 3
#: Rows that are paired at a time; a partition of any size passes through in such pieces.
ROWS_AT_ONCE = 50_000

#: Classes that are compared with each other in one group; larger regions are cut deeper, then into blocks.
CROWD = 4_000
#: Shingles of one side of a block (8 bytes each), so that crowds of long texts fit a task too.
BLOCK_SHINGLES = 4_000_000
#: Cuts by two more minima, each tried in three ways so that a linked pair stays together in one of them.
CUTS, WAYS = 4, 3

HASHES = TREES * DEPTH
_FACTORS = np.random.default_rng(17).integers(1, 2**63, (2, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``width`` words; documents are linked at ``percent`` of Jaccard similarity or more."""

    width: int = 5
    percent: int = 80

    def shingles(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Text index and hash of the distinct shingles of each text, in order.

        A text with fewer words than a shingle is one shingle; one without words has none.
        """
        words = block.words()
        at, hashes = words.runs(self.width)
        text = words.text[at]
        for short in range(1, self.width):
            few = np.flatnonzero(words.counts == short)
            whole = np.array([join_hashes(words.hashes[s : s + short], short)[0] for s in words.first[few]], np.uint64)
            text, hashes = np.concatenate((text, few)), np.concatenate((hashes, mix64(whole + np.uint64(short))))
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
        for own in np.split(hashes, np.flatnonzero(np.diff(text)) + 1):
            own.sort()
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        return text[new], hashes[new]

    def alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether two shingle sets are similar enough; each holds a shingle once."""
        both = np.concatenate((a, b))
        both.sort()
        common = np.count_nonzero(both[1:] == both[:-1])
        return 100 * common >= self.percent * (len(a) + len(b) - common)


def _set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128-bit names of shingle sets: two sums over the set, which equal sets alone share."""
    return np.column_stack([np.add.reduceat(mix64(hashes ^ np.uint64(salt)), first) for salt in (1, 2)])


def signatures(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature, sketch``; the last three are null for texts without words.

    The signature holds big-endian minima, so bytes sort like numbers; the
    sketch keeps one byte of each, enough to estimate a similarity.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(column(batch, "text"), lower=True):
                text, hashes = likeness.shingles(block)
                sizes = np.bincount(text, minlength=len(block))
                keys = minima = np.empty((0, 1), np.uint32)
                if len(text):
                    first = (np.cumsum(sizes) - sizes)[sizes > 0]
                    keys = _set_keys(hashes, first)
                    minima = np.column_stack([np.minimum.reduceat(hashes * a + b, first) for a, b in _FACTORS.T])
                    minima = (minima >> np.uint64(32)).astype(">u4")
                place = (np.cumsum(sizes > 0) - 1).tolist()
                rows = [[k if n else None for k, n in zip(place, sizes)]] * 3
                parts = (keys, minima, minima.astype(np.uint8))
                found = [pa.array([None if k is None else part[k].tobytes() for k in row], pa.binary()) for part, row in zip(parts, rows)]
                ids = column(batch, "doc_id").slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), *found], names=["doc_id", "n_shingles", "set_key", "signature", "sketch"])

    source = docs.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, signature binary, sketch binary")


def _least_equal(percent: int) -> float:
    """Equal minima of a likely pair: five standard deviations under the limit, so a linked pair almost never has fewer."""
    limit = percent / 100
    return HASHES * limit - 5 * np.sqrt(HASHES * limit * (1 - limit))


def _pairs(tree: np.ndarray, prefix: np.ndarray, sketch: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of likely similar rows among sorted rows."""
    n = len(tree)
    differs = prefix[1:] != prefix[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), DEPTH)
    shared[tree[1:] != tree[:-1]] = 0
    left, right, reach = [], [], shared
    for step in range(1, REACH + 1):
        at = np.flatnonzero(reach >= MIN_DEPTH)
        left.append(at)
        right.append(at + step)
        reach = np.minimum(reach[:-1], shared[step:]) if step < len(shared) else np.empty(0, np.int64)
    cuts = np.concatenate(([0], np.flatnonzero(shared < MIN_DEPTH) + 1, [n]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > REACH + 1:
            crowd = sketch[a:b]
            typical = np.array([np.bincount(c, minlength=1).argmax() for c in crowd.T])
            for hub in np.argsort(-(crowd == typical).sum(axis=1), kind="stable")[:HUBS]:
                rest = np.delete(np.arange(a, b), hub)
                left.append(rest)
                right.append(np.full(len(rest), a + hub))
    left, right = np.concatenate(left), np.concatenate(right)
    fits = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
    left, right = left[fits], right[fits]
    near = (sketch[left] == sketch[right]).sum(axis=1) >= _least_equal(percent)
    return left[near], right[near]


def candidates(classes: DataFrame, percent: int) -> DataFrame:
    """``a, b``: set keys of classes that stand near each other in some tree, each pair once.

    Rows are dealt by their place in the order, the key included, so a crowd of
    equal prefixes spreads over tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def pair(rows: pa.Table) -> pa.RecordBatch:
            keys = np.array(rows["set_key"].to_pylist(), object)
            prefix = np.frombuffer(b"".join(rows["prefix"].to_pylist()), ">u4").reshape(-1, DEPTH)
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
            left, right = _pairs(rows["tree"].to_numpy(), prefix, sketch, rows["n_shingles"].to_numpy(), percent)
            a, b = keys[left], keys[right]
            swap = a > b
            return pa.RecordBatch.from_arrays([pa.array(np.where(swap, b, a), pa.binary()), pa.array(np.where(swap, a, b), pa.binary())], names=["a", "b"])

        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= ROWS_AT_ONCE:
                rows = pa.Table.from_batches(waiting).combine_chunks()
                yield pair(rows)
                waiting = rows.slice(rows.num_rows - REACH).to_batches()
        rows = pa.Table.from_batches(waiting) if waiting else None
        if rows is not None and rows.num_rows > 1:
            yield pair(rows)

    width = 4 * DEPTH
    trees = classes.select("set_key", "n_shingles", "sketch", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = trees.select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("prefix"), "set_key", "n_shingles", "sketch")
    order = ["tree", "prefix", "set_key"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "a binary, b binary").distinct()


def shingle_sets(keys: DataFrame, classes: DataFrame, docs: DataFrame, likeness: Likeness) -> DataFrame:
    """``set_key, hashes`` of the named classes, built again from one document of each."""
    wanted = staged(classes.join(keys, "set_key", "left_semi").select(F.col("first_id").alias("doc_id")), "paired-documents")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(column(batch, "text"), lower=True):
                text, hashes = likeness.shingles(block)
                if len(text):
                    first = np.flatnonzero(np.diff(text, prepend=-1))
                    keys = [k.tobytes() for k in _set_keys(hashes, first)]
                    sets = [x.tobytes() for x in np.split(hashes, first[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], names=["set_key", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    return staged(texts.mapInArrow(build, "set_key binary, hashes binary").dropDuplicates(["set_key"]), "shingle-sets")


def _several_components(rows: DataFrame, covered: int) -> DataFrame:
    """Regions of more than ``covered`` classes and more than one component: ``region, members, shingles, largest``."""
    counted = rows.groupBy("region", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    regions = counted.groupBy("region").agg(F.sum("n").alias("members"), F.sum("size").alias("shingles"), F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("roots"))
    return regions.where((F.col("roots") > 1) & (F.col("members") > covered)).drop("roots")


def block_count(members: Column, shingles: Column) -> Column:
    """Blocks that each side of a region is dealt into, by its classes and by the size of their shingle sets."""
    return F.least(members, F.greatest(F.ceil(members / CROWD), F.ceil(shingles / BLOCK_SHINGLES))).cast("int")


def crowd_links(classes: DataFrame, linked: DataFrame, docs: DataFrame, likeness: Likeness) -> DataFrame:
    """``a, b``: links that join different components sharing a region of some tree.

    ``linked`` has ``node, root``. Both sides of a region are dealt into blocks,
    so a task never holds a whole large region. Sketches first tell which classes
    have a likely partner at all; blocks of those are compared on full sets. Only
    links leave a block, and none between classes that it has already joined.
    """

    least = _least_equal(likeness.percent)

    def likely(group: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each late row with its likely partners; the last array numbers the components and may be changed to join them."""
        late, size = group["late"].to_numpy(), group["n_shingles"].to_numpy()
        sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
        part = np.unique(np.array(group["root"].to_pylist(), object), return_inverse=True)[1]
        rest = np.flatnonzero(~late)
        for i in np.flatnonzero(late):
            fits = rest[(part[rest] != part[i]) & (100 * np.minimum(size[rest], size[i]) >= likeness.percent * np.maximum(size[rest], size[i]))]
            yield i, fits[(sketch[fits] == sketch[i]).sum(axis=1) >= least], part

    def partnered(group: pa.Table) -> pa.Table:
        found = np.zeros(group.num_rows, bool)
        for i, near, _ in likely(group):
            found[near] = True
            found[i] |= len(near) > 0
        return group.filter(pa.array(found))

    def compare(group: pa.Table) -> pa.Table:
        keys, sets = group["set_key"].to_pylist(), [np.frombuffer(x, np.uint64) for x in group["hashes"].to_pylist()]
        links = []
        for i, near, part in likely(group):
            for j in near:
                if part[i] != part[j] and likeness.alike(sets[i], sets[j]):
                    links.append((keys[i], keys[j]))
                    part[part == part[j]] = part[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    def minima(place: str) -> str:
        return f"substring(signature, 4 * pmod({place}, {HASHES}) + 1, {4 * MIN_DEPTH})"

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    known = classes.join(linked, F.col("set_key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_key"))
    rows = known.select("set_key", "root", "n_shingles", "sketch", "signature", trees).withColumn("region", F.expr(f"xxhash64(tree, {minima(f'tree * {DEPTH}')})"))
    ready = []
    for cut in range(CUTS + 1):
        regions = staged(_several_components(rows, covered=0 if cut else REACH + 1), "crowded-regions")
        held = rows.join(regions, "region")
        small = F.col("members") <= CROWD
        ready.append(held.where(small) if cut < CUTS else held)
        if cut == CUTS or regions.where(~small).isEmpty():
            break
        ways = held.where(~small).drop("members", "shingles", "largest").withColumn("way", F.explode(F.sequence(F.lit(0), F.lit(WAYS - 1))))
        place = f"tree * {DEPTH} + {MIN_DEPTH} * (1 + {cut * WAYS} + way)"
        rows = staged(ways.withColumn("region", F.expr(f"xxhash64(region, way, {minima(place)})")).drop("way"), "crowd-cuts")
    crowds = reduce(DataFrame.union, [x.select("region", "set_key", "root", "n_shingles", "sketch", "members", "shingles", "largest") for x in ready])
    blocks = block_count(F.col("members"), F.col("shingles"))
    own, every = F.pmod(F.xxhash64("set_key"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    fields = ["region", "set_key", "root", "n_shingles", "sketch"]
    sides = [
        crowds.where(chosen).select(*fields, F.lit(late).alias("late"), own.alias("mine"), every.alias("other")).select(*fields, "late", F.col(x).alias("row"), F.col(y).alias("block"))
        for chosen, late, x, y in ((F.lit(True), False, "mine", "other"), (F.col("root") != F.col("largest"), True, "other", "mine"))
    ]
    dealt, block = sides[0].union(sides[1]), ["region", "row", "block"]
    wanted = staged(dealt.groupBy(*block).applyInArrow(partnered, dealt.schema), "crowd-members")
    sets = shingle_sets(wanted.select("set_key").distinct(), classes, docs, likeness)
    return wanted.join(sets, "set_key").groupBy(*block).applyInArrow(compare, "a binary, b binary")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = column(batch, "left"), column(batch, "right")
            good = [likeness.alike(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    sets = shingle_sets(ends, classes, docs, likeness)
    left = sets.select(F.col("set_key").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(confirm, "a binary, b binary")


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document.

    The component id is the smallest document id that links reach, the
    document's own included. Texts without words are linked with nothing.
    Documents without an id link to others only by an equal set.
    """
    signed = staged(signatures(docs, likeness), "signatures")
    worded = signed.where("set_key is not null")
    classes = staged(
        worded.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "signature", "sketch")]), "classes"
    )
    pairs = staged(candidates(classes, likeness.percent), "candidates")
    linked = staged(components(confirmed(pairs, classes, docs, likeness)), "first-components")
    missed = staged(crowd_links(classes, linked, docs, likeness), "crowd-links")
    if not missed.isEmpty():
        linked = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")).union(missed))
    named = classes.select("set_key", "first_id").join(linked, F.col("set_key") == F.col("node"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = staged(named.join(smallest, "root").where("component_id < first_id").select("set_key", "component_id"), "moved-classes")
    firsts = classes.select("set_key", "first_id").join(moved, "set_key", "left")
    # Only classes with a smaller id than the document's own matter, so unique documents join nothing.
    groups = worded.groupBy("set_key").agg(F.count("*").alias("n")).where("n > 1").join(classes, "set_key").select("set_key")
    renamed = staged(firsts.join(groups.union(moved.select("set_key")).distinct(), "set_key", "left_semi").select("set_key", F.coalesce("component_id", "first_id").alias("component_id")), "components")
    joined = signed.select("doc_id", "n_shingles", "set_key").join(renamed, "set_key", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_each(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """The documents, with all their columns, without the later ones of each component."""
    dropped = staged(near_duplicates(docs, likeness).where("component_id < doc_id").select(F.col("doc_id").alias("later_copy")).distinct(), "later-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["later_copy"], "left_anti")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: ``doc_id, n_shingles, component_id, kept``.

    Shingles have three words, and links need 85 % similarity.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = near_duplicates(docs, Likeness(width=3, percent=85))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
