"""Quality scores by a vote of the nearest labelled texts.

A text becomes a histogram of hashed byte trigrams, weighted by rarity and
projected onto the main directions of the labelled texts (latent semantic
analysis). Its score is the share of label 1 among the most similar labelled
texts, each weighted by its cosine. The fit uses a bounded sample of labelled
texts; every document is compared with all of them, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.tables import in_fold, labelled_sample, read_table
from shoptide.llm.textblocks import TextBlock, column, text_blocks

BUCKETS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
#: Labelled texts used per label: bounds what the driver fits and what is broadcast.
SAMPLE_PER_LABEL = 2000
SHARPNESS = 8.0


def histograms(block: TextBlock) -> np.ndarray:
    """Square roots of each text's counts of hashed byte trigrams, one row per text.

    The last column counts words that equal the word before them instead:
    trigrams alone do not tell a stuttering text from a sound one.
    """
    n, data = len(block), block.data.astype(np.uint32)
    hashed = np.zeros(0, np.uint32)
    if len(data) > 2:
        hashed = ((data[:-2] * np.uint32(0x10001) + data[1:-1] * np.uint32(0x101) + data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(21)
    text = np.repeat(np.arange(n), np.diff(block.offsets))
    whole = text[:-2] == text[2:] if len(data) > 2 else np.zeros(0, bool)
    cells = text[: len(hashed)][whole] * BUCKETS + hashed[whole]
    counts = np.bincount(cells, minlength=n * BUCKETS).reshape(n, BUCKETS)
    words = block.words()
    stutters = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    counts[:, -1] = np.bincount(words.text[1:][stutters], minlength=n)
    return np.sqrt(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Rarity weights and projection of the histograms; unit vectors and labels of the labelled texts."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(counts * self.rarity) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts; the overall share for texts under three bytes."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        cosines = self.embed(counts) @ self.vectors.T
        near = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weights = np.clip(np.take_along_axis(cosines, near, axis=1), 1e-6, 1.0).astype(np.float64) ** SHARPNESS
        votes = (weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1)
        return np.where(counts.any(axis=1), np.clip(votes, 0.0, 1.0), self.prior)


def fit(counts: np.ndarray, labels: np.ndarray, prior: float) -> NeighbourModel:
    """Fit rarity weights and main directions (randomised, with a fixed seed) to labelled histograms.

    Overwrites ``counts``, the largest thing here, to hold it only once.
    """
    rarity = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    weighted = counts
    weighted *= rarity
    for row in weighted:
        row /= max(np.linalg.norm(row), 1e-12)
    width = min(DIMENSIONS, len(counts))
    probe = np.random.default_rng(11).standard_normal((BUCKETS, width + 16)).astype(np.float32)
    for _ in range(4):
        probe = np.linalg.qr(weighted.T @ (weighted @ probe))[0]
    _, _, directions = np.linalg.svd(weighted @ probe, full_matrices=False)
    projection = (probe @ directions[:width].T).astype(np.float32)
    return NeighbourModel(rarity, projection, _unit(weighted @ projection), labels, prior)


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> NeighbourModel:
    """Fit to the texts of ``docs`` that ``labels`` (``doc_id, label``, 0 or 1) names, at most ``per_label`` of each label.

    Without labelled rows every text scores 0.5.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in text_blocks(column(batch, "text"), max_texts=256):
                rows = histograms(block)
                yield pa.RecordBatch.from_arrays(
                    [column(batch, "doc_id").slice(done, len(block)), column(batch, "label").slice(done, len(block)), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["doc_id", "label", "counts"],
                )
                done += len(block)

    sample = labelled_sample(docs, labels, "label", "doc_id", "text", per_label).mapInArrow(count, "doc_id long, label int, counts binary").toArrow()
    if not sample.num_rows:
        return NeighbourModel(*[np.empty(0)] * 4, 0.5)
    order = np.lexsort((sample["label"].to_numpy(), sample["doc_id"].to_numpy()))
    labels = sample["label"].to_numpy()[order].astype(np.float64)
    counts = np.empty((len(order), BUCKETS), np.float32)
    for place, row in zip(np.argsort(order), sample["counts"]):
        counts[place] = np.frombuffer(row.as_buffer(), np.float32)
    del sample
    return fit(counts, labels, float(labels.mean()))


def with_score(docs: DataFrame, model: NeighbourModel, name: str = "score", text: str = "text", keep_text: bool = True) -> DataFrame:
    """The documents with the quality score of their whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name != name and (keep_text or f.name != text)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(histograms(b)) for b in text_blocks(column(batch, text), max_texts=256)]
            scores = pa.array(np.concatenate(parts or [np.empty(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([column(batch, f.name) for f in kept] + [scores], names=[f.name for f in kept] + [name])

    return docs.mapInArrow(score, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{name}` double"]))


def quality_model(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """Model of ``labels.quality`` from the documents outside the held-out fold."""
    known = labels.where("quality in (0, 1)").where(~in_fold(F.col("doc_id"), 3, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    return train(docs, known.join(docs.select("doc_id"), "doc_id", "left_semi"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``.

    The score depends on the text alone; null counts as empty.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = with_score(docs, quality_model(docs, read_table(spark, base_dir, "labels")), keep_text=False)
    return scored.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
