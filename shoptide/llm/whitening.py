"""Whitening of embeddings: projection on the main components, each with variance 1.

Vectors become whole numbers first, so sums over any number of tasks are exact.
One pass adds the vectors up, a second one the products of their distances from
the mean. Both give a few numbers per task; the components are found from the
finished covariance and sent to all tasks, which project their own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.eigen import leading_components
from shoptide.llm.staging import staged
from shoptide.llm.tables import read_table
from shoptide.llm.textblocks import column

COMPONENTS = 8
#: An entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Components with a smaller part of all variance are noise of the arithmetic.
LEAST_SHARE = 1e-12


def whole_numbers(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length of every vector of a batch, whether all its entries are finite, and the whole numbers of all entries.

    A null vector has length 0.
    """
    vectors = column(batch, name)
    lengths = np.asarray(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)  # null entries become nan
    bad = np.cumsum(np.append(0, ~np.isfinite(entries)))
    ends = np.cumsum(lengths)
    finite = bad[ends] == bad[ends - lengths]
    return lengths, finite, np.floor(np.where(np.isfinite(entries), entries, 0.0) * SCALE).astype(np.int64) + OFFSET


def fitting(batch: pa.RecordBatch, name: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a batch whose vectors are finite and have ``width`` entries, and their whole numbers."""
    lengths, finite, entries = whole_numbers(batch, name)
    fits = finite & (lengths == width)
    return np.flatnonzero(fits), entries[np.repeat(fits, lengths)].reshape(fits.sum(), width)


def sums(vectors: DataFrame, name: str) -> tuple[int, np.ndarray]:
    """Number and sum of the finite vectors of the most frequent length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for width in set(column(batch, name).value_lengths().drop_null().to_pylist()) - {0}:
                rows, entries = fitting(batch, name, width)
                found[width] = found.get(width, 0) + np.append(len(rows), entries.sum(axis=0))
        for width, total in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width + 1, width)), pa.array(np.arange(width + 1)), pa.array(total)], names=["width", "place", "total"])

    rows = vectors.select(name).mapInArrow(add, "width long, place long, total long").groupBy("width", "place").agg(F.sum("total").alias("total")).collect()
    counts = {r.width: r.total for r in rows if r.place == 0 and r.total}
    if not counts:
        return 0, np.empty(0, np.int64)
    width = max(counts, key=lambda w: (counts[w], w))
    total = {r.place: r.total for r in rows if r.width == width}
    return counts[width], np.array([total[i + 1] for i in range(width)], np.int64)


def scatter(vectors: DataFrame, rows_of, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the rows that ``rows_of(batch)`` gives, and of the products of their entries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            rows = rows_of(batch)
            total[0] += rows.sum(axis=0)
            total[1:] += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["cell", "total"])

    cells = vectors.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((width + 1) * width)
    total[[r.cell for r in cells]] = [r.total for r in cells]
    total = total.reshape(width + 1, width)
    return total[0], total[1:]


def centred_covariance(n: int, total: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Covariance from sums over rows that lie around 0, less what is left of their mean."""
    return products / n - np.outer(total / n, total / n)


@dataclass
class Whitening:
    """Number and sum of the fitted vectors, and their leading components: unit rows, variances, shares of all variance."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, entries: np.ndarray) -> np.ndarray:
        return (entries - self.total / self.n) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, entries: np.ndarray) -> pa.Array:
        """Squared distance of each vector from the mean, times the square of ``n``; null where a long cannot hold it."""
        apart = entries - self.total // self.n
        rest = self.total % self.n
        size = ((apart * float(self.n) - rest) ** 2).sum(axis=1)
        return pa.array(((apart * self.n - rest) ** 2).sum(axis=1), mask=size > 9.2e18)


def fit(vectors: DataFrame, name: str = "embedding", count: int = COMPONENTS) -> Whitening:
    """Leading components of all finite vectors of the most frequent length.

    Components without variance are left out, so equal vectors or an empty
    table have none.
    """
    n, total = sums(vectors, name)
    width = len(total)
    if not n:
        return Whitening(0, total, np.empty((0, 0)), np.empty(0), np.empty(0))
    centre = total // n
    around, products = scatter(vectors.select(name), lambda batch: (fitting(batch, name, width)[1] - centre).astype(float), width)
    covariance = centred_covariance(n, around, products)
    values, components = leading_components(covariance, count)
    kept = values > LEAST_SHARE * np.trace(covariance)
    return Whitening(n, total, components[kept], values[kept], values[kept] / max(np.trace(covariance), 1e-300))


def whiten(vectors: DataFrame, model: Whitening, name: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``vec_id, deviation, whitened`` of the vectors that fit the model; others have no row."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, entries = fitting(batch, name, len(shared.value.total))
            if len(rows) and len(shared.value.variances):
                whitened = shared.value.project(entries)
                lists = pa.ListArray.from_arrays(np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32), pa.array(whitened.reshape(-1)))
                yield pa.RecordBatch.from_arrays([column(batch, key).take(pa.array(rows)), shared.value.deviations(entries), lists], names=["vec_id", "deviation", "whitened"])

    return vectors.select(F.col(key).cast("long").alias(key), name).mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, n: int, width: int) -> float:
    """Largest entry by which the covariance of whitened vectors misses the identity."""
    if not width:
        return 0.0
    total, products = scatter(whitened.select("whitened"), lambda batch: column(batch, "whitened").flatten().to_numpy().reshape(-1, width), width)
    return float(np.abs(centred_covariance(n, total, products) - np.eye(width)).max())


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings, one row per vector and component.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``. Vectors that are null, hold null or infinite entries, or
    have another length than most are left out; repeated rows count each time.
    """
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    table = staged(whiten(vectors, model), "whitened")
    error = identity_error(table, model.n, len(model.variances))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return table.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
