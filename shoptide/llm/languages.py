"""Language identification with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over them, the strongest
response of each filter in a window goes through a softmax. The network is
trained in numpy on labelled texts and applied to all windows of a text; the
text's language has the highest mean probability.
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

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: The training sample: texts per language, and windows spread evenly over each.
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 4
EPOCHS = 6
UNKNOWN = "und"


def windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts of a block as zero-padded windows: bytes, text index, number of bytes."""
    sizes = np.diff(block.offsets)
    per_text = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(block)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = block.offsets[text] + nth * WINDOW
    length = np.minimum(block.offsets[text + 1] - starts, WINDOW)
    padded = np.concatenate((block.data, np.zeros(WINDOW, np.uint8)))
    rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    return np.where(np.arange(WINDOW) < length[:, None], rows, 0), text, length


@dataclass
class ByteNetwork:
    """``labels`` in order of the softmax; the arrays are the network's weights."""

    labels: list[str]
    weights: dict[str, np.ndarray]

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spans of embedded bytes, and each filter's response at each of them."""
        embedded = self.weights["embed"][rows]
        n, spans = len(rows), WINDOW - max(WIDTHS) + 1
        a, b, c = embedded.strides
        joined = np.lib.stride_tricks.as_strided(embedded, (n, spans, max(WIDTHS) * EMBEDDING), (a, b, c))
        joined = np.ascontiguousarray(joined).reshape(n * spans, -1)
        return joined, (joined @ self.weights["filters"]).reshape(n, spans, -1)

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["dense"] + self.weights["bias"]
        shares = np.exp(logits - logits.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray, batch: int = 256) -> np.ndarray:
        """Probability of each label for each window."""
        out = [np.zeros((0, len(self.labels)), np.float32)]
        for k in range(0, len(rows), batch):
            _, found = self.responses(rows[k : k + batch])
            out.append(self.softmax(np.maximum(found.max(axis=1) + self.weights["shift"], 0)))
        return np.concatenate(out)

    def gradients(self, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; only each filter's strongest span carries any."""
        joined, found = self.responses(rows)
        n, spans, f = found.shape
        best = found.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(found, best[:, None], axis=1)[:, 0] + self.weights["shift"], 0)
        error = self.softmax(pooled)
        error[np.arange(n), target] -= 1
        error /= n
        back = (error @ self.weights["dense"].T) * (pooled > 0)
        inputs = joined[np.arange(n)[:, None] * spans + best]
        to_inputs = back[:, :, None] * self.weights["filters"].T
        embed = np.zeros_like(self.weights["embed"])
        at = rows[np.arange(n)[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(embed, at, to_inputs.reshape(n, f, max(WIDTHS), EMBEDDING))
        return {
            "embed": embed,
            "filters": np.einsum("nfd,nf->df", inputs, back) * filter_mask(),
            "shift": back.sum(axis=0),
            "dense": pooled.T @ error,
            "bias": error.sum(axis=0),
        }


def filter_mask() -> np.ndarray:
    """Ones where a filter of each width reads the embedded bytes of a span."""
    reach = np.repeat(WIDTHS, FILTERS) * EMBEDDING
    return (np.arange(max(WIDTHS) * EMBEDDING)[:, None] < reach).astype(np.float32)


def fit(rows: np.ndarray, target: np.ndarray, labels: list[str], epochs: int = EPOCHS, seed: int = 3) -> ByteNetwork:
    """Train with Adam on shuffled batches; the seed makes reruns agree."""
    draw = np.random.default_rng(seed)

    def size(*shape: int, scale: float) -> np.ndarray:
        return (draw.standard_normal(shape) * scale).astype(np.float32)

    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        labels,
        {
            "embed": size(256, EMBEDDING, scale=0.5),
            "filters": size(max(WIDTHS) * EMBEDDING, total, scale=0.25) * filter_mask(),
            "shift": np.zeros(total, np.float32),
            "dense": size(total, len(labels), scale=0.2),
            "bias": np.zeros(len(labels), np.float32),
        },
    )
    first = {k: np.zeros_like(w) for k, w in net.weights.items()}
    second = {k: np.zeros_like(w) for k, w in net.weights.items()}
    step = 0
    for _ in range(epochs):
        for pick in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 64)):
            step += 1
            for k, g in net.gradients(rows[pick], target[pick]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                net.weights[k] -= (rate * first[k] / (np.sqrt(second[k]) + 1e-7)).astype(np.float32)
    return net


def train(labelled: DataFrame) -> ByteNetwork | None:
    """Fit to a bounded sample of rows of ``doc_id, text, lang``; None without any.

    At most ``TEXTS_PER_LANGUAGE`` texts of each language give up to
    ``WINDOWS_PER_TEXT`` windows each, spread over the whole text.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(column(batch, "text")):
                rows, text, _ = windows(block)
                count = np.bincount(text, minlength=len(block))
                nth = np.arange(len(text)) - (np.cumsum(count) - count)[text]
                step = np.maximum(count[text] // WINDOWS_PER_TEXT, 1)
                chosen = np.flatnonzero((nth % step == 0) & (nth // step < WINDOWS_PER_TEXT))
                langs = column(batch, "lang").take(pa.array(text[chosen] + block.first_row))
                yield pa.RecordBatch.from_arrays([langs, pa.array([r.tobytes() for r in rows[chosen]], pa.binary())], names=["lang", "bytes"])

    sample = labelled_sample(labelled, labelled, "lang", "doc_id", "text", TEXTS_PER_LANGUAGE).select("lang", "text")
    rows = sorted((r.lang, bytes(r.bytes)) for r in sample.mapInArrow(pick, "lang string, bytes binary").collect())
    if not rows:
        return None
    labels = sorted({lang for lang, _ in rows})
    target = np.array([labels.index(lang) for lang, _ in rows])
    return fit(np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), WINDOW), target, labels)


def predict(docs: DataFrame, net: ByteNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score``: the language of each whole text and its mean probability.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text without a trained network.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [np.empty(0, object)], [np.empty(0)]
            for block in text_blocks(column(batch, text)):
                if net is None:
                    names.append(np.full(len(block), UNKNOWN, object))
                    scores.append(np.zeros(len(block)))
                    continue
                rows, of, length = windows(block)
                found = net.probabilities(rows) * length[:, None]
                total = np.stack([np.bincount(of, found[:, k], len(block)) for k in range(len(net.labels))], axis=1)
                total /= np.maximum(np.bincount(of, length, len(block)), 1)[:, None]
                names.append(np.array(net.labels, object)[total.argmax(axis=1)])
                scores.append(np.clip(total.max(axis=1), 0, 1))
            yield pa.RecordBatch.from_arrays(
                [column(batch, key), pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores), pa.float64()), column(batch, "lettered")],
                names=[key, "lang_pred", "score", "lettered"],
            )

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(key, text, lettered).mapInArrow(apply, f"`{key}` {kind}, lang_pred string, score double, lettered boolean")
    return found.select(
        key,
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``; the held-out fold is not learnt from."""
    docs = read_table(spark, base_dir, "documents")
    net = train(docs.select("doc_id", "text", "lang").where(~in_fold(F.col("doc_id"), 5, 0)))
    return predict(docs.select("doc_id", "text"), net).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score"
    )
