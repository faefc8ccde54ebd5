"""Corpus as compressed token-id files, in order of the document ids.

Texts are encoded once into a staged table, which gives the global id counts
and so the Huffman code. A range shuffle then orders the documents, and each
task writes one file. Files get a new name per attempt, and the list of valid
files is a table that Spark commits, so a lost or repeated task leaves no
partial or doubled file in it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.llm import huffman
from shoptide.llm.staging import Stage, new_folder, open_store, staged
from shoptide.llm.tables import read_table
from shoptide.llm.textblocks import column, text_blocks
from shoptide.llm.tokenizing import PieceEncoder, forget_pieces, return_freed_memory, vocabulary_text

END_ID = 2
IDS_PER_FILE = 16_000_000
#: Ids that a task packs, or counts, at once; numpy takes some 50 bytes for each.
IDS_PER_SEGMENT = 250_000


def encode(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids``: ids of each whole text, then the end id, as bytes of the encoder's ``kind``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_freed_memory()
        encoder = PieceEncoder.of(shared.value)
        for batch in batches:
            for block in text_blocks(column(batch, "text")):
                ids, starts = encoder.encode(block)
                ids = np.insert(ids, starts[1:], end_id)
                starts = (starts + np.arange(len(starts))) * ids.itemsize
                ids = pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(starts), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([column(batch, "doc_id").slice(block.first_row, len(block)), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def id_counts(encoded: DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and their counts over the corpus; as many rows as the vocabulary has ids at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            flat = np.frombuffer(b"".join(column(batch, "ids").to_pylist()), kind)
            for start in range(0, len(flat), IDS_PER_SEGMENT):
                found = np.bincount(flat[start : start + IDS_PER_SEGMENT])
                if len(found) > len(total):
                    found, total = total, found
                total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    rows = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return np.array([r.id for r in rows], np.int64), np.array([r.n for r in rows], np.int64)


def write_files(encoded: DataFrame, kind: str, folder: str, ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Write ``doc_id, ids`` (bytes of numpy type ``kind``) into files ordered by document id; returns ``part, name, n_ids``, one row per file."""
    ids, counts = id_counts(encoded, kind)
    book = huffman.Codebook.from_counts(ids, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_pieces()
        return_freed_memory()
        part = TaskContext.get().partitionId()
        name = f"ids-{part:06d}-{uuid.uuid4().hex}.tok"
        store, path = open_store(folder)
        total, waiting, doc_ids, texts = 0, 0, [], []
        with store.open_output_stream(f"{path}/{name}") as file:
            huffman.write_header(file, book)
            for batch in batches:
                for doc_id, text in zip(column(batch, "doc_id").to_pylist(), column(batch, "ids")):
                    doc_ids.append(doc_id)
                    texts.append(np.frombuffer(text.as_py(), kind))
                    waiting += len(texts[-1])
                    if waiting >= IDS_PER_SEGMENT:
                        total += huffman.write_segment(file, book, doc_ids, texts)
                        waiting, doc_ids, texts = 0, [], []
            if texts:
                total += huffman.write_segment(file, book, doc_ids, texts)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([name]), pa.array([total], pa.int64())], names=["part", "name", "n_ids"])

    files = max(1, -(-int(counts.sum()) // ids_per_file))
    ordered = encoded.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "ids")
    return staged(ordered.mapInArrow(run, "part long, name string, n_ids long"), "token-files")


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before; repeated ids keep the
    order they were written in. The window runs over one row per file.
    """
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("name", "part", F.coalesce(before, F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                start, rows = entry["base"], []
                with store.open_input_stream(f"{path}/{entry['name']}") as file:
                    for doc_id, ids in huffman.read_documents(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One file at a time is decoded in each task.
    spread = listed.repartition(max(1, files.count()), "part")
    return spread.select("name", "base").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, vocabulary_path: str | None = None, ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Encode documents into files and return what reading them back gives, one row per document."""
    folder = new_folder(docs.sparkSession, "token-ids")
    vocabulary = vocabulary_text(vocabulary_path)
    encoded = Stage(encode(docs, vocabulary), "encoded-texts")
    files = write_files(encoded.table, PieceEncoder.of(vocabulary).kind, folder, ids_per_file)
    encoded.drop()
    return read_files(files, folder)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of all documents: ``doc_id, start, n_tokens, ids_crc32`` as read from them."""
    return token_files(read_table(spark, base_dir, "documents").select("doc_id", "text"))
