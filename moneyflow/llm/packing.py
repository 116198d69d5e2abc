"""Sequence packing by concatenating all documents and cutting the stream into windows of a fixed length.

Two passes give every document its place in the stream. The first encodes each partition and numbers the tokens
within it; the totals of the partitions, a few numbers each, are summed up to the offset where each partition
begins. With it, every document finds on its own which windows it falls into. A document that crosses the end of
a window becomes several pieces; those at the ends of a partition share their window with pieces of the next one.
No row depends on its neighbours, so nothing is sorted or shuffled but the totals, and only the last window has
padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyflow.llm.storage import materialise, table
from moneyflow.llm.tokens import encoder
from moneyflow.llm.words import in_parts

TOKENISED = "doc_id long, n_tokens long, width int, ids binary, block int, block_start long"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids array<int>")


def tokenised(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids with the end id, and how many ids stand before it in its partition (``block``)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, block, before = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(enc.width, "little")
        for batch in batches:
            for part in in_parts(batch, most_bytes=4_000_000):
                ids = [x + end for x in enc.encode(part.column("text"))]
                lengths = np.array([len(x) // enc.width for x in ids], np.int64)
                starts = before + np.cumsum(lengths) - lengths
                before += int(lengths.sum())
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lengths), pa.array(np.full(n, enc.width, np.int32)), pa.array(ids, pa.binary()),
                     pa.array(np.full(n, block, np.int32)), pa.array(starts)],
                    ["doc_id", "n_tokens", "width", "ids", "block", "block_start"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                            ).mapInArrow(encode, TOKENISED)


def block_offsets(tokens: DataFrame) -> DataFrame:
    """(block, block_offset): ids before each partition; one row for each task that wrote the table."""
    totals = tokens.groupBy("block").agg(F.sum("n_tokens").alias("n"))
    return totals.select("block", (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("block_offset"))


def cut(tokens: DataFrame, window: int, with_ids: bool) -> DataFrame:
    """Cut documents that know their offset in the stream into pieces that each lie in one window."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, width, ids, at in zip(*(batch.column(i).to_pylist() for i in range(4))):
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(at + start, window)
                    piece = ids[start:start + window - offset]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), sequence, offset,
                                 piece.astype(np.int32) if with_ids else None))
                    start += len(piece)
                    size += len(piece)
                    if size > 2_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    return tokens.select("doc_id", "width", "ids", "at").mapInArrow(pieces, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *numbers, ids = zip(*rows)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), pa.array(ids, pa.list_(pa.int32()))], names)


def pack(spark: SparkSession, documents: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048,
         with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row for each piece of a document.

    Returns doc_id, start (the document's ids before the piece), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers), doc_tokens (the document's ids with the end id), sequence_id, offset (in the
    sequence) and ids (null if ``with_ids`` is false). A sequence is its pieces in order of offset. Every
    sequence but the last is full.

    A null or empty text is the end id alone; repeated rows are packed as often as they occur; a null doc_id is
    kept; a very long text fills as many sequences as it needs; no documents, no rows. Other columns are ignored.
    """
    tokens = materialise(spark, tokenised(documents, tokenizer_path, end_id), "tokenised")
    placed = tokens.join(F.broadcast(block_offsets(tokens)), "block").withColumn("at", F.col("block_offset") + F.col("block_start"))
    return cut(placed, window, with_ids)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` into sequences of 2048 byte-level BPE tokens, id 1 after each document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark, table(spark, data_dir, "documents"), path, end_id=1, with_ids=False).drop("ids")
