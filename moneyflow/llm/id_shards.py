"""Token ids as raw binary shards, with an index that finds a document by its key in constant time.

The format is a folder with three kinds of files:

* ``shard-*.ids``: the ids of consecutive documents in ascending order of their key, little-endian, nothing else;
* ``index-*.npz``: for the keys of one hash bucket, a minimal perfect hash (levels of bit arrays, each taking the
  keys that no other key collides with there) and, at the slot it gives, the key's fingerprint, shard, offset and
  length;
* two small Parquet tables, ``shards`` (ids before each shard) and ``buckets`` (the file of each bucket).

A look-up hashes the key to its bucket, finds the slot by a few bit tests, compares the fingerprint and reads one
range of one shard. A key that occurs several times has numbered copies, each with a slot of its own.

Tasks write under names of their own, and only names that a finished task returned enter the tables: a task that
runs again after a lost executor leaves an unused file at worst.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyflow.llm.storage import scratch, table
from moneyflow.llm.tokens import encoder
from moneyflow.llm.words import in_parts, mix

NULL_KEY = 0x5BD1E9955BD1E995  # stands for a null doc_id
WORD = np.uint64(64)


def hashed_keys(doc_ids: pd.Series, copies: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each (doc_id, copy)."""
    ids = doc_ids.astype("Int64")
    known = ids.notna().to_numpy()
    raw = np.where(known, ids.fillna(0).to_numpy(np.int64).view(np.uint64), np.uint64(NULL_KEY))
    return mix(mix(raw) + np.where(known, np.uint64(0), np.uint64(1)) + mix(np.asarray(copies, np.uint64) + np.uint64(7)))


@dataclass
class PerfectHash:
    """Maps n known keys to 0..n-1 without collisions, at about three bits a key."""

    bits: np.ndarray  # the levels' bit arrays, one after the other, as 64-bit words
    ranks: np.ndarray  # set bits before each word
    ends: np.ndarray  # end of each level, in words

    @staticmethod
    def build(keys: np.ndarray, room: float = 1.7) -> PerfectHash:
        """``keys`` must be distinct."""
        levels, rest = [], keys
        while len(rest):
            words = int(room * len(rest)) // 64 + 1
            at = PerfectHash._place(rest, len(levels), words)
            alone = np.bincount(at.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = rest[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        counts = np.bitwise_count(bits).astype(np.int64)
        return PerfectHash(bits, np.cumsum(counts) - counts, np.cumsum([len(x) for x in levels], dtype=np.int64))

    @staticmethod
    def _place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(words * 64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for a key that the index was not built with."""
        out, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, end in enumerate(self.ends):
            at = self._place(keys[open_], level, int(end - start))
            word, bit = start + (at // WORD).astype(np.int64), at % WORD
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[open_[hit]] = self.ranks[word[hit]] + np.bitwise_count(below)
            open_, start = open_[~hit], int(end)
        return out


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


ENTRIES = "doc_id long, copy long, shard string, part int, offset long, length long"


def write_shards(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode the documents in ascending order of doc_id (nulls first) and write a shard for each partition.

    Returns a row for each document: its place, and which of the copies in this shard it is.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        enc, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        end = end_id.to_bytes(enc.width, "little")
        fs, base = _store(folder)
        name = f"shard-{part:06d}-{uuid.uuid4().hex}.ids"
        offset, last, copy, out = 0, object(), 0, None
        try:
            for batch in batches:
                for piece in in_parts(batch, most_bytes=2_000_000):
                    out = out or fs.open_output_stream(f"{base}/{name}")
                    rows = []
                    for key, ids in zip(piece.column("doc_id").to_pylist(), enc.encode(piece.column("text"))):
                        out.write(ids + end)
                        copy = copy + 1 if key == last else 0
                        last, n = key, len(ids) // enc.width + 1
                        rows.append((key, copy, name, part, offset, n))
                        offset += n
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                                                     ["doc_id", "copy", "shard", "part", "offset", "length"])
        finally:
            if out:
                out.close()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # equal doc_ids may be spread over several shards, in the order of their texts
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, ENTRIES)


def _numbered_copies(entries: DataFrame) -> DataFrame:
    """Number the copies of a doc_id across shards: those in earlier shards count first."""
    runs = entries.groupBy("doc_id", "part").agg(F.count(F.lit(1)).alias("n"))
    spread = runs.groupBy("doc_id").agg(F.collect_list(F.struct("part", "n")).alias("runs")).where(F.size("runs") > 1)
    before = spread.select(F.col("doc_id").alias("d"), F.explode(F.transform("runs", lambda r: F.struct(
        r["part"].alias("part"),
        F.aggregate(F.filter("runs", lambda s: s["part"] < r["part"]), F.lit(0).cast("long"), lambda a, s: a + s["n"]).alias("before")))).alias("r"))
    before = before.select("d", F.col("r.part").alias("p"), F.col("r.before").alias("before"))
    joined = entries.join(before, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("part") == F.col("p")), "left")
    return joined.select("doc_id", (F.col("copy") + F.coalesce("before", F.lit(0))).alias("copy"), "shard", "part", "offset", "length")


def bucket(n_buckets: int):
    """Hash bucket of a row's key."""
    return F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(NULL_KEY)), "copy"), F.lit(n_buckets)).cast("int")


def write_index(entries: DataFrame, folder: str, n_buckets: int) -> DataFrame:
    """Write the index file of every bucket; returns (bucket, file, n_keys)."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = hashed_keys(pdf.doc_id, pdf.copy_no)
        table_ = PerfectHash.build(keys)
        order = np.argsort(table_.slots(keys))
        names, shard = np.unique(pdf.shard.to_numpy(str), return_inverse=True)
        buffer = io.BytesIO()
        np.savez(buffer, bits=table_.bits, ranks=table_.ranks, ends=table_.ends, names=names,
                 fingerprint=(mix(keys) >> np.uint64(32)).astype(np.uint32)[order], shard=shard.astype(np.int32)[order],
                 offset=pdf.offset.to_numpy(np.int64)[order], length=pdf.length.to_numpy(np.int64)[order])
        fs, base = _store(folder)
        number = int(pdf.bucket.iloc[0])
        name = f"index-{number:06d}-{uuid.uuid4().hex}.npz"
        with fs.open_output_stream(f"{base}/{name}") as out:
            out.write(buffer.getvalue())
        return pd.DataFrame({"bucket": [number], "file": [name], "n_keys": [len(keys)]})

    keyed = entries.withColumn("bucket", bucket(n_buckets)).withColumnRenamed("copy", "copy_no")
    return keyed.groupBy("bucket").applyInPandas(build, "bucket int, file string, n_keys long")


def write_corpus(spark: SparkSession, documents: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                 keys_per_bucket: int = 200_000) -> None:
    """Write documents as token-id shards with their key index into ``folder``, a new folder all executors share.

    A null or empty text is the end id alone. Null and repeated doc_ids are kept, each copy under its number.
    """
    fs, base = _store(folder)
    fs.create_dir(base)
    write_shards(documents, folder, tokenizer_path, end_id).write.parquet(f"{folder}/entries")
    entries = spark.read.schema(ENTRIES).parquet(f"{folder}/entries")
    shards = entries.groupBy("part", "shard").agg(F.sum("length").alias("n_tokens"), F.count(F.lit(1)).alias("n_docs"))
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # one row for each shard
    shards.withColumn("tokens_before", before).write.parquet(f"{folder}/shards")
    n_buckets = max(1, -(-entries.count() // keys_per_bucket))
    write_index(_numbered_copies(entries), folder, n_buckets).withColumn("n_buckets", F.lit(n_buckets)).write.parquet(f"{folder}/buckets")


LOCATED = "doc_id long, copy long, shard string, offset long, length long"


def locate(spark: SparkSession, keys: DataFrame, folder: str) -> DataFrame:
    """Find (doc_id, copy) keys through the index; keys that it doesn't hold are left out."""

    def look_up(pdf: pd.DataFrame) -> pd.DataFrame:
        fs, base = _store(folder)
        with fs.open_input_file(f"{base}/{pdf.file.iloc[0]}") as f:
            index = np.load(io.BytesIO(f.read()))
        hashed = hashed_keys(pdf.doc_id, pdf.copy_no)
        slot = PerfectHash(index["bits"], index["ranks"], index["ends"]).slots(hashed)
        found = (slot >= 0) & (index["fingerprint"][slot] == (mix(hashed) >> np.uint64(32)).astype(np.uint32))
        slot = slot[found]
        return pd.DataFrame({"doc_id": pdf.doc_id[found].astype("Int64"), "copy": pdf.copy_no[found], "shard": index["names"][index["shard"][slot]],
                             "offset": index["offset"][slot], "length": index["length"][slot]})

    buckets = spark.read.parquet(f"{folder}/buckets")
    if (first := buckets.select("n_buckets").first()) is None:
        return spark.createDataFrame([], LOCATED)
    keyed = keys.select("doc_id", "copy").withColumn("bucket", bucket(first[0])).join(buckets.select("bucket", "file"), "bucket")
    return keyed.withColumnRenamed("copy", "copy_no").groupBy("bucket").applyInPandas(look_up, LOCATED)


def read_ids(located: DataFrame, folder: str, width: int) -> DataFrame:
    """The raw ids at each place: located rows with ``ids``, ``width`` bytes an id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _store(folder)
        name, file = None, None
        for batch in batches:
            rows, size, start = [], 0, 0
            for i, (shard, offset, length) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("shard", "offset", "length")))):
                if shard != name:
                    if file:
                        file.close()
                    name, file = shard, fs.open_input_file(f"{base}/{shard}")
                rows.append(file.read_at(length * width, offset * width))
                size += length * width
                if size > 8_000_000:
                    yield batch.slice(start, i + 1 - start).append_column("ids", pa.array(rows, pa.binary()))
                    rows, size, start = [], 0, i + 1
            if rows:
                yield batch.slice(start).append_column("ids", pa.array(rows, pa.binary()))
        if file:
            file.close()

    ranges = located.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return ranges.mapInArrow(read, f"{LOCATED}, ids binary")


def digests(spark: SparkSession, keys: DataFrame, folder: str, width: int) -> DataFrame:
    """Read the documents with these keys back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = [zlib.crc32(np.frombuffer(x, f"<u{width}").astype("<u4")) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "shard", "offset", "length")), pa.array(crc, pa.int64())],
                                             ["doc_id", "shard", "offset", "length", "ids_crc32"])

    checked = read_ids(locate(spark, keys, folder), folder, width).mapInArrow(check, "doc_id long, shard string, offset long, length long, ids_crc32 long")
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "tokens_before")
    return checked.join(F.broadcast(shards), "shard").select(  # one row for each shard
        "doc_id", (F.col("tokens_before") + F.col("offset")).alias("start"), F.col("length").alias("n_tokens"), "ids_crc32")


def document_keys(documents: DataFrame) -> DataFrame:
    """(doc_id, copy) for every row."""
    counts = documents.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"))


def documents_as_id_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Write ``documents`` as word-BPE id shards, id 2 after each, and read every document back by its key."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = folder or scratch(spark, "id-shards")
    documents = table(spark, data_dir, "documents")
    write_corpus(spark, documents, folder, path, end_id=2)
    return digests(spark, document_keys(documents), folder, encoder(path).width)
