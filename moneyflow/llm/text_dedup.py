"""Near-duplicate texts by an exact Jaccard join on word n-grams, with adaptive multi-match prefixes.

Two texts link when their sets of word n-grams overlap enough. The join goes from all n-grams down to few pairs,
and loses no link:

1. Texts with equal sets become one. Every text's n-grams are dealt out, packed, to buckets by hash, which find
   those that occur in several texts. Only these can match, so a text where too few of them are left is done.
2. In order of rising frequency, a text's first n-grams, its prefix, must share one with every text it links to;
   a prefix that is longer by some n-grams must share that many more. Each text takes the length at which the
   lists of its n-grams promise the least work.
3. Each n-gram of a prefix names the text with the most shared n-grams as its centre, and texts that link to one
   of their centres form groups. So a group of many copies takes one comparison for each, not one for each pair.
4. Texts of different groups that share enough of their prefixes are compared, and the groups united. Bitmaps in
   which each n-gram flips a bit tell most pairs that differ too much apart at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyflow.llm.storage import materialise, table
from moneyflow.llm.words import in_parts, mix, words
from moneyflow.operators.graph.components import star_forest

PART_BYTES = 12_000_000
LONGEST = 8  # how many shared n-grams a prefix may have to promise
MARKS = 8  # 64-bit words of a set's bitmap
PACKED = ("block long, doc_ids array<long>, text_keys array<long>, sizes array<long>, prints array<long>, "
          "bucket int, keys binary, texts binary, counts binary, elsewhere binary, sure array<struct<row:long,keys:array<long>>>")


def shingles(word: np.ndarray, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words; a shorter text is one run."""
    n = max(1, len(word) - length + 1) if len(word) else 0
    run = np.full(n, len(word) if len(word) < length else length, np.uint64)
    for i in range(min(length, len(word))):
        run = mix(run * np.uint64(0x100000001B3) + word[i:i + n])
    return np.unique(run)


def pack(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """The n-grams of every text, packed. Each part of a partition gives a row with its texts and those n-grams
    that several of them share, and a row for each bucket with the others and a note of which are shared here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId() << 14, set()
        for batch in batches:
            for part in in_parts(batch, most_bytes=PART_BYTES):
                found = words(part.column("text"))
                sets = [shingles(found.hashes[a:b], length) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                prints = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)
                own = []  # a set that this task has sent before isn't sent again
                for i, (size, key) in enumerate(zip(sizes.tolist(), prints.tolist())):
                    if size and key not in seen:
                        seen.add(key)
                        own.append(i)
                yield from rows(part, block, sizes, prints, np.array(own, np.int64), [sets[i] for i in own])
                block += 1

    def rows(part: pa.RecordBatch, block: int, sizes: np.ndarray, prints: np.ndarray, own: np.ndarray, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        owner = np.repeat(own, sizes[own])
        bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
        keys = (bucket << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        twin = np.zeros(len(keys) + 1, bool)
        twin[1:-1] = keys[1:] == keys[:-1]
        shared = twin[:-1] | twin[1:]
        sure_owner, sure_keys = owner[shared], keys[shared]
        first = shared & ~twin[:-1]
        elsewhere = keys[first]
        order = np.argsort(sure_owner, kind="stable")
        sure_owner, sure_keys = sure_owner[order], sure_keys[order]
        texts, starts = np.unique(sure_owner, return_index=True)
        sure = [{"row": (block << 24) + int(i), "keys": k} for i, k in zip(texts, np.split(sure_keys.view(np.int64), starts[1:]))]
        yield record(block=block, doc_ids=part.column("doc_id"), text_keys=part.column("text_key"), sizes=sizes, prints=prints.view(np.int64), sure=sure)
        keys, owner = keys[~shared], owner[~shared]
        at = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        near = np.searchsorted(elsewhere, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        for b in range(buckets):
            own_keys, own_owner = keys[at[b]:at[b + 1]], owner[at[b]:at[b + 1]]
            if len(own_keys) or near[b] < near[b + 1]:
                by_text = np.argsort(own_owner, kind="stable")
                holders, counts = np.unique(own_owner, return_counts=True)  # only texts with n-grams here: the more buckets, the fewer
                yield record(block=block, bucket=b, keys=own_keys[by_text].astype(np.uint32).tobytes(),
                             texts=np.diff(holders, prepend=0).astype(np.uint32).tobytes(), counts=counts.astype(np.uint32).tobytes(),
                             elsewhere=elsewhere[near[b]:near[b + 1]].astype(np.uint32).tobytes())

    schema = pa.schema([("block", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("doc_ids", "text_keys", "sizes", "prints")), ("bucket", pa.int32()),
                        ("keys", pa.binary()), ("texts", pa.binary()), ("counts", pa.binary()), ("elsewhere", pa.binary()),
                        ("sure", pa.list_(pa.struct([("row", pa.int64()), ("keys", pa.list_(pa.int64()))])))])

    def record(**values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([values.get(f.name)], f.type) for f in schema], schema=schema)

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, PACKED)


def shared_in_bucket(group: pa.Table) -> pa.Table:
    """(row, key) of the n-grams of a bucket that occur in several texts."""
    parts = [np.frombuffer(k, np.uint32) for k in group.column("keys").to_pylist()]
    elsewhere = [np.frombuffer(k, np.uint32) for k in group.column("elsewhere").to_pylist()]
    # a key that one part found in several texts is shared for every other part
    keys, counts = np.unique(np.concatenate([*parts, *elsewhere, *elsewhere]), return_counts=True)
    keys = keys[counts > 1]
    bucket = group.column("bucket")[0].as_py()
    texts, lists = [], []
    for own, gaps, counts, block in zip(parts, *(group.column(c).to_pylist() for c in ("texts", "counts", "block"))):
        holders, counts = np.frombuffer(gaps, np.uint32).cumsum(dtype=np.int64), np.frombuffer(counts, np.uint32)
        place = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
        held = keys[place] == own if len(keys) else np.zeros(len(own), bool)
        texts.append((block << 24) + np.repeat(holders, counts)[held])
        lists.append(own[held].astype(np.int64) + (bucket << 32))
    return pa.table({"row": pa.array(np.concatenate(texts), pa.int64()), "key": pa.array(np.concatenate(lists))})


def least_overlap(size_a: Column, size_b: Column, percent: int) -> Column:
    """The smallest intersection at which two sets of these sizes link."""
    return F.ceil((size_a + size_b) * percent / (100 + percent) - 1e-9)


def marks(keys: str) -> list[Column]:
    """A bitmap in which each key flips one bit, as MARKS columns."""
    return [F.expr(f"aggregate({keys}, 0L, (m, k) -> m ^ IF(((k >> 6) & {MARKS - 1}) = {i}, shiftleft(1L, CAST(k & 63 AS INT)), 0L))").alias(f"mark{i}")
            for i in range(MARKS)]


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    a = sets.select(F.col("row").alias("a"), F.col("n").alias("na"), F.col("keys").alias("ka"))
    b = sets.select(F.col("row").alias("b"), F.col("n").alias("nb"), F.col("keys").alias("kb"))
    common = F.size(F.array_intersect("ka", "kb"))
    return pairs.join(a, "a").join(b, "b").where(common * 100 >= (F.col("na") + F.col("nb") - common) * percent).select("a", "b")


def with_prefixes(shared: DataFrame, percent: int) -> DataFrame:
    """Order each set's shared n-grams by frequency and choose its prefix.

    Adds ``keys`` in that order, ``prefix`` and ``promise``: how many n-grams the prefix shares with a linked set
    whose own promise isn't lower.
    """
    each = shared.select("row", "n", F.explode("keys").alias("key"))
    frequency = each.groupBy("key").agg(F.count(F.lit(1)).alias("f")).where(F.col("f") > 1)
    ordered = each.join(frequency, "key").groupBy("row", "n").agg(F.sort_array(F.collect_list(F.struct("f", "key"))).alias("s"))
    enough = F.ceil(F.col("n") * percent / 100 - 1e-9)
    ordered = ordered.where(F.size("s") >= enough).withColumn("spare", (F.size("s") - enough).cast("int"))
    reach = F.aggregate(F.slice("s", 1, F.col("spare") + LONGEST), F.array().cast("array<long>"),
                        lambda sums, x: F.concat(sums, F.array(x["f"] + F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0).cast("long")))))
    # reading the lists costs their length; each candidate, in at least ``promise`` of them, costs a comparison
    cost = F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.size("s") - F.col("spare"))), lambda promise: F.struct(
        (F.element_at("reach", F.col("spare") + promise) * (1 + 20 / promise)).alias("cost"), promise.alias("promise")))
    return ordered.withColumn("reach", reach).withColumn("promise", F.array_min(cost)["promise"]).select(
        "row", "n", F.transform("s", lambda x: x["key"]).alias("keys"), "promise",
        F.transform(F.slice("s", 1, F.col("spare") + F.col("promise")), lambda x: x["key"]).alias("prefix")).select("*", *marks("keys"))


def groups_of_sets(spark: SparkSession, shared: DataFrame, percent: int) -> DataFrame:
    """(row, component) of all sets that link with another; ``shared`` has row, n and keys, the shared n-grams."""
    sets = materialise(spark, with_prefixes(shared, percent), "prefixes")
    bitmap = [f"mark{i}" for i in range(MARKS)]
    lists = sets.select("row", "n", "promise", F.size("keys").alias("shared"), *bitmap, F.explode("prefix").alias("key"))
    centre = lists.groupBy("key").agg(F.max(F.struct(F.col("shared") - F.col("n"), -F.col("row"))).alias("c")).select("key", (-F.col("c.col2")).alias("b"))
    spokes = lists.select("row", "key").join(centre, "key").where(F.col("row") != F.col("b")).select(F.col("row").alias("a"), "b").distinct()
    near_centres = linked(spokes, sets, percent)
    stars = star_forest(spark, near_centres)
    member = stars.select(F.col("a").alias("row"), F.col("b").alias("component"))
    lists = lists.join(member, "row", "left").withColumn("component", F.coalesce("component", "row"))

    divided = lists.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    lists = lists.join(divided, "key")
    a, b = (lists.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("row", "n", "promise", "shared", "component", *bitmap))) for side in "ab")
    differing = sum((F.bit_count(F.col(f"{m}_a").bitwiseXOR(F.col(f"{m}_b"))) for m in bitmap), F.lit(0))  # at least so many keys differ
    possible = F.col("shared_a") + F.col("shared_b") - differing >= 2 * least_overlap(F.col("n_a"), F.col("n_b"), percent)
    met = a.join(b, (a["key"] == b["key"]) & (F.col("component_a") < F.col("component_b")) & possible)
    met = met.groupBy(F.col("row_a").alias("a"), F.col("row_b").alias("b")).agg(F.count(F.lit(1)).alias("met"), F.min(F.least("promise_a", "promise_b")).alias("promise"))
    across = linked(met.where("met >= promise").select("a", "b"), sets, percent)
    stars = star_forest(spark, stars.unionByName(across))
    return stars.select(F.col("a").alias("row"), F.col("b").alias("component")).unionByName(stars.select(F.col("b").alias("row"), F.col("b").alias("component")).distinct())


def near_duplicates(spark: SparkSession, documents: DataFrame, length: int = 5, percent: int = 80, bucket_bytes: int = 6_000_000) -> DataFrame:
    """Group the texts of ``documents`` (doc_id, text) that link by ``percent`` of common runs of ``length`` words.

    Returns for each row doc_id, text_key (a hash of the text), n_shingles (size of its set), component_id (the
    smallest doc_id reachable by links) and kept (true for one row of each group, the first with that doc_id).

    Words are lower-cased in A-Z. A text of fewer words is one run of all; a null text, or one without words, has
    an empty set and links with nothing. Repeated rows link with each other like other copies. A null doc_id is
    kept and is the group's only if it has no other. Other columns are ignored.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    packed = materialise(spark, pack(documents, length, max(4, size // bucket_bytes)), "shingles")
    texts = packed.where(F.col("sizes").isNotNull()).select("block", F.posexplode(F.arrays_zip("doc_ids", "text_keys", "sizes", "prints")).alias("i", "t"))
    texts = texts.select((F.shiftleft("block", 24) + F.col("i")).alias("row"), F.col("t.doc_ids").alias("doc_id"), F.col("t.text_keys").alias("text_key"),
                         F.col("t.sizes").alias("n"), F.when(F.col("t.sizes") > 0, F.col("t.prints")).alias("print"))
    # the first text with a set stands for all of them; rows without words stand alone
    classes = texts.where("n > 0").groupBy("print", "n").agg(F.min("row").alias("row"))

    sure = packed.select(F.explode("sure").alias("s")).select("s.row", F.explode("s.keys").alias("key"))
    found = packed.where(F.col("bucket").isNotNull()).select("bucket", "block", "keys", "texts", "counts", "elsewhere").groupBy("bucket").applyInArrow(shared_in_bucket, "row long, key long")
    shared = sure.unionByName(found).groupBy("row").agg(F.collect_list("key").alias("keys"))
    shared = shared.join(classes.select("row", "n"), "row").where(F.size("keys") * 100 >= F.col("n") * percent)
    members = groups_of_sets(spark, materialise(spark, shared, "shared-shingles"), percent)

    classes = classes.join(members, "row", "left").select("print", "n", F.coalesce("component", "row").alias("component"))
    placed = texts.join(classes, ["print", "n"], "left").withColumn("component", F.coalesce("component", "row"))
    heads = placed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("head"))
    return placed.join(heads, "component").select("doc_id", "text_key", F.col("n").alias("n_shingles"), F.col("head.doc_id").alias("component_id"),
                                                  (F.col("row") == F.col("head.row")).alias("kept"))


def one_of_each(spark: SparkSession, documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, the one with the smallest doc_id."""
    found = near_duplicates(spark, documents, length, percent)
    kept = found.where("kept").select(F.xxhash64("doc_id", "text_key").alias("row_key"))
    row_key = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key")
    joined = documents.select(F.struct("*").alias("document"), row_key).join(kept.distinct(), "row_key", "left_semi")
    first = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))  # equal rows have one key
    return joined.withColumn("n", first).where("n = 1").select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among ``documents``: 85 % of common runs of four words."""
    found = near_duplicates(spark, table(spark, data_dir, "documents"), length=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
