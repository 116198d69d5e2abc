"""Log-probabilities of texts under a word n-gram model whose counts live in a log-frequency Bloom filter.

A count is kept as its level on a logarithmic scale. The filter holds an n-gram once for each level up to that
one, and asking for level after level until one is missing gives the count back. A token's probability is how
often it follows the token before it, smoothed with its own frequency; a token that was never seen counts as one
unknown word.

Over all words that can follow, the probabilities add up to 1 at most. For that, what follows is rounded down to its
level's least count and what stands before up to its greatest, and a pair counts one less than it was seen. Pairs seen
once are therefore not stored, and an unseen one is only mistaken for a pair if the filter errs on several levels in a
row. With more words there are more pairs to mistake; ``more_probes`` adds levels for that.

All words and pairs of the training texts are counted: tasks pack their counts by the slice of the filter that
they belong to, and each slice is summed up and built in one task. The filter grows with the corpus. It is broadcast in
parts of bounded size, and the texts are read once for each part.

A plain word-frequency baseline with exact counts comes with every score. Frequent words, of which there can be
no more than a fixed number, are broadcast for it; the others are joined by their hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.llm.language import held_out
from moneyflow.llm.storage import materialise, table
from moneyflow.llm.words import END, Words, in_parts, mix, words

STEP = 1.2  # each level of the logarithmic scale is so many times the one before
HASHES = 5
MISTAKEN = 0.035  # share of n-grams that the filter holds on one level without having been told, at 8 bits an entry
PRIOR = 1000.0  # how many observations after a word its successors' own frequencies weigh as much as
PART_BYTES = 12_000_000  # of text at once: the more, the fewer distinct words each
SCORED_BYTES = 4_000_000  # of text scored at once
START = np.uint64(0x2127599BF4325C37)  # stands before a text's first token


def level(counts: np.ndarray) -> np.ndarray:
    """The level of each count on the logarithmic scale, from 1."""
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


def level_bounds(n: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """For each level the least and the greatest count that it stands for; 0 for level 0."""
    edges = np.ceil(STEP ** np.arange(n) - 1e-9)
    return np.concatenate([[0], edges[:-1]]), np.concatenate([[0], np.maximum(edges[:-1], edges[1:] - 1)])


def more_probes(distinct: int) -> int:
    """Levels to put before the first, so that few of ``distinct`` words seem to follow another that they never did."""
    needed = np.log(max(1, distinct) * 200 / PRIOR) / -np.log(MISTAKEN)
    return max(0, int(np.ceil(needed)) - int(level(np.array(2))))


def tokens(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with an end after each text, the pair that each token forms with the one before, the texts' bounds."""
    token = np.insert(found.hashes, found.bounds[1:], END)
    bounds = found.bounds + np.arange(len(found.bounds))
    before = np.roll(token, 1)
    before[bounds[:-1]] = START
    return token, mix(before * np.uint64(3) + token), bounds


def places(keys: np.ndarray, levels: np.ndarray | int, words: np.ndarray | int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each (n-gram, level) the one of ``words`` 64-bit words that holds it, and its bits there."""
    one = mix(keys + np.asarray(levels, np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    two = one * np.uint64(0x9E3779B97F4A7C15)
    return (one % np.asarray(words, np.uint64)).astype(np.int64), [(two >> np.uint64(64 - 6 * i)) & np.uint64(63) for i in range(1, HASHES + 1)]


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return (mix(keys) % np.uint64(slices)).astype(np.int64)


def filter_slice(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int, more: int) -> np.ndarray:
    """The bytes of a slice that holds these n-grams, each on ``more`` levels than its count asks for."""
    levels = level(counts) + more
    each = np.repeat(keys, levels)
    words = len(each) * bits_per_entry // 64 + 1
    word, bits = places(each, np.arange(len(each)) - np.repeat(np.cumsum(levels) - levels, levels) + 1, words)
    held = np.zeros(words * 64, bool)
    for bit in bits:
        held[word * 64 + bit.astype(np.int64)] = True
    return np.packbits(held, bitorder="little")


class CountFilter:
    """Some slices of a filter, from number ``first`` of ``total`` on, end to end as 64-bit words; an n-gram and level has
    all its bits in one word. ``more`` is how many levels each slice has before the first."""

    def __init__(self, slices: list[np.ndarray], more: list[int], first: int, total: int):
        self.bits = np.concatenate(slices).view("<u8")
        self.sizes = np.array([len(s) // 8 for s in slices])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.more, self.first, self.total = np.array(more), first, total

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 if the filter doesn't hold it or another part does."""
        at, keys = pd.factorize(keys)
        own = slice_of(keys, self.total) - self.first
        found, open_ = np.zeros(len(keys), np.uint8), np.flatnonzero((own >= 0) & (own < len(self.sizes)))
        start, size, more = (np.zeros(len(keys), np.int64) for _ in range(3))
        for into, values in ((start, self.starts), (size, self.sizes), (more, self.more)):
            into[open_] = values[own[open_]]
        for probe in range(1, 256):
            word, bits = places(keys[open_], probe, size[open_])
            mask = np.zeros(len(open_), np.uint64)
            for bit in bits:
                mask |= np.uint64(1) << bit
            open_ = open_[self.bits[start[open_] + word] & mask == mask]
            if not len(open_):
                break
            found[open_] = np.maximum(probe - more[open_], 0)
        return found[at]


def counted(texts: DataFrame, slices: int, bits_per_entry: int = 8) -> DataFrame:
    """Count the words and pairs of all texts; for each slice: its part of the filter, and its words' exact counts."""

    def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, keys = pd.factorize(keys)
        return keys, np.bincount(at, n, len(keys)).astype(np.int64)

    def packed(is_word: bool, parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n = summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        own = slice_of(keys, slices)
        order = np.argsort(own, kind="stable")
        keys, n, ends = keys[order], n[order].astype(np.uint32), np.searchsorted(own[order], np.arange(1, slices))
        parts.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(slices, dtype=np.int32)), pa.array([is_word] * slices), pa.array([k.tobytes() for k in np.split(keys, ends)]),
             pa.array([c.tobytes() for c in np.split(n, ends)])], ["slice", "is_word", "keys", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}
        for batch in batches:
            for part in in_parts(batch, most_bytes=PART_BYTES):
                token, pair, _ = tokens(words(part.column("text")))
                for is_word, keys in ((True, token), (False, pair)):
                    open_[is_word].append(summed(keys, np.ones(len(keys))))
                    if sum(len(k) for k, _ in open_[is_word]) > 3_000_000:
                        yield packed(is_word, open_[is_word])
        for is_word, parts in open_.items():
            if parts:
                yield packed(is_word, parts)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        sums = {}
        for is_word in (True, False):
            own = pdf[pdf.is_word == is_word]
            sums[is_word] = summed(np.frombuffer(b"".join(own["keys"]), np.uint64), np.frombuffer(b"".join(own.n), np.uint32))
        (keys, n), (pairs, pair_n) = sums[True], sums[False]
        more = more_probes(len(keys) * slices)
        bits = filter_slice(np.concatenate([keys, pairs[pair_n > 1]]), np.concatenate([n, pair_n[pair_n > 1]]), bits_per_entry, more)
        return pd.DataFrame({"slice": [int(pdf.slice.iloc[0])], "more": [more], "bits": [bits.tobytes()], "words": [keys.view(np.int64)], "counts": [n]})

    dealt = texts.select("text").mapInArrow(count, "slice int, is_word boolean, keys binary, n binary")
    return dealt.groupBy("slice").applyInPandas(build, "slice int, more int, bits binary, words array<long>, counts array<long>")


@dataclass
class LanguageModel:
    """``n``: tokens in the training texts; ``distinct``: different ones; ``texts``: how many texts."""

    n: int
    distinct: int
    texts: int

    def log_probabilities(self, token: np.ndarray, pair: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it, given the levels of the tokens and of their pairs;
        ``starts`` are the texts' first tokens."""
        least, greatest = level_bounds()
        before = np.roll(greatest[token], 1)
        before[starts] = self.texts
        frequency = (least[token] + 0.5) / (self.n + 0.5 * (self.distinct + 1))
        return np.log10((np.maximum(least[pair] - 1, 0) + PRIOR * frequency) / (before + PRIOR))


def filter_parts(slices: DataFrame, part_bytes: int) -> list[tuple[int, int, int]]:
    """Runs of slices with about ``part_bytes`` each: first, behind the last, and how many slices there are."""
    sizes = [size for _, size in sorted(slices.select("slice", F.octet_length("bits")).toLocalIterator())] or [0]
    part = np.cumsum(sizes) // part_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return [(a, b, len(sizes)) for a, b in zip(cuts, cuts[1:])]


def load(slices: DataFrame, first: int, behind: int, total: int) -> CountFilter:
    """A run of slices as a filter; without any training text an empty one."""
    rows = list(slices.where((F.col("slice") >= first) & (F.col("slice") < behind)).select("slice", "more", "bits").orderBy("slice").toLocalIterator())
    return CountFilter([np.frombuffer(r.bits, np.uint8) for r in rows] or [np.zeros(8, np.uint8)], [r.more for r in rows] or [0], first, total)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


TEXTS = "doc_id long, held_out boolean, text string, levels binary"
SCORED = "doc_id long, held_out boolean, row long, n_tokens long, n_known long, log_counts double, score double, rare array<long>"


def score_texts(spark: SparkSession, documents: DataFrame, most_frequent: int = 1 << 20, slice_bytes: int = 8_000_000,
                part_bytes: int = 1 << 29) -> DataFrame:
    """Score the texts of ``documents`` (doc_id, text, held_out), learning from those that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that occur in the training texts),
    train_tokens, base_score (log10 of the text's probability by smoothed word frequencies) and score (the same by
    the n-gram model).

    A null or empty text is its end alone. Repeated rows are scored and, if they may be learned from, counted as
    often as they occur. Without any text to learn from all tokens are equally likely. Other columns are ignored.
    ``most_frequent`` bounds how many word counts are broadcast; ``slice_bytes`` is how much text each slice of the
    filter is built from, ``part_bytes`` how much of the filter is broadcast at once.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", F.col("text").cast("string").alias("text"))
    learned = rows.where(~F.col("held_out"))
    size, texts = learned.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    slices = materialise(spark, counted(learned, max(8, size // slice_bytes)), "corpus-counts")
    counts = slices.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("key"), F.col("w.counts").alias("n"))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    is_frequent = F.col("n") * most_frequent >= n  # true for at most ``most_frequent`` words
    frequent = counts.where(is_frequent).toPandas()
    order = np.argsort(frequent.key.to_numpy(np.int64).view(np.uint64))
    keys = np.append(frequent.key.to_numpy(np.int64).view(np.uint64)[order], np.uint64(2**64 - 1))
    key_counts = np.append(frequent.n.to_numpy(np.int64)[order], 0)
    model = LanguageModel(n, v, texts)

    def levels(known: CountFilter, part: pa.RecordBatch, token: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The levels of tokens and pairs, with those that earlier parts of the filter gave."""
        found = np.stack([known.levels(token), known.levels(pair)], 1)
        earlier = b"".join(part.column("levels").drop_null().to_pylist())
        return np.maximum(found, np.frombuffer(earlier, np.uint8).reshape(-1, 2)) if earlier else found

    def probed(known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in in_parts(batch, most_bytes=SCORED_BYTES):
                    token, pair, bounds = tokens(words(part.column("text")))
                    found = levels(known.value, part, token, pair)
                    own = pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], own], part.schema.names)

        return run

    rows = rows.withColumn("levels", F.lit(None).cast("binary"))
    *earlier, last = filter_parts(slices, part_bytes)
    for part in earlier:
        rows = materialise(spark, rows.mapInArrow(probed(spark.sparkContext.broadcast(load(slices, *part))), TEXTS), "probed-texts")
    shared = spark.sparkContext.broadcast((keys, key_counts, load(slices, *last)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, key_counts, known_counts = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in in_parts(batch, most_bytes=SCORED_BYTES):
                token, pair, bounds = tokens(words(part.column("text")))
                found = levels(known_counts, part, token, pair)
                at, distinct = pd.factorize(token)
                place = np.searchsorted(keys, distinct)
                known = keys[place] == distinct
                logs = np.where(known, np.log10(key_counts[place] + 0.5), 0.0)
                known = known[at]
                rare_bounds = np.concatenate([[0], np.cumsum(~known)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(row + np.arange(len(part))), pa.array(np.diff(bounds)),
                     pa.array(sums(known.astype(np.int64), bounds)), pa.array(sums(logs[at], bounds)),
                     pa.array(sums(model.log_probabilities(found[:, 0], found[:, 1], bounds[:-1]), bounds)),
                     pa.ListArray.from_arrays(pa.array(rare_bounds.astype(np.int32)), pa.array(token[~known].view(np.int64)))],
                    ["doc_id", "held_out", "row", "n_tokens", "n_known", "log_counts", "score", "rare"])
                row += len(part)

    scored = materialise(spark, rows.mapInArrow(score, SCORED), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts.where(~is_frequent), "key", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("rare_known"))
    norm = float(np.log10(n + 0.5 * (v + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the four fifths that aren't held out."""
    return score_texts(spark, table(spark, data_dir, "documents").select("doc_id", "text", held_out(5).alias("held_out")))
