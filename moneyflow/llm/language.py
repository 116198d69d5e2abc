"""Language identification by rank-order profiles of frequent character n-grams.

A language's profile lists its most frequent n-grams of one to three letters in order of frequency. A text gets
the same kind of list, and its distance to a profile is the sum, over its n-grams, of how far each is out of
place there; an n-gram that the profile lacks counts as the length of the profile. The nearest profile wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyflow.llm.storage import table
from moneyflow.llm.words import in_parts

UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters of a text, as integers, and their counts.

    Letters are lower-cased; everything between two words counts as one blank, and a blank alone as nothing.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    solid = letters()[points]
    if not solid.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    points = np.where(solid, points, 32)
    points = np.concatenate([[32], points[solid | np.concatenate([[False], solid[:-1]])], [32]]).astype(np.uint64)
    if points[-2] == 32:
        points = points[:-1]
    two = points[:-1] << np.uint64(21) | points[1:]
    three = two[:-1] << np.uint64(21) | points[2:]
    return np.unique(np.concatenate([points[points != 32], two, three]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties in the order of the n-grams."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


def language_profiles(labelled: DataFrame, size: int = 400) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled`` (text, lang), counted over all its texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                langs = np.array(part.column("lang").to_pylist(), object)
                texts = part.column("text").to_pylist()
                for lang in sorted(set(langs)):
                    grams, counts = ngram_counts("\n".join([texts[i] or "" for i in np.flatnonzero(langs == lang)]))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    counted = labelled.where(F.col("lang").isNotNull()).select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect()  # ``size`` rows a language
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


class Identifier:
    """Compares texts with the profiles of all languages."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([profiles[lang] for lang in self.langs]))
        self.places = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)  # -1: not in the profile
        for i, lang in enumerate(self.langs):
            self.places[i, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it leads: 0 no better than the next, 1 a perfect match alone."""
        own = ranked(*ngram_counts(text), self.size)
        if not len(own):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        places = self.places[:, at]
        distances = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(1)
        best = int(distances.argmin())
        second = np.delete(distances, best).min() if len(distances) > 1 else self.size * len(own)
        return self.langs[best], float((second - distances[best]) / second) if second else 0.0


def identify(documents: DataFrame, profiles: dict[str, np.ndarray], size: int = 400) -> DataFrame:
    """``documents`` with lang_pred and lang_score added (columns of these names are replaced).

    A null text, or one without a letter, is ``und`` with score 0, and so is every text if there are no profiles.
    Ties go to the first language in alphabetical order. The whole text counts, however long. Repeated rows are
    kept.
    """
    columns = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]
    plain = documents.select(columns)
    schema = plain.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Identifier(profiles, size) if profiles else None
        for batch in batches:
            found = [known.identify(text) if known else (UNKNOWN, 0.0) for text in batch.column("text").to_pylist()]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*columns, "lang_pred", "lang_score"])

    return plain.mapInArrow(predict, schema)


def held_out(modulus: int):
    """Whether a document is kept from learning: the remainder of its id's CRC-32 is 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from the two thirds that aren't held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out(3).alias("held_out"))
    profiles = language_profiles(documents.where(~F.col("held_out")))
    found = identify(documents.select("doc_id", "held_out", "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
