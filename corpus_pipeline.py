"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before kept, and the data
folder, and returns documents with the same columns; the last returns the pieces of packed sequences. ``run``
writes each step's result as a table that the next one reads, so a lost executor costs at most one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.llm import language, packing, quality, surrogates, text_dedup
from moneyflow.llm.storage import materialise, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on all labelled ones, finds more likely poor than good."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.learn(spark, docs, labels))
    return scored.where("quality_score >= 0.5").select(docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, and those clearly written in another one than they claim; fill in
    the language where none is given."""
    found = language.identify(docs, language.language_profiles(docs))
    other = F.coalesce((F.col("lang") != F.col("lang_pred")) & (F.col("lang_score") >= 0.2), F.lit(False))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & ~other)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that has 80 % of its runs of five words in common."""
    return text_dedup.one_of_each(spark, docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets."""
    return surrogates.pseudonymise(spark, docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, sf_dir), name)
    return docs
