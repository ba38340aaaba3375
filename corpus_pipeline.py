"""From raw documents to packed training sequences, as a chain of stages.

Each stage takes the session, the documents the previous one kept, and the folder
of tables; its result is written as Parquet and read back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm import decontaminate, packing, quality, simhash, substrings
from vitalwatch.llm.frames import stored
from vitalwatch.llm.jobs import table

#: Shorter benchmark items are everyday phrases, which clean documents hold too.
LEAST_ITEM_WORDS = 5


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on all quality labels, finds good."""
    model = quality.fit_quality(spark, docs, table(spark, tables_dir, "labels"))
    return quality.score_quality(spark, docs, model).where("score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.keep_one_of_each(spark, docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 20-word passages that an earlier one has."""
    done = substrings.remove_repeated_passages(spark, docs)
    return done.select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of five words or more."""
    return decontaminate.drop_leaking(spark, docs, table(spark, tables_dir, "benchmark"), least_words=LEAST_ITEM_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("simhash near-dedup", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
