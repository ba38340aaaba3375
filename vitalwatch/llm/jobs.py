"""Ready-made corpus jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm import decontaminate, languages, licenses, packing, quality, rules, search, simhash, substrings, suffixes, toxicity, warc
from vitalwatch.session import scratch_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept back from learning: one part in `parts`, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs, kept_back = table(spark, tables_dir, "documents"), held_out(4, 2)
    model = languages.fit_languages(spark, docs.where(~kept_back))
    found = languages.predict_languages(spark, docs.select("doc_id", "text"), model)
    return found.select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs, kept_back = table(spark, tables_dir, "documents").select("doc_id", "text"), held_out(5, 0)
    model = toxicity.fit_toxicity(spark, docs, table(spark, tables_dir, "labels").where(~kept_back))
    found = toxicity.score_toxicity(spark, docs, model)
    return found.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    docs, kept_back = table(spark, tables_dir, "documents").select("doc_id", "text"), held_out(3, 1)
    model = quality.fit_quality(spark, docs, table(spark, tables_dir, "labels").where(~kept_back))
    found = quality.score_quality(spark, docs, model)
    return found.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat a 20-word passage, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    done = substrings.remove_repeated_passages(spark, docs, keep_layout=False)
    return done.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes lie in 400-byte strings found elsewhere, a digest of the rest, and the rest.

    In `text`, what is left of a character that a cut went through becomes a replacement character.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    done = suffixes.remove_repeated_strings(spark, docs)
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(spark, table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return decontaminate.benchmark_leaks(spark, table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def warc_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to archives that store each payload once, as the archives then read."""
    pages = table(spark, tables_dir, "pages")
    path = scratch_dir(spark, "archives")
    warc.write_archives(spark, pages, path)
    found = warc.read_archives(spark, path, pages.schema["page_id"].dataType.simpleString())
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it keeps to what is usual for its kind."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return rules.apply_rules(spark, docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(spark, table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    docs, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    return search.top_documents(spark, docs, items)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and where the best-known phrases stand.

    The score is the chance that a detection is right, each one taken as independent
    evidence.
    """
    found = licenses.find_licenses(spark, table(spark, tables_dir, "documents"))
    base, every = F.filter("detections", lambda d: d["base"]), F.col("detections")
    starts, strengths = F.transform(base, lambda d: d["first_word"]), F.transform(every, lambda d: d["strength"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(every).alias("labels"),
        (1 - F.aggregate(strengths, F.lit(1.0), lambda left, s: left * (1 - s))).alias("score"),
    )
