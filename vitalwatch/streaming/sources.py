"""Folders of arriving reading files as streams.

Files are taken oldest first (by modification time), ``files_per_batch``
per micro-batch, each exactly once; the source's progress lives in the
query's checkpoint, so a restarted query resumes after the last file it
committed.

A backlog can be taken faster: with ``catch_up``, a micro-batch holds that many times as
many files, and readings are still judged late as if it did not (see ``backlog``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitalwatch.schemas import HEART_RATE_RULE, READING_SCHEMA, WINDOW_SCHEMA, AlertRule
from vitalwatch.session import configure_streaming
from vitalwatch.sources import csv_feed
from vitalwatch.streaming.backlog import judged_by_file
from vitalwatch.streaming.sinks import CSV_OPTIONS

# Typed reading files carry the ten columns and the name of the delivered file.
STREAM_READING_SCHEMA = StructType([*READING_SCHEMA.fields, StructField("source_file", StringType(), True)])
# Stored windows may carry the writer's micro-batch id.
STORED_WINDOW_SCHEMA = StructType([*WINDOW_SCHEMA.fields, StructField("batch_id", LongType(), True)])


def _reader(spark: SparkSession, files_per_batch: int):
    return (
        spark.readStream.option("maxFilesPerTrigger", str(files_per_batch))
        .option("latestFirst", "false")
        # Gateways deliver into subfolders of their own.
        .option("recursiveFileLookup", "true")
        # Staged backfills may carry old modification times; never skip them.
        .option("maxFileAge", "36500d")
    )


def _arrived() -> Column:
    return F.col("_metadata.file_modification_time").alias("_arrived")


def _table_reader(spark: SparkSession):
    """Reads what a folder holds now as ``_reader`` does."""
    return spark.read.option("recursiveFileLookup", "true")


def watch_readings(
    spark: SparkSession, folder: str, files_per_batch: int = 1, fmt: str = "parquet", schema=STREAM_READING_SCHEMA,
    catch_up: int = 1, rule: AlertRule = HEART_RATE_RULE,
) -> DataFrame:
    """Typed readings from a folder of Parquet (or header CSV) files, subfolders included.

    Files without a ``source_file`` column get their own name there: that of a
    ``source_file=`` folder, or else the path under ``folder``.
    """
    configure_streaming(spark)

    def load(reader) -> DataFrame:
        reader = reader.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", "true").option("escape", '"')
        return reader.format(fmt).load(folder)

    files = load(_reader(spark, files_per_batch * catch_up))
    path = F.col("_metadata.file_path")
    if catch_up > 1:
        waiting = load(_table_reader(spark)).select(rule.time, path.alias("_file"), _arrived())
        files = judged_by_file(files.select("*", path.alias("_file")), waiting, files_per_batch, rule)
        path = F.col("_file")
    if "source_file" in files.columns:
        files = files.withColumn("source_file", F.coalesce("source_file", csv_feed.source_name(path, folder)))
    return files.drop("_file")


def watch_feed_csv(
    spark: SparkSession, folder: str, files_per_batch: int = 1, catch_up: int = 1, rule: AlertRule = HEART_RATE_RULE
) -> DataFrame:
    """Delivered CSV files parsed permissively, with ``source_file`` and ``line_no``.

    Each file is read whole (never split) and cut into numbered lines; the
    line parser is the batch one.  ``source_file`` is the file's path under
    ``folder``, or a ``source_file=`` partition directory when the folder
    is laid out that way.
    """
    configure_streaming(spark)

    def load(reader) -> DataFrame:
        path = F.col("_metadata.file_path")
        return reader.text(folder, wholetext=True).select("value", csv_feed.source_name(path, folder).alias("source_file"), path.alias("_file"), _arrived())

    files, keep = load(_reader(spark, files_per_batch * catch_up)), ()
    if catch_up > 1:
        origin = ("_file", "_arrived")
        waiting = csv_feed.parse_lines(csv_feed.file_lines(load(_table_reader(spark)), keep=origin), keep=origin)
        files, keep = judged_by_file(files, waiting, files_per_batch, rule), ("closed_until",)
    return csv_feed.parse_lines(csv_feed.file_lines(files, keep=keep), keep=keep)


def watch_windows(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, fmt: str = "csv", with_batch_id: bool = False
) -> DataFrame:
    """Stored closed windows (as the windowing stage writes them) as a stream."""
    configure_streaming(spark)
    reader = spark.readStream.schema(STORED_WINDOW_SCHEMA if with_batch_id else WINDOW_SCHEMA).option("latestFirst", "false").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(fmt).load(folder)
