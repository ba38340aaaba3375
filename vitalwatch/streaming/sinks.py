"""Streaming sinks: closed windows to files, alerts per micro-batch, console views.

Alert files are written from ``foreachBatch`` into one ``batch_id=<n>``
folder per micro-batch, replacing that folder.  A micro-batch that Spark
runs again after a failure therefore rewrites the same rows instead of
adding copies, and an empty micro-batch writes nothing.  Each batch is
persisted once and fanned out to the console and the files, so the
stateful work behind it runs once.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from vitalwatch.schemas import RENDERED_SCHEMA, WINDOW_SCHEMA

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# One set of options for writers and readers of window and alert files.
CSV_OPTIONS = {"header": "true", "escape": '"', "timestampFormat": CSV_TIME_FORMAT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

ROWS_PER_FILE = 100_000


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def fan_out(*writers):
    """A ``foreachBatch`` function that computes each micro-batch once, whole, for several others."""

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for writer in writers:
                writer(kept, batch_id)
        finally:
            kept.unpersist()

    return write


def batch_writer(out_dir: str, console_rows: int | None = None, fmt: str = "csv", title: str | None = None, choose=lambda batch: batch):
    """As ``batch_files``, of the rows that ``choose`` picks from a batch that ``fan_out`` keeps."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = choose(batch)
        if not (count := rows.count()):
            return
        target = os.path.join(out_dir, f"batch_id={batch_id}")
        if console_rows:
            print(f"-------- {title or 'batch'} {batch_id} --------")
            rows.show(console_rows, truncate=False)
            if count > console_rows:
                print(f"{count} rows in this batch, {console_rows} shown; all of them are in {target}")
        # Small micro-batches would otherwise leave a tiny file for each state partition.
        writer = rows.coalesce(1 + count // ROWS_PER_FILE).write.mode("overwrite")
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(target)
        else:
            writer.format(fmt).save(target)

    return write


def batch_files(out_dir: str, console_rows: int | None = None, fmt: str = "csv", title: str | None = None):
    """A ``foreachBatch`` function: print up to ``console_rows`` rows and write the
    batch to ``out_dir/batch_id=<n>`` when it is not empty.

    A batch with more rows than are shown says how many and where they are."""
    return fan_out(batch_writer(out_dir, console_rows, fmt, title))


def read_batch_files(spark: SparkSession, out_dir: str, schema=RENDERED_SCHEMA, fmt: str = "csv") -> DataFrame:
    """Everything written by ``batch_files``, with its ``batch_id``; empty before the first write."""
    try:
        if fmt == "csv":
            return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(out_dir)
        return spark.read.format(fmt).load(out_dir)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType(), True)]))


def windows_to_files(windows: DataFrame, out_dir: str, checkpoint: str, name: str | None = None, trigger=None):
    """Append each closed window once to a CSV folder (file sink, exactly once)."""
    writer = (
        windows.writeStream.outputMode("append")
        .format("csv")
        .options(**CSV_OPTIONS)
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return (trigger(writer) if trigger else writer).start()


def read_window_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed windows, written by ``windows_to_files`` or one folder per micro-batch."""
    return read_batch_files(spark, out_dir, WINDOW_SCHEMA).select(WINDOW_SCHEMA.fieldNames())


def console(stream: DataFrame, checkpoint: str, mode: str = "append", rows: int = 20, name: str | None = None, trigger=None):
    """Print each micro-batch, untruncated.

    Spark's own console sink sends every row to the driver to print the first few.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        # Counting takes in every state partition; printing alone would leave some out.
        count = batch.count()
        print(f"-------- {name or 'batch'} {batch_id}: {count} rows --------")
        batch.show(rows, truncate=False)

    writer = stream.writeStream.outputMode(mode).foreachBatch(fan_out(show)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return (trigger(writer) if trigger else writer).start()
