"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.session import scratch_dir, ship_code

#: Most bytes of text handed to a Python worker at once.
BATCH_BYTES = 8 << 20


def prepared(spark: SparkSession) -> SparkSession:
    """Bound the memory of Python workers, and let them run this package's code."""
    ship_code()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written to the cluster's shared folder and read back.

    What follows neither repeats the work nor depends on the executors that did it.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def utf8(text: str | Column = "text") -> Column:
    """Text as bytes; null is empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def map_batches(frame: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply `work` to each Arrow batch; a batch it answers with None gives no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (made := work(batch)) is not None:
                yield made

    return frame.mapInArrow(run, schema)


def sampled(frame: DataFrame, label: str, rows: int, key: str = "doc_id") -> tuple[DataFrame, dict]:
    """About `rows` labelled rows, as many of each label, and the count of each label.

    A hash of the key picks the rows, so they are the same however the table is
    laid out.  The labels themselves must be few: their counts pass through the
    driver.
    """
    counts = {r[0]: r[1] for r in frame.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return frame.limit(0), counts
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / len(counts) / n))])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return frame.where(F.col(label).isNotNull() & (draw < F.element_at(share, F.col(label)))), counts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[DataFrame, float]:
    """Texts of about `rows` documents with a 0 or 1 label, and the log-odds of 1 among all labels.

    The picked labels are few enough to send to every executor, so the texts stay
    where they are.
    """
    picked, counts = sampled(labels.select("doc_id", F.col(label).alias("label")).where("label IN (0, 1)"), "label", rows)
    odds = math.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
    return docs.select("doc_id", utf8().alias("data")).join(F.broadcast(picked), "doc_id").select("data", "label"), odds
