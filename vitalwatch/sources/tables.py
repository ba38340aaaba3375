"""Access to the Parquet tables a job reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitalwatch.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` here keeps the scan's ReadSchema narrow."""
    configure(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
