"""Reading named tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` lazily; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, one file or a folder of them, in the order in which the files were written."""
    schema = read_table(spark, folder, name).schema
    # Streams take a plain path for a folder, but a pattern for either.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", 64 << 20).parquet(os.path.join(folder, f"{{{name}}}.parquet"))
