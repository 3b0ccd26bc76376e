"""Writing result tables: CSV with a header and JSON lines.

A job that writes replaces its earlier output in the target folder
(``mode("overwrite")``); set-valued cells are joined as text for CSV and kept
as arrays for JSON.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.functions.columns import col


def join_sets(df: DataFrame, sep: str = ", ") -> DataFrame:
    """Turn every array column into text: sorted elements joined by ``sep``."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            out.append(F.array_join(F.array_sort(col(f.name).cast("array<string>")), sep).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, out_dir: str, name: str) -> str:
    path = os.path.join(out_dir, name)
    (
        join_sets(df).write.mode("overwrite").option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    return path


def write_report(df: DataFrame, out_dir: str, name: str) -> str:
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").json(path)
    return path
