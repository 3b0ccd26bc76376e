"""Outlier flags on purchases as they arrive.

Fences are fitted once on the batch table (IQR of ``total`` over distinct
purchases).  The stream drops replayed purchases by ``purchase_id``, however late
they or their copies arrive, and appends flagged rows to a Parquet file sink whose
commit log and the query checkpoint make a restart neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators.quantiles import exact_quantiles
from tabsmith.sources.tables import stream_table
from tabsmith.streaming.states import states_on_disk


def fit_fences(purchases: DataFrame, multiplier: float = 1.5) -> tuple[float, float]:
    distinct = purchases.dropDuplicates(["purchase_id"]).filter(F.col("total").isNotNull())
    q = exact_quantiles(distinct, {"total": F.col("total")}, [0.25, 0.75])["total"]
    iqr = q[1] - q[0]
    return q[0] - multiplier * iqr, q[1] + multiplier * iqr


def flag(df: DataFrame, lo: float, hi: float) -> DataFrame:
    t = F.col("total")
    return df.select(
        "purchase_id",
        "account_id",
        "purchased_at",
        "total",
        F.when(t.isNotNull() & ((t < F.lit(lo)) | (t > F.lit(hi))), 1).otherwise(0).alias("is_outlier"),
    )


def start_purchase_flags(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, fences: tuple[float, float], once: bool = True
):
    deduped = stream_table(spark, source_dir, "purchases").dropDuplicates(["purchase_id"])
    writer = (
        flag(deduped, *fences)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    with states_on_disk(spark):
        return writer.start()
