"""Hourly meter means maintained from readings as they arrive.

The stream drops exact repeats, however late a reading arrives, then each
micro-batch appends its per-(meter, hour)
partial sums to ``<out>/partials/epoch=<id>``.  Writing a batch overwrites its
own epoch folder, so a batch replayed after a restart replaces rather than
duplicates its rows, and the checkpoint records which batches are done.  The
hourly table is the sum of partials per (meter, hour) -- a grouped read that
reflects every window as it changes.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.sources.tables import stream_table
from tabsmith.streaming.states import states_on_disk


def start_hourly_means(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True
):
    """Start the stream; with ``once`` it processes what is available and stops."""
    deduped = stream_table(spark, source_dir, "meter_readings").filter(F.col("reading").isNotNull()).dropDuplicates()
    partials_dir = os.path.join(out_dir, "partials")

    def write_partials(batch: DataFrame, epoch_id: int) -> None:
        part = batch.groupBy("meter_id", F.date_trunc("hour", "read_at").alias("hour")).agg(
            F.sum("reading").alias("total"), F.count(F.lit(1)).alias("n")
        )
        part.write.mode("overwrite").parquet(os.path.join(partials_dir, f"epoch={epoch_id}"))

    writer = deduped.writeStream.foreachBatch(write_partials).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    with states_on_disk(spark):
        return writer.start()


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hourly means: ``(meter_id, hour, value, n)`` summed over all partials."""
    try:
        p = spark.read.parquet(os.path.join(out_dir, "partials"))
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], "meter_id string, hour timestamp_ntz, value double, n bigint")
    return p.groupBy("meter_id", "hour").agg(
        (F.sum("total") / F.sum("n")).alias("value"), F.sum("n").cast("long").alias("n")
    )


def batch_hourly_means(readings: DataFrame) -> DataFrame:
    """The same result computed in one batch: non-null readings, exact repeats once."""
    rows = readings.filter(F.col("reading").isNotNull()).dropDuplicates()
    return rows.groupBy("meter_id", F.date_trunc("hour", "read_at").alias("hour")).agg(
        F.avg("reading").alias("value"), F.count(F.lit(1)).cast("long").alias("n")
    )
