"""Streaming jobs: run a stream over the available rows and return its result table.

Each run writes under a fresh folder of the shared checkpoint directory, so
runs never collide; a caller that wants a long-lived stream uses
``tabsmith.streaming`` directly with its own output and checkpoint paths.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabsmith.functions.columns import conform
from tabsmith.session import scratch_path
from tabsmith.sources.tables import read_table
from tabsmith.streaming import meters, purchases

STREAM_METERS_COLUMNS = "meter_id string, hour timestamp_ntz, value double, n bigint"

STREAM_METERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM meter_readings WHERE reading IS NOT NULL)
SELECT meter_id, date_trunc('hour', read_at) AS hour, avg(reading) AS value, count(*)::BIGINT AS n FROM r GROUP BY ALL
"""


def stream_resample_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean reading per meter, maintained by a stream over the readings."""
    base = scratch_path(spark, "meter-hours")
    query = meters.start_hourly_means(spark, data_dir, os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return conform(meters.hourly_table(spark, os.path.join(base, "table")), STREAM_METERS_COLUMNS)


STREAM_PURCHASES_COLUMNS = "purchase_id bigint, account_id bigint, purchased_at timestamp_ntz, total double, is_outlier int"

STREAM_PURCHASES_SQL = """
WITH d AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
f AS (SELECT quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM d WHERE total IS NOT NULL)
SELECT purchase_id, account_id, purchased_at, total,
       (CASE WHEN total IS NOT NULL AND (total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1)) THEN 1 ELSE 0 END)::INTEGER AS is_outlier
FROM d, f
"""


def stream_purchase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases flagged against fixed IQR fences as they arrive, replays emitted once."""
    fences = purchases.fit_fences(read_table(spark, data_dir, "purchases"))
    base = scratch_path(spark, "purchase-flags")
    out = os.path.join(base, "table")
    query = purchases.start_purchase_flags(spark, data_dir, out, os.path.join(base, "checkpoint"), fences)
    query.awaitTermination()
    return conform(spark.read.parquet(out), STREAM_PURCHASES_COLUMNS)
