"""Time-series jobs over meter readings, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.functions.columns import conform
from tabsmith.operators import series as ts
from tabsmith.sources.tables import read_table

KEY = "meter_id"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


SERIES_FREQUENCY_COLUMNS = (
    "meter_id string, median_gap_sec double, frequency string, n_points bigint, period int, seasonal boolean"
)

# Frequency per meter from the median gap between distinct stamps with a reading.
_FREQ_CTE = """
st AS (SELECT DISTINCT meter_id, read_at FROM meter_readings WHERE reading IS NOT NULL),
g AS (SELECT meter_id, epoch_us(read_at) - epoch_us(lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at)) AS gap FROM st),
m AS (SELECT meter_id, quantile_cont(gap / 1e6, 0.5) AS median_gap_sec, count(*) AS n FROM g GROUP BY meter_id),
f AS (SELECT meter_id, median_gap_sec,
        CASE WHEN n < 2 OR median_gap_sec IS NULL THEN 'daily' WHEN median_gap_sec <= 7200 THEN 'hourly'
             WHEN median_gap_sec <= 172800 THEN 'daily' WHEN median_gap_sec <= 35 * 86400 THEN 'monthly' ELSE 'yearly' END AS frequency
      FROM m),
tr AS (SELECT r.*, f.frequency, date_trunc(CASE f.frequency WHEN 'hourly' THEN 'hour' WHEN 'daily' THEN 'day'
                                                             WHEN 'monthly' THEN 'month' ELSE 'year' END, r.read_at) AS ts
       FROM meter_readings r JOIN f ON r.meter_id = f.meter_id WHERE r.reading IS NOT NULL)
"""

SERIES_FREQUENCY_SQL = "WITH " + _FREQ_CTE + """,
p AS (SELECT meter_id, count(DISTINCT ts) AS n_points FROM tr GROUP BY meter_id)
SELECT f.meter_id, f.median_gap_sec, f.frequency, p.n_points::BIGINT AS n_points,
  (CASE f.frequency WHEN 'hourly' THEN 24 WHEN 'daily' THEN 7 WHEN 'monthly' THEN 12 ELSE 7 END)::INTEGER AS period,
  (p.n_points >= 14 AND p.n_points >= 2 * (CASE f.frequency WHEN 'hourly' THEN 24 WHEN 'daily' THEN 7 WHEN 'monthly' THEN 12 ELSE 7 END)) AS seasonal
FROM f JOIN p ON f.meter_id = p.meter_id
"""


def series_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: frequency inferred from the gaps between readings, and its seasonal period."""
    m = _readings(spark, data_dir)
    return conform(ts.frequency_table(m, KEY, "read_at", "reading"), SERIES_FREQUENCY_COLUMNS)


RESAMPLE_COLUMNS = "meter_id string, ts timestamp_ntz, value double, n bigint"

RESAMPLE_SQL = "WITH " + _FREQ_CTE + """
SELECT meter_id, ts, avg(reading) AS value, count(*)::BIGINT AS n FROM tr GROUP BY meter_id, ts
"""


def _resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _readings(spark, data_dir)
    return ts.resample(m, KEY, "read_at", "reading", ts.frequency_table(m, KEY, "read_at", "reading"))


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per meter and period at its inferred frequency; empty periods absent."""
    return conform(_resampled(spark, data_dir), RESAMPLE_COLUMNS)


LAG_FEATURES_COLUMNS = (
    "meter_id string, ts timestamp_ntz, value double, "
    + ", ".join(f"lag_{i} double" for i in range(1, 11))
    + ", roll_mean_3 double, roll_std_3 double, roll_mean_5 double, roll_std_5 double, roll_mean_7 double, "
    "roll_std_7 double, diff_1 double, diff_2 double"
)

LAG_FEATURES_SQL = (
    "WITH " + _FREQ_CTE + """, rs AS (SELECT meter_id, ts, avg(reading) AS value FROM tr GROUP BY meter_id, ts),
l AS (SELECT meter_id, ts, value, """
    + ", ".join(f"lag(value, {i}) OVER w AS lag_{i}" for i in range(1, 11))
    + ", "
    + ", ".join(
        f"CASE WHEN count(value) OVER (w ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) = {k} "
        f"THEN avg(value) OVER (w ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) END AS roll_mean_{k}, "
        f"CASE WHEN count(value) OVER (w ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) = {k} "
        f"THEN stddev_samp(value) OVER (w ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) END AS roll_std_{k}"
        for k in (3, 5, 7)
    )
    + """ FROM rs WINDOW w AS (PARTITION BY meter_id ORDER BY ts))
SELECT *, lag_1 - lag_2 AS diff_1, lag_1 - lag_3 AS diff_2 FROM l
WHERE """
    + " AND ".join(
        [f"lag_{i} IS NOT NULL" for i in range(1, 11)]
        + [f"roll_mean_{k} IS NOT NULL AND roll_std_{k} IS NOT NULL" for k in (3, 5, 7)]
    )
)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 1-10, trailing means and stds over 3, 5 and 7 points and shifted differences per meter."""
    return conform(ts.lag_features(_resampled(spark, data_dir), KEY), LAG_FEATURES_COLUMNS)


FORECAST_BASELINES_COLUMNS = "meter_id string, model string, n_test bigint, mae double, mse double, rmse double, mape double"

FORECAST_BASELINES_SQL = (
    "WITH " + _FREQ_CTE + """, rs AS (SELECT meter_id, ts, avg(reading) AS value FROM tr GROUP BY meter_id, ts),
sp AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS idx, floor(0.8 * count(*) OVER (PARTITION BY meter_id)) AS ntr FROM rs),
fc AS (SELECT meter_id, arg_max(value, idx) AS naive,
         avg(value) FILTER (WHERE ntr - idx + 1 <= 3) AS ma_3, avg(value) FILTER (WHERE ntr - idx + 1 <= 5) AS ma_5,
         avg(value) FILTER (WHERE ntr - idx + 1 <= 7) AS ma_7 FROM sp WHERE idx <= ntr GROUP BY meter_id),
te AS (SELECT meter_id, value AS actual FROM sp WHERE idx > ntr),
l AS (SELECT te.meter_id, u.model, te.actual, u.forecast FROM te JOIN fc ON te.meter_id = fc.meter_id,
      LATERAL (SELECT unnest(['naive', 'ma_3', 'ma_5', 'ma_7']) AS model, unnest([fc.naive, fc.ma_3, fc.ma_5, fc.ma_7]) AS forecast) u)
SELECT meter_id, model, count(*)::BIGINT AS n_test, avg(abs(actual - forecast)) AS mae, avg((actual - forecast) ^ 2) AS mse,
       sqrt(avg((actual - forecast) ^ 2)) AS rmse,
       100 * avg(abs(actual - forecast) / abs(actual)) FILTER (WHERE actual <> 0) AS mape
FROM l GROUP BY meter_id, model"""
)


def forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive and 3/5/7-point moving-average forecasts of each meter's held-out fifth, with errors."""
    split = ts.temporal_split(_resampled(spark, data_dir), KEY)
    return conform(ts.forecast_errors(ts.baseline_forecasts(split, KEY), KEY), FORECAST_BASELINES_COLUMNS)


DETECT_SERIES_COLUMNS = "table_name string, is_timeseries boolean, datetime_columns string, value_columns string, reason string"
TABLES = ["accounts", "purchases", "baskets", "meter_readings", "listings"]


def detect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables can be forecast, with their time columns and numeric columns."""
    rows = []
    for name in TABLES:
        times, values = ts.series_columns(read_table(spark, data_dir, name))
        reason = "no_datetime_column" if not times else "no_numeric_columns" if not values else None
        rows.append((name, reason is None, ", ".join(times), ", ".join(values), reason))
    return spark.createDataFrame(rows, DETECT_SERIES_COLUMNS)
