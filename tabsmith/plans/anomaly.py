"""Anomaly jobs over listings, with reference SQL for the rule-based settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import conform
from tabsmith.operators import anomaly as an
from tabsmith.session import scratch_path
from tabsmith.sources.reports import write_csv
from tabsmith.sources.tables import read_table

# Listing columns the detectors look at.
ANOMALY_FEATURES = ["area_m2", "rooms", "floor", "year_built", "price", "lat", "lon"]
ANOMALY_COLUMNS = "listing_id bigint, method string, is_anomaly int, score double"

_COMPLETE = "SELECT * FROM listings WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in ANOMALY_FEATURES)


def _stats_sql() -> str:
    parts = []
    for f in ANOMALY_FEATURES:
        parts.append(
            f"quantile_cont({f}, 0.25) AS q1_{f}, quantile_cont({f}, 0.75) AS q3_{f}, avg({f}) AS m_{f}, "
            f"stddev_pop({f}) AS s_{f}, quantile_cont({f}, 0.5) AS md_{f}"
        )
    return "SELECT " + ", ".join(parts) + " FROM d"


def _mad_sql() -> str:
    return "SELECT " + ", ".join(f"quantile_cont(abs({f} - md_{f}), 0.5) AS mad_{f}" for f in ANOMALY_FEATURES) + " FROM d, st"


def _iqr_score(m: float) -> tuple[str, str]:
    dist, flags = [], []
    for f in ANOMALY_FEATURES:
        lo = f"(q1_{f} - {m} * (q3_{f} - q1_{f}))"
        hi = f"(q3_{f} + {m} * (q3_{f} - q1_{f}))"
        d = f"(CASE WHEN {f} < {lo} THEN {lo} - {f} WHEN {f} > {hi} THEN {f} - {hi} ELSE 0 END)"
        dist.append(f"(CASE WHEN q3_{f} - q1_{f} > 0 THEN {d} / (q3_{f} - q1_{f}) ELSE {d} END)")
        flags.append(f"({f} < {lo} OR {f} > {hi})")
    return "greatest(" + ", ".join(dist) + ")", "(" + " OR ".join(flags) + ")::INTEGER"


def _z_score() -> str:
    return "greatest(" + ", ".join(f"(CASE WHEN s_{f} > 0 THEN abs(({f} - m_{f}) / s_{f}) ELSE 0 END)" for f in ANOMALY_FEATURES) + ")"


def _mz_score() -> str:
    return "greatest(0, " + ", ".join(
        f"(CASE WHEN mad_{f} > 0 THEN abs(0.6745 * ({f} - md_{f}) / mad_{f}) ELSE 0 END)" for f in ANOMALY_FEATURES
    ) + ")"


_BASE = f"WITH d AS ({_COMPLETE}), st AS ({_stats_sql()}), md AS ({_mad_sql()}), sc AS (SELECT listing_id, " + ", ".join(
    [
        f"{_iqr_score(1.5)[0]} AS s_iqr15, {_iqr_score(1.5)[1]} AS f_iqr15",
        f"{_iqr_score(2.0)[0]} AS s_iqr20, {_iqr_score(2.0)[1]} AS f_iqr20",
        f"{_z_score()} AS s_z",
        f"{_mz_score()} AS s_mz",
    ]
) + " FROM d, st, md)"

ANOMALY_IQR_SQL = _BASE + """
SELECT listing_id, 'iqr_1.5' AS method, f_iqr15 AS is_anomaly, s_iqr15 AS score FROM sc
UNION ALL SELECT listing_id, 'iqr_2.0', f_iqr20, s_iqr20 FROM sc
"""

ANOMALY_ZSCORE_SQL = _BASE + """
SELECT listing_id, 'zscore_3.0' AS method, (s_z > 3.0)::INTEGER AS is_anomaly, s_z AS score FROM sc
UNION ALL SELECT listing_id, 'zscore_2.5', (s_z > 2.5)::INTEGER, s_z FROM sc
"""

ANOMALY_MODIFIED_ZSCORE_SQL = _BASE + """
SELECT listing_id, 'modified_zscore' AS method, (s_mz > 3.5)::INTEGER AS is_anomaly, s_mz AS score FROM sc
"""

_ALL_LONG = (
    "(" + ANOMALY_IQR_SQL + ") UNION ALL (" + ANOMALY_ZSCORE_SQL + ") UNION ALL (" + ANOMALY_MODIFIED_ZSCORE_SQL + ")"
)

ANOMALY_CONSENSUS_SQL = (
    "WITH l AS (" + _ALL_LONG + """)
SELECT listing_id, count(*)::INTEGER AS votes, list_sort(list(method)) AS methods FROM l WHERE is_anomaly = 1
GROUP BY listing_id HAVING count(*) >= 2"""
)

ANOMALY_COMPARISON_SQL = (
    "WITH l AS (" + _ALL_LONG + f"""), n AS (SELECT count(*) AS n FROM ({_COMPLETE}))
SELECT method, sum(is_anomaly)::BIGINT AS n_anomalies, round(100.0 * sum(is_anomaly) / any_value(n.n), 2) AS pct_anomalies,
       NULL::VARCHAR AS error FROM l, n GROUP BY method"""
)

ANOMALY_FLAGS_SQL = (
    "WITH l AS (" + _ALL_LONG + f"""), d AS ({_COMPLETE})
SELECT d.listing_id, d.area_m2, d.rooms, d.floor, d.year_built, d.price, d.lat, d.lon,
  max(is_anomaly) FILTER (WHERE method = 'iqr_1.5') AS anomaly_iqr_1_5,
  max(is_anomaly) FILTER (WHERE method = 'iqr_2.0') AS anomaly_iqr_2_0,
  max(is_anomaly) FILTER (WHERE method = 'zscore_3.0') AS anomaly_zscore_3_0,
  max(is_anomaly) FILTER (WHERE method = 'zscore_2.5') AS anomaly_zscore_2_5,
  max(is_anomaly) FILTER (WHERE method = 'modified_zscore') AS anomaly_modified_zscore
FROM d JOIN l ON d.listing_id = l.listing_id GROUP BY ALL"""
)


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.rule_scores(read_table(spark, data_dir, "listings"), "listing_id", ANOMALY_FEATURES)


def anomaly_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with any feature outside its IQR fences, at multipliers 1.5 and 2.0."""
    return conform(an.to_long(_wide(spark, data_dir), "listing_id", ["iqr_1.5", "iqr_2.0"]), ANOMALY_COLUMNS)


def anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose largest absolute z-score (population std) exceeds 3.0 or 2.5."""
    return conform(an.to_long(_wide(spark, data_dir), "listing_id", ["zscore_3.0", "zscore_2.5"]), ANOMALY_COLUMNS)


def anomaly_modified_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose largest median-based modified z-score exceeds 3.5."""
    return conform(an.to_long(_wide(spark, data_dir), "listing_id", ["modified_zscore"]), ANOMALY_COLUMNS)


def _exact_long(spark, data_dir) -> DataFrame:
    return an.to_long(_wide(spark, data_dir), "listing_id")


ANOMALY_CONSENSUS_COLUMNS = "listing_id bigint, votes int, methods array<string>"


def anomaly_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings flagged by at least two of the five rule-based settings."""
    return conform(an.consensus(_exact_long(spark, data_dir), "listing_id", len(an.EXACT_METHODS)), ANOMALY_CONSENSUS_COLUMNS)


ANOMALY_COMPARISON_COLUMNS = "method string, n_anomalies bigint, pct_anomalies double, error string"


def anomaly_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Anomalies found by each rule-based setting, ascending; written with the consensus list.

    A setting that fails keeps a row with its error.
    """
    long = _exact_long(spark, data_dir).cache()
    detectors = {m: lambda m=m: long.filter(F.col("method") == m) for m in an.EXACT_METHODS}
    compared = an.compare_detectors(detectors, long.select("listing_id").distinct().count())
    out = spark.createDataFrame(compared, ANOMALY_COMPARISON_COLUMNS)
    out_dir = out_dir or scratch_path(spark, "anomaly_comparison")
    write_csv(out, out_dir, "anomaly_comparison")
    write_csv(an.consensus(long, "listing_id", len(an.EXACT_METHODS)), out_dir, "anomaly_consensus")
    return out


ANOMALY_FLAGS_COLUMNS = (
    "listing_id bigint, area_m2 double, rooms int, floor int, year_built int, price double, lat double, lon double, "
    "anomaly_iqr_1_5 int, anomaly_iqr_2_0 int, anomaly_zscore_3_0 int, anomaly_zscore_2_5 int, anomaly_modified_zscore int"
)


def anomaly_flags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete listings with their features and one 0/1 column per rule-based setting."""
    lst = read_table(spark, data_dir, "listings")
    wide = _wide(spark, data_dir)
    flags = wide.select(
        "listing_id", *[F.col("flag_" + m.replace(".", "_")).alias("anomaly_" + m.replace(".", "_")) for m in an.EXACT_METHODS]
    )
    out = conform(lst.join(flags, "listing_id"), ANOMALY_FLAGS_COLUMNS)
    out_dir = out_dir or scratch_path(spark, "anomaly_flags")
    write_csv(out, out_dir, "anomaly_flags")
    return out


# ------------------------------------------------------------- learned detectors


def _complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    from tabsmith.operators.importance import complete_rows

    return complete_rows(read_table(spark, data_dir, "listings"), ANOMALY_FEATURES)


def _cuts(scores: DataFrame, shares: dict[str, float], key: str = "listing_id") -> DataFrame:
    parts = [an.percentile_flags(scores, share, method, key) for method, share in shares.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def anomaly_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores of complete listings (100 trees, 256-row samples), top 1%, 5%, 10% flagged."""
    from tabsmith.operators.forest import isolation_scores

    scores = isolation_scores(_complete_listings(spark, data_dir), "listing_id", ANOMALY_FEATURES).cache()
    return conform(_cuts(scores, {"iforest_1": 0.01, "iforest_5": 0.05, "iforest_10": 0.10}), ANOMALY_COLUMNS)


def anomaly_elliptic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust-covariance Mahalanobis distance of complete listings, the 5% furthest flagged."""
    from tabsmith.operators.forest import robust_distances
    from tabsmith.operators import linear as lin

    lst = _complete_listings(spark, data_dir)
    z = lin.standardized(lst, lin.standardize_params(lst, ANOMALY_FEATURES), ["listing_id"])
    scores = robust_distances(z, "listing_id", ANOMALY_FEATURES).cache()
    return conform(_cuts(scores, {"elliptic_envelope": 0.05}), ANOMALY_COLUMNS)


def anomaly_one_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel boundary around complete listings (RBF, gamma 1/p, mean similarity to all of them); about 5% outside."""
    from tabsmith.operators.forest import kernel_boundary_scores

    scores = kernel_boundary_scores(_complete_listings(spark, data_dir), "listing_id", ANOMALY_FEATURES).cache()
    return conform(_cuts(scores, {"one_class_kernel": 0.05}), ANOMALY_COLUMNS)
