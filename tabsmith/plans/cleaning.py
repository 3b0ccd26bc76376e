"""Cleaning jobs over accounts, listings and meter readings, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import col, conform
from tabsmith.operators import cleaning as cl
from tabsmith.operators.profiling import infer_roles
from tabsmith.plans.profiling import ROLES_SQL_TEMPLATE
from tabsmith.session import scratch_path
from tabsmith.sources.reports import write_csv
from tabsmith.sources.tables import read_table

# Listing columns that describe a flat (numeric features, no key, no target).
LISTING_FEATURES = ["lat", "lon", "area_m2", "rooms", "floor", "year_built"]


def _roles(df: DataFrame) -> dict[str, str]:
    return {r["column"]: r["role"] for r in infer_roles(df).select("column", "role").collect()}


# ------------------------------------------------------------ drop_high_missing

DROP_HIGH_MISSING_COLUMNS = "column string, missing_share double, dropped boolean"

DROP_HIGH_MISSING_SQL = """
WITH t AS (SELECT COLUMNS(*)::VARCHAR FROM accounts),
u AS (SELECT col, count(*) AS n, count(val) AS nn FROM t UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(*))) GROUP BY col),
meta AS (SELECT column_name AS col, ordinal_position AS pos FROM information_schema.columns WHERE table_name = 'accounts')
SELECT meta.col AS "column", round((n - nn) / n, 6) AS missing_share,
       ((n - nn) / n > 0.7 AND meta.col <> 'churned') AS dropped
FROM meta JOIN u ON meta.col = u.col ORDER BY pos
"""


def drop_high_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of accounts whose null share is strictly above 0.7 (the target churned kept)."""
    rep = cl.missing_report(read_table(spark, data_dir, "accounts"), 0.7, "churned").orderBy("position")
    return conform(rep, DROP_HIGH_MISSING_COLUMNS)


# ------------------------------------------------------------ datetime_features

DATETIME_FEATURES_COLUMNS = (
    "account_id bigint, signup_year int, signup_month int, signup_day int, signup_dayofweek int, signup_is_weekend int"
)

DATETIME_FEATURES_SQL = """
WITH p AS (SELECT account_id, coalesce(try_strptime(signup, '%Y-%m-%d'), try_strptime(signup, '%d/%m/%Y')) AS ts FROM accounts)
SELECT account_id, year(ts)::INTEGER AS signup_year, month(ts)::INTEGER AS signup_month, day(ts)::INTEGER AS signup_day,
       (isodow(ts) - 1)::INTEGER AS signup_dayofweek, (CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END)::INTEGER AS signup_is_weekend
FROM p
"""


def datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts of accounts.signup (ISO dates, then day/month/year), the source dropped."""
    acc = read_table(spark, data_dir, "accounts").select("account_id", "signup")
    out = cl.datetime_features(acc, "signup", ["yyyy-MM-dd", "dd/MM/yyyy"])
    spec = DATETIME_FEATURES_COLUMNS + (", signup_hour int" if "signup_hour" in out.columns else "")
    return conform(out, spec)


# ----------------------------------------------------- impute_mean_median_mode

IMPUTE_COLUMNS = "column string, role string, null_count bigint, mean_fill double, median_fill double, mode_fill string"

IMPUTE_SQL = """
WITH r AS ({roles}),
t AS (SELECT COLUMNS(*)::VARCHAR FROM accounts),
u AS (SELECT col, val FROM t UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(*)))),
nulls AS (SELECT col, count(*) - count(val) AS null_count FROM u GROUP BY col),
c AS (SELECT u.col, u.val, count(*) AS cnt,
             CASE WHEN r.dtype IN ('BIGINT','INTEGER','DOUBLE') THEN try_cast(u.val AS DOUBLE) END AS num
      FROM u JOIN r ON u.col = r."column" WHERE u.val IS NOT NULL GROUP BY u.col, u.val, r.dtype),
m AS (SELECT col, val FROM (SELECT col, val, row_number() OVER (PARTITION BY col ORDER BY cnt DESC, num ASC NULLS LAST, encode(val) ASC) AS rk FROM c) WHERE rk = 1),
nv AS (SELECT col, x FROM (SELECT COLUMNS(lambda c: c IN ('account_id','rating','age','income','tenure_months','support_calls','monthly_fee','referral_score'))::DOUBLE FROM accounts)
       UNPIVOT (x FOR col IN (COLUMNS(*)))),
st AS (SELECT col, avg(x) AS mean, quantile_cont(x, 0.5) AS median FROM nv GROUP BY col)
SELECT r."column", r.role, nulls.null_count::BIGINT AS null_count,
       CASE WHEN r.role = 'numeric' THEN st.mean END AS mean_fill,
       CASE WHEN r.role = 'numeric' THEN st.median END AS median_fill,
       coalesce(m.val, CASE WHEN r.dtype IN ('BIGINT','INTEGER','DOUBLE') THEN '0' ELSE 'Unknown' END) AS mode_fill
FROM r JOIN nulls ON r."column" = nulls.col LEFT JOIN m ON r."column" = m.col LEFT JOIN st ON r."column" = st.col
WHERE nulls.null_count > 0 AND r."column" <> 'account_id'
ORDER BY r.pos
""".replace("{roles}", ROLES_SQL_TEMPLATE.format(table="accounts"))


def impute_mean_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values (mean, median, mode) of every accounts column that has nulls."""
    acc = read_table(spark, data_dir, "accounts")
    columns = [c for c in acc.columns if c != "account_id"]
    fills = cl.fill_values(acc, columns, _roles(acc)).filter(F.col("null_count") > 0).orderBy("position")
    return conform(fills, IMPUTE_COLUMNS)


# ---------------------------------------------------------- impute_ffill_bfill

FFILL_COLUMNS = "meter_id string, read_at timestamp_ntz, received_at timestamp_ntz, reading double, filled_reading double"

FFILL_SQL = """
SELECT meter_id, read_at, received_at, reading,
  coalesce(reading,
    last_value(reading IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY read_at, received_at, reading NULLS FIRST
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(reading IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY read_at, received_at, reading NULLS FIRST
                                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled_reading
FROM meter_readings
"""


def impute_ffill_bfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null readings filled from the previous reading of the same meter, else the next one."""
    m = read_table(spark, data_dir, "meter_readings").select("meter_id", "read_at", "received_at", "reading")
    out = cl.ffill_bfill(m, "meter_id", ["read_at", "received_at", "reading"], "reading", "read_at", out="filled_reading")
    return conform(out, FFILL_COLUMNS)


# --------------------------------------------------------------- outlier_bounds

OUTLIER_BOUNDS_COLUMNS = (
    "column string, q1 double, q3 double, iqr_lower double, iqr_upper double, iqr_outliers bigint, "
    "z_lower double, z_upper double, z_outliers bigint"
)

# Numeric listing columns as (column, value) pairs, restricted to a role.
_LISTING_NUMERIC_LONG = """
nv AS (SELECT rid, col, x FROM
  (SELECT listing_id AS rid, COLUMNS(lambda c: c IN ('listing_id','lat','lon','area_m2','rooms','floor','year_built','price'))::DOUBLE FROM listings)
  UNPIVOT (x FOR col IN (COLUMNS(lambda c: c <> 'rid'))))
"""

OUTLIER_BOUNDS_SQL = """
WITH r AS ({roles}),
""" + _LISTING_NUMERIC_LONG + """,
v AS (SELECT nv.* FROM nv JOIN r ON nv.col = r."column" WHERE r.role = 'numeric' AND r."column" <> 'price'),
s AS (SELECT col, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, avg(x) AS mean, stddev_samp(x) AS sd FROM v GROUP BY col),
b AS (SELECT col, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi,
             CASE WHEN sd > 0 THEN mean - 3 * sd END AS zl, CASE WHEN sd > 0 THEN mean + 3 * sd END AS zu FROM s)
SELECT b.col AS "column", q1, q3, lo AS iqr_lower, hi AS iqr_upper,
       count(*) FILTER (WHERE v.x < lo OR v.x > hi)::BIGINT AS iqr_outliers, zl AS z_lower, zu AS z_upper,
       count(*) FILTER (WHERE v.x < zl OR v.x > zu)::BIGINT AS z_outliers
FROM b JOIN v ON b.col = v.col GROUP BY ALL
"""
OUTLIER_BOUNDS_SQL = OUTLIER_BOUNDS_SQL.replace("{roles}", ROLES_SQL_TEMPLATE.format(table="listings"))


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences and three-sigma bounds of the numeric-role listing columns (price excluded)."""
    lst = read_table(spark, data_dir, "listings")
    columns = cl.role_columns(lst, "numeric", exclude=("price",))
    return conform(cl.outlier_bounds(lst, columns).orderBy("position"), OUTLIER_BOUNDS_COLUMNS)


# ----------------------------------------------------------------- outlier_clip

OUTLIER_CLIP_COLUMNS = (
    "listing_id bigint, lat double, lon double, area_m2 double, rooms double, floor double, year_built double"
)


def _fence_cte(source: str, c: str) -> str:
    return (
        f"(SELECT quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo, "
        f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi FROM {source})"
    )


OUTLIER_CLIP_SQL = (
    "WITH "
    + ", ".join(f"f_{c} AS {_fence_cte('listings', c)}" for c in LISTING_FEATURES)
    + " SELECT listing_id, "
    + ", ".join(
        f"CASE WHEN {c} < f_{c}.lo THEN f_{c}.lo WHEN {c} > f_{c}.hi THEN f_{c}.hi ELSE {c}::DOUBLE END AS {c}"
        for c in LISTING_FEATURES
    )
    + " FROM listings, "
    + ", ".join(f"f_{c}" for c in LISTING_FEATURES)
)


def outlier_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing features capped at their 1.5 IQR fences, nulls kept."""
    lst = read_table(spark, data_dir, "listings")
    fences = cl.iqr_fences(lst, LISTING_FEATURES)
    out = cl.clip(lst.select("listing_id", *[col(c).cast("double").alias(c) for c in LISTING_FEATURES]), fences)
    return conform(out, OUTLIER_CLIP_COLUMNS)


# --------------------------------------------------------------- outlier_remove

OUTLIER_REMOVE_COLUMNS = "listing_id bigint"


def _remove_sql() -> str:
    ctes = ["s0 AS (SELECT * FROM listings)"]
    for i, c in enumerate(LISTING_FEATURES, start=1):
        prev = f"s{i - 1}"
        ctes.append(f"f{i} AS {_fence_cte(prev, c)}")
        ctes.append(
            f"s{i} AS (SELECT {prev}.* FROM {prev}, f{i} WHERE "
            f"NOT EXISTS (SELECT 1 FROM {prev} x WHERE x.{c} < f{i}.lo OR x.{c} > f{i}.hi) "
            f"OR {prev}.{c} BETWEEN f{i}.lo AND f{i}.hi)"
        )
    return "WITH " + ", ".join(ctes) + f" SELECT listing_id FROM s{len(LISTING_FEATURES)}"


OUTLIER_REMOVE_SQL = _remove_sql()


def outlier_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that survive IQR removal applied column by column."""
    lst = read_table(spark, data_dir, "listings").select("listing_id", *LISTING_FEATURES).cache()
    return conform(cl.remove_outliers(lst, LISTING_FEATURES), OUTLIER_REMOVE_COLUMNS)


# ----------------------------------------------------------------- outlier_flag

OUTLIER_FLAG_COLUMNS = "listing_id bigint, column string, flag int"

OUTLIER_FLAG_SQL = (
    "WITH "
    + ", ".join(f"f_{c} AS {_fence_cte('listings', c)}" for c in LISTING_FEATURES)
    + ", long AS ("
    + " UNION ALL ".join(
        f"SELECT listing_id, '{c}' AS col, (CASE WHEN {c} < f_{c}.lo OR {c} > f_{c}.hi THEN 1 ELSE 0 END)::INTEGER AS flag "
        f"FROM listings, f_{c}"
        for c in LISTING_FEATURES
    )
    + ") SELECT listing_id, col AS \"column\", flag FROM long WHERE col IN (SELECT col FROM long GROUP BY col HAVING max(flag) = 1)"
)


def outlier_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 outlier flags, in long form, for each listing feature that has IQR outliers."""
    lst = read_table(spark, data_dir, "listings")
    return conform(cl.flag_outliers_long(lst, "listing_id", LISTING_FEATURES), OUTLIER_FLAG_COLUMNS)


# ---------------------------------------------------------- encode_categoricals

ENCODE_COLUMNS = "column string, value string, encoding string, new_column string, code int"

ENCODE_SQL = """
WITH r AS ({roles}),
t AS (SELECT COLUMNS(*)::VARCHAR FROM accounts),
u AS (SELECT DISTINCT col, val FROM t UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(*)))),
e AS (SELECT u.col, u.val, r.role, count(u.val) OVER (PARTITION BY u.col) AS n_levels,
             CASE WHEN u.val IS NOT NULL THEN row_number() OVER (PARTITION BY u.col ORDER BY encode(u.val) ASC NULLS LAST) - 1 END AS pos
      FROM u JOIN r ON u.col = r."column" WHERE r.role IN ('categorical', 'boolean') AND u.col <> 'churned')
SELECT col AS "column", val AS value,
  CASE WHEN role = 'boolean' THEN 'boolean' WHEN n_levels <= 15 THEN 'onehot' ELSE 'label' END AS encoding,
  CASE WHEN role = 'boolean' THEN col WHEN n_levels <= 15 THEN (CASE WHEN pos > 0 THEN col || '_' || val END) ELSE col END AS new_column,
  (CASE WHEN role = 'boolean' THEN (CASE WHEN val IN ('true','True','1') THEN 1 WHEN val IN ('false','False','0') THEN 0 END)
        WHEN n_levels <= 15 THEN (CASE WHEN pos > 0 THEN 1 ELSE 0 END)
        ELSE pos END)::INTEGER AS code
FROM e
""".replace("{roles}", ROLES_SQL_TEMPLATE.format(table="accounts"))


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding map of the categorical and boolean accounts columns (target churned excluded)."""
    acc = read_table(spark, data_dir, "accounts")
    roles = _roles(acc)
    columns = [c for c in acc.columns if roles[c] in ("categorical", "boolean") and c != "churned"]
    return conform(cl.encoding_map(acc, columns, roles), ENCODE_COLUMNS)


# ---------------------------------------------------------------- scale_numeric

SCALE_COLUMNS = "column string, method string, center double, scale double"

SCALE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", 'standard' AS method, avg({c}) AS center, coalesce(nullif(stddev_pop({c}), 0), 1.0) AS scale FROM listings
    UNION ALL SELECT '{c}', 'minmax', min({c})::DOUBLE, coalesce(nullif((max({c}) - min({c}))::DOUBLE, 0), 1.0) FROM listings
    UNION ALL SELECT '{c}', 'robust', quantile_cont({c}, 0.5)::DOUBLE,
      coalesce(nullif(quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25), 0), 1.0)::DOUBLE FROM listings"""
    for c in LISTING_FEATURES
)


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted centre and scale of standard, min-max and robust scaling of the listing features."""
    lst = read_table(spark, data_dir, "listings")
    return conform(cl.scaling_params(lst, LISTING_FEATURES).orderBy("position", "method"), SCALE_COLUMNS)


# ---------------------------------------------------------------- encode_target

ENCODE_TARGET_COLUMNS = "value string, index int, count bigint, n_dropped bigint"

ENCODE_TARGET_SQL = """
SELECT churned AS value, (row_number() OVER (ORDER BY encode(churned)) - 1)::INTEGER AS index, count(*)::BIGINT AS count,
       (SELECT count(*) FROM accounts WHERE churned IS NULL)::BIGINT AS n_dropped
FROM accounts WHERE churned IS NOT NULL GROUP BY churned
"""


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class indices of accounts.churned in sorted text order, with the count of null targets."""
    return conform(cl.target_index(read_table(spark, data_dir, "accounts"), "churned"), ENCODE_TARGET_COLUMNS)


# ------------------------------------------------------------ auto_clean, audit

# Table, target and key of each table that the default cleaning prepares.
CLEANED_TABLES = [("accounts", "churned", "account_id"), ("listings", "price", "listing_id")]


def auto_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model-ready accounts (target churned); written together with model-ready listings (target price).

    The fit runs a handful of aggregates; each result is one lazy projection.
    Rows with a null target are dropped first.
    """
    out_dir = out_dir or scratch_path(spark, "auto_clean")
    cleaned = {}
    for table, target, key in CLEANED_TABLES:
        df = read_table(spark, data_dir, table).filter(col(target).isNotNull())
        cleaned[table] = cl.fit_cleaning(df, target=target, key=key).transform(df)
        write_csv(cleaned[table], out_dir, table)
    return cleaned["accounts"]


CLEANING_AUDIT_COLUMNS = (
    "table_name string, step string, column string, action string, n_affected bigint, lower double, upper double, "
    "center double, scale double"
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What default cleaning did to each column of accounts (target churned) and listings (target price)."""
    parts = []
    for table, target, key in CLEANED_TABLES:
        df = read_table(spark, data_dir, table).filter(col(target).isNotNull())
        plan = cl.fit_cleaning(df, target=target, key=key)
        parts.append(plan.audit(spark, df).withColumn("table_name", F.lit(table)))
    return conform(parts[0].unionByName(parts[1]), CLEANING_AUDIT_COLUMNS)


# -------------------------------------------------------------------- impute_knn

IMPUTE_KNN_COLUMNS = "listing_id bigint, column string, filled double"

_KNN_COLS = ["lat", "lon", "area_m2", "rooms", "floor", "year_built"]

IMPUTE_KNN_SQL = (
    "WITH d AS (SELECT listing_id, " + ", ".join(f"{c}::DOUBLE AS {c}" for c in _KNN_COLS) + " FROM listings), "
    "l AS (SELECT listing_id, col, x FROM d UNPIVOT INCLUDE NULLS (x FOR col IN (" + ", ".join(_KNN_COLS) + "))), "
    "q AS (SELECT listing_id, col FROM l WHERE x IS NULL), "
    "pr AS (SELECT a.listing_id AS qid, b.listing_id AS rid, "
    + " + ".join(f"(CASE WHEN a.{c} IS NOT NULL AND b.{c} IS NOT NULL THEN 1 ELSE 0 END)" for c in _KNN_COLS)
    + " AS s, "
    + " + ".join(f"coalesce((a.{c} - b.{c}) ^ 2, 0)" for c in _KNN_COLS)
    + " AS ss FROM d a JOIN d b ON a.listing_id <> b.listing_id), "
    "cand AS (SELECT q.listing_id, q.col, pr.rid, sqrt(6.0 / pr.s * pr.ss) AS dist FROM q JOIN pr ON q.listing_id = pr.qid "
    "JOIN l ON l.listing_id = pr.rid AND l.col = q.col WHERE pr.s > 0 AND l.x IS NOT NULL), "
    "rk AS (SELECT *, row_number() OVER (PARTITION BY listing_id, col ORDER BY dist, rid) AS r FROM cand) "
    "SELECT rk.listing_id, rk.col AS \"column\", avg(l.x) AS filled FROM rk JOIN l ON l.listing_id = rk.rid AND l.col = rk.col "
    "WHERE r <= 5 GROUP BY rk.listing_id, rk.col"
)


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null listing measurements filled with the mean over their five nearest donor listings."""
    lst = read_table(spark, data_dir, "listings")
    return conform(cl.knn_fill_values(lst, "listing_id", _KNN_COLS), IMPUTE_KNN_COLUMNS)
