"""Profiling jobs over the account, listing and purchase tables.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; the ``*_SQL`` constants state the same result in plain SQL over the
tables registered as views under their names, and the test-suite compares the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import conform
from tabsmith.operators import profiling as prof
from tabsmith.session import scratch_path
from tabsmith.sources.reports import write_report
from tabsmith.sources.tables import read_table

INFER_ROLES_COLUMNS = "column string, role string, distinct_count bigint"

# Roles by the rules of role inference, stated over the unpivoted text values.
ROLES_SQL_TEMPLATE = """
WITH meta AS (
  SELECT column_name AS col, ordinal_position AS pos, data_type AS dtype
  FROM information_schema.columns WHERE table_name = '{table}'
), v AS (
  UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME col VALUE val
), s AS (
  SELECT col, count(DISTINCT val) AS d, count(val) AS nn,
         bool_and(val IN ('True','False','true','false','0','1')) AS all_bool,
         bool_and(coalesce(try_strptime(val, '%Y-%m-%d'), try_strptime(val, '%Y-%m-%d %H:%M:%S')) IS NOT NULL) AS all_date
  FROM v GROUP BY col
), n AS (SELECT count(*) AS n FROM {table})
SELECT meta.col AS "column", meta.pos, meta.dtype, coalesce(s.d, 0) AS d, n.n, n.n - coalesce(s.nn, 0) AS nulls,
  CASE
    WHEN meta.dtype = 'BOOLEAN' THEN 'boolean'
    WHEN meta.dtype = 'VARCHAR' AND coalesce(s.all_bool, true) THEN 'boolean'
    WHEN meta.dtype IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'datetime'
    WHEN meta.dtype IN ('TINYINT','SMALLINT','INTEGER','BIGINT','FLOAT','DOUBLE','REAL','HUGEINT') OR meta.dtype LIKE 'DECIMAL%' THEN
      CASE WHEN coalesce(s.d, 0) <= 20 AND coalesce(s.d, 0) / greatest(n.n, 1) < 0.05 THEN 'categorical' ELSE 'numeric' END
    WHEN meta.dtype = 'VARCHAR' THEN
      CASE WHEN coalesce(s.all_date, false) THEN 'datetime'
           WHEN coalesce(s.d, 0) <= 50 AND coalesce(s.d, 0) / greatest(n.n, 1) < 0.3 THEN 'categorical'
           ELSE 'text' END
    ELSE 'unknown' END AS role
FROM meta LEFT JOIN s ON meta.col = s.col CROSS JOIN n
"""

INFER_ROLES_SQL = (
    "SELECT \"column\", role, d::BIGINT AS distinct_count FROM ("
    + ROLES_SQL_TEMPLATE.format(table="accounts")
    + ") ORDER BY pos"
)


def infer_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every accounts column: boolean, datetime, categorical, numeric, text or unknown."""
    roles = prof.infer_roles(read_table(spark, data_dir, "accounts")).orderBy("position")
    return conform(roles.withColumnRenamed("distinct", "distinct_count"), INFER_ROLES_COLUMNS)


COLUMN_PROFILE_COLUMNS = (
    "column string, dtype string, role string, missing_count bigint, missing_pct double, unique_count bigint, "
    "unique_pct double, mean double, std double, min double, max double"
)

COLUMN_PROFILE_SQL = """
WITH r AS ({roles}),
num AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c IN ('account_id','rating','age','income','tenure_months','support_calls','monthly_fee','referral_score'))::DOUBLE FROM accounts)
  ON COLUMNS(*) INTO NAME col VALUE x
),
m AS (SELECT col, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx FROM num GROUP BY col)
SELECT r."column",
  lower(CASE r.dtype WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE r.dtype END) AS dtype,
  r.role, r.nulls::BIGINT AS missing_count, round(100.0 * r.nulls / r.n, 2) AS missing_pct,
  r.d::BIGINT AS unique_count, round(100.0 * r.d / r.n, 2) AS unique_pct,
  round(m.mean, 4) AS mean, round(m.std, 4) AS std, round(m.mn, 4) AS min, round(m.mx, 4) AS max
FROM r LEFT JOIN m ON r."column" = m.col
ORDER BY r.pos
""".replace("{roles}", ROLES_SQL_TEMPLATE.format(table="accounts"))


def column_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metadata of every accounts column; written as a JSON report when ``out_dir`` is given."""
    out = conform(prof.column_profile(read_table(spark, data_dir, "accounts")), COLUMN_PROFILE_COLUMNS)
    out_dir = out_dir or scratch_path(spark, "column_profile")
    write_report(out, out_dir, "metadata")
    return out


TOP_VALUES_COLUMNS = "column string, rank int, value string, count bigint"

TOP_VALUES_SQL = """
WITH r AS ({roles}),
v AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM accounts) ON COLUMNS(*) INTO NAME col VALUE val),
c AS (SELECT col, val, count(*) AS cnt FROM v WHERE col IN (SELECT "column" FROM r WHERE role = 'categorical') GROUP BY col, val),
k AS (SELECT col, val, cnt, row_number() OVER (PARTITION BY col ORDER BY cnt DESC, encode(val) ASC) AS rk FROM c)
SELECT col AS "column", rk::INTEGER AS rank, val AS value, cnt::BIGINT AS count FROM k WHERE rk <= 5
""".replace("{roles}", ROLES_SQL_TEMPLATE.format(table="accounts"))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of each categorical accounts column."""
    return conform(prof.top_values(read_table(spark, data_dir, "accounts")), TOP_VALUES_COLUMNS)


DATASET_SUMMARY_COLUMNS = (
    "n_rows bigint, n_columns int, n_numeric int, n_categorical int, n_boolean int, n_datetime int, n_text int, "
    "n_unknown int, missing_cells bigint, missing_pct double, top_missing array<string>"
)

DATASET_SUMMARY_SQL = """
WITH r AS ({roles}),
j AS (SELECT * FROM r)
SELECT max(n)::BIGINT AS n_rows, count(*)::INTEGER AS n_columns,
  count(*) FILTER (WHERE role = 'numeric')::INTEGER AS n_numeric,
  count(*) FILTER (WHERE role = 'categorical')::INTEGER AS n_categorical,
  count(*) FILTER (WHERE role = 'boolean')::INTEGER AS n_boolean,
  count(*) FILTER (WHERE role = 'datetime')::INTEGER AS n_datetime,
  count(*) FILTER (WHERE role = 'text')::INTEGER AS n_text,
  count(*) FILTER (WHERE role = 'unknown')::INTEGER AS n_unknown,
  sum(nulls)::BIGINT AS missing_cells,
  round(100.0 * sum(nulls) / (max(n) * count(*)), 2) AS missing_pct,
  (list("column" ORDER BY nulls DESC, "column" ASC) FILTER (WHERE nulls > 0))[1:5] AS top_missing
FROM j
""".replace("{roles}", ROLES_SQL_TEMPLATE.format(table="accounts"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the accounts table."""
    return conform(prof.dataset_summary(read_table(spark, data_dir, "accounts")), DATASET_SUMMARY_COLUMNS)


TARGET_CANDIDATES_COLUMNS = "column string, task string, distinct_count bigint"

TARGET_CANDIDATES_SQL = """
WITH r AS ({roles})
SELECT "column", 'regression' AS task, d::BIGINT AS distinct_count FROM r WHERE role = 'numeric'
UNION ALL
SELECT "column", 'classification', d::BIGINT FROM r
WHERE role IN ('categorical', 'boolean') OR (role = 'numeric' AND d <= 20)
""".replace("{roles}", ROLES_SQL_TEMPLATE.format(table="listings"))


def target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of listings that could serve as a regression or classification target."""
    return conform(prof.target_candidates(read_table(spark, data_dir, "listings")), TARGET_CANDIDATES_COLUMNS)


PROBLEM_TYPE_COLUMNS = "table_name string, target string, role string, distinct_count bigint, problem_type string"

# Candidate targets probed by the problem-type job.
PROBLEM_TYPE_TARGETS = {
    "accounts": ["churned", "rating", "income"],
    "listings": ["price", "energy_class", "description"],
}

PROBLEM_TYPE_SQL = """
WITH r AS (
  SELECT 'accounts' AS table_name, * FROM ({roles_a}) WHERE "column" IN ('churned', 'rating', 'income')
  UNION ALL
  SELECT 'listings', * FROM ({roles_l}) WHERE "column" IN ('price', 'energy_class', 'description')
)
SELECT table_name, "column" AS target, role, d::BIGINT AS distinct_count,
  CASE WHEN role = 'numeric' AND d > 20 THEN 'regression'
       WHEN role IN ('categorical', 'boolean') OR d <= 20 THEN 'classification'
       ELSE 'unknown' END AS problem_type
FROM r
""".replace("{roles_a}", ROLES_SQL_TEMPLATE.format(table="accounts")).replace(
    "{roles_l}", ROLES_SQL_TEMPLATE.format(table="listings")
)


def problem_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem type implied by each candidate target of accounts and listings."""
    parts = [
        prof.problem_type(read_table(spark, data_dir, t), targets).withColumn("table_name", F.lit(t))
        for t, targets in PROBLEM_TYPE_TARGETS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, PROBLEM_TYPE_COLUMNS)


APPROX_COLUMN_PROFILE_COLUMNS = (
    "column string, rows bigint, nulls bigint, approx_distinct bigint, p25 double, p50 double, p75 double"
)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-pass profile of purchases with sketch-based distinct counts and quartiles."""
    return conform(
        prof.approx_column_profile(read_table(spark, data_dir, "purchases")).orderBy("position"),
        APPROX_COLUMN_PROFILE_COLUMNS,
    )
