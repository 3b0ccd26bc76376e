import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tabsmith.operators import profiling as prof
from tabsmith.plans import profiling as jobs


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.infer_roles, jobs.INFER_ROLES_SQL),
        (jobs.column_profile, jobs.COLUMN_PROFILE_SQL),
        (jobs.top_values, jobs.TOP_VALUES_SQL),
        (jobs.dataset_summary, jobs.DATASET_SUMMARY_SQL),
        (jobs.target_candidates, jobs.TARGET_CANDIDATES_SQL),
        (jobs.problem_type, jobs.PROBLEM_TYPE_SQL),
    ],
)
def test_profiling_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_profiling_on_odd_rows(spark, odd):
    assert_matches_sql(jobs.infer_roles(spark, odd), jobs.INFER_ROLES_SQL, odd)
    assert_matches_sql(jobs.dataset_summary(spark, odd), jobs.DATASET_SUMMARY_SQL, odd)


def test_role_boundaries(spark):
    # 20 distinct numbers in 401 rows (ratio < 0.05) is categorical; 21 is numeric.
    rows = [(i % 20, i % 21, "x" if i % 2 else "y") for i in range(421)]
    df = spark.createDataFrame(rows, "a int, b int, s string")
    roles = prof.roles_map(df)
    assert roles == {"a": "categorical", "b": "numeric", "s": "categorical"}


def test_string_role_rules(spark):
    df = spark.createDataFrame(
        [("true", "2024-01-05", None, str(i)) for i in range(10)] + [("0", "2024-02-01 10:00:00", None, "z")],
        "flag string, day string, empty string, txt string",
    )
    roles = prof.roles_map(df)
    assert roles["flag"] == "boolean"
    assert roles["day"] == "datetime"
    assert roles["empty"] == "boolean"  # no non-null value: vacuously boolean
    assert roles["txt"] == "text"


def test_approx_profile_bounds(spark, sf001):
    approx = {r["column"]: r for r in jobs.approx_column_profile(spark, sf001).collect()}
    exact = {r["column"]: r for r in jobs.column_profile(spark, sf001).collect()}
    assert approx  # purchases profile is not empty
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    for c in purchases.columns:
        d = purchases.select(F.count_distinct(c)).first()[0]
        assert abs(approx[c]["approx_distinct"] - d) <= 0.05 * d + 1
    assert exact["account_id"]["missing_count"] == 0
