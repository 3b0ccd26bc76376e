import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tabsmith.operators import cleaning as cl
from tabsmith.plans import cleaning as jobs
from tabsmith.settings import DEFAULTS


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.drop_high_missing, jobs.DROP_HIGH_MISSING_SQL),
        (jobs.datetime_features, jobs.DATETIME_FEATURES_SQL),
        (jobs.impute_mean_median_mode, jobs.IMPUTE_SQL),
        (jobs.impute_ffill_bfill, jobs.FFILL_SQL),
        (jobs.outlier_bounds, jobs.OUTLIER_BOUNDS_SQL),
        (jobs.outlier_clip, jobs.OUTLIER_CLIP_SQL),
        (jobs.outlier_remove, jobs.OUTLIER_REMOVE_SQL),
        (jobs.outlier_flag, jobs.OUTLIER_FLAG_SQL),
        (jobs.encode_categoricals, jobs.ENCODE_SQL),
        (jobs.scale_numeric, jobs.SCALE_SQL),
        (jobs.encode_target, jobs.ENCODE_TARGET_SQL),
    ],
)
def test_cleaning_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job, sql", [(jobs.impute_ffill_bfill, jobs.FFILL_SQL), (jobs.outlier_remove, jobs.OUTLIER_REMOVE_SQL)])
def test_cleaning_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_hand_check_vector(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]], "x double")
    b = cl.outlier_bounds(df, ["x"]).first()
    assert (b["q1"], b["q3"], b["iqr_lower"], b["iqr_upper"]) == (2.0, 4.0, -1.0, 7.0)
    assert b["iqr_outliers"] == 1
    # A value on the fence is not an outlier.
    df2 = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 7]], "x double")
    assert cl.outlier_bounds(df2, ["x"]).first()["iqr_outliers"] == 0


def test_sparse_column_boundary(spark):
    rows = [(i, None if i < 7 else 1.0, None if i < 8 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, seventy double, eighty double")
    _, dropped = cl.drop_high_missing(df, 0.7)
    assert dropped == ["eighty"]


def test_hour_only_when_nonzero(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",), ("2024-01-02 00:00:00",)], "d string")
    assert "d_hour" not in cl.datetime_features(df, "d").columns
    df2 = spark.createDataFrame([("2024-01-01 00:00:00",), ("2024-01-06 13:00:00",)], "d string")
    out = cl.datetime_features(df2, "d").orderBy("d_day").collect()
    assert out[1]["d_hour"] == 13 and out[1]["d_dayofweek"] == 5 and out[1]["d_is_weekend"] == 1


def test_auto_clean_is_model_ready(spark, sf001):
    out = jobs.auto_clean(spark, sf001)
    nulls = out.select([F.count_if(F.col(c).isNull()).alias(c) for c in out.columns]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls
    kinds = dict(out.dtypes)
    assert all(t in ("int", "bigint", "double") for t in kinds.values()), kinds


def test_both_tables_are_cleaned_and_written(spark, sf0001, tmp_path):
    jobs.auto_clean(spark, sf0001, str(tmp_path))
    for table, _, key in jobs.CLEANED_TABLES:
        written = spark.read.option("header", True).csv(f"{tmp_path}/{table}*")
        assert written.count() > 0 and key in written.columns


def test_audit_names_derived_columns_and_counts_nulls_left(spark):
    rows = [(i, float(i % 9) if i % 10 else None, f"2024-01-{i % 28 + 1:02d}", i * 2.5) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, size double, seen string, price double")
    plan = cl.fit_cleaning(df, target="price", key="id")
    audit = plan.audit(spark, df).collect()
    after = plan.transform(df)
    assert {r["column"] for r in audit if r["step"] == "derive"} == set(after.columns) - set(df.columns) != set()
    assert {r["column"]: r["n_affected"] for r in audit if r["step"] == "nulls_left"} == dict.fromkeys(after.columns, 0)
    scaled = {r["column"]: (r["center"], r["scale"], r["lower"]) for r in audit if r["step"] == "scale"}
    assert scaled == {c: (*p, None) for c, p in plan.scaling.items()}


def test_knn_imputation_matches_brute_force(spark, sf001):
    assert_matches_sql(jobs.impute_knn(spark, sf001), jobs.IMPUTE_KNN_SQL, sf001)


def test_nulls_only_in_later_rows_are_filled(spark):
    schema = "id long, size double, town string"
    seen = spark.createDataFrame([(i, float(i % 7), "ab"[i % 3 == 0]) for i in range(60)], schema)
    later = spark.createDataFrame([(100, None, None), (101, 3.0, "a")], schema)
    plan = cl.fit_cleaning(seen, key="id")
    got = plan.transform(later)
    assert all(None not in row for row in got.collect())
    assert plan.audit(spark).filter("step = 'impute'").isEmpty()


def test_each_cleaning_choice_takes_effect(spark):
    sizes = [float(v) for v in range(30)] * 2 + [7.0] * 5 + [1000.0]
    rows = [(i, v, i * 1.5) for i, v in enumerate(sizes)] + [(100, None, 3.0)]
    df = spark.createDataFrame(rows, "id long, size double, price double")

    def clean(**choices):
        plan = cl.fit_cleaning(df, target="price", key="id", settings=DEFAULTS.with_(**choices))
        center, scale = plan.scaling["size"]
        return {r["id"]: r for r in plan.transform(df).collect()}, lambda r: r["size"] * scale + center

    got, size = clean(missing_strategy="mode", outlier_action="flag")
    assert size(got[100]) == pytest.approx(7.0)
    assert size(got[65]) == pytest.approx(1000.0) and [i for i, r in got.items() if r["size_outlier"]] == [65]
    got, _ = clean(missing_strategy="drop_rows", outlier_method="zscore", outlier_action="remove")
    assert got.keys() == set(range(65))
    with pytest.raises(ValueError, match="missing_strategy"):
        clean(missing_strategy="guess")
