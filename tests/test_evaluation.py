import pytest
from pyspark.sql import functions as F
from tabsmith.operators import evaluation as ev


def test_stratified_split_small_buckets(spark):
    # Few buckets force many rows into the cut cell, exercising the exact ranking there.
    rows = [(i, "a" if i % 3 else "b") for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, c string")
    out = ev.stratified_split(df, "id", "c", buckets=4)
    counts = {(r["c"], r["split"]): r["count"] for r in out.groupBy("c", "split").count().collect()}
    assert counts[("a", "test")] == 134 and counts[("b", "test")] == 67
    ranked = out.filter("c = 'a'").orderBy("u", "id").select("split").collect()
    assert all(r["split"] == "test" for r in ranked[:134]) and all(r["split"] == "train" for r in ranked[134:])


def test_auc_ties_count_half(spark):
    rows = [("m", 1.0, [0.5, 0.5]), ("m", 0.0, [0.5, 0.5]), ("m", 1.0, [0.1, 0.9]), ("m", 0.0, [0.9, 0.1])]
    df = spark.createDataFrame(rows, "model string, actual double, score array<double>")
    assert ev.roc_auc(df).first()["auc_roc"] == pytest.approx(0.875)


def test_drift_skips_months_without_a_score_and_judges_class_one_over_all_months(spark):
    rows = [
        ("c", "classification", 1.0, 1.0, "2024-01-05"), ("c", "classification", 0.0, 1.0, "2024-01-31"),
        ("c", "classification", 1.0, None, "2024-02-01"), ("c", "classification", 0.0, 0.0, "2024-04-01"),
        ("r", "regression", 5.0, 4.0, "2024-01-01"), ("r", "regression", 5.0, 6.0, "2024-01-02"),
    ]
    logged = spark.createDataFrame(rows, "model string, task string, actual double, predicted double, day string").withColumn("at", F.to_timestamp_ntz("day"))
    got = {(r["model"], r["month"].month): tuple(r)[2:] for r in ev.monthly_scores(logged, "at").collect()}
    assert got == {
        ("c", 1): (2, 0, "f1_score", pytest.approx(0.666667), None, None),
        ("c", 2): (1, 1, "f1_score", None, pytest.approx(0.666667), None),
        # No row of class 1 in April: 0 of 0 counts as 0.
        ("c", 4): (1, 0, "f1_score", 0.0, pytest.approx(0.666667), pytest.approx(-0.666667)),
        ("r", 1): (2, 0, "r2", None, None, None),
    }
