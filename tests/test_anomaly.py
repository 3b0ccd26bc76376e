import pytest

from conftest import assert_matches_sql
from tabsmith.operators import anomaly as an
from tabsmith.plans import anomaly as jobs


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.anomaly_iqr, jobs.ANOMALY_IQR_SQL),
        (jobs.anomaly_zscore, jobs.ANOMALY_ZSCORE_SQL),
        (jobs.anomaly_modified_zscore, jobs.ANOMALY_MODIFIED_ZSCORE_SQL),
        (jobs.anomaly_consensus, jobs.ANOMALY_CONSENSUS_SQL),
        (jobs.anomaly_comparison, jobs.ANOMALY_COMPARISON_SQL),
        (jobs.anomaly_flags, jobs.ANOMALY_FLAGS_SQL),
    ],
)
def test_anomaly_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_anomaly_on_odd_rows(spark, odd):
    assert_matches_sql(jobs.anomaly_consensus(spark, odd), jobs.ANOMALY_CONSENSUS_SQL, odd)


def test_mad_zero_column_is_skipped(spark):
    rows = [(i, 1.0, float(x)) for i, x in enumerate([1, 2, 3, 4, 100])]
    df = spark.createDataFrame(rows, "id long, constant double, x double")
    out = {r["id"]: r for r in an.rule_scores(df, "id", ["constant", "x"]).collect()}
    # MAD of x is 1, so the 100 scores 0.6745 * 97; the constant column adds nothing.
    assert out[4]["score_modified_zscore"] == pytest.approx(0.6745 * 97)
    assert out[4]["flag_modified_zscore"] == 1 and out[0]["flag_modified_zscore"] == 0


def test_isolation_forest_laws(spark, sf001):
    from pyspark.sql import functions as F

    out = jobs.anomaly_isolation_forest(spark, sf001).cache()
    n = out.filter(F.col("method") == "iforest_5").count()
    for method, share in (("iforest_1", 0.01), ("iforest_5", 0.05), ("iforest_10", 0.10)):
        flagged = out.filter((F.col("method") == method) & (F.col("is_anomaly") == 1)).count()
        assert abs(flagged - share * n) <= 1 + 0.01 * n
    # Prices ten times too high stand out against the district's median price per square metre.
    lst = spark.read.parquet(f"{sf001}/listings.parquet").withColumn("ppm", F.col("price") / F.col("area_m2"))
    med = lst.groupBy("district").agg(F.percentile("ppm", 0.5).alias("m"))
    planted = lst.join(med, "district").filter(F.col("ppm") > 5 * F.col("m")).select("listing_id")
    hits = out.filter(F.col("method") == "iforest_5").join(planted, "listing_id")
    total = hits.count()
    if total:
        assert hits.filter("is_anomaly = 1").count() / total >= 0.8


def test_elliptic_and_kernel_flag_about_five_percent(spark, sf001):
    for job in (jobs.anomaly_elliptic, jobs.anomaly_one_class):
        rows = job(spark, sf001).collect()
        share = sum(r["is_anomaly"] for r in rows) / len(rows)
        assert 0.03 <= share <= 0.07


def test_a_failed_detector_keeps_a_row(spark):
    flags = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0)], "id long, is_anomaly int")
    rows = an.compare_detectors({"broken": lambda: flags.select("absent"), "works": lambda: flags, "none": lambda: flags.limit(0)}, 4)
    assert rows[:2] == [("none", 0, 0.0, None), ("works", 2, 50.0, None)]
    assert rows[2][:3] == ("broken", None, None) and "absent" in rows[2][3]
