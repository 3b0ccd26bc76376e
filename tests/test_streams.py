import os

from conftest import assert_matches_sql
from tabsmith.plans import streams as jobs
from tabsmith.session import scratch_path
from tabsmith.streaming import meters, purchases


def test_stream_meters_equals_batch(spark, sf001):
    assert_matches_sql(jobs.stream_resample_meters(spark, sf001), jobs.STREAM_METERS_SQL, sf001)


def test_stream_purchases_match_sql(spark, sf001):
    assert_matches_sql(jobs.stream_purchase_flags(spark, sf001), jobs.STREAM_PURCHASES_SQL, sf001)


def test_restart_neither_loses_nor_repeats(spark, sf0001):
    base = scratch_path(spark, "restart-test")
    out, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    fences = purchases.fit_fences(spark.read.parquet(f"{sf0001}/purchases.parquet"))
    purchases.start_purchase_flags(spark, sf0001, out, ckpt, fences).awaitTermination()
    first = spark.read.parquet(out).count()
    purchases.start_purchase_flags(spark, sf0001, out, ckpt, fences).awaitTermination()
    assert spark.read.parquet(out).count() == first
    mout, mckpt = os.path.join(base, "mtable"), os.path.join(base, "mcheckpoint")
    meters.start_hourly_means(spark, sf0001, mout, mckpt).awaitTermination()
    a = sorted(meters.hourly_table(spark, mout).collect())
    meters.start_hourly_means(spark, sf0001, mout, mckpt).awaitTermination()
    assert sorted(meters.hourly_table(spark, mout).collect()) == a


def test_streams_read_tables_of_several_files(spark, tmp_path):
    # Made-up rows: the second file has purchases and readings a year older than the first, and repeats of it.
    for name, columns in (
        ("purchases", "id AS purchase_id, id AS account_id, {at} AS purchased_at, CAST(id AS double) AS total"),
        ("meter_readings", "CAST(id % 3 AS string) AS meter_id, {at} AS read_at, CAST(id AS double) AS reading"),
    ):
        at = "timestamp_ntz'2024-06-01' - make_dt_interval(CAST(id / 10 AS int) * 366, 0, 0, CAST(id AS int))"
        for start, end in ((0, 10), (5, 20)):
            rows = spark.sql(f"SELECT {columns.format(at=at)} FROM range({start}, {end}, 1, 1)")
            rows.write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    flags = jobs.stream_purchase_flags(spark, str(tmp_path)).collect()
    assert sorted(r["purchase_id"] for r in flags) == list(range(20))
    hours = jobs.stream_resample_meters(spark, str(tmp_path)).collect()
    assert sum(r["n"] for r in hours) == 20
    assert sum(r["n"] * r["value"] for r in hours) == sum(range(20))
