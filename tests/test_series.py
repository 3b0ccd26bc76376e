import pytest

from conftest import assert_matches_sql
from tabsmith.plans import series as jobs


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.series_frequency, jobs.SERIES_FREQUENCY_SQL),
        (jobs.resample_series, jobs.RESAMPLE_SQL),
        (jobs.lag_features, jobs.LAG_FEATURES_SQL),
        (jobs.forecast_baselines, jobs.FORECAST_BASELINES_SQL),
    ],
)
def test_series_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job, sql", [(jobs.series_frequency, jobs.SERIES_FREQUENCY_SQL), (jobs.forecast_baselines, jobs.FORECAST_BASELINES_SQL)])
def test_series_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
