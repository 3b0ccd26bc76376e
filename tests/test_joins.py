import pytest

from conftest import assert_matches_sql
from tabsmith.plans import joins as jobs


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.shared_keys, jobs.SHARED_KEYS_SQL),
        (jobs.merge_tables, jobs.MERGE_SQL),
        (jobs.purchase_features, jobs.PURCHASE_FEATURES_SQL),
    ],
)
def test_joins_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_merge_on_odd_rows(spark, odd):
    assert_matches_sql(jobs.merge_tables(spark, odd), jobs.MERGE_SQL, odd)
