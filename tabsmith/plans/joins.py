"""Jobs that relate and merge the account and purchase tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import conform
from tabsmith.operators import joins as jn
from tabsmith.sources.tables import read_table

SHARED_KEYS_COLUMNS = (
    "left_table string, right_table string, column string, left_distinct bigint, right_distinct bigint, "
    "left_rows bigint, right_rows bigint, right_match_rate double"
)

SHARED_KEYS_SQL = """
SELECT 'accounts' AS left_table, 'purchases' AS right_table, c AS "column",
  CASE c WHEN 'account_id' THEN (SELECT count(DISTINCT account_id) FROM accounts) ELSE (SELECT count(DISTINCT name) FROM accounts) END::BIGINT AS left_distinct,
  CASE c WHEN 'account_id' THEN (SELECT count(DISTINCT account_id) FROM purchases) ELSE (SELECT count(DISTINCT name) FROM purchases) END::BIGINT AS right_distinct,
  (SELECT count(*) FROM accounts)::BIGINT AS left_rows, (SELECT count(*) FROM purchases)::BIGINT AS right_rows,
  round(CASE c WHEN 'account_id' THEN (SELECT count(*) FROM purchases WHERE account_id IN (SELECT account_id FROM accounts))
               ELSE (SELECT count(*) FROM purchases WHERE name IN (SELECT name FROM accounts)) END / (SELECT count(*) FROM purchases), 4) AS right_match_rate
FROM (SELECT unnest(['account_id', 'name']) AS c)
"""


def shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names shared by accounts and purchases, with distinct counts and match rates."""
    tables = [(t, read_table(spark, data_dir, t)) for t in ("accounts", "purchases")]
    return conform(jn.shared_keys(tables), SHARED_KEYS_COLUMNS)


MERGE_COLUMNS = (
    "account_id bigint, name_x string, segment string, city string, signup string, active string, rating int, age int, "
    "income double, tenure_months int, support_calls int, monthly_fee double, referral_score double, note string, "
    "churned string, purchase_id bigint, name_y string, purchased_at timestamp_ntz, recorded_at timestamp_ntz, "
    "channel string, category string, quantity int, unit_price double, discount double, total double, status string, "
    "payment string, coupon_code string"
)

MERGE_SQL = """
SELECT coalesce(a.account_id, p.account_id) AS account_id, a.name AS name_x, a.segment, a.city, a.signup, a.active, a.rating,
       a.age, a.income, a.tenure_months, a.support_calls, a.monthly_fee, a.referral_score, a.note, a.churned,
       p.purchase_id, p.name AS name_y, p.purchased_at, p.recorded_at, p.channel, p.category, p.quantity, p.unit_price,
       p.discount, p.total, p.status, p.payment, p.coupon_code
FROM accounts a JOIN purchases p ON a.account_id IS NOT DISTINCT FROM p.account_id
"""


def merge_tables(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """accounts joined to purchases on account_id (null keys match), clashing names suffixed."""
    acc, pur = read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "purchases")
    return conform(jn.merge(acc, pur, ["account_id"], how), MERGE_COLUMNS)


PURCHASE_FEATURES_COLUMNS = (
    "account_id bigint, n_purchases bigint, total_spend double, mean_total double, first_purchase timestamp_ntz, "
    "last_purchase timestamp_ntz, n_channels int"
)

PURCHASE_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
p AS (SELECT d.* FROM d JOIN accounts a ON d.account_id = a.account_id WHERE d.status = 'completed' AND d.account_id IS NOT NULL)
SELECT account_id, count(*)::BIGINT AS n_purchases, round(sum(total), 2) AS total_spend, avg(total) AS mean_total,
       min(purchased_at) AS first_purchase, max(purchased_at) AS last_purchase,
       count(DISTINCT lower(trim(channel)))::INTEGER AS n_channels
FROM p GROUP BY account_id
"""


def buyer_profile(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: completed purchases (each purchase once), spend, dates and channels used."""
    p = purchases.dropDuplicates(["purchase_id"]).filter(
        (F.col("status") == "completed") & F.col("account_id").isNotNull()
    )
    p = p.join(accounts.select("account_id"), "account_id", "left_semi")
    return p.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.round(F.sum("total"), 2).alias("total_spend"),
        F.avg("total").alias("mean_total"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
        F.count_distinct(F.lower(F.trim("channel"))).alias("n_channels"),
    )


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer behaviour per account from its de-duplicated completed purchases."""
    acc, pur = read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "purchases")
    return conform(buyer_profile(pur, acc), PURCHASE_FEATURES_COLUMNS)
