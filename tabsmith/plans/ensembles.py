"""Ensemble jobs over listing prices and account churn, compared with the single models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.functions.columns import conform
from tabsmith.operators import catalogue as cat
from tabsmith.operators import ensembles as en
from tabsmith.plans import leaderboards as lb
from tabsmith.session import scratch_path
from tabsmith.sources.reports import write_csv, write_report
from tabsmith.sources.tables import read_table

ENSEMBLE_LEADERBOARD_COLUMNS = (
    "model string, source string, r2 double, adjusted_r2 double, mae double, mse double, rmse double, mape double, "
    "won boolean, train_time_sec double"
)


def _compared(ensembles: DataFrame, single: DataFrame, metric: str) -> DataFrame:
    """Both boards in one, with ``won`` true for the best score alone; ties go to the smaller name."""
    both = ensembles.withColumn("source", F.lit("ensemble")).unionByName(single.withColumn("source", F.lit("individual")))
    # A board has one row per model of the catalogue.
    order = Window.orderBy(F.col(metric).desc_nulls_last(), "model")
    won = F.col(metric).isNotNull() & (F.row_number().over(order) == 1)
    return both.withColumn("won", won).orderBy(F.col(metric).desc_nulls_last(), "model")


def _write(board: DataFrame, base: DataFrame, out_dir: str) -> None:
    write_report(base, out_dir, "base_predictions")
    write_csv(board.filter(F.col("source") == "ensemble"), out_dir, "ensemble_leaderboard")
    write_csv(board, out_dir, "ensemble_vs_individual")


def ensemble_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Voting, stacking, weighted and blending ensembles of price models against the models of their panel."""
    p = cat.prepare(read_table(spark, data_dir, "listings"), "listing_id", "price", "regression")
    long, status, base, base_status = en.build_ensembles(p, "regression")
    k = len(p.features)
    board = _compared(lb.rank_regression(long, status, k), lb.rank_regression(base, base_status, k), "r2")
    out = conform(board, ENSEMBLE_LEADERBOARD_COLUMNS).cache()
    _write(out, base, out_dir or scratch_path(spark, "ensemble_leaderboard"))
    return out


CHURN_ENSEMBLE_COLUMNS = (
    "model string, source string, accuracy double, precision double, recall double, f1_score double, auc_roc double, "
    "won boolean, train_time_sec double, error string"
)


def churn_ensemble_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, models: list[str] | None = None
) -> DataFrame:
    """Voting, stacking, weighted and blending ensembles of churn classifiers against every single classifier.

    ``models`` limits the single classifiers; those of the panel must be among them.
    """
    p, single, single_status = lb.classification_predictions(spark, data_dir, models)
    long, status, base, _ = en.build_ensembles(p, "classification", (single, single_status))
    board = _compared(lb.rank_classification(long, status), lb.rank_classification(single, single_status), "f1_score")
    out = conform(board, CHURN_ENSEMBLE_COLUMNS).cache()
    _write(out, base, out_dir or scratch_path(spark, "churn_ensemble_leaderboard"))
    return out


STACKING_BLENDING_COLUMNS = "task string, model string, row_id bigint, actual double, predicted double, probability double"


def stacking_blending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the stacked and blended models: listing prices, and churn with its probability."""
    parts = []
    for table, key, target, task in (("listings", "listing_id", "price", "regression"), ("accounts", "account_id", "churned", "classification")):
        long, *_ = en.build_ensembles(cat.prepare(read_table(spark, data_dir, table), key, target, task), task)
        chosen = long.filter(F.col("model").startswith("stacking") | F.col("model").startswith("blending"))
        parts.append(chosen.withColumn("task", F.lit(task)).withColumn("probability", F.get("score", F.lit(1))))
    return conform(parts[0].unionByName(parts[1]), STACKING_BLENDING_COLUMNS)
