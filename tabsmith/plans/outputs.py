"""Writing a cleaned table and result tables, and reading them back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import conform
from tabsmith.plans.baskets import PRODUCTS
from tabsmith.operators import baskets as bk
from tabsmith.session import scratch_path
from tabsmith.sources.reports import write_csv, write_report
from tabsmith.sources.tables import read_table

WRITE_OUTPUTS_COLUMNS = "basket_id bigint, items_text string"


def write_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write baskets as CSV and its transactions as CSV and JSON lines; return the CSV read back.

    Set-valued cells are written to CSV as their sorted elements joined by ', '
    and to JSON as arrays.  Each write replaces the earlier output of the folder.
    """
    out_dir = out_dir or scratch_path(spark, "outputs")
    baskets = read_table(spark, data_dir, "baskets")
    txns, _ = bk.binary_transactions(baskets, "basket_id", PRODUCTS, min_share=0)
    txns = txns.withColumnRenamed("txn_id", "basket_id")
    write_csv(baskets, out_dir, "baskets")
    write_csv(txns, out_dir, "transactions")
    write_report(txns, out_dir, "transactions_json")
    # Every basket has a (possibly empty) item list, so no cell is null: a sentinel
    # null marker keeps the written "" of an empty basket as an empty string.
    back = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("nullValue", "\u0001").csv(os.path.join(out_dir, "transactions"))
    )
    return conform(back.select(F.col("basket_id").cast("long"), F.col("items").alias("items_text")), WRITE_OUTPUTS_COLUMNS)
