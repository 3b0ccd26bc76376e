"""Profiling and role inference.

Everything here derives from one *value-count* table: the input is exploded to
``(column, value-as-text, count)`` and aggregated with a map-side partial
aggregate, so a column with few values collapses before the shuffle and a hot
value costs no more than a rare one.  Distinct counts, null counts, the
boolean and date sniffing, modes and top values are then small aggregations
over that table; only per-column results (sized by the number of columns)
ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.columns import col, kind_of
from tabsmith.settings import DEFAULTS, Settings

# String values that mark a text column as boolean (exact case and spacing).
BOOLEAN_TOKENS = ["True", "False", "true", "false", "0", "1"]
# Formats a text column must match, every non-null value, to be a datetime column.
DATETIME_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"]

ROLES = ["numeric", "categorical", "boolean", "datetime", "text", "unknown"]


def schema_table(df: DataFrame) -> DataFrame:
    """One row per column: name, position, Spark type name and physical kind."""
    rows = [(f.name, i, f.dataType.simpleString(), kind_of(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column string, position int, dtype string, kind string")


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column, value, num, count)``: rows per exact value of each column, nulls included.

    ``value`` is the value as text; ``num`` is the value as a double for numeric
    columns (null otherwise) so numeric order is available for ties.
    """
    columns = list(columns) if columns is not None else df.columns
    kinds = {f.name: kind_of(f.dataType) for f in df.schema.fields}
    items = [
        F.struct(
            F.lit(c).alias("column"),
            col(c).cast("string").alias("value"),
            (col(c).cast("double") if kinds[c] == "numeric" else F.lit(None).cast("double")).alias("num"),
        )
        for c in columns
    ]
    return (
        df.select(F.explode(F.array(*items)).alias("_v"))
        .select("_v.*")
        .groupBy("column", "value", "num")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def column_stats(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column: position, dtype, kind, n_rows, nulls, distinct and the sniffing flags."""
    counts = counts if counts is not None else value_counts(df)
    v = F.col("value")
    parsed = F.coalesce(*[F.try_to_timestamp(v, F.lit(fmt)) for fmt in DATETIME_FORMATS])
    per_col = counts.groupBy("column").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(v.isNull(), F.col("count")).otherwise(F.lit(0))).alias("nulls"),
        F.count(v).alias("distinct"),
        F.bool_and(F.when(v.isNotNull(), v.isin(BOOLEAN_TOKENS))).alias("all_bool"),
        F.bool_and(F.when(v.isNotNull(), parsed.isNotNull())).alias("all_date"),
    )
    n_rows = F.coalesce(F.max("n_rows").over(Window.partitionBy()), F.lit(0))
    return (
        F.broadcast(schema_table(df))
        .join(per_col, "column", "left")
        .select(
            "column",
            "position",
            "dtype",
            "kind",
            n_rows.cast("long").alias("n_rows"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
            F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
            F.coalesce("all_bool", F.lit(True)).alias("all_bool"),
            F.coalesce("all_date", F.lit(False)).alias("all_date"),
        )
    )


def role_expr(settings: Settings = DEFAULTS):
    """Role of a column from its kind, distinct count and sniffing flags; first match wins."""
    kind, d = F.col("kind"), F.col("distinct")
    ratio = d / F.greatest(F.col("n_rows"), F.lit(1))
    return (
        F.when(kind == "boolean", "boolean")
        .when((kind == "string") & F.col("all_bool"), "boolean")
        .when(kind == "datetime", "datetime")
        .when(
            kind == "numeric",
            F.when(
                (d <= settings.numeric_cat_max_distinct) & (ratio < settings.numeric_cat_max_ratio), "categorical"
            ).otherwise("numeric"),
        )
        .when(
            kind == "string",
            F.when(F.col("all_date"), "datetime")
            .when((d <= settings.string_cat_max_distinct) & (ratio < settings.string_cat_max_ratio), "categorical")
            .otherwise("text"),
        )
        .otherwise("unknown")
    )


def infer_roles(df: DataFrame, settings: Settings = DEFAULTS, stats: DataFrame | None = None) -> DataFrame:
    """``(column, position, dtype, kind, n_rows, nulls, distinct, role)`` for every column."""
    stats = stats if stats is not None else column_stats(df)
    return stats.withColumn("role", role_expr(settings))


def roles_map(df: DataFrame, settings: Settings = DEFAULTS) -> dict[str, str]:
    """Column -> role on the driver; one row per column, so bounded by the schema width."""
    return {r["column"]: r["role"] for r in infer_roles(df, settings).select("column", "role").collect()}


def column_profile(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per column: type, role, missing and distinct counts and shares, and moments of numbers."""
    roles = infer_roles(df, settings)
    numeric = [f.name for f in df.schema.fields if kind_of(f.dataType) == "numeric"]
    schema = "column string, mean double, std double, min double, max double"
    if numeric:
        moments = df.agg(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.avg(col(c)).cast("double").alias("mean"),
                        F.stddev_samp(col(c)).cast("double").alias("std"),
                        F.min(col(c)).cast("double").alias("min"),
                        F.max(col(c)).cast("double").alias("max"),
                    )
                    for c in numeric
                ]
            ).alias("m")
        ).select(F.inline("m"))
    else:
        moments = df.sparkSession.createDataFrame([], schema)
    rows = F.greatest(F.col("n_rows"), F.lit(1))
    return (
        roles.join(F.broadcast(moments), "column", "left")
        .select(
            "column",
            "position",
            "dtype",
            "role",
            F.col("nulls").alias("missing_count"),
            F.round(100.0 * F.col("nulls") / rows, 2).alias("missing_pct"),
            F.col("distinct").alias("unique_count"),
            F.round(100.0 * F.col("distinct") / rows, 2).alias("unique_pct"),
            *[F.round(c, 4).alias(c) for c in ["mean", "std", "min", "max"]],
        )
        .orderBy("position")
    )


def top_values(df: DataFrame, n: int = 5, settings: Settings = DEFAULTS, counts: DataFrame | None = None) -> DataFrame:
    """The ``n`` most frequent non-null values of each categorical column, ties by value text."""
    counts = counts if counts is not None else value_counts(df)
    roles = infer_roles(df, settings, column_stats(df, counts))
    cats = roles.filter(F.col("role") == "categorical").select("column")
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        counts.filter(F.col("value").isNotNull())
        .join(F.broadcast(cats), "column", "left_semi")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("column", "rank", "value", "count")
    )


def dataset_summary(df: DataFrame, settings: Settings = DEFAULTS, top: int = 5) -> DataFrame:
    """One row: shape, columns per role, missing cells and the columns with most nulls."""
    roles = infer_roles(df, settings)
    role_counts = [F.count_if(F.col("role") == r).cast("int").alias(f"n_{r}") for r in ROLES]
    nulls_sorted = F.sort_array(
        F.collect_list(F.when(F.col("nulls") > 0, F.struct((-F.col("nulls")).alias("k"), F.col("column").alias("c"))))
    )
    out = roles.agg(
        F.max("n_rows").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        *role_counts,
        F.sum("nulls").cast("long").alias("missing_cells"),
        nulls_sorted.alias("_nulls"),
    )
    cells = F.col("n_rows") * F.col("n_columns")
    return out.select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "n_columns",
        *[f"n_{r}" for r in ROLES],
        "missing_cells",
        F.round(F.when(cells > 0, 100.0 * F.col("missing_cells") / cells).otherwise(0.0), 2).alias("missing_pct"),
        F.slice(F.transform("_nulls", lambda s: s["c"]), 1, top).alias("top_missing"),
    )


def target_candidates(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Columns that could be a regression or classification target, by role and distinct count."""
    roles = infer_roles(df, settings)
    reg = roles.filter(F.col("role") == "numeric").select("column", F.lit("regression").alias("task"), "distinct")
    cls = roles.filter(
        F.col("role").isin("categorical", "boolean")
        | ((F.col("role") == "numeric") & (F.col("distinct") <= settings.classification_max_distinct))
    ).select("column", F.lit("classification").alias("task"), "distinct")
    return reg.unionByName(cls).withColumnRenamed("distinct", "distinct_count")


def problem_type_expr(settings: Settings = DEFAULTS):
    role, d = F.col("role"), F.col("distinct")
    return (
        F.when((role == "numeric") & (d > settings.classification_max_distinct), "regression")
        .when(role.isin("categorical", "boolean") | (d <= settings.classification_max_distinct), "classification")
        .otherwise("unknown")
    )


def problem_type(df: DataFrame, targets: list[str], settings: Settings = DEFAULTS) -> DataFrame:
    """``(target, role, distinct_count, problem_type)`` for each candidate target of ``df``."""
    roles = infer_roles(df, settings).filter(F.col("column").isin(targets))
    return roles.select(
        F.col("column").alias("target"),
        "role",
        F.col("distinct").alias("distinct_count"),
        problem_type_expr(settings).alias("problem_type"),
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.015, accuracy: int = 10000) -> DataFrame:
    """Profile for very large tables in a single pass with no shuffle of rows.

    Rows and nulls are exact; distinct counts come from HyperLogLog++ with
    relative standard deviation ``rsd``; quartiles of numeric columns come from
    ``percentile_approx`` whose rank error is at most ``1/accuracy`` of n.
    """
    items = []
    for i, f in enumerate(df.schema.fields):
        c = col(f.name)
        is_num = kind_of(f.dataType) == "numeric"
        q = (
            F.percentile_approx(c.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
            if is_num
            else F.lit(None).cast("array<double>")
        )
        items.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i).alias("position"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(c.isNull()).alias("nulls"),
                F.approx_count_distinct(c, rsd).alias("approx_distinct"),
                q.alias("q"),
            )
        )
    return (
        df.agg(F.array(*items).alias("p"))
        .select(F.inline("p"))
        .select(
            "column",
            "position",
            F.col("rows").cast("long").alias("rows"),
            F.col("nulls").cast("long").alias("nulls"),
            F.col("approx_distinct").cast("long").alias("approx_distinct"),
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )
