"""Cleaning operators: sparse columns, dates, imputation, outliers, encoding, scaling.

Every learned step is split in two: a *fit* that runs one aggregate over the
data and brings back statistics sized by the number of columns, and a
*transform* that is a single lazy projection with those statistics as
literals, so Catalyst folds them into generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.functions.columns import col, kind_of
from tabsmith.operators.profiling import infer_roles, value_counts
from tabsmith.operators.quantiles import exact_quantiles
from tabsmith.settings import DEFAULTS, Settings

# Text forms read as true and false when a boolean column is encoded.
TRUE_TOKENS = ["true", "True", "1"]
FALSE_TOKENS = ["false", "False", "0"]
# Date formats tried in order when a text column is turned into date parts.
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss"]


def feature_columns(df: DataFrame, key: str | None = None, target: str | None = None) -> list[str]:
    """Numeric-typed columns other than the row key and the target, in schema order."""
    return [
        f.name for f in df.schema.fields if kind_of(f.dataType) == "numeric" and f.name not in (key, target)
    ]


def role_columns(df: DataFrame, role: str = "numeric", exclude: tuple = (), settings: Settings = DEFAULTS) -> list[str]:
    """Columns whose inferred role is ``role``, in schema order (one small aggregate)."""
    rows = infer_roles(df, settings).filter(F.col("role") == role).orderBy("position").select("column").collect()
    return [r["column"] for r in rows if r["column"] not in exclude]


# --------------------------------------------------------------------------- stats


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long table of per-column statistics over non-null values, one row per column.

    Columns: column, position, n, nulls, mean, std (sample), std_pop, min, max,
    q1, median, q3 (exact, linear interpolation).
    """
    schema = (
        "column string, position int, n long, nulls long, mean double, std double, std_pop double, "
        "min double, max double, q1 double, median double, q3 double"
    )
    if not columns:
        return df.sparkSession.createDataFrame([], schema)
    items = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        items.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(i).alias("position"),
                F.count(x).alias("n"),
                F.count_if(x.isNull()).cast("long").alias("nulls"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.stddev_pop(x).alias("std_pop"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    moments = df.agg(F.array(*items).alias("s")).select(F.inline("s")).collect()
    counts = {r["column"]: r["n"] for r in moments}
    quartiles = exact_quantiles(df, {c: col(c) for c in columns}, [0.25, 0.5, 0.75], counts)
    rows = [(*r, *(quartiles[r["column"]] or (None, None, None))) for r in moments]
    return df.sparkSession.createDataFrame(rows, schema)


def collect_by_column(stats: DataFrame) -> dict[str, dict]:
    """Small per-column statistics to the driver (one row per column)."""
    return {r["column"]: r.asDict() for r in stats.collect()}


# ---------------------------------------------------------------- sparse columns


def missing_report(df: DataFrame, threshold: float = 0.7, target: str | None = None) -> DataFrame:
    """``(column, position, missing_share, dropped)``: share of nulls and whether it is too sparse."""
    n = F.count(F.lit(1))
    items = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(i).alias("position"),
            (F.count_if(col(c).isNull()) / F.greatest(n, F.lit(1))).alias("share"),
        )
        for i, c in enumerate(df.columns)
    ]
    out = df.agg(F.array(*items).alias("m")).select(F.inline("m"))
    return out.select(
        "column",
        "position",
        F.round("share", 6).alias("missing_share"),
        ((F.col("share") > threshold) & (F.col("column") != F.lit(target or ""))).alias("dropped"),
    )


def drop_high_missing(df: DataFrame, threshold: float = 0.7, target: str | None = None) -> tuple[DataFrame, list[str]]:
    dropped = [r["column"] for r in missing_report(df, threshold, target).filter("dropped").collect()]
    return df.drop(*dropped), dropped


# ------------------------------------------------------------------------ dates


def parse_datetime(c: Column, formats: list[str] = DATE_FORMATS) -> Column:
    """First format that parses wins; anything else, including empty text, is null."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])


def date_parts(df: DataFrame, column: str, with_hour: bool, formats: list[str] = DATE_FORMATS) -> DataFrame:
    """Replace ``column`` by ``_year``, ``_month``, ``_day``, ``_dayofweek`` (Monday 0),
    ``_is_weekend`` and optionally ``_hour``."""
    src = col(column)
    ts = src if kind_of(df.schema[column].dataType) == "datetime" else parse_datetime(src, formats)
    wd = F.weekday(ts)
    parts = [
        F.year(ts).alias(f"{column}_year"),
        F.month(ts).alias(f"{column}_month"),
        F.dayofmonth(ts).alias(f"{column}_day"),
        wd.alias(f"{column}_dayofweek"),
        F.when(wd >= 5, 1).otherwise(0).alias(f"{column}_is_weekend"),
    ]
    if with_hour:
        parts.append(F.hour(ts).alias(f"{column}_hour"))
    others = [col(c) for c in df.columns if c != column]
    return df.select(*others, *parts)


def has_nonzero_hour(df: DataFrame, column: str, formats: list[str] = DATE_FORMATS) -> bool:
    src = col(column)
    ts = src if kind_of(df.schema[column].dataType) == "datetime" else parse_datetime(src, formats)
    return bool(df.agg(F.max(F.hour(ts) != 0)).first()[0])


def datetime_features(df: DataFrame, column: str, formats: list[str] = DATE_FORMATS) -> DataFrame:
    """Date parts of ``column``; ``_hour`` only when some parsed value has a non-zero hour."""
    return date_parts(df, column, has_nonzero_hour(df, column, formats), formats)


# ------------------------------------------------------------------- imputation


def fill_values(df: DataFrame, columns: list[str], roles: dict[str, str]) -> DataFrame:
    """``(column, position, role, null_count, mean_fill, median_fill, mode_fill)``.

    Mean and median only for numeric roles; the mode is the most frequent
    non-null value, ties to the smallest (numbers by value, text in binary
    order); an all-null column falls back to 0 for numbers and 'Unknown' for text.
    """
    spark = df.sparkSession
    schema = "column string, position int, role string, null_count long, mean_fill double, median_fill double, mode_fill string"
    if not columns:
        return spark.createDataFrame([], schema)
    numeric = [c for c in columns if roles.get(c) == "numeric"]
    counts = value_counts(df, columns)
    # Most frequent value, ties to the smallest (numbers by value, text in binary
    # order): an aggregate, so a column with a distinct value per row is combined
    # map-side instead of being ranked in one task.
    modes = (
        counts.filter(F.col("value").isNotNull())
        .groupBy("column")
        .agg(F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("num"), F.col("value"))).alias("mode"))
    )
    nulls = counts.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("null_count")
    )
    moments = numeric_summary(df, numeric).select("column", "mean", "median")
    kinds = {f.name: kind_of(f.dataType) for f in df.schema.fields}
    meta = spark.createDataFrame(
        [(c, i, roles.get(c, "unknown"), kinds[c]) for i, c in enumerate(columns)],
        "column string, position int, role string, kind string",
    )
    fallback = F.when(F.col("kind") == "numeric", F.lit("0")).otherwise(F.lit("Unknown"))
    return (
        F.broadcast(meta)
        .join(nulls, "column", "left")
        .join(modes, "column", "left")
        .join(F.broadcast(moments), "column", "left")
        .select(
            "column",
            "position",
            "role",
            F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
            F.col("mean").alias("mean_fill"),
            F.col("median").alias("median_fill"),
            F.coalesce("mode", fallback).alias("mode_fill"),
        )
    )


def impute_expr(c: str, dtype, value) -> Column:
    if value is None:
        return col(c)
    return F.coalesce(col(c), F.lit(value).cast(dtype)).alias(c)


def ffill_bfill(
    df: DataFrame,
    key: str,
    order_keys: list[str],
    value: str,
    time_col: str,
    bucket_seconds: int = 7 * 86400,
    out: str = "filled",
) -> DataFrame:
    """Forward fill, then backward fill, of ``value`` within each ``key`` in ``order``.

    Rows are ordered by ``order_keys`` ascending with nulls first.  They are
    windowed per (key, time bucket) so one busy key never lands in a single
    task; each bucket's first and last non-null values are then carried across
    buckets by a window over the (small) per-bucket summary.
    """
    order = [col(k).asc_nulls_first() for k in order_keys]
    bucket = F.floor(F.unix_micros(col(time_col).cast("timestamp")) / F.lit(bucket_seconds * 1_000_000))
    data = df.withColumn("_bucket", bucket)
    v = col(value)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    data = data.withColumn(
        "_prev", F.last(v, ignorenulls=True).over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_next", F.first(v, ignorenulls=True).over(w_in.rowsBetween(0, Window.unboundedFollowing)))
    ordering = F.struct(*[col(k) for k in order_keys])
    summary = data.groupBy(key, "_bucket").agg(
        F.max_by(v, F.when(v.isNotNull(), ordering)).alias("_last_nn"),
        F.min_by(v, F.when(v.isNotNull(), ordering)).alias("_first_nn"),
    )
    w_b = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(
        key,
        "_bucket",
        F.last("_last_nn", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.first("_first_nn", ignorenulls=True).over(w_b.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_next"),
    )
    return (
        data.join(summary, [key, "_bucket"], "left")
        .withColumn(out, F.coalesce(v, "_prev", "_carry_prev", "_next", "_carry_next"))
        .drop("_bucket", "_prev", "_next", "_carry_prev", "_carry_next")
    )


# --------------------------------------------------------------------- outliers


def outlier_bounds(df: DataFrame, columns: list[str], multiplier: float = 1.5, z: float = 3.0) -> DataFrame:
    """IQR fences and z bounds per column with counts of values strictly outside."""
    stats = numeric_summary(df, columns)
    iqr = F.col("q3") - F.col("q1")
    bounds = stats.select(
        "column",
        "position",
        "q1",
        "q3",
        (F.col("q1") - multiplier * iqr).alias("iqr_lower"),
        (F.col("q3") + multiplier * iqr).alias("iqr_upper"),
        F.when(F.col("std") > 0, F.col("mean") - z * F.col("std")).alias("z_lower"),
        F.when(F.col("std") > 0, F.col("mean") + z * F.col("std")).alias("z_upper"),
    )
    b = collect_by_column(bounds)
    if not columns:
        return bounds.withColumn("iqr_outliers", F.lit(0).cast("long")).withColumn("z_outliers", F.lit(0).cast("long"))
    counts = []
    for c in columns:
        x = col(c).cast("double")
        lo, hi, zl, zu = b[c]["iqr_lower"], b[c]["iqr_upper"], b[c]["z_lower"], b[c]["z_upper"]
        iqr_out = F.count_if((x < F.lit(lo)) | (x > F.lit(hi))) if lo is not None else F.lit(0)
        z_out = F.count_if((x < F.lit(zl)) | (x > F.lit(zu))) if zl is not None else F.lit(0)
        counts.append(F.struct(F.lit(c).alias("column"), iqr_out.cast("long").alias("iqr_outliers"), z_out.cast("long").alias("z_outliers")))
    n_out = df.agg(F.array(*counts).alias("o")).select(F.inline("o"))
    return bounds.join(n_out, "column")


def iqr_fences(df: DataFrame, columns: list[str], multiplier: float = 1.5) -> dict[str, tuple[float, float]]:
    stats = collect_by_column(numeric_summary(df, columns))
    out = {}
    for c in columns:
        q1, q3 = stats[c]["q1"], stats[c]["q3"]
        if q1 is None:
            continue
        out[c] = (q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))
    return out


def clip_expr(c: str, lo: float, hi: float, dtype: str = "double") -> Column:
    x = col(c).cast(dtype)
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x).alias(c)


def clip(df: DataFrame, fences: dict[str, tuple[float, float]]) -> DataFrame:
    """Cap each fenced column at its fences; nulls stay null, other columns pass through."""
    return df.select(*[clip_expr(c, *fences[c]) if c in fences else col(c) for c in df.columns])


def remove_outliers(df: DataFrame, columns: list[str], multiplier: float = 1.5) -> DataFrame:
    """Column by column, drop rows outside the fences of the rows still left.

    A column with no value strictly outside its fences keeps every row,
    nulls included; otherwise only rows within the fences (inclusive) stay.
    """
    current = df
    for c in columns:
        x = col(c).cast("double")
        q = exact_quantiles(current, {c: x}, [0.25, 0.75])[c]
        if q is None:
            continue
        lo, hi = q[0] - multiplier * (q[1] - q[0]), q[1] + multiplier * (q[1] - q[0])
        outside = current.filter((x < F.lit(lo)) | (x > F.lit(hi))).limit(1).count()
        if outside:
            current = current.filter(x.between(F.lit(lo), F.lit(hi)))
    return current


def flag_outliers_long(df: DataFrame, key: str, columns: list[str], multiplier: float = 1.5) -> DataFrame:
    """``(key, column, flag)`` for each column that has IQR outliers."""
    bounds = outlier_bounds(df, columns, multiplier).filter(F.col("iqr_outliers") > 0)
    fences = {r["column"]: (r["iqr_lower"], r["iqr_upper"]) for r in bounds.collect()}
    flagged = [c for c in columns if c in fences]
    if not flagged:
        return df.sparkSession.createDataFrame([], f"{key} long, column string, flag int")
    items = [
        F.struct(
            F.lit(c).alias("column"),
            F.when((col(c) < F.lit(fences[c][0])) | (col(c) > F.lit(fences[c][1])), 1).otherwise(0).alias("flag"),
        )
        for c in flagged
    ]
    return df.select(col(key), F.explode(F.array(*items)).alias("_f")).select(key, "_f.column", "_f.flag")


# --------------------------------------------------------------------- encoding


def encoding_map(
    df: DataFrame, columns: list[str], roles: dict[str, str], max_onehot: int = 15
) -> DataFrame:
    """Mapping ``(column, value, encoding, new_column, code)`` for categorical and boolean columns.

    Boolean: true/True/1 -> 1, false/False/0 -> 0.  At most ``max_onehot``
    levels: one-hot with the first level (binary text order) dropped, null all
    zeros.  More levels: code is the position in sorted text order.
    """
    schema = "column string, value string, encoding string, new_column string, code int"
    if not columns:
        return df.sparkSession.createDataFrame([], schema)
    counts = value_counts(df, columns).groupBy("column", "value").agg(F.sum("count").alias("count"))
    levels = counts.withColumn(
        "n_levels", F.count("value").over(Window.partitionBy("column"))
    ).withColumn(
        "pos",
        F.when(
            F.col("value").isNotNull(),
            F.row_number().over(Window.partitionBy("column").orderBy(F.col("value").asc_nulls_last())) - 1,
        ),
    )
    meta = df.sparkSession.createDataFrame([(c, roles.get(c)) for c in columns], "column string, role string")
    j = levels.join(F.broadcast(meta), "column")
    v, role, pos = F.col("value"), F.col("role"), F.col("pos")
    encoding = (
        F.when(role == "boolean", "boolean").when(F.col("n_levels") <= max_onehot, "onehot").otherwise("label")
    )
    new_column = (
        F.when(role == "boolean", F.col("column"))
        .when(F.col("n_levels") <= max_onehot, F.when(pos > 0, F.concat(F.col("column"), F.lit("_"), v)))
        .otherwise(F.col("column"))
    )
    code = (
        F.when(role == "boolean", F.when(v.isin(TRUE_TOKENS), 1).when(v.isin(FALSE_TOKENS), 0))
        .when(F.col("n_levels") <= max_onehot, F.when(pos > 0, 1).otherwise(0))
        .otherwise(pos)
    )
    return j.select("column", "value", encoding.alias("encoding"), new_column.alias("new_column"), code.cast("int").alias("code"))


def apply_encoding(df: DataFrame, mapping: list[dict]) -> DataFrame:
    """Turn encoded columns into numbers with literal ``CASE`` expressions (no join)."""
    taken = {c.lower() for c in df.columns}

    def unique(name: str) -> str:
        # Spark resolves names case-insensitively: give clashing names a suffix.
        out, i = name, 1
        while out.lower() in taken:
            out, i = f"{name}_{i}", i + 1
        taken.add(out.lower())
        return out

    by_col: dict[str, list[dict]] = {}
    for m in mapping:
        by_col.setdefault(m["column"], []).append(m)
    out = []
    appended = []
    for c in df.columns:
        if c not in by_col:
            out.append(col(c))
            continue
        rows = by_col[c]
        enc = rows[0]["encoding"]
        text = col(c).cast("string")
        if enc == "boolean":
            out.append(
                F.when(text.isin(TRUE_TOKENS), 1).when(text.isin(FALSE_TOKENS), 0).cast("int").alias(c)
            )
        elif enc == "label":
            pairs = [x for r in rows if r["value"] is not None for x in (F.lit(r["value"]), F.lit(r["code"]))]
            coded = F.element_at(F.create_map(*pairs), text) if pairs else F.lit(None)
            out.append(coded.cast("int").alias(c))
        else:
            for r in sorted((r for r in rows if r["new_column"]), key=lambda r: r["value"].encode("utf-8")):
                appended.append(F.when(text == F.lit(r["value"]), 1).otherwise(0).alias(unique(r["new_column"])))
    return df.select(*out, *appended)


def boolean_code(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.isin(TRUE_TOKENS), 1).when(text.isin(FALSE_TOKENS), 0)


def target_index(df: DataFrame, target: str) -> DataFrame:
    """``(value, index, count, n_dropped)``: class indices in binary text order."""
    t = col(target).cast("string")
    counts = df.groupBy(t.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy().orderBy("value")
    n_dropped = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))).over(Window.partitionBy()), F.lit(0))
    return (
        counts.withColumn("n_dropped", n_dropped)
        .filter(F.col("value").isNotNull())
        .withColumn("index", F.row_number().over(w) - 1)
        .select("value", "index", "count", "n_dropped")
    )


# ---------------------------------------------------------------------- scaling


def scaling_params(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, position, method, center, scale)`` for standard, min-max and robust scaling.

    A zero or undefined scale is reported as 1, so a constant column maps to 0.
    """
    s = numeric_summary(df, columns)

    def safe(x):
        return F.when(x.isNull() | (x == 0), F.lit(1.0)).otherwise(x)

    items = F.array(
        F.struct(F.lit("standard").alias("method"), F.col("mean").alias("center"), safe(F.col("std_pop")).alias("scale")),
        F.struct(F.lit("minmax").alias("method"), F.col("min").alias("center"), safe(F.col("max") - F.col("min")).alias("scale")),
        F.struct(F.lit("robust").alias("method"), F.col("median").alias("center"), safe(F.col("q3") - F.col("q1")).alias("scale")),
    )
    return s.select("column", "position", F.explode(items).alias("p")).select("column", "position", "p.*")


def scale(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """``(x - center) / scale`` on the given columns; nulls stay null."""
    return df.select(
        *[
            ((col(c).cast("double") - F.lit(params[c][0])) / F.lit(params[c][1])).alias(c) if c in params else col(c)
            for c in df.columns
        ]
    )


# ------------------------------------------------------------------- full clean


@dataclass
class CleaningPlan:
    """Statistics learned by :func:`fit_cleaning`; :meth:`transform` is one projection."""

    target: str | None
    dropped: list[str] = field(default_factory=list)
    date_columns: dict[str, bool] = field(default_factory=dict)
    text_dropped: list[str] = field(default_factory=list)
    fills: dict[str, object] = field(default_factory=dict)
    fill_kinds: dict[str, str] = field(default_factory=dict)
    fences: dict[str, tuple[float, float]] = field(default_factory=dict)
    n_outliers: dict[str, int] = field(default_factory=dict)
    encoding: list[dict] = field(default_factory=list)
    target_classes: list[str] = field(default_factory=list)
    scaling: dict[str, tuple[float, float]] = field(default_factory=dict)
    scaling_method: str = "standard"
    roles: dict[str, str] = field(default_factory=dict)
    #: Columns whose rows go if they hold a null, instead of being filled.
    needed: list[str] = field(default_factory=list)
    outlier_action: str = "clip"

    def without_gaps(self, df: DataFrame) -> DataFrame:
        """Nulls filled, or rows with nulls left out."""
        return df.dropna(subset=self.needed).select(*[
            F.coalesce(col(c), F.lit(self.fills[c]).cast(df.schema[c].dataType)).alias(c) if self.fills.get(c) is not None else col(c)
            for c in df.columns
        ]) if self.needed or self.fills else df

    def treat_outliers(self, df: DataFrame) -> DataFrame:
        """Values outside the fences capped, flagged in a 0/1 column, or their rows left out."""
        if self.outlier_action == "clip":
            return clip(df, self.fences)
        outside = {c: F.coalesce((col(c) < F.lit(lo)) | (col(c) > F.lit(hi)), F.lit(False)) for c, (lo, hi) in self.fences.items()}
        if self.outlier_action == "flag":
            return df.withColumns({f"{c}_outlier": x.cast("int") for c, x in outside.items()}) if outside else df
        for x in outside.values():
            df = df.filter(~x)
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.drop(*self.dropped)
        for c, with_hour in self.date_columns.items():
            out = date_parts(out, c, with_hour)
        out = out.drop(*self.text_dropped)
        out = self.treat_outliers(self.without_gaps(out))
        out = apply_encoding(out, self.encoding)
        if self.target_classes and self.target in out.columns:
            mapping = F.create_map(*[x for i, v in enumerate(self.target_classes) for x in (F.lit(v), F.lit(i))])
            out = out.withColumn(self.target, F.element_at(mapping, col(self.target).cast("string")).cast("int"))
        return scale(out, self.scaling)

    def audit(self, spark, table: DataFrame | None = None) -> DataFrame:
        """``(step, column, action, n_affected, lower, upper, center, scale)``, one row per action taken.

        With the ``table`` that is cleaned it also names each derived column and counts the nulls
        left in every column.
        """
        rows = []
        for c in self.dropped:
            rows.append(("drop_high_missing", c, "dropped", None, None, None))
        for c, h in self.date_columns.items():
            rows.append(("datetime_features", c, "date parts" + (" with hour" if h else ""), None, None, None))
        for c in self.text_dropped:
            rows.append(("drop_text", c, "dropped", None, None, None))
        for c, kind in self.fill_kinds.items():
            rows.append(("impute", c, f"{kind} ({self.fills[c]})", None, None, None))
        rows += [("impute", c, "rows with nulls dropped", None, None, None) for c in self.needed]
        for c, (lo, hi) in self.fences.items():
            rows.append(("outliers", c, self.outlier_action, self.n_outliers.get(c), float(lo), float(hi)))
        seen = set()
        for m in self.encoding:
            if m["column"] not in seen:
                seen.add(m["column"])
                rows.append(("encode", m["column"], m["encoding"], None, None, None))
        if self.target_classes:
            rows.append(("encode_target", self.target, "label " + ", ".join(self.target_classes), None, None, None))
        rows = [(*row, None, None) for row in rows]
        for c, (center, sc) in self.scaling.items():
            rows.append(("scale", c, self.scaling_method, None, None, None, float(center), float(sc)))
        if table is not None:
            after = self.transform(table)
            left = after.agg(*[F.count_if(col(c).isNull()) for c in after.columns]).first()
            rows += [("derive", c, "added", None, None, None, None, None) for c in after.columns if c not in table.columns]
            rows += [("nulls_left", c, "counted", n, None, None, None, None) for c, n in zip(after.columns, left)]
        return spark.createDataFrame(
            rows,
            "step string, column string, action string, n_affected long, lower double, upper double, center double, scale double",
        )


CLEANING_CHOICES = {
    "missing_strategy": ("auto", "mean", "median", "mode", "drop_rows"),
    "outlier_method": ("iqr", "zscore"),
    "outlier_action": ("clip", "flag", "remove"),
}


def fit_cleaning(df: DataFrame, target: str | None = None, settings: Settings = DEFAULTS, key: str | None = None) -> CleaningPlan:
    """Learn the default cleaning in order: sparse columns, dates, text, imputation,
    outlier clipping, encoding and scaling.  Each stage's statistics are computed
    on the output of the stages before it.

    ``missing_strategy`` is ``auto`` (the mean of numbers), ``mean``, ``median``, ``mode`` or
    ``drop_rows``; categories take their mode.  ``outlier_method`` is ``iqr`` or ``zscore`` and
    ``outlier_action`` ``clip``, ``flag`` or ``remove``.  Other values raise an error.  Dropping
    and removing also apply to rows cleaned later.
    """
    for name, allowed in CLEANING_CHOICES.items():
        if getattr(settings, name) not in allowed:
            raise ValueError(f"{name} is {getattr(settings, name)!r}, not one of {', '.join(allowed)}")
    plan = CleaningPlan(target=target, scaling_method=settings.scaling, outlier_action=settings.outlier_action)
    cur, plan.dropped = drop_high_missing(df, settings.missing_threshold, target)
    roles = {r["column"]: r["role"] for r in infer_roles(cur, settings).select("column", "role").collect()}
    plan.roles = dict(roles)
    for c in cur.columns:
        if roles.get(c) == "datetime" and c != target:
            plan.date_columns[c] = has_nonzero_hour(cur, c)
    for c in plan.date_columns:
        cur = date_parts(cur, c, plan.date_columns[c])
    plan.text_dropped = [c for c in cur.columns if roles.get(c) == "text" and c != target]
    cur = cur.drop(*plan.text_dropped)
    fill_cols = [c for c in cur.columns if c != key]
    col_roles = {c: roles.get(c, "numeric") for c in fill_cols}
    # Rows seen later can have nulls where these have none, so every feature keeps its fill.
    if settings.missing_strategy == "drop_rows":
        plan.needed, fill_cols = [c for c in fill_cols if c != target], []
    for r in fill_values(cur, fill_cols, col_roles).collect():
        if r["role"] == "numeric":
            kind = "mean" if settings.missing_strategy == "auto" else settings.missing_strategy
        else:
            kind = "mode"
        if r["null_count"]:
            plan.fill_kinds[r["column"]] = kind
        elif r["column"] == target:
            continue
        plan.fills[r["column"]] = r[f"{kind}_fill"]
    cur = plan.without_gaps(cur)
    numeric = [c for c in cur.columns if roles.get(c) == "numeric" and c not in (target, key)]
    bounds = outlier_bounds(cur, numeric, settings.iqr_multiplier, settings.zscore_threshold).collect()
    rule = "z" if settings.outlier_method == "zscore" else "iqr"
    for r in bounds:
        if r[f"{rule}_outliers"]:
            plan.fences[r["column"]] = (r[f"{rule}_lower"], r[f"{rule}_upper"])
            plan.n_outliers[r["column"]] = r[f"{rule}_outliers"]
    cur = plan.treat_outliers(cur)
    enc_cols = [c for c in cur.columns if roles.get(c) in ("categorical", "boolean") and c not in (target, key)]
    plan.encoding = [r.asDict() for r in encoding_map(cur, enc_cols, roles, settings.max_onehot).collect()]
    if target and roles.get(target) in ("categorical", "boolean", "text") and kind_of(cur.schema[target].dataType) != "numeric":
        plan.target_classes = [r["value"] for r in target_index(cur, target).orderBy("index").collect()]
    cur = apply_encoding(cur, plan.encoding)
    scale_cols = [c for c in numeric if c in cur.columns]
    params = scaling_params(cur, scale_cols).filter(F.col("method") == settings.scaling).collect()
    plan.scaling = {r["column"]: (r["center"], r["scale"]) for r in params}
    return plan


def knn_fill_values(df: DataFrame, key: str, columns: list[str], k: int = 5) -> DataFrame:
    """``(key, column, filled)``: each null of ``columns`` filled with the mean of that column
    over the k nearest donors (rows where it is present), by the NaN-aware distance
    ``sqrt(p / s * sum of squared differences over the s columns present in both)``.

    Ties go to the smaller key.  A NaN counts as missing in distances but is not filled.
    """
    from tabsmith.operators.gaps import nearest_donors

    numbers = [col(c).cast("double") + F.lit(0.0) for c in columns]
    x = F.array(*[F.when(~F.isnan(number), number) for number in numbers])
    gaps = F.filter(F.array(*[F.when(col(c).isNull(), F.lit(i)) for i, c in enumerate(columns)]), lambda i: i.isNotNull())
    rows = df.select(col(key).alias("cid"), x.alias("x"), gaps.alias("gaps"))
    found = nearest_donors(rows.select("cid", "x"), len(columns), k)
    asked = rows.select("cid", "x", F.explode("gaps").alias("at")).join(found, ["x", "at"])
    # Rows that share a key are filled together, from the nearest donors of any of them.
    nearest = asked.groupBy("cid", "at").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    mean = F.aggregate("found", F.lit(0.0), lambda total, d: total + d["v"]) / F.size("found")
    names = F.array(*[F.lit(c) for c in columns])
    return nearest.select(F.col("cid").alias(key), F.get(names, F.col("at")).alias("column"), mean.alias("filled"))
