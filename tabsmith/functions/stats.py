"""Moment and quantile expressions with the sample conventions analysts expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def corrected_skew(g1: Column, n: Column) -> Column:
    """Bias-corrected sample skewness G1 from Spark's population skewness g1."""
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected excess kurtosis G2 from Spark's population excess kurtosis g2."""
    return F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def skew_label(skew: Column) -> Column:
    a = F.abs(skew)
    return F.when(a < 0.5, "symmetric").when(a < 1, "moderate skew").when(a.isNotNull(), "high skew")


def quartiles(c: Column) -> Column:
    """Exact linear-interpolation quartiles [q1, median, q3] of a column."""
    return F.percentile(c.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
