"""Column helpers: type kinds, safe references and conforming result schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def kind_of(dtype: T.DataType) -> str:
    """Physical kind of a Spark type: boolean, datetime, numeric, string or other."""
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return "string"
    return "other"


def kinds(df: DataFrame) -> dict[str, str]:
    return {f.name: kind_of(f.dataType) for f in df.schema.fields}


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) == "numeric" and f.name not in exclude]


def col(name: str) -> Column:
    """Reference a column by its exact name, even with dots or spaces in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def split_spec(spec: str) -> list[tuple[str, str]]:
    """Split ``"a string, b array<string>"`` into ``[(a, string), (b, array<string>)]``."""
    parts, depth, cur = [], 0, []
    for ch in spec:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    out = []
    for p in parts:
        name, typ = p.split(" ", 1)
        out.append((name, typ.strip()))
    return out


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast ``df`` to exactly the columns and types of ``spec``."""
    return df.select(*[col(n).cast(t).alias(n) for n, t in split_spec(spec)])


def stack_columns(df: DataFrame, columns: list[str], value: str = "value", name: str = "column") -> DataFrame:
    """Long form of ``columns``: one row per input row and column, with the input's other
    columns kept.  Values must share one type (cast before calling)."""
    keep = [c for c in df.columns if c not in columns]
    arr = F.array(*[F.struct(F.lit(c).alias(name), col(c).alias(value)) for c in columns])
    return df.select(*[col(c) for c in keep], F.explode(arr).alias("_s")).select(*[col(c) for c in keep], "_s.*")
