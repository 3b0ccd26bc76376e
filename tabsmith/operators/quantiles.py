"""Exact quantiles without holding a column in one task.

Each wanted rank is bracketed by two values of a quantile sketch, the rows below the bracket
are counted, and the bracket is narrowed again until few distinct values lie inside it.  Only
those are ordered exactly, so memory stays bounded whatever the number of rows, and every
aggregate is combined map-side.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.columns import col

# Values that one exact aggregate may hold per wanted quantile.
HELD_VALUES = 200_000
# Rank error of the sketch is at most rows / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


@dataclass
class Bracket:
    """Where one wanted quantile lies: ``rows`` values in [low, high], ``below`` smaller ones."""

    x: Column
    share: float
    position: float
    rows: int
    below: int = 0
    inside: int = 0
    low: float | None = None
    high: float | None = None

    def values(self) -> Column:
        if self.low is None:
            return self.x
        return F.when((self.x >= F.lit(self.low)) & (self.x <= F.lit(self.high)), self.x)

    def fraction(self) -> float:
        """The wanted position as a share of the values inside the bracket."""
        if self.low is None:
            return self.share
        return min(1.0, max(0.0, (self.position - self.below) / max(self.rows - 1, 1)))


def _aggregate(df: DataFrame, items: list[Column]) -> list:
    return df.agg(*[item.alias(f"v{i}") for i, item in enumerate(items)]).first()


def _narrow(df: DataFrame, brackets: list[Bracket], margin: float) -> None:
    """Move both ends of each bracket towards its wanted rank, never past it."""
    ends = []
    for b in brackets:
        first, last = math.floor(b.position) - b.below, math.ceil(b.position) - b.below
        shares = [max(0.0, first / b.rows - margin), min(1.0, (last + 1) / b.rows + margin)]
        ends.append(F.percentile_approx(b.values(), F.array(*[F.lit(s) for s in shares]), F.lit(SKETCH_ACCURACY)))
    found = _aggregate(df, ends)
    counts = []
    for b, (low, high) in zip(brackets, found):
        counts += [F.count_if(b.x < F.lit(low)), F.count_if(b.x <= F.lit(high))]
    counted = _aggregate(df, counts)
    bounds = []
    for i, (b, (low, high)) in enumerate(zip(brackets, found)):
        below, upto = counted[2 * i], counted[2 * i + 1]
        end = b.below + b.rows
        if below <= math.floor(b.position):
            b.low, b.below = low, below
        if upto > math.ceil(b.position):
            b.high, end = high, upto
        b.rows = end - b.below
        bounds.append(F.count_if((b.x > F.lit(b.low)) & (b.x < F.lit(b.high))))
    for b, inside in zip(brackets, _aggregate(df, bounds)):
        b.inside = inside


def exact_quantiles(
    df: DataFrame,
    columns: dict[str, Column],
    shares: list[float],
    counts: dict[str, int] | None = None,
    held_values: int = HELD_VALUES,
) -> dict[str, list[float] | None]:
    """Quantiles of each expression at ``shares``, linearly interpolated between ranks.

    Nulls are left out; an expression without values gives None.  ``counts`` may pass the
    numbers of non-null values where the caller knows them already.  NaN counts as largest.
    """
    if not columns:
        return {}
    xs = {name: x.cast("double") for name, x in columns.items()}
    if counts is None:
        counts = dict(zip(xs, _aggregate(df, [F.count(x) for x in xs.values()])))
    brackets = {
        name: [Bracket(x, s, s * (counts[name] - 1), counts[name], inside=counts[name]) for s in shares]
        for name, x in xs.items()
        if counts[name]
    }
    flat = [b for group in brackets.values() for b in group]
    wide = [b for b in flat if b.inside > held_values]
    if wide:
        # Both ends must exist before one of them may stay where it is.
        ends = _aggregate(df, [F.array(F.min(b.x), F.max(b.x)) for b in wide])
        for b, (low, high) in zip(wide, ends):
            b.low, b.high = low, high
    margin = 2.0 / SKETCH_ACCURACY
    while wide:
        _narrow(df, wide, margin)
        wide = [b for b in wide if b.inside > held_values]
        margin *= 2
    if not flat:
        return {name: None for name in columns}
    # Shares of one column that were never narrowed are read from one shared buffer.
    items, places = [], {}
    for name, group in brackets.items():
        if all(b.low is None for b in group):
            places[name] = len(items)
            items.append(F.percentile(xs[name], F.array(*[F.lit(float(s)) for s in shares])))
        else:
            places[name] = len(items)
            items += [F.percentile(b.values(), b.fraction()) for b in group]
    row = _aggregate(df, items)
    out: dict[str, list[float] | None] = {name: None for name in columns}
    for name, place in places.items():
        found = row[place]
        out[name] = list(found) if isinstance(found, list) else list(row[place:place + len(shares)])
    return out


def exact_quantile(df: DataFrame, column: str, share: float) -> float | None:
    """One quantile of one column, or None if it has no values."""
    found = exact_quantiles(df, {column: col(column)}, [share])[column]
    return None if found is None else found[0]
