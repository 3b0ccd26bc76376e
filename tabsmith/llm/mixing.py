"""Interleaving sources at target weights by fair scheduling.

A source with weight ``w`` must have had between ``w * t`` less one and ``w * t`` plus one
blocks after ``t`` turns.  Its block ``i`` is therefore released at turn ``floor(i / w)`` and
due by ``ceil((i + 1) / w)``, and each turn goes to the released block that is due first.
Releases and deadlines come from the exact weights, so no error adds up however long the
mixture is.  The schedule takes one step for each block, not for each document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.texts import id_type

#: Bits of the shuffle hash that split each source into pieces ranked side by side.
PIECE_BITS = 12


def whole_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportions of ``weights``."""
    ratios = {n: float(w).as_integer_ratio() for n, w in weights.items()}
    common = max((d for _, d in ratios.values()), default=1)
    return {n: a * (common // d) for n, (a, d) in ratios.items()}


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, np.ndarray]:
    """The turns of each source's blocks, by earliest deadline among released blocks.

    When a source runs out, the schedule of the others starts anew, so they share its turns
    by weight.
    """
    exact = whole_weights({n: weights[n] for n, b in blocks.items() if b > 0})
    turns = {n: np.empty(blocks[n], dtype=np.int64) for n in exact}
    done = dict.fromkeys(exact, 0)
    now = 0
    while exact:
        start, total, first = now, sum(exact.values()), {n: done[n] for n in exact}
        later = [(0, n, 0) for n in sorted(exact)]
        ready: list[tuple[int, str, int]] = []
        ended = None
        while ended is None:
            while later and later[0][0] <= now - start:
                _, n, i = heapq.heappop(later)
                heapq.heappush(ready, (-(-(i + 1) * total // exact[n]), n, i))
            _, n, i = heapq.heappop(ready)
            turns[n][first[n] + i] = now
            done[n] += 1
            now += 1
            if done[n] == blocks[n]:
                ended = n
            else:
                heapq.heappush(later, ((i + 1) * total // exact[n], n, i + 1))
        del exact[ended]
    return turns


def block_turns(turns: Mapping[str, np.ndarray], source: str, block: np.ndarray) -> np.ndarray:
    """Turn of each block number of one source."""
    return turns[source][block]


def _place(frames: Iterator[pd.DataFrame], turns: Mapping[str, np.ndarray]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        turn = np.zeros(len(frame), dtype=np.int64)
        for source, rows in frame.groupby("source").indices.items():
            turn[rows] = block_turns(turns, source, frame["block"].to_numpy()[rows])
        yield frame.assign(turn=turn)


def flattened_weights(counts: Mapping[str, int], power: float) -> dict[str, float]:
    """Weights between the sources' own shares (``power`` 1) and equal ones (0)."""
    return {n: float(c) ** power for n, c in counts.items()}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = 50,
    power: float = 0.5,
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``source``, ``block`` of its source, ``turn`` and ``position``.

    Within a source rows come in the order of a hash of the id, in blocks of ``block_rows``.
    ``turn`` is the block's place in the mixture and ``position`` orders all rows by it.  Up
    to the turn where the first source runs out, each source has its weight of the turns to
    less than one block; then the others go on in proportion.  No row is dropped or repeated.

    Without ``weights`` they are the row counts to the ``power``; a source that ``weights``
    lacks, or has at 0 or less, gets a thousandth of the smallest positive weight.  A null
    source counts as the source "".  Only one count per source reaches the
    driver, which holds eight bytes for each block.
    """
    order = F.xxhash64(F.col(id_col), F.lit(7))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), order.alias("order"))
    rows = rows.withColumn("piece", F.shiftrightunsigned(F.col("order"), 64 - PIECE_BITS))
    sizes = rows.groupBy("source", "piece").agg(F.count("*").alias("n"))
    counts = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    wanted = dict(weights) if weights else flattened_weights(counts, power)
    least = min([w for w in wanted.values() if w > 0], default=1.0) / 1000
    wanted = {n: wanted[n] if wanted.get(n, 0) > 0 else least for n in counts}
    turns = schedule({n: -(-c // block_rows) for n, c in counts.items()}, wanted)

    before = F.sum("n").over(Window.partitionBy("source").orderBy("piece")) - F.col("n")
    starts = sizes.select("source", "piece", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("source", "piece").orderBy("order", "id")) - 1
    ranked = rows.withColumn("inside", inside).join(starts, ["source", "piece"]).withColumn("rank", F.col("before") + F.col("inside"))
    blocks = ranked.select("id", "source", F.expr(f"rank div {block_rows}").alias("block"), (F.col("rank") % block_rows).alias("step"))
    placed = blocks.mapInPandas(partial(_place, turns=turns), f"id {id_type(docs, id_col)}, source string, block bigint, step bigint, turn bigint")
    return placed.select(F.col("id").alias(id_col), "source", "block", "turn", (F.col("turn") * block_rows + F.col("step")).alias("position"))


def in_mixed_order(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """All rows of ``docs`` sorted into the mixture, so files written from it hold it in order.

    Rows that repeat an id follow one another, and so do those without one; ``options`` go to
    :func:`mix_sources`.
    """
    positions = mix_sources(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias("id")).agg(F.min("position").alias("position"))
    rows = docs.select(F.col(id_col).alias("own"), F.struct(*docs.columns).alias("row"))
    return rows.join(positions, F.col("own").eqNullSafe(F.col("id")), "left").orderBy("position").select("row.*")
