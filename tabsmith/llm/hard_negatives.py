"""Hard negatives for contrastive training: rows that score close to a positive under another label.

Components become whole numbers and scores exact integers, so no rounding decides what enters
a window.  Anchors and rows meet as packed blocks, and only the best of each anchor leave a
task, however many copies of a vector there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.residues import MOST_SCORE, inner_products, primes_within, residues
from tabsmith.llm.vector_search import arrow_rows, finite
from tabsmith.session import cut_lineage

#: Rows and anchors that are scored at once.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 64
#: Packed blocks have so many times more of both once there are ``LEAST_PARTS`` blocks of rows.  The
#: anchors are copied to every block of rows, so that larger blocks keep those copies few.
PACKED = 8
LEAST_PARTS = 64
#: Pairs of packed blocks sent to Python at once.
BATCH_PAIRS = 4
#: Finds that a task gathers before it keeps only the best of them.
HELD_FINDS = 1 << 19
FOUND = ("anchor_id", "positive_id", "positive_score", "id", "score")


def _best(finds: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest of each anchor and positive; equal scores go by id."""
    anchor, positive, limit, ids, scores = (np.concatenate(c) for c in zip(*finds, strict=True))
    order = np.lexsort((ids, -scores, positive, anchor))
    anchor, positive = anchor[order], positive[order]
    changes = np.flatnonzero((anchor[1:] != anchor[:-1]) | (positive[1:] != positive[:-1])) + 1
    starts = np.append(0, changes)[: len(order)]
    keep = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < k
    return anchor[keep], positive[keep], limit[order][keep], ids[order][keep], scores[order][keep]


def _highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``k`` highest allowed scores and of all that tie with the last."""
    crowded = np.flatnonzero(allowed.sum(axis=1) > k)
    if len(crowded):
        held = np.where(allowed[crowded], scores[crowded], np.iinfo(np.int64).min)
        allowed[crowded] &= held >= np.partition(held, -k, axis=1)[:, -k, None]
    return np.nonzero(allowed)


def _found(scores: np.ndarray, anchors: pa.StructArray, rows: pa.StructArray, k: int, window: tuple[int, int] | None) -> tuple[np.ndarray, ...]:
    """The anchors' best rows of their own label, or with a window those of other labels inside it."""
    asked, ids = anchors.field("id").to_numpy(), rows.field("id").to_numpy()
    if window is None:
        at, column = _highest(scores, asked[:, None] != ids, k)
        none = np.zeros(len(at), np.int64)
        return asked[at], none, none, ids[column], scores[at, column]
    positives = anchors.field("positives")
    each = np.repeat(np.arange(len(asked)), positives.value_lengths().to_numpy())
    limits, names = (positives.flatten().field(i).to_numpy() for i in range(2))
    # Whole scores at the window's edges: the ceiling of the lower and the floor of the upper one.
    low, high = (np.array([x * int(n) // 100 for n in limits], np.int64) for x in (-window[0], window[1]))
    other = anchors.field("label").to_numpy()[:, None] != rows.field("label").to_numpy()
    # Few rows lie inside any window of these anchors; only those are compared with each positive.
    lowest = np.full(len(asked), np.iinfo(np.int64).max)
    np.minimum.at(lowest, each, -low)
    inside = np.flatnonzero((other & (scores >= lowest[:, None])).any(axis=0))
    scores, other, ids = scores[:, inside][each], other[:, inside][each], ids[inside]
    at, column = _highest(scores, other & (scores >= -low[:, None]) & (scores <= high[:, None]), k)
    return asked[each[at]], names[at], limits[at], ids[column], scores[at, column]


def _compare(batches: Iterable[pa.RecordBatch], k: int, window: tuple[int, int] | None, primes: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    finds: list[tuple[np.ndarray, ...]] = []
    held = 0

    def written(best: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=list(FOUND))

    for batch in batches:
        for pair in zip(batch.column("anchors"), batch.column("rows"), strict=True):
            anchors, rows = (side.values for side in pair)
            parts = [residues(b.field("vector").flatten().to_numpy().reshape(len(b), -1), primes) for b in (anchors, rows)]
            for a, b in product(range(0, len(anchors), BLOCK_ANCHORS), range(0, len(rows), BLOCK_ROWS)):
                scores = inner_products([x[a : a + BLOCK_ANCHORS] for x in parts[0]], [x[b : b + BLOCK_ROWS] for x in parts[1]], primes)
                finds.append(_found(scores, anchors[a : a + BLOCK_ANCHORS], rows[b : b + BLOCK_ROWS], k, window))
                held += len(finds[-1][0])
                if held > HELD_FINDS:
                    finds = [_best(finds, k)]
                    held = len(finds[0][0])
                    if held > HELD_FINDS // 2:
                        yield written(finds[0])
                        finds, held = [], 0
    if finds:
        yield written(_best(finds, k))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """For each anchor's best rows of its own label, the best ones of other labels that score nearly as high.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  A
    component ``x`` counts as ``floor(scale * x)`` and a score is the inner product with the
    anchor.  Positives are the ``positives`` highest other rows of the same label; negatives are
    the ``negatives`` highest of other labels with between ``window[0]`` and ``window[1]``
    hundredths of the positive's score.  Equal scores go to the smaller id; anchors and
    positives without a negative have no row.

    Ids and labels must be whole numbers, and vectors only meet others of their own length.
    Rows with a null id, label or vector, an empty one, or null or non-finite components take
    no part, nor do those whose scores could pass ``MOST_SCORE``.  Of rows repeating an id only
    the one with the least label and then the least vector counts.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), values.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.filter(finite(F.col("vector")) & (F.size("vector") > 0) & F.col("id").isNotNull() & F.col("label").isNotNull())
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    rows = rows.withColumn("squares", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).filter(F.col("squares") <= MOST_SCORE)
    most, n, asking = rows.agg(F.max("squares"), F.count("*"), F.count_if("asks")).first()
    primes = primes_within(int((most or 0) * (1 + 1e-9)) + 1)

    n_parts = max(-(-n // (PACKED * BLOCK_ROWS)), min(-(-n // BLOCK_ROWS), LEAST_PARTS), 1)
    parts, groups = (F.lit(x).cast("long") for x in (n_parts, -(-max(asking, 1) // (PACKED * BLOCK_ANCHORS))))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts)).repartition("part")
    once = dealt.groupBy("part", "id").agg(F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"), "asks")).alias("row"))
    once = cut_lineage(once.select("part", "id", "row.*", F.size("row.vector").alias("length")))
    anchors = once.filter("asks").withColumn("group", F.pmod(F.xxhash64("id"), groups)).drop("part", "asks")

    def meet(keys: list[str], asked: DataFrame, k: int, within: tuple[int, int] | None) -> DataFrame:
        fields = [c for c in asked.columns if c not in ("length", "group")]
        blocks = once.groupBy("part", *keys).agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows"))
        packed = asked.groupBy("group", *keys).agg(F.collect_list(F.struct(*fields)).alias("anchors"))
        visits = packed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        # The planner can't know how large packed blocks are, so it must not send them all to every executor.
        met = blocks.join(visits.hint("merge"), ["part", *keys]).select("anchors", "rows")
        with arrow_rows(vectors.sparkSession, BATCH_PAIRS):
            found = cut_lineage(met.mapInArrow(partial(_compare, k=k, window=within, primes=primes), ", ".join(f"{c} bigint" for c in FOUND)))
        place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).filter(F.col("rank") <= k)

    same = meet(["length", "label"], anchors, positives, None)
    chosen = same.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", F.col("id").alias("positive_id"))).alias("positives"))
    near = meet(["length"], anchors.join(chosen.hint("merge"), "id"), negatives, window)
    return near.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
