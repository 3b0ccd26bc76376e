"""Approximate nearest neighbours of many query vectors by multiprobe p-stable hashing.

Every vector is hashed into one bucket of each table.  A query visits its own bucket and the
perturbed ones likeliest to hold its neighbours; all vectors found there are ranked by their
exact distance.  Vectors and queries of a bucket meet as packed blocks, so distances are
matrix products and no pair of rows is ever written out.  Queries that find too few there
are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.llm.stable_hashing import StableHash
from tabsmith.session import cut_lineage

#: Most vectors in a packed block, and most pairs of blocks sent to Python at once.
BLOCK_ROWS = 256
BATCH_PAIRS = 32
#: Rows of candidates that a task gathers before it keeps only the best of each query.
HELD_ROWS = 1 << 19
#: Vectors that meet the queries in one group when a search goes through all of them.
PART_ROWS = 4096
KEYS = ["size", "table", "bucket", "part"]
ENTRY = "size int, table int, bucket bigint, id bigint, vector binary"
BLOCK = "size int, table int, bucket bigint, part bigint, ids binary, vectors binary"


@contextmanager
def arrow_rows(spark: SparkSession, rows: int):
    """Send at most ``rows`` rows at once to Python while the block runs."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def finite(vector: Column) -> Column:
    """True where a vector is present and every component is a finite number."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def usable(vector: Column) -> Column:
    """True where a vector is finite and not all zeros."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def _entries(batches: Iterable[pa.RecordBatch], hashing: dict[int, StableHash], probes: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes = batch.column("id").to_numpy(), batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            matrix = batch.column("vector").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
            family = hashing[size]
            keys = family.probed_buckets(matrix) if probes else family.buckets(matrix)[:, :, None]
            raw = [v.tobytes() for v in np.ascontiguousarray(matrix, dtype="<f8")]
            for table in range(family.tables):
                for visit in range(0, keys.shape[2], 16):
                    own = keys[:, table, visit : visit + 16]
                    n = own.shape[1]
                    columns = [
                        pa.array(np.full(own.size, size, np.int32)), pa.array(np.full(own.size, table, np.int32)), pa.array(own.ravel()),
                        pa.array(np.repeat(ids[rows], n)), pa.array([v for v in raw for _ in range(n)], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=[*KEYS[:3], "id", "vector"])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks from runs of rows with one key."""
    key, ids, vectors = None, [], []

    def block() -> pa.RecordBatch:
        columns = [pa.array([k], t) for k, t in zip(key, (pa.int32(), pa.int32(), pa.int64(), pa.int64()), strict=True)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([np.array(ids, "<i8").tobytes()]), pa.array([b"".join(vectors)])], names=[*KEYS, "ids", "vectors"])

    for batch in batches:
        for *own, name, vector in zip(*[batch.column(c).to_pylist() for c in (*KEYS, "id", "vector")], strict=True):
            if ids and (key != own or len(ids) == BLOCK_ROWS):
                yield block()
                ids, vectors = [], []
            key = own
            ids.append(name)
            vectors.append(vector)
    if ids:
        yield block()


def _blocks(entries: DataFrame) -> DataFrame:
    return entries.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(_packed, BLOCK)


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest different ids of each query among ``(query, id, distance)`` arrays."""
    queries, ids, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((ids, scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    # Two tables give a pair the same distance, so its copies stand side by side.
    fresh = np.ones(len(ids), dtype=bool)
    fresh[1:] = (queries[1:] != queries[:-1]) | (ids[1:] != ids[:-1])
    queries, ids, scores = queries[fresh], ids[fresh], scores[fresh]
    keep = np.arange(len(ids)) - np.searchsorted(queries, queries) < k
    return queries[keep], ids[keep], scores[keep]


def _nearest(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    found: list[tuple[np.ndarray, ...]] = []
    held = 0

    def batch_of(best: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["query_id", "id", "score"])

    for batch in batches:
        for size, qids, qs, ids, xs in zip(*[batch.column(c).to_pylist() for c in ("size", "query_ids", "queries", "ids", "vectors")], strict=True):
            qids, ids = np.frombuffer(qids, "<i8"), np.frombuffer(ids, "<i8")
            q, x = np.frombuffer(qs, "<f8").reshape(-1, size), np.frombuffer(xs, "<f8").reshape(-1, size)
            rough = (q**2).sum(axis=1)[:, None] + (x**2).sum(axis=1) - 2 * q @ x.T
            rough[qids[:, None] == ids] = np.inf
            # Rounding must not decide, so everything about as near as the k-th is measured exactly.
            edge = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            slack = 1e-9 * ((q**2).sum(axis=1) + (x**2).sum(axis=1).max())
            rows, at = np.nonzero((rough <= (edge + slack)[:, None]) & np.isfinite(rough))
            found.append((qids[rows], ids[at], np.sqrt(((q[rows] - x[at]) ** 2).sum(axis=1))))
            held += len(rows)
        if held > HELD_ROWS:
            found = [_best(found, k)]
            held = len(found[0][0])
            if held > HELD_ROWS // 2:
                yield batch_of(found[0])
                found, held = [], 0
    if found:
        yield batch_of(_best(found, k))


def _meet(index: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """``(query_id, id, score)`` with the ``k`` nearest of each query among the entries that share its keys."""
    asked = _blocks(visits).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    met = _blocks(index).join(asked, KEYS).select("size", "query_ids", "queries", "ids", "vectors")
    with arrow_rows(index.sparkSession, BATCH_PAIRS):
        return cut_lineage(met.mapInArrow(partial(_nearest, k=k), "query_id bigint, id bigint, score double"))


def _every_part(visits: DataFrame) -> DataFrame:
    """Each visit once for every part from 0 to below its column ``parts``."""
    return visits.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")


def _meet_buckets(index: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """As :func:`_meet`, by bucket; crowded buckets are dealt by id into parts of about ``PART_ROWS``.

    There is at most one crowded bucket for every ``PART_ROWS`` entries, so their list stays small.
    """
    own = KEYS[:3]
    crowded = cut_lineage(index.groupBy(*own).agg(F.count("*").alias("n")).filter(F.col("n") > PART_ROWS).select(*own, F.expr(f"1 + n div {PART_ROWS}").alias("parts")))
    index, visits = (rows.join(crowded, own, "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))) for rows in (index, visits))
    return _meet(index.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts"), _every_part(visits), k)


def _meet_all(index: DataFrame, queries: DataFrame, counts: dict[int, int], k: int) -> DataFrame:
    """As :func:`_meet`, with every vector of a query's length; both have one entry for each id.

    The vectors are dealt by id into parts of about ``PART_ROWS``, and each query visits all.
    """
    parts = F.element_at(F.create_map(*[F.lit(x) for size, n in counts.items() for x in (size, -(-n // PART_ROWS))]), F.col("size")).cast("long")
    index, queries = (rows.withColumns({"bucket": F.lit(0).cast("long"), "parts": parts}) for rows in (index, queries))
    return _meet(index.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts"), _every_part(queries), k)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 2,
    projections: int = 10,
    width: float = 4.0,
    probes: int = 120,
) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds, or all if there are fewer.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the Euclidean distance in
    double precision; equal distances go to the smaller id.  Null and zero vectors and those
    with null or non-finite components take no part, and vectors only meet others of their own
    length.  Of rows repeating an id only the one with the least vector counts.  ``width`` is in
    units of the vectors' median length, which a few long ones don't move.  Ids must be whole
    numbers.

    Of identical vectors only the ``k + 1`` with the least ids can appear in any answer, so
    only those are indexed and a vector that fills half the table costs nothing extra.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(usable(F.col("vector")) & F.col("id").isNotNull())
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.sqrt(F.percentile_approx(squares, 0.5)).alias("length"), F.count("*").alias("n")).collect()
    hashing = {r["size"]: StableHash(r["size"], tables, projections, width * r["length"], probes) for r in lengths}

    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows.select("id", "vector").withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    index = distinct.select("id", "vector").mapInArrow(partial(_entries, hashing=hashing, probes=False), ENTRY)
    asking = rows.filter("asks").select("id", "vector")
    near = _meet_buckets(index, asking.mapInArrow(partial(_entries, hashing=hashing, probes=True), ENTRY), k)

    full = near.groupBy(F.col("query_id").alias("id")).agg(F.countDistinct("id").alias("n")).filter(F.col("n") >= k)
    short = cut_lineage(asking.join(full, "id", "left_anti"))
    if not short.isEmpty():
        queries = short.mapInArrow(partial(_entries, hashing=hashing, probes=False), ENTRY)
        near = near.unionByName(_meet_all(index.filter("table = 0"), queries.filter("table = 0"), {r["size"]: r["n"] for r in lengths}, k))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    best = near.dropDuplicates(["query_id", "id"]).withColumn("rank", place).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
