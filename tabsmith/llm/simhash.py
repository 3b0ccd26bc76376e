"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Every bit position gets a non-zero binary vector of ``radius + 1`` coordinates, and every
non-zero vector ``v`` of that length gives one table whose mask keeps the positions that are
not orthogonal to ``v``.  The vectors of at most ``radius`` differing positions never span the
whole space, so some ``v`` is orthogonal to all of them: in that table the two fingerprints
agree on every kept bit and share a bucket.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.texts import id_and_text, id_type, slices
from tabsmith.session import cut_lineage

BITS = 64


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """Majority of the bits of the 64-bit hashes of all word shingles, repeats included.

    A-Z are lower-cased and words are runs without ASCII white space.  Fewer words than a
    shingle form one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts, last, strict=False)], dtype="<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int, seed: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        values = np.array([fingerprint(t, shingle_words, seed) for t in part.column("text").to_pylist()], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(values.view(np.int64))], names=["id", "fingerprint"])


def covering_masks(radius: int) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks over 64 bits, as signed longs."""
    size = 2 ** (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, size)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_pairs(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """``(src, dst)`` links whose components are those of all pairs within ``radius`` bits.

    ``fingerprints`` has distinct longs in column ``fingerprint``; ``radius`` is 0 or 2.
    Covering tables first find the fingerprints that can have a partner at all.  Two of them
    are within two bits exactly when flipping at most one bit of each gives the same value,
    and at most 65 fingerprints are one flip from any value, so linking those around each
    value stays linear however large a group of near copies is.
    """
    if radius not in (0, 2):
        raise ValueError("radius must be 0 or 2")
    if radius == 0:
        return fingerprints.select(F.col("fingerprint").alias("src"), F.col("fingerprint").alias("dst")).limit(0)
    bucket = F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for t, m in enumerate(covering_masks(radius))]))
    entries = fingerprints.select("fingerprint", bucket.alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    partnered = cut_lineage(entries.join(shared, "bucket", "left_semi").select("fingerprint").distinct())
    flips = [0, *[1 << i for i in range(BITS - 1)], -(1 << (BITS - 1))]
    around = partnered.select("fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f)) for f in flips])).alias("value"))
    groups = around.groupBy("value").agg(F.collect_list("fingerprint").alias("near")).filter(F.size("near") > 1)
    return (
        groups.select(F.explode("near").alias("src"), F.array_min("near").alias("dst"))
        .filter("src != dst")
        .distinct()
    )


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (src, dst)``: the least node it reaches.

    Each round gives a node the least root among itself and its neighbours, then the root of
    that root, until nothing changes; every round is checkpointed in the shared folder.
    """
    both = cut_lineage(links.select("src", "dst").union(links.select("dst", "src")).distinct())
    roots = cut_lineage(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("root")).select("node", F.least("node", "root").alias("root")))
    while True:
        offered = both.join(roots.select(F.col("node").alias("dst"), "root"), "dst").groupBy(F.col("src").alias("node")).agg(F.min("root").alias("offer"))
        nearer = roots.join(offered, "node").select("node", "root", F.least("root", "offer").alias("next"))
        further = roots.select(F.col("node").alias("next"), F.col("root").alias("onward"))
        moved = cut_lineage(nearer.join(further, "next").select("node", F.least("next", "onward").alias("root"), (F.least("next", "onward") != F.col("root")).alias("changed")))
        roots = moved.select("node", "root")
        if moved.filter("changed").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``fingerprint`` (signed long) and ``component``.

    ``component`` is the least id reachable over links between fingerprints that differ in
    at most ``max_bits`` bits.  Null and empty texts have fingerprint 0 and link like any
    other; null ids never name a component unless all ids in it are null.  Repeated rows each
    get a result row.  Other columns of ``docs`` are left out.
    """
    read = partial(_fingerprints, shingle_words=shingle_words, seed=seed)
    prints = cut_lineage(id_and_text(docs, id_col, text_col).mapInArrow(read, f"id {id_type(docs, id_col)}, fingerprint bigint"))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = component_roots(near_pairs(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component")), "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the least id.

    Groups are those of the rows' own texts, so different texts that share an id are judged
    apart; of these the one with the least text hash goes first.  A row without an id only
    stays if its whole group has none.  ``options`` go to :func:`near_duplicates`.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))
    groups = near_duplicates(keyed, "key", "text", **options)
    first = groups.filter(F.col("key") == F.col("component")).select("key").distinct()
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("text")))
    return keyed.join(first.withColumnRenamed("key", "first"), F.col("key").eqNullSafe(F.col("first")), "left_semi").withColumn("place", place).filter("place = 1").select("row.*")
