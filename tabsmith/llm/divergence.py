"""How the sources of each language differ in their words.

Each partition folds whole documents into stripes: for a term of a language, the number of its
documents and its occurrences by source.  Stripes are merged by key, so a word that every
document holds reaches the shuffle once for each partition.  Shares of terms are whole numbers
(billionths), hence every sum is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.texts import LETTERS, slices
from tabsmith.session import cut_lineage

#: Text bytes that a task folds into stripes at a time, unless a single text is longer.
FOLDED_BYTES = 16 << 20
#: Shares compared in one go, and sources on each side of a comparison.
SLICE_SHARES = 50_000
BLOCK_SOURCES = 256
#: Parts of a whole share, and what is added to every count.
WHOLE = 1_000_000_000
ADDED = 5
STRIPE = "lang string, term string, documents bigint, sources array<string>, counts array<bigint>"


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their weights, which stay below 2 ** 53."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, weights, len(distinct)).astype(np.int64)


def fold_stripes(langs: list[str], sources: list[str], texts: list[str]) -> pa.RecordBatch:
    """The stripes of some documents; words are letters and characters beyond ASCII, A-Z lower-cased.

    A stripe without a term names every source of the language, those without a word too.
    """
    lang, source = (pa.array(x, pa.string()).dictionary_encode() for x in (langs, sources))
    kinds = len(source.dictionary)
    place = lang.indices.to_numpy().astype(np.int64) * kinds + source.indices.to_numpy()
    plain = pa.array([t.encode("utf-8", "replace").translate(LETTERS) for t in texts], pa.binary()).cast(pa.string())
    words = pc.ascii_split_whitespace(plain)
    coded = pa.concat_arrays([words.flatten(), pa.array([""])]).dictionary_encode()
    terms, none = len(coded.dictionary), coded.indices[-1].as_py()
    holder = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
    inside, times = np.unique(holder * terms + coded.indices.to_numpy()[:-1], return_counts=True)
    holder, term = np.divmod(inside, terms)
    real = term != none
    holder, term, times = holder[real], term[real], times[real]

    def keys(places: np.ndarray, of: np.ndarray | int) -> np.ndarray:
        return (places // kinds * terms + of) * kinds + places % kinds

    listed = keys(np.unique(place), none)
    found, counts = _summed(np.concatenate([listed, keys(place[holder], term)]), np.concatenate([np.zeros(len(listed)), times]))
    stripes, starts = np.unique(found // kinds, return_index=True)
    held, documents = _summed(np.concatenate([stripes, place[holder] // kinds * terms + term]), np.concatenate([np.zeros(len(stripes)), np.ones(len(term))]))
    offsets = pa.array(np.append(starts, len(found)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            lang.dictionary.take(pa.array(held // terms)),
            coded.dictionary.take(pa.array(held % terms)),
            pa.array(documents),
            pa.ListArray.from_arrays(offsets, source.dictionary.take(pa.array(found % kinds))),
            pa.ListArray.from_arrays(offsets, pa.array(counts)),
        ],
        names=["lang", "term", "documents", "sources", "counts"],
    )


def _stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[list[str]] = [[], [], []]
    size = 0
    for part in slices(batches):
        for column, name in zip(held, ("lang", "source", "text"), strict=True):
            column += part.column(name).to_pylist()
        size += part.column("text").nbytes
        if size >= FOLDED_BYTES:
            yield fold_stripes(*held)
            held, size = [[], [], []], 0
    if held[0]:
        yield fold_stripes(*held)


def term_counts(docs: DataFrame, least_documents: int, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, term, source, n)`` of all terms in at least ``least_documents`` of a language's documents.

    The term "" stands for no word and has a row for every source of the language, at 0.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    stripes = plain.mapInArrow(_stripes, STRIPE).repartition("lang", "term")
    # Rare terms, by far the most, go before their stripes are taken apart.
    spread = F.sum("documents").over(Window.partitionBy("lang", "term"))
    known = stripes.withColumn("documents", spread).filter((F.col("documents") >= least_documents) | (F.col("term") == ""))
    entries = known.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("e"))
    return entries.groupBy("lang", "term", F.col("e.sources").alias("source")).agg(F.sum("e.counts").alias("n"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(WHOLE * (count + ADDED) / (total + ADDED * terms))`` without rounding; 1 without terms."""
    over = F.call_function("div", (count + ADDED).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"), (total + ADDED * terms).cast("decimal(20,0)"))
    return F.when(terms > 0, over + 1).otherwise(F.lit(1).cast("bigint"))


def _gaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences of all pairs of sources, summed over the terms of each slice."""
    for batch in batches:
        for row in range(batch.num_rows):
            shares = batch.column("shares")[row].values
            if shares is not None:
                terms, sources, found = (shares.field(i) for i in range(3))
                terms = terms.dictionary_encode().indices.to_numpy()
            sides, names = [], []
            for side in ("one", "other"):
                values = batch.column(side)[row].values
                names.append(values.field(0))
                grid = np.tile(values.field(1).to_numpy(), (0 if shares is None else int(terms.max()) + 1, 1))
                if shares is not None:
                    at = pc.index_in(sources, value_set=names[-1]).fill_null(-1).to_numpy()
                    grid[terms[at >= 0], at[at >= 0]] = found.to_numpy()[at >= 0]
                sides.append(grid)
            sums = np.array([np.abs(sides[1] - column[:, None]).sum(axis=0) for column in sides[0].T]).ravel()
            one, other = (np.arange(len(n)) for n in names)
            columns = [pa.array([batch.column("lang")[row].as_py()] * len(sums), pa.string()), names[0].take(pa.array(np.repeat(one, len(other)))), names[1].take(pa.array(np.tile(other, len(one)))), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])


def _pair_gaps(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for all pairs of sources of a language."""
    block = F.pmod(F.xxhash64("source"), F.expr(f"1 + sources div {BLOCK_SOURCES}")).alias("block")
    blocks = groups.groupBy("lang", "slices", block).agg(F.collect_list(F.struct("source", "base")).alias("one"))
    pairs = blocks.join(blocks.select("lang", F.col("one").alias("other")), "lang").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)))
    dealt = shares.groupBy("lang", F.pmod(F.xxhash64("term"), F.col("slices")).alias("slice")).agg(F.collect_list(F.struct("term", "source", "share")).alias("shares"))
    met = pairs.join(dealt, ["lang", "slice"], "left").select("lang", "one", "other", "shares")
    return met.mapInArrow(_gaps, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_documents: int = 30, most_terms: int = 50
) -> DataFrame:
    """What sets each source of a language apart: ``lang, source, part, item, value, rank``.

    A term's share of a source is ``1 + floor(10**9 * (n + 5) / (N + 5 * V))`` with its ``n``
    occurrences there among ``N`` of all ``V`` terms that the language has in at least
    ``least_documents`` documents.  Part ``pair`` has every other source of the language with
    the differences of both shares summed over all these terms.  Part ``term`` has the
    ``most_terms`` terms that the source uses most above the language's own share.  Equal
    values rank by the bytes of ``item``.

    Null texts, languages and sources count as empty; sources without any word are listed too.
    Other columns of ``docs`` are left out.
    """
    counts = cut_lineage(term_counts(docs, least_documents, text_col, lang_col, source_col))
    used = counts.filter("term != ''")
    langs = used.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"), F.count("*").alias("shares"))
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang", "left").fillna(0)
    groups = groups.withColumn("slices", F.expr(f"1 + shares div {SLICE_SHARES}")).withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
    groups = cut_lineage(groups.withColumn("base", _share(F.lit(0), F.col("total"), F.col("terms"))))
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    own, common = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    shares = cut_lineage(used.withColumn("in_lang", in_lang).join(groups, ["lang", "source"]).select("lang", "source", "term", "slices", own.alias("share"), common.alias("lang_share")))
    pairs = _pair_gaps(shares, groups).filter("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = shares.filter("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", place).unionByName(terms.select("*", place).filter(F.col("rank") <= most_terms))
