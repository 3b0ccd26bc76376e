"""Language identification by compression.

A text in some language compresses best against a dictionary of that language.  Each
dictionary is raw content: the language's commonest words, the commonest last, where the
compressor reaches them with the shortest offsets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.llm.texts import LETTERS, id_and_text, id_type, slices

UNKNOWN = "und"


def plain_letters(text: str) -> bytes:
    """Words of letters only, lower-cased, joined by single spaces."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for part in slices(batches):
        for lang, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
            counts.setdefault(lang, Counter()).update(plain_letters(text).split())
    for lang, words in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words)), pa.array([w.decode("utf-8", "replace") for w in words]), pa.array(words.values(), pa.int64())], names=["lang", "word", "n"])


def fit_dictionaries(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", sample: int = 500, size: int = 64_000) -> dict[str, bytes]:
    """Dictionary of at most ``size`` bytes for each non-null value of ``lang_col``.

    Learned from the whole texts of at most ``sample`` documents of a language, those with
    the least hashes of their ids.  Empty ``docs`` give no dictionary.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter("lang is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = known.select("id", "lang").withColumn("place", place).filter(F.col("place") <= sample).select("id", "lang").distinct()
    texts = known.join(F.broadcast(chosen), ["id", "lang"])
    words = texts.select(F.col("lang").alias("id"), "text").mapInArrow(_word_counts, "lang string, word string, n bigint")
    totals = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    # No word is shorter than a byte and its space, so more words than this never fit.
    first = totals.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size // 2)
    found: dict[str, list[tuple[int, bytes]]] = {}
    for row in first.select("lang", "word", "place").toLocalIterator():
        found.setdefault(row["lang"], []).append((row["place"], row["word"].encode()))
    out = {}
    for lang, ranked in found.items():
        words_ = [w for _, w in sorted(ranked)]
        fits = int(np.searchsorted(np.cumsum([len(w) + 1 for w in words_]), size, side="right"))
        out[lang] = b" ".join(words_[:fits][::-1]) + b" "
    return out


def _predict(batches: Iterable[pa.RecordBatch], dictionaries: Mapping[str, bytes], level: int) -> Iterator[pa.RecordBatch]:
    packers = {}
    for lang in sorted(dictionaries):
        content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        packers[lang] = zstandard.ZstdCompressor(level=level, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False)
    for part in slices(batches):
        langs, gaps, sizes = [], [], []
        for text in part.column("text").to_pylist():
            letters = plain_letters(text) if any(map(str.isalpha, text)) else b""
            ranked = sorted((len(p.compress(letters)), lang) for lang, p in packers.items()) if letters else []
            langs.append(ranked[0][1] if ranked else UNKNOWN)
            gaps.append(ranked[1][0] - ranked[0][0] if len(ranked) > 1 else 0)
            sizes.append(ranked[0][0] if ranked else 0)
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(langs, pa.string()), pa.array(gaps, pa.int64()), pa.array(sizes, pa.int64())], names=["id", "lang_pred", "gap", "size"])


def predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], id_col: str = "doc_id", text_col: str = "text", level: int = 6, least_gap: int = 4
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``lang_pred``, ``score`` and ``accepted``.

    The language whose dictionary leaves the whole text smallest is predicted; equal sizes go
    to the first name.  ``score`` rises from 0 towards 1 with the bytes saved over the second
    best, and ``accepted`` is false when they are fewer than ``least_gap``: then the margin is
    too narrow to rely on.  Texts that are null or without a letter are ``und`` at score 0.
    """
    predict = partial(_predict, dictionaries=dict(dictionaries), level=level)
    sized = id_and_text(docs, id_col, text_col).mapInArrow(predict, f"id {id_type(docs, id_col)}, lang_pred string, gap bigint, size bigint")
    score: Column = 1 - F.pow(F.lit(0.5), F.col("gap") / least_gap)
    return sized.select(F.col("id").alias(id_col), "lang_pred", score.alias("score"), (F.col("gap") >= least_gap).alias("accepted"))
