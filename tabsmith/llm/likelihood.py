"""Quality rules: simple counts, and how much a text looks like trusted rather than raw text.

Words and word pairs are hashed into buckets.  Two multinomials over the buckets, one of
trusted documents and one of the whole corpus, give every text a log-likelihood ratio per
n-gram; texts below a fixed ratio are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.texts import id_and_text, id_type, label_sample, slices

BUCKETS = 1 << 14
SYMBOLS = b"#*$%&|<>"
PAIR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(raw: bytes) -> np.ndarray:
    """64-bit hashes of the words, which are runs without ASCII white space."""
    return np.fromiter(map(xxhash.xxh64_intdigest, raw.split()), np.uint64)


def ngram_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of all words and of all pairs of neighbours."""
    pairs = words[:-1] * PAIR + words[1:]
    return (np.concatenate([words, pairs]) >> np.uint64(50)).astype(np.int64)


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """Words inside a window of ``window`` words that occurs twice or more in the text."""
    if len(words) <= window:
        return 0
    code = words[: 1 - window].copy()
    for i in range(1, window):
        code = code * PAIR + words[i : len(words) - window + 1 + i]
    _, which, times = np.unique(code, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(words), dtype=bool)
    for i in range(window):
        inside[starts + i] = True
    return int(inside.sum())


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    if b"\n" not in raw:
        return 0
    lines = [line for line in raw.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for part in slices(batches):
        for text, good in zip(part.column("text").to_pylist(), part.column("id").to_pylist(), strict=True):
            got = np.bincount(ngram_buckets(word_hashes(text.encode("utf-8", "replace"))), minlength=BUCKETS)
            raw += got
            if good:
                trusted += got
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(trusted[used])], names=["bucket", "raw", "trusted"])


def fit_ratios(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 20_000) -> np.ndarray:
    """Log ratio of each bucket's probability in trusted text to that in the whole corpus.

    Counts cover every document; trusted are those of at most ``sample`` labelled ones whose
    label is 1.  One is added to each count.  Without trusted documents all ratios are 0.
    """
    chosen = label_sample(labels.filter(F.col(label_col) == 1), id_col, label_col, sample).select(F.col(id_col).alias("id"), F.lit(True).alias("trusted"))
    marked = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id", "left")
    plain = marked.select(F.coalesce("trusted", F.lit(False)).alias("id"), "text")
    totals = plain.mapInArrow(_counts, "bucket bigint, raw bigint, trusted bigint").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
    raw, trusted = np.ones(BUCKETS), np.ones(BUCKETS)
    for row in totals.collect():
        raw[row["bucket"]] += row["raw"]
        trusted[row["bucket"]] += row["trusted"]
    if trusted.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(trusted / trusted.sum()) - np.log(raw / raw.sum())


def _rules(batches: Iterable[pa.RecordBatch], ratios: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for part in slices(batches):
        rows, scores = [], []
        for text in part.column("text").to_pylist():
            raw = text.encode("utf-8", "replace")
            words = word_hashes(raw)
            spaces = sum(map(text.count, " \t\n\v\f\r"))
            rows.append((len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)), repeated_lines(raw), repeated_words(words)))
            scores.append(float(ratios[ngram_buckets(words)].mean()) if len(words) else 0.0)
        counts = np.array(rows, dtype=np.int64)
        failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
        likeness = np.array(scores)
        columns = [*map(pa.array, counts.T), pa.array(failed), pa.array(likeness), pa.array(~failed & (likeness >= least))]
        yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=["id", *names, "base_failed", "likeness", "kept"])


def quality_rules(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text", least_likeness: float = -0.045) -> DataFrame:
    """Per row of ``docs``: ``id_col``, word and repetition counts, ``likeness`` and ``kept``.

    ``base_failed`` marks texts under 50 words and those with over half their words in
    repeated three-word windows.  The others are kept if their mean log ratio per n-gram,
    ``likeness``, is at least ``least_likeness``.  Null texts count as empty and fail.
    Repeated rows each get a result row; other columns are left out.
    """
    schema = f"id {id_type(docs, id_col)}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, likeness double, kept boolean"
    out = id_and_text(docs, id_col, text_col).mapInArrow(partial(_rules, ratios=ratios, least=least_likeness), schema)
    return out.select(F.col("id").alias(id_col), *out.columns[1:])
