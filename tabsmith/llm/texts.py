"""Shared pieces of the text operators: bounded walks over Arrow batches and labelled samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most text bytes that one slice of a batch holds, unless a single text is longer.
SLICE_BYTES = 4 << 20
#: Lower-cases A-Z and turns every other ASCII character but a-z into a space.
LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``SLICE_BYTES`` of text.

    What a task builds from a slice stays small however many or long the texts of a batch are.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = int(total[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def id_and_text(docs: DataFrame, id_col: str, text_col: str, **more: Column) -> DataFrame:
    """Columns ``id`` and ``text`` (null read as empty) and those of ``more``; the rest are left out."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *[c.alias(k) for k, c in more.items()])


def id_type(docs: DataFrame, id_col: str) -> str:
    return docs.schema[id_col].dataType.simpleString()


def fold(id_col: str, folds: int = 5) -> Column:
    """Fold of a row: the crc32 of its id as text, modulo ``folds`` (null id: fold of the empty text)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def label_sample(labels: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """``(id_col, label)`` of at most ``most`` labelled ids, chosen by the hash of the id.

    An id labelled twice keeps its smallest label.  The result is small enough to broadcast.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    return known.groupBy(id_col).agg(F.min(label_col).alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(most)


def letter_words(text: str) -> list[bytes]:
    """Runs of letters, A-Z lower-cased; characters beyond ASCII count as letters."""
    return text.encode("utf-8", "replace").translate(LETTERS).split()
