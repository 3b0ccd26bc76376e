"""Writing a corpus as token segments in document order, and reading documents back.

Segments are rows of a Parquet table, so any store that Spark can write to holds them and a
lost task leaves nothing behind.  A segment's payload is described in ``token_blocks``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.llm.byte_tokens import byte_tokens
from tabsmith.llm.texts import id_and_text, id_type, slices
from tabsmith.llm.token_blocks import pack, unpack

#: A segment ends with the document that takes it to this many ids.
SEGMENT_IDS = 1 << 18


def _segments(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    encode = byte_tokens(tokenizer).encode
    end = np.array([end_id], dtype="<u4").tobytes()
    part, segment = TaskContext.get().partitionId(), 0
    names, sizes, ids = [], [], []
    held = 0

    def flush() -> pa.RecordBatch:
        columns = [[part], [segment], [held], pa.array([names], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int64())), pa.array([pack(np.frombuffer(b"".join(ids), "<u4"))], pa.binary())]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names=["part", "segment", "tokens", "ids", "sizes", "payload"])

    for piece in slices(batches):
        for name, text in zip(piece.column("id").to_pylist(), piece.column("text").to_pylist(), strict=True):
            got = encode(text) + end
            names.append(name)
            sizes.append(len(got) // 4)
            ids.append(got)
            held += sizes[-1]
            if held >= SEGMENT_IDS:
                yield flush()
                segment, held, names, sizes, ids = segment + 1, 0, [], [], []
    if names:
        yield flush()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write the ids to ``path`` in ascending order of ``id_col``.

    ``end_id`` follows each document.  A null text is an empty one; a null id comes first;
    rows that repeat an id are ordered by their text.  Other columns are left out.
    """
    kind = id_type(docs, id_col)
    plain = id_and_text(docs, id_col, text_col)
    arrow = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    ordered = plain.repartitionByRange("id").sortWithinPartitions("id", "text")
    write = partial(_segments, tokenizer=tokenizer, end_id=end_id, kind=arrow)
    ordered.mapInArrow(write, f"part bigint, segment bigint, tokens bigint, ids array<{kind}>, sizes array<bigint>, payload binary").write.parquet(path)


def _documents(batches: Iterable[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            sizes = row.column("sizes").flatten().to_numpy()
            ids = unpack(row.column("payload")[0].as_py())
            edges = np.concatenate([[0], np.cumsum(sizes)])
            raw = memoryview(ids.astype("<u4", copy=False).tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            place = [pa.array(np.full(len(sizes), row.column(c)[0].as_py(), np.int64)) for c in ("part", "segment")]
            columns = [*place, row.column("ids").flatten(), pa.array(edges[:-1], pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
            names = ["part", "segment", "id", "offset", "n_tokens", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32))))
                names.append("tokens")
            yield pa.RecordBatch.from_arrays(columns, names=names)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Per document of the files: ``id_col``, ``start``, ``n_tokens``, ``ids_crc32`` and ``tokens``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is over the ids as
    little-endian unsigned 32-bit integers.  ``with_ids=False`` leaves the ids themselves out.
    """
    table = spark.read.parquet(path)
    kind = table.schema["ids"].dataType.elementType.simpleString()
    # One row per written partition is summed in order, then the segments inside each.
    parts = table.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("tokens")
    starts = table.select("part", "segment", within.alias("within")).join(parts.select("part", earlier.alias("earlier")), "part")
    schema = f"part bigint, segment bigint, id {kind}, offset bigint, n_tokens bigint, ids_crc32 bigint" + (", tokens array<int>" if with_ids else "")
    # Payloads are read where they lie; only the documents' figures meet the starts.
    read = table.select("part", "segment", "ids", "sizes", "payload").mapInArrow(partial(_documents, with_ids=with_ids), schema)
    start = (F.col("earlier") + F.col("within") + F.col("offset")).alias("start")
    tokens = ["tokens"] if with_ids else []
    return read.join(starts, ["part", "segment"]).select(F.col("id").alias(id_col), start, "n_tokens", "ids_crc32", *tokens)


def tokens_through_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as token files in a new folder below ``folder`` and read the documents back."""
    path = os.path.join(folder, "tokens")
    write_tokens(docs, path, tokenizer, end_id, id_col, text_col)
    return read_tokens(docs.sparkSession, path, id_col, with_ids=False)
