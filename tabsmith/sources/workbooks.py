"""Bulk reading of spreadsheet workbooks (.xlsx): the first sheet of each, header row first.

Files arrive as ``binaryFile`` rows and are decoded on the executors with
``zipfile`` and ``xml.etree``, row by row, so that memory doesn't follow the size of a
sheet.  A first pass takes the headers for the output schema and finds the workbooks that
cannot be decoded; these give no rows and are returned with their error.  The second turns
every first sheet into text values plus a per-cell "is a number" flag, and one aggregate then
types each column (double when every filled cell is a number, else string).
"""

from __future__ import annotations

import io
import logging
import re
import zipfile
import xml.etree.ElementTree as ET
from collections import deque
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.columns import col

LOG = logging.getLogger("tabsmith.sources")
#: Rows of a sheet that are turned into columns together.
ROWS_AT_ONCE = 2000
NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", NS)
    rid = first.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels:
        if r.get("Id") == rid:
            target = r.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _cells(row, strings):
    """(column index, text, is_number) of each filled cell of a sheet row."""
    for c in row.findall("m:c", NS):
        kind = c.get("t")
        if kind == "s":
            v = c.find("m:v", NS)
            yield _col_index(c.get("r")), strings[int(v.text)], False
        elif kind == "inlineStr":
            yield _col_index(c.get("r")), "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t")), False
        else:
            v = c.find("m:v", NS)
            if v is None or v.text is None:
                continue
            yield _col_index(c.get("r")), v.text, kind in (None, "n")


def _sheet_rows(content: bytes) -> Iterator[list[tuple[int, str, bool]]]:
    """Filled cells of each row of the first sheet; no more than one row is held as XML."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    with z.open(_first_sheet_path(z)) as sheet:
        data = None
        for event, node in ET.iterparse(sheet, events=("start", "end")):
            if event == "start" and node.tag == f"{{{NS['m']}}}sheetData":
                data = node
            elif event == "end" and data is not None and node.tag == f"{{{NS['m']}}}row":
                yield list(_cells(node, strings))
                data.clear()


def decode_first_sheet(content: bytes) -> tuple[list[str], Iterator[list]]:
    """Header names of the first sheet, and its rows as lists of (text, is_number) or None."""
    rows = _sheet_rows(content)
    header_cells = {i: t for i, t, _ in next(rows, [])}
    width = max(header_cells) + 1 if header_cells else 0

    def body() -> Iterator[list]:
        for cells in rows:
            vals = [None] * width
            for i, t, num in cells:
                if i < width:
                    vals[i] = (t, num)
            yield vals

    return [header_cells.get(i, f"column_{i + 1}") for i in range(width)], body()


def read_workbooks(spark: SparkSession, folder: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Union of the first sheets of all workbooks in ``folder`` with ``source_file``; and failures."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")

    def headers(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    h, rows = decode_first_sheet(content)
                    deque(rows, maxlen=0)  # a fault further down counts too
                    out.append((path, h, None))
                except Exception as exc:  # an undecodable workbook is reported, not fatal
                    out.append((path, [], f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "header", "error"])

    heads = files.mapInPandas(headers, "path string, header array<string>, error string").collect()
    failures = [(r["path"], r["error"]) for r in heads if r["error"]]
    for path, err in failures:
        LOG.warning("could not decode %s: %s", path, err)
    names: list[str] = []
    for r in heads:
        for h in r["header"] or []:
            if h not in names:
                names.append(h)
    good = [r["path"] for r in heads if not r["error"]]
    schema = "source_file string, " + ", ".join(f"`{n}` string, `{n}__num` boolean" for n in names)

    def body(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                header, rows = decode_first_sheet(content)
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    data = {"source_file": [path.rsplit("/", 1)[-1]] * len(part)}
                    for n in names:
                        i = header.index(n) if n in header else None
                        data[n] = [r[i][0] if i is not None and r[i] else None for r in part]
                        data[n + "__num"] = [r[i][1] if i is not None and r[i] else None for r in part]
                    yield pd.DataFrame(data)

    raw = files.filter(F.col("path").isin(good)).mapInPandas(body, schema).persist(StorageLevel.DISK_ONLY)
    flags = raw.agg(*[F.coalesce(F.bool_and(col(n + "__num")), F.lit(False)).alias(n) for n in names]).first() if names else None
    out = raw.select(
        "source_file",
        *[(col(n).cast("double") if flags[n] else col(n)).alias(n) for n in names],
    )
    return out, failures
