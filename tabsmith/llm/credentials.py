"""Credential candidates in texts, told apart by how widely each one is copied.

A password or key that many owners share is an example from some manual; one that a single
owner holds and that looks random is probably live.  What looks random is judged by the letter pairs
of the corpus itself, so that words after "password:" stay words.  Only hashes of the
candidates are shuffled, never their values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.texts import id_and_text, id_type, slices
from tabsmith.session import cut_lineage

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "opaque")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Bits of six different characters, the shortest assigned value, less a little.
RANDOM_BITS = 15
#: Mean surprise per letter pair, beyond that of all texts, up to which letters read like a word.
WORD_BITS = 2.5
CODES = np.array([(c | 32) - 96 if 65 <= c <= 90 or 97 <= c <= 122 else 0 for c in range(256)])
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}")


def entropy(value: str) -> float:
    """Bits per character of the value's own character counts."""
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values())


def letter_codes(text: str) -> np.ndarray:
    """1 to 26 for letters A-Z of either case, 0 for anything else, with a 0 at both ends."""
    return CODES[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(27 * 27, np.int64)
    for part in slices(batches):
        codes = letter_codes(" ".join(part.column("text").to_pylist()))
        found += np.bincount(codes[:-1] * 27 + codes[1:], minlength=len(found))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["pair", "n"])


def letter_surprise(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Bits of surprise at each pair of letters, beyond the mean of the corpus's own pairs.

    Shape (27, 27); place 0 stands for all that is no letter.  Texts without letters surprise
    nobody: all is 0.
    """
    found = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(27 * 27)
    for row in found.collect():
        counts[row["pair"]] = row["n"]
    counts = counts.reshape(27, 27)
    counts[0], counts[:, 0] = 0, 0
    if not counts.any():
        return counts
    bits = -np.log2((counts + 0.5) / (counts.sum() + 0.5 * 26 * 26))
    return bits - (bits * counts).sum() / counts.sum()


def reads_like_words(value: str, surprise: np.ndarray) -> bool:
    """Whether a value without digits has the case and the letter pairs of ordinary words."""
    runs = re.findall("[A-Za-z]+", value)
    if not runs or any(c.isdigit() for c in value) or not all(r.islower() or r.isupper() or r.istitle() for r in runs):
        return False
    pairs = [codes[i : i + 2] for codes in map(letter_codes, runs) for i in range(1, len(codes) - 2)]
    return bool(pairs) and float(np.mean([surprise[a, b] for a, b in pairs])) < WORD_BITS


def looks_random(kind: str, value: str, surprise: np.ndarray) -> bool:
    """Whether a value that few owners hold can be a real secret.

    Access keys always can.  Others need ``RANDOM_BITS`` in all their characters together and
    must not read like words.
    """
    return kind == "access" or (entropy(value) * len(value) >= RANDOM_BITS and not reads_like_words(value, surprise))


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` in listing order; offsets in code points, end exclusive.

    Opaque candidates (long mixed tokens) only count where no other kind has matched.
    """
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = [(s, e) for _, s, e, _ in found]
    for m in OPAQUE.finditer(text):
        v, (start, end) = m[0], m.span()
        mixed = v != v.lower() and v != v.upper() and any(c.isdigit() for c in v)
        if mixed and entropy(v) >= 4 and not any(s < end and start < e for s, e in taken):
            found.append(("opaque", start, end, v))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterable[pa.RecordBatch], surprise: np.ndarray) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("digest", pa.int64()), ("random", pa.bool_())])
    for part in slices(batches):
        rows = [
            [
                {"kind": k, "start": s, "end": e, "digest": int.from_bytes(hashlib.sha256(v.encode()).digest()[:8], "little", signed=True), "random": looks_random(k, v, surprise)}
                for k, s, e, v in candidates(text)
            ]
            for text in part.column("text").to_pylist()
        ]
        kept = [part.column(c) for c in ("id", "owner", "repository")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(rows, pa.list_(kind))], names=["id", "owner", "repository", "found"])


def find_credentials(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = 3,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Per row of ``docs``: ``id_col`` and ``credentials``, an array of spans with their verdicts.

    A span has kind, start, end (code points, end exclusive), the numbers of distinct owners
    and repositories that hold the same value, and a verdict: ``example`` from
    ``example_owners`` owners on, else ``live`` if the value looks random, else ``weak``.
    However many repositories of fewer owners hold a value, it is no example: owners copy
    their own keys.  Opaque spans are only reported when live.

    With a ``corpus`` of the same columns, owners and repositories are counted there too: where
    copies have gone from ``docs``, the documents before say how widely a value was shared.

    Null or empty texts give an empty array.  Null owners and repositories aren't counted.
    Repeated rows each get their own result row.  Other columns of ``docs`` are left out.
    """
    scan = partial(_scan, surprise=letter_surprise(docs if corpus is None else corpus, text_col))
    spans = "found array<struct<kind: string, start: bigint, end: bigint, digest: bigint, random: boolean>>"

    def scanned(rows: DataFrame, key: str) -> DataFrame:
        plain = id_and_text(rows, key, text_col, owner=F.col(owner_col).cast("string"), repository=F.col(repository_col).cast("string"))
        return plain.mapInArrow(scan, f"id {id_type(rows, key)}, owner string, repository string, {spans}")

    found = scanned(docs, id_col)
    # Small beside the texts, and read three times below.
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
    each = found.filter(F.size("found") > 0).select("row", "id", "owner", "repository", F.explode("found").alias("c")).select("row", "id", "owner", "repository", "c.*")
    holders = each.select("digest", "owner", "repository")
    if corpus is not None:
        holders = holders.union(scanned(corpus, repository_col).select(F.explode("found.digest").alias("digest"), "owner", "repository"))
    spread = holders.groupBy("digest").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    verdict = F.when(F.col("owners") >= example_owners, "example").when(F.col("random"), "live").otherwise("weak")
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    judged = each.join(spread, "digest").withColumn("verdict", verdict).withColumn("rank", rank)
    spans = (
        judged.groupBy("row", "id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end", "owners", "repositories", "verdict"))).alias("all"))
        .select("id", F.filter("all", lambda s: (s["kind"] != "opaque") | (s["verdict"] == "live")).alias("all"))
    )
    none = found.filter(F.size("found") == 0).select("id", F.slice(F.array(F.struct(*[
        F.lit(None).cast(t).alias(n) for n, t in (("start", "bigint"), ("rank", "bigint"), ("kind", "string"), ("end", "bigint"), ("owners", "bigint"), ("repositories", "bigint"), ("verdict", "string"))
    ])), 1, 0).alias("all"))
    out = F.transform("all", lambda s: F.struct(*[s[n].alias(n) for n in ("kind", "start", "end", "owners", "repositories", "verdict")]))
    return spans.unionByName(none).select(F.col("id").alias(id_col), out.alias("credentials"))


def mask_live_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", marker: str = "[credential]", **options) -> DataFrame:
    """``docs`` with every live credential in its texts replaced by ``marker``.

    All rows and columns stay; texts without a live credential, null ones included, are
    untouched.  ``options`` go to :func:`find_credentials`.
    """
    named = {"id": F.xxhash64(F.col(id_col), F.col(text_col)), "text": F.col(text_col), "owner": F.col(options.pop("owner_col", "source")), "repository": F.col(options.pop("repository_col", id_col))}
    keyed = docs.select(*[c.alias(n) for n, c in named.items()], F.struct(*docs.columns).alias("row"))
    if options.get("corpus") is not None:
        options["corpus"] = options["corpus"].select(*[c.alias(n) for n, c in named.items() if n != "id"])
    found = find_credentials(keyed, "id", "text", "owner", "repository", **options)
    spans = (
        found.select("id", F.filter("credentials", lambda s: s["verdict"] == "live").alias("live"))
        .filter(F.size("live") > 0)
        .dropDuplicates(["id"])
    )
    text = F.col("text")

    def step(done, span):
        fresh = span["start"] >= done["at"]
        before = text.substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(
            F.when(fresh, F.concat(done["out"], before, F.lit(marker))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    masked = F.aggregate("live", start, step, lambda done: F.concat(done["out"], text.substr((done["at"] + 1).cast("int"), F.length(text))))
    row = F.when(F.col("live").isNull(), F.col("row")).otherwise(F.col("row").withField(f"`{text_col}`", masked)).alias("row")
    return keyed.join(spans, "id", "left").select(row).select("row.*")
