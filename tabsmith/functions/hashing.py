"""Seeded, partition-independent row hashing for train/test splits.

``u`` is the first 8 hex digits of ``md5(seed || ':' || id)`` read as an unsigned
integer and divided by 2^32.  It depends only on the row id, so a split is the
same however the data is partitioned or ordered, and other engines can
reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction(id_col: Column | str, seed: int = 42) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
