"""Content-derived surrogate keys.

A key is computed from the attribute values themselves, so it is the same on every executor,
in every run, and needs no shuffle, no ordering and no join to look up. Each value is rendered
as ``<character length>:<text>`` (NULL as ``-``) before hashing, so ``('a', NULL)`` and
``(NULL, 'a')`` differ. The key is the first 63 bits of the MD5 of that rendering, a
non-negative BIGINT. Uniqueness is checked whenever a dimension is written (see
``operators.star``); with 63 bits the chance of any collision is about 5e-4 at 1e8 rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_63 = 9223372036854775808


def render(col: Column | str) -> Column:
    """Length-prefixed text of a value; NULL renders as ``-``."""
    col = F.col(col) if isinstance(col, str) else col
    text = col.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def surrogate_key(*cols: Column | str) -> Column:
    """Non-negative BIGINT key of the given attribute values."""
    digest = F.md5(F.concat(*[render(c) for c in cols]))
    unsigned = F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(20,0)")
    return (unsigned % F.lit(str(TWO_POW_63)).cast("decimal(20,0)")).cast("bigint")


def _duckdb_surrogate_key(cols: list[str]) -> str:
    """DuckDB expression of the same key, used by the reference SQL."""
    parts = " || ".join(
        f"(CASE WHEN {c} IS NULL THEN '-' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR) END)"
        for c in cols
    )
    return f"CAST((('0x' || substr(md5({parts}), 1, 16))::UBIGINT % {TWO_POW_63}) AS BIGINT)"
