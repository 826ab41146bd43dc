"""Filtering a large DataFrame by a set of keys, broadcasting the keys only when their count is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of keys, and of key bytes, broadcast to filter a large DataFrame; beyond either a shuffle join is used.
BROADCAST_KEY_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    on: list[str] | str,
    how: str = "left_semi",
    limit: int = BROADCAST_KEY_LIMIT,
    byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns are (``left_semi``) or are not (``left_anti``) in ``keys``.

    The distinct keys are measured first, reading at most ``limit`` + 1 of
    them: their count and their total size in bytes.  Within both limits they
    are broadcast, so ``df`` is filtered where it is read and never shuffled;
    beyond either both sides are shuffled by key.
    """
    on = [on] if isinstance(on, str) else on
    keys = keys.select(*on).distinct()
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in on), F.lit(0))
    measured = keys.limit(limit + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).first()
    if measured["n"] <= limit and (measured["bytes"] or 0) <= byte_limit:
        return df.join(F.broadcast(keys), on, how)
    return df.join(keys, on, how)
