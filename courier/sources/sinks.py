"""Writing tables so later jobs read back exactly the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing earlier content, and read it back.

    Parquet keeps nulls, empty strings, empty arrays and Unicode apart exactly.
    The returned DataFrame reads the written files, so it also cuts the lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_result(df: DataFrame, path: str) -> DataFrame:
    """Store a result at ``path`` (a rewrite replaces it) and return what reading it gives."""
    return write_table(df, path)
