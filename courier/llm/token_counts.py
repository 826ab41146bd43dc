"""Token counts kept in a cache keyed by the digests of the text and of the tokenizer."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courier.llm.vocab import count_batches
from courier.operators.keys import filter_by_keys

CACHE_SCHEMA = "version string, digest binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file; any change to the file gives another version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def content_digest(text: Column) -> Column:
    """Digest of the text as the tokenizer sees it; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def stored_counts(spark, cache: str, version: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of every text the cache holds for this tokenizer version."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def add_missing_counts(texts: DataFrame, tokenizer: str, cache: str) -> None:
    """Encode each distinct text that the cache lacks once, and append its count.

    ``texts`` has a column ``text``.  Only digests are compared; the texts moved
    between executors are the distinct missing ones.  Spark commits an append as
    a whole, and a text appended twice by two jobs is read once.
    """
    version = tokenizer_version(tokenizer)
    digests = texts.select(content_digest(F.col("text")).alias("digest")).distinct()
    missing = digests.join(stored_counts(texts.sparkSession, cache, version), "digest", "left_anti")
    distinct = (
        texts.select(content_digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("digest")
        .agg(F.max("text").alias("text"))
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.Series] = []

        def texts_of() -> Iterator[pd.Series]:
            for batch in batches:
                held.append(batch["digest"])
                yield batch["text"]

        for counts in count_batches(tokenizer, texts_of()):
            yield pd.DataFrame({"version": version, "digest": held.pop(), "n_tokens": counts})

    filter_by_keys(distinct, missing, "digest").mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  A null text
    counts as empty (0 bytes, 0 tokens); repeated rows and null ids are kept as
    they are; an empty table gives an empty result.  ``cache`` is a folder that
    all executors reach and that later calls may share.
    """
    add_missing_counts(docs.select("text"), tokenizer, cache)
    stored = stored_counts(docs.sparkSession, cache, tokenizer_version(tokenizer))
    rows = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        content_digest(F.col("text")).alias("digest"),
    )
    return rows.join(stored, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
