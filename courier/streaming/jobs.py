"""Streaming jobs over the journal, each a few lines over the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.operators import traffic
from courier.streaming.journal import (
    CountViewSink,
    CurrentTableSink,
    PairLogSink,
    run_changes,
)


def stream_current_table(journal_stream: DataFrame, root: str, checkpoint: str) -> CurrentTableSink:
    """Keep the current-version table of the journal up to date."""
    sink = CurrentTableSink(f"{root}/versions")
    run_changes(journal_stream, [sink], checkpoint)
    return sink


def stream_count_view(spark: SparkSession, journal_stream: DataFrame, view: str, root: str, checkpoint: str) -> DataFrame:
    """Keep one count view (direct, broadcast, class or daily counts) current; returns its latest version."""
    sink = CountViewSink(spark, view, f"{root}/{view}")
    run_changes(journal_stream, [sink], checkpoint)
    result = sink.read()
    return result


def top_from_counts(counts: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    ranked = traffic.top_n(counts, n, [F.desc(measure), F.asc(key)])
    return ranked.select("rank", key, measure)


def stream_pairs(
    spark: SparkSession, journal_stream: DataFrame, kind: str, root: str, checkpoint: str
) -> DataFrame:
    """Keep the keyed or exhaustive response pairs current; returns the live pairs."""
    current = CurrentTableSink(f"{root}/versions")
    pairs = PairLogSink(current, f"{root}/pairs-{kind}", kind)
    run_changes(journal_stream, [current, pairs], checkpoint)
    return pairs.read(spark)
