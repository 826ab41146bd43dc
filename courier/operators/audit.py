"""Audits of the inputs: copies across mailboxes, late journal rows, manifest coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.session import scratch_path
from courier.sources.files import manifest_paths, scan_mail_files
from courier.sources.journal import CURRENT_VERSIONS_CTE as _C
from courier.sources.sinks import write_table


def message_copy_counts(current: DataFrame) -> DataFrame:
    """Per ``email_id`` held by two or more current copies: copies, mailboxes, consistency.

    Copies agree when sender, send time, subject and the sorted distinct
    recipients are equal, nulls equal to nulls.  Comparing the least and the
    greatest of those tuples with null-safe equality decides it in one partial
    aggregate, without a distinct-count expansion.
    """
    content = F.struct(
        "sender", "sent_ts", "subject", F.array_sort(F.array_distinct("recipients")).alias("recipients")
    )
    grouped = (
        current.where(F.col("email_id").isNotNull())
        .groupBy("email_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("mailbox")).alias("mailboxes"),
            F.min(content).alias("lo"),
            F.max(content).alias("hi"),
        )
        .where(F.col("copies") >= 2)
    )
    return grouped.select("email_id", "copies", "mailboxes", F.col("lo").eqNullSafe(F.col("hi")).alias("consistent"))


def duplicate_message_files(selected: DataFrame) -> DataFrame:
    """Message files whose bytes equal another file's: path, sha256, copies and the least such path.

    Ingest never deduplicates, so copies stored under two names count twice;
    this shows them.  Digests are grouped with a partial aggregate and joined
    back, so even one digest shared by a third of all files (say, empty files)
    is never gathered into a single list.
    """
    # The digests are written once to the shared folder, so file bytes are
    # read a single time for both the grouping and the join back.
    spark = selected.sparkSession
    digests = write_table(
        selected.select("path", F.sha2(F.col("content"), 256).alias("sha256")), scratch_path(spark, "digests")
    )
    groups = (
        digests.groupBy("sha256")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"))
        .where(F.col("copies") >= 2)
    )
    return digests.join(groups, "sha256").select("path", "sha256", "copies", "first_path")


def epoch_seconds_floor(ts: F.Column) -> F.Column:
    """Whole epoch seconds of a timestamp, fractions dropped toward the past."""
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(1000000)).cast("long")


def late_journal_rows(journal: DataFrame, max_lag: int = 86400) -> DataFrame:
    """Distinct journal rows received more than ``max_lag`` seconds after their send time.

    The lag filter runs before de-duplication, so only late rows are shuffled.
    Rows with equal ``msg_key`` and ``ingest_ts`` are identical, so those two
    columns identify a distinct row.
    """
    lag = epoch_seconds_floor(F.col("ingest_ts")) - F.col("sent_ts")
    return (
        journal.where(F.col("sent_ts").isNotNull())
        .select("msg_key", "ingest_ts", "sent_ts", lag.alias("lag_seconds"))
        .where(F.col("lag_seconds") > max_lag)
        .dropDuplicates(["msg_key", "ingest_ts"])
    )


def manifest_coverage(manifest: DataFrame, files: DataFrame, **scan_options) -> DataFrame:
    """Files a manifest lists versus files the folder scan selects, one row per file in either."""
    listed = manifest_paths(manifest).join(files.select("path"), "path", "inner").select("path", "listings")
    scanned = scan_mail_files(files, **scan_options).select("path", F.lit(True).alias("scanned"))
    both = listed.join(scanned, "path", "full")
    return both.select(
        "path",
        F.col("listings").isNotNull().alias("listed"),
        F.coalesce("scanned", F.lit(False)).alias("scanned"),
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
    )


# Reference SQL (DuckDB).

MESSAGE_COPY_COUNTS_SQL = _C + """
SELECT email_id, count(*) AS copies, list_sort(list_distinct(list(mailbox))) AS mailboxes,
       count(DISTINCT {'sender': sender, 'sent_ts': sent_ts, 'subject': subject,
                       'recipients': list_sort(list_distinct(recipients))}) = 1 AS consistent
FROM current_versions WHERE email_id IS NOT NULL GROUP BY email_id HAVING count(*) >= 2
"""

LATE_JOURNAL_ROWS_SQL = """
SELECT DISTINCT msg_key, ingest_ts, sent_ts,
       CAST(floor(epoch_us(ingest_ts) / 1000000) AS BIGINT) - sent_ts AS lag_seconds
FROM message_log
WHERE sent_ts IS NOT NULL AND CAST(floor(epoch_us(ingest_ts) / 1000000) AS BIGINT) - sent_ts > 86400
"""

_LISTED_CTE = """
WITH listed AS (
  SELECT CASE WHEN starts_with(u, 'file:///') THEN 'file:/' || substr(u, 9)
              WHEN starts_with(u, 'file:/') AND NOT starts_with(u, 'file://') THEN u
              WHEN starts_with(u, '/') AND NOT starts_with(u, '//') THEN 'file:' || u END AS path
  FROM (SELECT replace(uri, '%20', ' ') AS u FROM mail_manifest))
"""

MESSAGE_FILE_PATTERN_SQL = "'^file:/archive/[1-8]/[^/]*[.]txt$'"

SCAN_MAIL_FILES_SQL = f"SELECT path, content FROM mail_files WHERE regexp_matches(path, {MESSAGE_FILE_PATTERN_SQL})"

FETCH_MANIFEST_SQL = _LISTED_CTE + "SELECT path, content FROM mail_files WHERE path IN (SELECT path FROM listed)"

DUPLICATE_MESSAGE_FILES_SQL = f"""
WITH d AS (SELECT path, sha256(content) AS sha256 FROM mail_files WHERE regexp_matches(path, {MESSAGE_FILE_PATTERN_SQL}))
, g AS (SELECT sha256, count(*) AS copies, min(path) AS first_path FROM d GROUP BY sha256 HAVING count(*) >= 2)
SELECT d.path, d.sha256, g.copies, g.first_path FROM d JOIN g USING (sha256)
"""

MANIFEST_COVERAGE_SQL = _LISTED_CTE + f"""
, l AS (SELECT path, count(*) AS listings FROM listed GROUP BY path)
, s AS (SELECT path FROM mail_files WHERE regexp_matches(path, {MESSAGE_FILE_PATTERN_SQL}))
SELECT coalesce(l.path, s.path) AS path, l.path IS NOT NULL AS listed, s.path IS NOT NULL AS scanned,
       CAST(coalesce(l.listings, 0) AS BIGINT) AS listings
FROM l FULL OUTER JOIN s ON l.path = s.path
"""
