"""Batch jobs over the mail store's journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courier.operators.keys import filter_by_keys
from courier.plans.archive import three_answers
from courier.schema import JOURNAL_COLUMNS
from courier.sources.journal import (
    CURRENT_VERSIONS_SQL,
    EMAILS_CTE,
    current_versions,
    journal_emails,
    journal_rejects,
)
from courier.sources.sinks import write_table
from courier.sources.versioned import VersionedTable


def load_message_log_emails(journal: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the journal into the email table E and a quarantine of (msg_key, reason)."""
    current = write_table(current_versions(journal), f"{out_dir}/current")
    emails = write_table(journal_emails(current), f"{out_dir}/emails")
    quarantine = write_table(journal_rejects(current), f"{out_dir}/quarantine")
    return emails, quarantine


def mail_log_report(journal: DataFrame, out_dir: str) -> DataFrame:
    """The three answers over the journal's current messages, as one written report."""
    emails = write_table(journal_emails(current_versions(journal)), f"{out_dir}/emails")
    return write_table(three_answers(emails), f"{out_dir}/report")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest version per ``msg_key`` of the current table together with a batch of journal rows."""
    rows = batch.select(*JOURNAL_COLUMNS)
    if current is not None:
        rows = current.select(*JOURNAL_COLUMNS).unionByName(rows)
    return current_versions(rows).select(*JOURNAL_COLUMNS)


def upsert_message_log(batch: DataFrame, table: VersionedTable) -> DataFrame:
    """Merge one batch of journal rows into the current-version table and return the new version.

    Only keys present in the batch are merged again (with their current rows);
    every other row is carried over by a filter on the batch's keys, broadcast
    when their count is within the checked limit, so the table itself is
    scanned, not shuffled.  An older row never replaces a newer one, exact
    repeats collapse, and applying the same batch again gives an equal table.
    """
    current = table.read()
    rows = batch.select(*JOURNAL_COLUMNS)
    if current is None:
        return table.commit(current_versions(rows).select(*JOURNAL_COLUMNS))
    keys = rows.select("msg_key")
    touched = filter_by_keys(current, keys, "msg_key", "left_semi").select(*JOURNAL_COLUMNS)
    untouched = filter_by_keys(current, keys, "msg_key", "left_anti").select(*JOURNAL_COLUMNS)
    merged = untouched.unionByName(current_versions(touched.unionByName(rows)).select(*JOURNAL_COLUMNS))
    return table.commit(merged)


# Reference SQL (DuckDB).

UPSERT_MESSAGE_LOG_SQL = CURRENT_VERSIONS_SQL

MAIL_LOG_REPORT_SQL = EMAILS_CTE + """
, pairs AS (
  SELECT o.msg_key AS original_key, r.msg_key AS response_key, r.sent_ts - o.sent_ts AS response_seconds
  FROM (SELECT msg_key, sender, unnest(recipients) AS rcpt FROM e WHERE subject IS NOT NULL) a
  JOIN (SELECT msg_key, sender, unnest(recipients) AS rcpt FROM e WHERE subject IS NOT NULL) b
    ON a.rcpt = b.sender AND a.sender = b.rcpt
  JOIN e o ON o.msg_key = a.msg_key JOIN e r ON r.msg_key = b.msg_key
  WHERE r.sender <> o.sender AND r.sent_ts > o.sent_ts AND contains(r.subject, o.subject)
    AND (CASE WHEN starts_with(lower(o.subject), 're: ') THEN lower(o.subject) ELSE 're: ' || lower(o.subject) END)
      = (CASE WHEN starts_with(lower(r.subject), 're: ') THEN lower(r.subject) ELSE 're: ' || lower(r.subject) END))
, d AS (SELECT recipients[1] AS address, count(*) AS count FROM e WHERE len(recipients) = 1 GROUP BY 1
        ORDER BY count DESC, address LIMIT 3)
, b AS (SELECT sender AS address, count(*) AS count FROM e WHERE len(recipients) > 1 GROUP BY 1
        ORDER BY count DESC, address LIMIT 3)
, f AS (SELECT * FROM pairs ORDER BY response_seconds, original_key, response_key LIMIT 5)
SELECT 'direct' AS question, CAST(row_number() OVER (ORDER BY count DESC, address) AS BIGINT) AS rank,
       address, count, NULL::VARCHAR AS original_key, NULL::VARCHAR AS response_key,
       NULL::BIGINT AS response_seconds FROM d
UNION ALL
SELECT 'broadcast', CAST(row_number() OVER (ORDER BY count DESC, address) AS BIGINT), address, count,
       NULL, NULL, NULL FROM b
UNION ALL
SELECT 'response', CAST(row_number() OVER (ORDER BY response_seconds, original_key, response_key) AS BIGINT),
       NULL, NULL, original_key, response_key, response_seconds FROM f
"""


def merge_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The journal's history after a batch: every version of each message with the time it was current.

    ``history`` is an earlier result, or None for an empty one.  Batches may come
    in any order and more than once; an older version that arrives late takes its
    place between its neighbours.  ``valid_to`` is null for the latest version.
    """
    fields = [c for c in JOURNAL_COLUMNS if c not in ("msg_key", "ingest_ts")]
    versions = batch.select("msg_key", F.col("ingest_ts").alias("valid_from"), *fields)
    if history is not None:
        versions = history.select(*versions.columns).unionByName(versions)
    # Dealt by message once, for both dropping the copies and numbering the versions.
    versions = versions.repartition("msg_key").dropDuplicates(["msg_key", "valid_from"])
    window = Window.partitionBy("msg_key").orderBy("valid_from")
    return versions.select(
        "msg_key",
        F.row_number().over(window).cast("long").alias("version"),
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        *fields,
    )


MESSAGE_LOG_HISTORY_SQL = """
SELECT msg_key, row_number() OVER w AS version, ingest_ts AS valid_from, lead(ingest_ts) OVER w AS valid_to,
       email_id, mailbox, sender, recipients, subject, sent_ts
FROM (SELECT * FROM message_log QUALIFY row_number() OVER (PARTITION BY msg_key, ingest_ts ORDER BY subject) = 1)
WINDOW w AS (PARTITION BY msg_key ORDER BY ingest_ts)
"""
