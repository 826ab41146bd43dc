"""The mail store's journal: current versions and the validated email table.

The journal holds one row per delivered or corrected copy of a stored message.
Rows with the same ``msg_key`` and ``ingest_ts`` are identical, so the latest
version of a key is well defined; exact repeats collapse into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.schema import EMAIL_COLUMNS, JOURNAL_COLUMNS


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def current_versions(journal: DataFrame) -> DataFrame:
    """One row per ``msg_key``: the row with the latest ``ingest_ts``, unchanged.

    A hash-partitioned aggregate rather than a sorted window: the partial
    aggregate collapses repeats before the shuffle and a key with very many
    copies never sits whole in one task.  Each column is its own ``max_by``;
    rows sharing a key and ``ingest_ts`` are copies, so the columns come from
    one row, and a query that uses few columns reads only those from storage.
    """
    fields = [c for c in JOURNAL_COLUMNS if c not in ("msg_key", "ingest_ts")]
    latest = [F.max_by(c, "ingest_ts").alias(c) for c in fields]
    return journal.groupBy("msg_key").agg(*latest, F.max("ingest_ts").alias("ingest_ts")).select(*JOURNAL_COLUMNS)


def distinct_sorted(recipients) -> F.Column:
    return F.array_sort(F.array_distinct(recipients))


def journal_emails(current: DataFrame) -> DataFrame:
    """The email table E: current versions with a sender and a send time.

    Recipients become the distinct elements, sorted by code point; addresses
    are kept exactly as written.
    """
    return current.where(F.col("sender").isNotNull() & F.col("sent_ts").isNotNull()).select(
        "msg_key",
        "email_id",
        "sender",
        distinct_sorted(F.col("recipients")).alias("recipients"),
        "subject",
        "sent_ts",
    )


def journal_rejects(current: DataFrame) -> DataFrame:
    """Keys left out of E with their reason: ``bad_sender``, else ``bad_date``."""
    reason = F.when(F.col("sender").isNull(), F.lit("bad_sender")).when(F.col("sent_ts").isNull(), F.lit("bad_date"))
    return current.select("msg_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def emails_from_journal(journal: DataFrame) -> DataFrame:
    """E straight from journal rows."""
    return journal_emails(current_versions(journal)).select(*EMAIL_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names).
# CURRENT_VERSIONS_SQL and EMAILS_CTE define the current versions and E.
CURRENT_VERSIONS_CTE = """
WITH current_versions AS (
  SELECT msg_key, email_id, mailbox, sender, recipients, subject, sent_ts, ingest_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ingest_ts DESC) AS rn FROM message_log)
  WHERE rn = 1)
"""

EMAILS_CTE = (
    CURRENT_VERSIONS_CTE
    + """, e AS (
  SELECT msg_key, email_id, sender, list_sort(list_distinct(recipients)) AS recipients, subject, sent_ts
  FROM current_versions WHERE sender IS NOT NULL AND sent_ts IS NOT NULL)
"""
)

EMAILS_SQL = EMAILS_CTE + "SELECT msg_key, email_id, sender, recipients, subject, sent_ts FROM e"

CURRENT_VERSIONS_SQL = CURRENT_VERSIONS_CTE + "SELECT * FROM current_versions"
