"""Mailboxes behind differently written addresses, and emails behind stored copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courier.schema import EMAIL_COLUMNS
from courier.sources.journal import EMAILS_CTE as _E

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mailbox_of(address: Column) -> Column:
    """The bare address inside a written one, with A-Z as a-z: ``Ann <A@x>`` and `` a@x`` are both ``a@x``."""
    bare = F.trim(address)
    inner = F.substring_index(F.substring(bare, F.lit(1), F.length(bare) - 1), "<", -1)
    return F.translate(F.when(bare.endswith(">") & bare.contains("<"), F.trim(inner)).otherwise(bare), _UPPER, _UPPER.lower())


def mailbox_spellings(emails: DataFrame) -> DataFrame:
    """Per mailbox: its addresses as written, and the messages it sent and received.

    A message counts once for a mailbox among its recipients, however often and
    in whatever spelling it is named.
    """
    sent = emails.select(F.col("sender").alias("address"), F.lit(1).alias("sent"), F.lit(0).alias("received"))
    mailboxes = F.array_distinct(F.transform("recipients", mailbox_of))
    received = emails.select(F.explode(mailboxes).alias("mailbox"), F.lit(0).alias("sent"), F.lit(1).alias("received"))
    counts = (
        sent.select(mailbox_of(F.col("address")).alias("mailbox"), "sent", "received")
        .unionByName(received)
        .groupBy("mailbox")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )
    written = sent.select("address").unionByName(emails.select(F.explode("recipients").alias("address"))).distinct()
    spellings = written.groupBy(mailbox_of(F.col("address")).alias("mailbox")).agg(
        F.array_sort(F.collect_list("address")).alias("spellings")
    )
    return spellings.join(counts, "mailbox").select("mailbox", "spellings", "sent", "received")


def consolidate(archive: DataFrame, journal: DataFrame) -> DataFrame:
    """One row per email of two email tables, which may both hold copies of it.

    Rows with the same ``email_id`` are copies of one email; a row without one is
    an email of its own.  The columns come from one copy: a journal copy before an
    archive copy, then the least ``msg_key``.  ``consistent`` tells whether all
    copies agree in sender, recipients, subject and send time.
    """
    one = lambda emails, source: emails.select(F.lit(source).alias("source"), *EMAIL_COLUMNS)
    rows = one(archive, "archive").unionByName(one(journal, "journal")).withColumn("recipients", F.array_sort(F.array_distinct("recipients")))
    known = F.col("email_id") != ""
    group = [F.when(known, F.col("email_id")).alias("by_id"), F.when(~F.coalesce(known, F.lit(False)), F.struct("source", "msg_key")).alias("by_key")]
    content = F.xxhash64(F.to_json(F.struct("sender", "recipients", "subject", "sent_ts")))
    order = F.struct((F.col("source") != "journal").alias("later"), "msg_key")
    best = F.min_by(F.struct("source", *EMAIL_COLUMNS), order).alias("copy")
    counts = [F.count_if(F.col("source") == source).alias(f"{source}_copies") for source in ("archive", "journal")]
    grouped = rows.groupBy(*group).agg(best, *counts, (F.min(content) == F.max(content)).alias("consistent"))
    return grouped.select("copy.*", "archive_copies", "journal_copies", "consistent")


MAILBOX_SPELLINGS_SQL = _E + """
, written AS (
  SELECT sender AS address FROM e UNION SELECT unnest(recipients) FROM e),
boxes AS (
  SELECT address, lower(CASE WHEN trim(address) LIKE '%<%>'
    THEN trim(regexp_extract(trim(address), '.*<(.*)>$', 1, 's')) ELSE trim(address) END) AS mailbox FROM written),
spelled AS (SELECT mailbox, list_sort(list(address)) AS spellings FROM boxes GROUP BY mailbox),
sent AS (SELECT mailbox, count(*) AS n FROM e JOIN boxes ON sender = address GROUP BY mailbox),
received AS (
  SELECT mailbox, count(DISTINCT msg_key) AS n
  FROM (SELECT msg_key, unnest(recipients) AS recipient FROM e) JOIN boxes ON recipient = address GROUP BY mailbox)
SELECT mailbox, spellings, coalesce(sent.n, 0) AS sent, coalesce(received.n, 0) AS received
FROM spelled LEFT JOIN sent USING (mailbox) LEFT JOIN received USING (mailbox)
"""
