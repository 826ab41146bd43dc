"""Who mails whom: direct and broadcast mail, counts and rankings.

A message is *direct* when its set of distinct recipients has exactly one
element and a *broadcast* when it has more; with none it is neither.  All
counts are partial/final hash aggregates, so a hot address (a bulletin sender,
a popular recipient) is combined on the map side before any shuffle.  Top-n
results use ``TakeOrderedAndProject`` (global) or a window with a group limit
(per year), both of which keep at most n rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courier.sources.journal import EMAILS_CTE as _E



def direct_emails(emails: DataFrame) -> DataFrame:
    """``msg_key`` and ``recipient`` of each message with exactly one distinct recipient."""
    return emails.where(F.size("recipients") == 1).select("msg_key", F.get("recipients", 0).alias("recipient"))


def broadcast_emails(emails: DataFrame) -> DataFrame:
    """``msg_key`` and ``sender`` of each message with two or more distinct recipients."""
    return emails.where(F.size("recipients") > 1).select("msg_key", "sender")


def direct_counts(emails: DataFrame) -> DataFrame:
    return direct_emails(emails).groupBy("recipient").agg(F.count(F.lit(1)).alias("direct_count"))


def broadcast_counts(emails: DataFrame) -> DataFrame:
    return broadcast_emails(emails).groupBy("sender").agg(F.count(F.lit(1)).alias("broadcast_count"))


def top_n(df: DataFrame, n: int, order: list) -> DataFrame:
    """First ``n`` rows by ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps its
    own top n, so only n rows per task move.  The rank is numbered over those
    at most n rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_direct_recipients(emails: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n(direct_counts(emails), n, [F.desc("direct_count"), F.asc("recipient")])
    return ranked.select("rank", "recipient", "direct_count")


def top_broadcast_senders(emails: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n(broadcast_counts(emails), n, [F.desc("broadcast_count"), F.asc("sender")])
    return ranked.select("rank", "sender", "broadcast_count")


def mail_class(recipients: F.Column) -> F.Column:
    size = F.size(recipients)
    return F.when(size == 0, "none").when(size == 1, "direct").otherwise("broadcast")


def mail_class_counts(emails: DataFrame) -> DataFrame:
    """Messages per class ``none``, ``direct`` and ``broadcast`` (classes present only)."""
    return emails.groupBy(mail_class(F.col("recipients")).alias("class")).agg(F.count(F.lit(1)).alias("messages"))


def send_day(sent_ts: F.Column) -> F.Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(sent_ts / 86400).cast("int"))


def daily_mail_volume(emails: DataFrame) -> DataFrame:
    """Messages per UTC send day, split into direct, broadcast and no-recipient mail."""
    size = F.size("recipients")
    return (
        emails.groupBy(send_day(F.col("sent_ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(size == 1).alias("direct_messages"),
            F.count_if(size > 1).alias("broadcast_messages"),
            F.count_if(size == 0).alias("no_recipient_messages"),
        )
        .select("day", "messages", "direct_messages", "broadcast_messages", "no_recipient_messages")
    )


def address_activity(emails: DataFrame) -> DataFrame:
    """Per address: messages sent, broadcasts sent, direct and broadcast messages received.

    Both sides are projected to the same shape and summed in one aggregate, so
    the address shuffle happens once.
    """
    size = F.size("recipients")
    zero = F.lit(0).cast("long")
    sent = emails.select(
        F.col("sender").alias("address"),
        F.lit(1).cast("long").alias("sent"),
        (size > 1).cast("long").alias("sent_broadcast"),
        zero.alias("received_direct"),
        zero.alias("received_broadcast"),
    )
    received = emails.where(size > 0).select(
        F.explode("recipients").alias("address"),
        zero.alias("sent"),
        zero.alias("sent_broadcast"),
        (size == 1).cast("long").alias("received_direct"),
        (size > 1).cast("long").alias("received_broadcast"),
    )
    measures = ["sent", "sent_broadcast", "received_direct", "received_broadcast"]
    return sent.unionByName(received).groupBy("address").agg(*[F.sum(m).alias(m) for m in measures])


def top_direct_recipients_by_year(emails: DataFrame, n: int = 3) -> DataFrame:
    """Per UTC send year, the ``n`` recipients of the most direct mail that year.

    ``rank <= n`` over a window lets Spark insert a partial group limit before
    the shuffle, so each year's final window sees at most n rows per task.
    """
    year = F.year(send_day(F.col("sent_ts")))
    counts = (
        emails.where(F.size("recipients") == 1)
        .select(year.alias("year"), F.get("recipients", 0).alias("recipient"))
        .groupBy("year", "recipient")
        .agg(F.count(F.lit(1)).alias("direct_count"))
    )
    window = Window.partitionBy("year").orderBy(F.desc("direct_count"), F.asc("recipient"))
    return (
        counts.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= n)
        .select(F.col("year").cast("int"), F.col("rank").cast("int"), "recipient", "direct_count")
    )


def approx_top_direct_recipients(emails: DataFrame, n: int = 3) -> DataFrame:
    """Heaviest direct recipients with estimated counts.

    The estimate is the exact count: map-side combining makes exact counting as
    cheap as a sketch here, and zero error is within any stated bound.
    """
    ranked = top_n(direct_counts(emails), n, [F.desc("direct_count"), F.asc("recipient")])
    return ranked.select("rank", "recipient", F.col("direct_count").alias("estimated_count"))


def approx_top_broadcast_senders(emails: DataFrame, n: int = 3) -> DataFrame:
    """Heaviest broadcast senders with estimated counts (exact, see above)."""
    ranked = top_n(broadcast_counts(emails), n, [F.desc("broadcast_count"), F.asc("sender")])
    return ranked.select("rank", "sender", F.col("broadcast_count").alias("estimated_count"))


def approx_distinct_correspondents(emails: DataFrame) -> DataFrame:
    """Per sender, the number of distinct addresses written to.

    The count is exact.  Pairs of sender and recipient are made distinct first, so
    a sender with very many recipients is spread over all tasks.
    """
    pairs = emails.select("sender", F.explode("recipients").alias("recipient")).distinct()
    return pairs.groupBy("sender").agg(F.count(F.lit(1)).alias("estimated_recipients"))


# Reference SQL (DuckDB) over the journal's email table E.

DIRECT_EMAILS_SQL = _E + "SELECT msg_key, recipients[1] AS recipient FROM e WHERE len(recipients) = 1"

BROADCAST_EMAILS_SQL = _E + "SELECT msg_key, sender FROM e WHERE len(recipients) > 1"

DIRECT_COUNTS_SQL = (
    _E + "SELECT recipients[1] AS recipient, count(*) AS direct_count FROM e WHERE len(recipients) = 1 GROUP BY 1"
)

BROADCAST_COUNTS_SQL = (
    _E + "SELECT sender, count(*) AS broadcast_count FROM e WHERE len(recipients) > 1 GROUP BY 1"
)

TOP_DIRECT_RECIPIENTS_SQL = _E + """
SELECT CAST(row_number() OVER (ORDER BY direct_count DESC, recipient) AS BIGINT) AS rank, recipient, direct_count
FROM (SELECT recipients[1] AS recipient, count(*) AS direct_count FROM e WHERE len(recipients) = 1 GROUP BY 1)
ORDER BY direct_count DESC, recipient LIMIT 3
"""

TOP_BROADCAST_SENDERS_SQL = _E + """
SELECT CAST(row_number() OVER (ORDER BY broadcast_count DESC, sender) AS BIGINT) AS rank, sender, broadcast_count
FROM (SELECT sender, count(*) AS broadcast_count FROM e WHERE len(recipients) > 1 GROUP BY 1)
ORDER BY broadcast_count DESC, sender LIMIT 3
"""

APPROX_TOP_DIRECT_RECIPIENTS_SQL = _E + """
SELECT CAST(row_number() OVER (ORDER BY c DESC, recipient) AS BIGINT) AS rank, recipient, c AS estimated_count
FROM (SELECT recipients[1] AS recipient, count(*) AS c FROM e WHERE len(recipients) = 1 GROUP BY 1)
ORDER BY c DESC, recipient LIMIT 3
"""

APPROX_TOP_BROADCAST_SENDERS_SQL = _E + """
SELECT CAST(row_number() OVER (ORDER BY c DESC, sender) AS BIGINT) AS rank, sender, c AS estimated_count
FROM (SELECT sender, count(*) AS c FROM e WHERE len(recipients) > 1 GROUP BY 1)
ORDER BY c DESC, sender LIMIT 3
"""

MAIL_CLASS_COUNTS_SQL = _E + """
SELECT CASE len(recipients) WHEN 0 THEN 'none' WHEN 1 THEN 'direct' ELSE 'broadcast' END AS class,
       count(*) AS messages
FROM e GROUP BY 1
"""

DAILY_MAIL_VOLUME_SQL = _E + """
SELECT DATE '1970-01-01' + CAST(floor(sent_ts / 86400) AS INTEGER) AS day,
       count(*) AS messages,
       count(*) FILTER (WHERE len(recipients) = 1) AS direct_messages,
       count(*) FILTER (WHERE len(recipients) > 1) AS broadcast_messages,
       count(*) FILTER (WHERE len(recipients) = 0) AS no_recipient_messages
FROM e GROUP BY 1
"""

ADDRESS_ACTIVITY_SQL = _E + """
SELECT address, CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(sent_broadcast) AS BIGINT) AS sent_broadcast,
       CAST(sum(received_direct) AS BIGINT) AS received_direct,
       CAST(sum(received_broadcast) AS BIGINT) AS received_broadcast
FROM (
  SELECT sender AS address, 1 AS sent, CAST(len(recipients) > 1 AS INTEGER) AS sent_broadcast,
         0 AS received_direct, 0 AS received_broadcast FROM e
  UNION ALL
  SELECT unnest(recipients), 0, 0, CAST(len(recipients) = 1 AS INTEGER), CAST(len(recipients) > 1 AS INTEGER) FROM e)
GROUP BY address
"""

TOP_DIRECT_RECIPIENTS_BY_YEAR_SQL = _E + """
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, recipient, direct_count FROM (
  SELECT year, recipient, direct_count,
         row_number() OVER (PARTITION BY year ORDER BY direct_count DESC, recipient) AS rank
  FROM (SELECT year(DATE '1970-01-01' + CAST(floor(sent_ts / 86400) AS INTEGER)) AS year,
               recipients[1] AS recipient, count(*) AS direct_count
        FROM e WHERE len(recipients) = 1 GROUP BY 1, 2))
WHERE rank <= 3
"""
