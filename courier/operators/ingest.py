"""Message files to the typed email table.

The parser is a chain of column expressions (regex header lookups, address
validation, date arithmetic, encoded words) that Spark runs in the JVM.  Bodies
are cut off before anything is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.functions.dates import date_parts, epoch_from_parts, epoch_seconds
from courier.functions.headers import (
    address_set,
    first_address,
    first_value,
    header_block,
    header_values,
    is_valid_address,
    joined_values,
    split_addresses,
)
from courier.functions.subjects import decode_subject as decode_subject_column
from courier.functions.text import header_bytes, message_text
from courier.schema import EMAIL_COLUMNS

HEADER_COLUMNS = ["msg_key", "email_id", "from_hdr", "to_hdr", "cc_hdr", "bcc_hdr", "subject", "date_hdr"]


def decode_text(files: DataFrame) -> DataFrame:
    """``msg_key`` (the path) and ``text``: UTF-8 with U+FFFD for bad bytes, LF line ends."""
    return files.select(F.col("path").alias("msg_key"), message_text(F.col("content")).alias("text"))


def decode_headers(files: DataFrame) -> DataFrame:
    """``msg_key`` and the ``text`` of each message's headers only, for jobs that need no body."""
    return files.select(F.col("path").alias("msg_key"), message_text(header_bytes(F.col("content"))).alias("text"))


def read_headers(raw_emails: DataFrame) -> DataFrame:
    """Raw header values of each message, including ``sender_hdr`` for the sender fallback."""
    block = header_block(F.col("text"))
    with_block = raw_emails.select("msg_key", block.alias("_hb"))
    hb = F.col("_hb")
    return with_block.select(
        "msg_key",
        first_value(header_values(hb, "Message-ID")).alias("email_id"),
        first_value(header_values(hb, "From")).alias("from_hdr"),
        first_value(header_values(hb, "Sender")).alias("sender_hdr"),
        joined_values(header_values(hb, "To")).alias("to_hdr"),
        joined_values(header_values(hb, "Cc")).alias("cc_hdr"),
        joined_values(header_values(hb, "Bcc")).alias("bcc_hdr"),
        first_value(header_values(hb, "Subject")).alias("subject"),
        first_value(header_values(hb, "Date")).alias("date_hdr"),
    )


def extract_headers(raw_emails: DataFrame) -> DataFrame:
    """Message-ID, first From/Subject/Date and all To/Cc/Bcc values; absent is null, empty is ''."""
    return read_headers(raw_emails).select(*HEADER_COLUMNS)


def sender_column() -> F.Column:
    """First address of the first From header, or of Sender when there is no From."""
    return F.when(F.col("from_hdr").isNotNull(), first_address(F.col("from_hdr"))).otherwise(
        first_address(F.col("sender_hdr"))
    )


def recipients_column() -> F.Column:
    values = F.filter(F.array("to_hdr", "cc_hdr", "bcc_hdr"), lambda v: v.isNotNull())
    return address_set(values)


def extract_sender(headers: DataFrame) -> DataFrame:
    """``msg_key`` and the single sender address, null when none is usable."""
    return headers.select("msg_key", sender_column().alias("sender"))


def extract_recipients(headers: DataFrame) -> DataFrame:
    """``msg_key`` and the sorted set of To, Cc and Bcc addresses (empty if any is invalid)."""
    return headers.select("msg_key", recipients_column().alias("recipients"))


def decode_subject(headers: DataFrame) -> DataFrame:
    """``msg_key`` and the decoded subject; a missing subject stays null, an empty one ''."""
    return headers.select("msg_key", decode_subject_column(F.col("subject")).alias("subject"))


def parse_sent_time(headers: DataFrame) -> DataFrame:
    """``msg_key`` and the Date header in epoch seconds, null when unreadable."""
    return headers.select("msg_key", epoch_seconds(F.col("date_hdr")).alias("sent_ts"))


def parse_with_reasons(raw_emails: DataFrame) -> DataFrame:
    """Every message as an email row plus ``reason``: null when kept, else ``bad_sender`` or ``bad_date``.

    The work is staged in three projections so each costly expression (the
    date regex, the address splits) runs once per row; Catalyst does not merge
    projections that would repeat a non-trivial expression.
    """
    headers = read_headers(raw_emails)
    sender_source = F.when(F.col("from_hdr").isNotNull(), F.col("from_hdr")).otherwise(F.col("sender_hdr"))
    values = F.filter(F.array("to_hdr", "cc_hdr", "bcc_hdr"), lambda v: v.isNotNull())
    staged = headers.select(
        "msg_key",
        "email_id",
        F.get(split_addresses(sender_source), 0).alias("_sender"),
        F.flatten(F.transform(values, split_addresses)).alias("_pieces"),
        "subject",
        date_parts(F.col("date_hdr")).alias("_date"),
    )
    pieces = F.col("_pieces")
    empty = F.array().cast("array<string>")
    parsed = staged.select(
        "msg_key",
        "email_id",
        F.when(is_valid_address(F.col("_sender")), F.col("_sender")).alias("sender"),
        F.when((F.size(pieces) > 0) & F.forall(pieces, is_valid_address), F.array_sort(F.array_distinct(pieces)))
        .otherwise(empty)
        .alias("recipients"),
        decode_subject_column(F.col("subject")).alias("subject"),
        epoch_from_parts(F.col("_date")).alias("sent_ts"),
    )
    reason = F.when(F.col("sender").isNull(), F.lit("bad_sender")).when(F.col("sent_ts").isNull(), F.lit("bad_date"))
    return parsed.withColumn("reason", reason)


def parse_emails(raw_emails: DataFrame) -> DataFrame:
    """Typed email rows of the messages with a usable sender and date; never deduplicated."""
    return parse_with_reasons(raw_emails).where(F.col("reason").isNull()).select(*EMAIL_COLUMNS)


def reject_counts(parsed: DataFrame) -> DataFrame:
    """Files per outcome ``ok``, ``bad_sender`` and ``bad_date``; absent outcomes give 0."""
    outcome = F.coalesce(F.col("reason"), F.lit("ok"))
    counts = parsed.groupBy(outcome.alias("reason")).agg(F.count(F.lit(1)).alias("files"))
    spark = parsed.sparkSession
    reasons = spark.createDataFrame([("bad_sender",), ("bad_date",), ("ok",)], "reason string")
    return reasons.join(counts, "reason", "left").select("reason", F.coalesce("files", F.lit(0)).alias("files"))
