"""Column names and Spark schemas shared by the operators."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EMAIL_COLUMNS = ["msg_key", "email_id", "sender", "recipients", "subject", "sent_ts"]

EMAIL_SCHEMA = StructType(
    [
        StructField("msg_key", StringType(), False),
        StructField("email_id", StringType(), True),
        StructField("sender", StringType(), True),
        StructField("recipients", ArrayType(StringType(), False), True),
        StructField("subject", StringType(), True),
        StructField("sent_ts", LongType(), True),
    ]
)

JOURNAL_COLUMNS = [
    "msg_key",
    "email_id",
    "mailbox",
    "sender",
    "recipients",
    "subject",
    "sent_ts",
    "ingest_ts",
]

JOURNAL_SCHEMA = StructType(
    [
        StructField("msg_key", StringType(), True),
        StructField("email_id", StringType(), True),
        StructField("mailbox", StringType(), True),
        StructField("sender", StringType(), True),
        StructField("recipients", ArrayType(StringType(), True), True),
        StructField("subject", StringType(), True),
        StructField("sent_ts", LongType(), True),
        StructField("ingest_ts", TimestampType(), True),
    ]
)

FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), True),
        StructField("modification_time", TimestampType(), True),
        StructField("length", LongType(), True),
        StructField("content", BinaryType(), True),
    ]
)

QUARANTINE_COLUMNS = ["path", "reason"]

PAIR_COLUMNS = [
    "original_key",
    "response_key",
    "original_id",
    "response_id",
    "original_sender",
    "responder",
    "original_subject",
    "response_subject",
    "original_ts",
    "response_ts",
]

TIMED_PAIR_COLUMNS = PAIR_COLUMNS + ["response_seconds"]

RANKED_PAIR_COLUMNS = ["rank"] + TIMED_PAIR_COLUMNS

REPORT_SCHEMA = StructType(
    [
        StructField("question", StringType(), False),
        StructField("rank", LongType(), False),
        StructField("address", StringType(), True),
        StructField("count", LongType(), True),
        StructField("original_key", StringType(), True),
        StructField("response_key", StringType(), True),
        StructField("response_seconds", LongType(), True),
    ]
)

BOOL = BooleanType()
