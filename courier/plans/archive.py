"""Batch jobs over the raw message archive.

Each job parses the files once, writes the email table and the quarantine,
checks that every selected file landed in exactly one of them, and answers
its questions from the written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.operators.ingest import decode_headers, parse_with_reasons
from courier.operators.responses import (
    compare_response_rankings,
    fastest_responses_exact,
    fastest_responses_keyed,
    keyed_response_times,
)
from courier.operators.categories import label_lines, label_rejects, message_labels
from courier.operators.traffic import mail_class_counts, top_broadcast_senders, top_direct_recipients
from courier.schema import EMAIL_COLUMNS, REPORT_SCHEMA
from courier.sources.files import fetch_manifest, list_mail_folder, read_found_files, scan_mail_files
from courier.sources.sinks import write_table


@dataclass
class IngestResult:
    emails: DataFrame
    quarantine: DataFrame


@dataclass
class LabelResult:
    labels: DataFrame
    quarantine: DataFrame


class IngestCheckError(RuntimeError):
    """The email table and the quarantine do not partition the selected files."""


def ingest_files(selected: DataFrame, out_dir: str) -> IngestResult:
    """Parse selected message files (``path``, ``content``) into ``out_dir``.

    Writes ``parsed`` (header fields and outcome, no bodies) once, then the
    ``emails`` and ``quarantine`` tables from it, and checks that their keys
    partition the selected files.
    """
    parsed = write_table(parse_with_reasons(decode_headers(selected)), f"{out_dir}/parsed")
    emails = write_table(parsed.where(F.col("reason").isNull()).select(*EMAIL_COLUMNS), f"{out_dir}/emails")
    quarantine = write_table(
        parsed.where(F.col("reason").isNotNull()).select(F.col("msg_key").alias("path"), "reason"),
        f"{out_dir}/quarantine",
    )
    check_partition(selected, emails, quarantine)
    return IngestResult(emails, quarantine)


def check_partition(selected: DataFrame, emails: DataFrame, quarantine: DataFrame) -> None:
    """Every selected path is in exactly one of the two tables, and nothing else is.

    One job: output keys are counted per path and full-joined with the
    selected paths, both shuffled by path, and the mismatches are summed.
    """
    keys = emails.select(F.col("msg_key").alias("path")).unionByName(quarantine.select("path"))
    per_path = keys.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    listed = selected.select("path").distinct().withColumn("listed", F.lit(True))
    joined = per_path.join(listed, "path", "full")
    stats = joined.agg(
        F.count("listed").alias("selected"),
        F.sum(F.when(F.col("listed").isNull(), 1).otherwise(0)).alias("strays"),
        F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("repeated"),
    ).first()
    if stats["strays"] or stats["missing"] or stats["repeated"]:
        raise IngestCheckError(
            f"{stats['selected']} selected files: {stats['missing']} in neither table, "
            f"{stats['repeated']} in more than one row, {stats['strays']} output keys not selected"
        )


def ingest_mail_archive(files: DataFrame, out_dir: str, **scan_options) -> IngestResult:
    """Every message file of the archive listing to the email table, bad ones quarantined."""
    return ingest_files(scan_mail_files(files, **scan_options), out_dir)


def ingest_mail_manifest(manifest: DataFrame, files: DataFrame, out_dir: str) -> IngestResult:
    """Exactly the files a manifest lists, once each; a URI naming no file fails the job."""
    return ingest_files(fetch_manifest(manifest, files), out_dir)


def three_answers(emails: DataFrame, n_direct: int = 3, n_broadcast: int = 3, n_responses: int = 5) -> DataFrame:
    """The report rows: top direct recipients, top broadcast senders and fastest keyed responses."""
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("long")
    direct = top_direct_recipients(emails, n_direct).select(
        F.lit("direct").alias("question"), "rank", F.col("recipient").alias("address"),
        F.col("direct_count").alias("count"), null_s.alias("original_key"), null_s.alias("response_key"),
        null_l.alias("response_seconds"),
    )
    broadcast = top_broadcast_senders(emails, n_broadcast).select(
        F.lit("broadcast").alias("question"), "rank", F.col("sender").alias("address"),
        F.col("broadcast_count").alias("count"), null_s.alias("original_key"), null_s.alias("response_key"),
        null_l.alias("response_seconds"),
    )
    responses = fastest_responses_keyed(emails, n_responses).select(
        F.lit("response").alias("question"), "rank", null_s.alias("address"), null_l.alias("count"),
        "original_key", "response_key", "response_seconds",
    )
    report = direct.unionByName(broadcast).unionByName(responses)
    return report.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])


def mail_archive_report(files: DataFrame, out_dir: str, **scan_options) -> DataFrame:
    """The archive's whole batch job: parse once, then the three answers as one written report."""
    ingested = ingest_mail_archive(files, f"{out_dir}/ingest", **scan_options)
    return write_table(three_answers(ingested.emails), f"{out_dir}/report")


def ingest_mail_categories(files: DataFrame, out_dir: str) -> LabelResult:
    """Write the category labels beside the archive's messages, and what couldn't be used, below ``out_dir``."""
    lines = write_table(label_lines(files), f"{out_dir}/lines")
    return LabelResult(
        write_table(message_labels(lines), f"{out_dir}/labels"), write_table(label_rejects(lines), f"{out_dir}/quarantine")
    )


def mail_folder_report(
    spark: SparkSession, folder: str, out_dir: str, n_direct: int = 3, n_broadcast: int = 3, n_responses: int = 5
) -> DataFrame:
    """Read a folder of mail from any store and answer the three questions in full, as one written report.

    Messages are the ``*.txt`` files directly in the subfolders 1 to 8; their keys
    are their paths below the folder.
    """
    files = read_found_files(list_mail_folder(spark, folder))
    emails = ingest_files(files.select("path", "content"), f"{out_dir}/ingest").emails
    direct = top_direct_recipients(emails, n_direct).select(
        F.lit("direct").alias("question"), "rank", F.col("recipient").alias("address"), F.col("direct_count").alias("count")
    )
    broadcast = top_broadcast_senders(emails, n_broadcast).select(
        F.lit("broadcast").alias("question"), "rank", F.col("sender").alias("address"), F.col("broadcast_count").alias("count")
    )
    pair = ["original_sender", "original_key", "response_key", "original_id", "response_id"]
    fastest = fastest_responses_keyed(emails, n_responses).select(
        F.lit("response").alias("question"), "rank", F.col("responder").alias("address"), F.lit(None).cast("long").alias("count"),
        *pair, F.col("response_subject").alias("subject"), "response_seconds",
    )
    report = direct.unionByName(broadcast).unionByName(fastest, allowMissingColumns=True)
    return write_table(report, f"{out_dir}/report")


def archive_compare_response_rankings(files: DataFrame, out_dir: str, n: int = 5) -> DataFrame:
    ingested = ingest_mail_archive(files, f"{out_dir}/ingest")
    return write_table(compare_response_rankings(ingested.emails, n), f"{out_dir}/comparison")


def archive_top_direct_recipients(files: DataFrame, out_dir: str, n: int = 3) -> DataFrame:
    return top_direct_recipients(ingest_mail_archive(files, f"{out_dir}/ingest").emails, n)


def archive_top_broadcast_senders(files: DataFrame, out_dir: str, n: int = 3) -> DataFrame:
    return top_broadcast_senders(ingest_mail_archive(files, f"{out_dir}/ingest").emails, n)


def archive_mail_class_counts(files: DataFrame, out_dir: str) -> DataFrame:
    """Messages with no, one and several recipients, counted from the parsed archive."""
    return mail_class_counts(ingest_mail_archive(files, f"{out_dir}/ingest").emails)


def archive_fastest_responses_exact(files: DataFrame, out_dir: str, n: int = 5) -> DataFrame:
    return fastest_responses_exact(ingest_mail_archive(files, f"{out_dir}/ingest").emails, n)


def archive_fastest_responses_keyed(files: DataFrame, out_dir: str, n: int = 5) -> DataFrame:
    return fastest_responses_keyed(ingest_mail_archive(files, f"{out_dir}/ingest").emails, n)


def archive_match_responses_keyed(files: DataFrame, out_dir: str) -> DataFrame:
    """All keyed response pairs of the archive, written for later analysis."""
    emails = ingest_mail_archive(files, f"{out_dir}/ingest").emails
    return write_table(keyed_response_times(emails), f"{out_dir}/pairs")
