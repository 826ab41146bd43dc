"""Ready-to-run jobs: each takes a session and the folder holding the tables.

The folder holds ``mail_files``, ``mail_manifest`` and ``message_log`` as
parquet.  Jobs that write tables put them in a fresh folder below the
session's ``spark.checkpoint.dir`` and return what reading them back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.operators import audit, centrality, ingest, mailboxes, responses, threads, traffic
from courier.plans import archive, journal
from courier.plans.history import HistoryTable
from courier.session import scratch_path
from courier.sources import files as file_source
from courier.sources.journal import current_versions, emails_from_journal
from courier.sources.sinks import materialize_result as write_and_read


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "mail_files")


def mail_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "mail_manifest")


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "message_log")


def journal_email_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E: latest version of each stored copy, with a sender and a send time."""
    return emails_from_journal(message_log(spark, tables_dir))


def stored_email_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E, written once for jobs that read it several times."""
    return write_and_read(journal_email_table(spark, tables_dir), scratch_path(spark, "emails"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_headers(file_source.scan_mail_files(mail_files(spark, tables_dir)))


# Archive ingest -----------------------------------------------------------


def ingest_mail_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.ingest_mail_archive(mail_files(spark, tables_dir), scratch_path(spark, "ingest-archive")).emails


def ingest_mail_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "ingest-manifest")
    return archive.ingest_mail_manifest(mail_manifest(spark, tables_dir), mail_files(spark, tables_dir), out).emails


def ingest_mail_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category labels of the archive's messages; what can't be used is written beside them."""
    return archive.ingest_mail_categories(mail_files(spark, tables_dir), scratch_path(spark, "ingest-labels")).labels


def scan_mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_source.scan_mail_files(mail_files(spark, tables_dir))


def fetch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_source.fetch_manifest(mail_manifest(spark, tables_dir), mail_files(spark, tables_dir))


def decode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_text(file_source.scan_mail_files(mail_files(spark, tables_dir)))


def extract_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.extract_headers(_raw(spark, tables_dir))


def extract_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.extract_sender(ingest.read_headers(_raw(spark, tables_dir)))


def extract_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.extract_recipients(ingest.read_headers(_raw(spark, tables_dir)))


def decode_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_subject(ingest.read_headers(_raw(spark, tables_dir)))


def parse_sent_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_sent_time(ingest.read_headers(_raw(spark, tables_dir)))


def parse_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_emails(_raw(spark, tables_dir))


def ingest_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reject_counts(ingest.parse_with_reasons(_raw(spark, tables_dir)))


def manifest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest, files = mail_manifest(spark, tables_dir), mail_files(spark, tables_dir)
    file_source.check_manifest(manifest, files)
    return audit.manifest_coverage(manifest, files)


def duplicate_message_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_message_files(scan_mail_files(spark, tables_dir))


def _file_digest(path: str, content: bytes) -> tuple:
    import hashlib

    return (path, hashlib.sha256(content).hexdigest(), len(content), content.count(b"\n"))


def file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per-file function through ``map_files``: SHA-256, size and line count of each message file."""
    return file_source.map_files(
        scan_mail_files(spark, tables_dir),
        _file_digest,
        "path string, sha256 string, bytes long, lines long",
    )


# Archive answers -----------------------------------------------------------


def mail_archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.mail_archive_report(mail_files(spark, tables_dir), scratch_path(spark, "archive-report"))


def archive_compare_response_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_compare_response_rankings(mail_files(spark, tables_dir), scratch_path(spark, "archive-compare"))


def archive_top_direct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_top_direct_recipients(mail_files(spark, tables_dir), scratch_path(spark, "archive-direct"))


def archive_top_broadcast_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_top_broadcast_senders(mail_files(spark, tables_dir), scratch_path(spark, "archive-broadcast"))


def archive_mail_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_mail_class_counts(mail_files(spark, tables_dir), scratch_path(spark, "archive-classes"))


def archive_fastest_responses_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_fastest_responses_exact(mail_files(spark, tables_dir), scratch_path(spark, "archive-exact"))


def archive_fastest_responses_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_fastest_responses_keyed(mail_files(spark, tables_dir), scratch_path(spark, "archive-keyed"))


def archive_match_responses_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_match_responses_keyed(mail_files(spark, tables_dir), scratch_path(spark, "archive-pairs"))


# Journal ------------------------------------------------------------------


def load_message_log_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    emails, _ = journal.load_message_log_emails(message_log(spark, tables_dir), scratch_path(spark, "journal-load"))
    return emails


def materialize_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_and_read(journal_email_table(spark, tables_dir), scratch_path(spark, "emails"))


def mail_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.mail_log_report(message_log(spark, tables_dir), scratch_path(spark, "journal-report"))


def direct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.direct_emails(journal_email_table(spark, tables_dir))


def broadcast_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.broadcast_emails(journal_email_table(spark, tables_dir))


def direct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.direct_counts(journal_email_table(spark, tables_dir))


def broadcast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.broadcast_counts(journal_email_table(spark, tables_dir))


def top_direct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_direct_recipients(journal_email_table(spark, tables_dir))


def top_broadcast_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_broadcast_senders(journal_email_table(spark, tables_dir))


def mail_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.mail_class_counts(journal_email_table(spark, tables_dir))


def daily_mail_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_mail_volume(journal_email_table(spark, tables_dir))


def address_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.address_activity(journal_email_table(spark, tables_dir))


def top_direct_recipients_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_direct_recipients_by_year(journal_email_table(spark, tables_dir))


def approx_top_direct_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_top_direct_recipients(journal_email_table(spark, tables_dir))


def approx_top_broadcast_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_top_broadcast_senders(journal_email_table(spark, tables_dir))


def approx_distinct_correspondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.approx_distinct_correspondents(journal_email_table(spark, tables_dir))


def reply_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.reply_keys(journal_email_table(spark, tables_dir))


def recipient_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.recipient_edges(journal_email_table(spark, tables_dir))


def valid_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.valid_responses(stored_email_table(spark, tables_dir))


def match_responses_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.match_responses_exact(stored_email_table(spark, tables_dir))


def match_responses_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.match_responses_keyed(stored_email_table(spark, tables_dir))


def response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.response_times(stored_email_table(spark, tables_dir))


def fastest_responses_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.fastest_responses_exact(stored_email_table(spark, tables_dir))


def fastest_responses_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.fastest_responses_keyed(stored_email_table(spark, tables_dir))


def compare_response_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.compare_response_rankings(stored_email_table(spark, tables_dir))


def keyed_missed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.keyed_missed_pairs(stored_email_table(spark, tables_dir))


def responder_latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.responder_latency_summary(stored_email_table(spark, tables_dir))


def responder_latency_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.responder_latency_by_year(stored_email_table(spark, tables_dir))


def address_pair_reply_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.address_pair_reply_counts(stored_email_table(spark, tables_dir))


def approx_response_seconds_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.approx_response_seconds_quantiles(stored_email_table(spark, tables_dir))


def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_threads(stored_email_table(spark, tables_dir))


def reply_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_chain_depth(stored_email_table(spark, tables_dir))


def thread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.thread_stats(stored_email_table(spark, tables_dir))


def message_copy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.message_copy_counts(current_versions(message_log(spark, tables_dir)))


def late_journal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_journal_rows(message_log(spark, tables_dir))


def mailbox_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mailboxes.mailbox_spellings(journal_email_table(spark, tables_dir))


def email_first_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.email_first_responses(stored_email_table(spark, tables_dir))


def message_log_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The journal's history table, merged into an empty one year of arrival by year."""
    history, rows = HistoryTable(spark, scratch_path(spark, "history")), message_log(spark, tables_dir)
    year = F.year("ingest_ts")
    for found in rows.select(year.alias("year")).distinct().orderBy("year").collect():
        history.merge(rows.where(year == found["year"]))
    merged = history.read()
    return journal.merge_history(None, rows) if merged is None else merged


def correspondent_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each address of the journal is."""
    return centrality.correspondent_pagerank(journal_email_table(spark, tables_dir))


def consolidate_mail_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and journal as one email table, written."""
    emails = mailboxes.consolidate(ingest_mail_archive(spark, tables_dir), journal_email_table(spark, tables_dir))
    return write_and_read(emails, scratch_path(spark, "consolidated"))
