"""Re-ingest an archive after files were added, changed or removed, parsing only those.

A file is unchanged when its path, modification time and length all match the
previous listing.  Rows of unchanged files are carried over from the previous
email table and quarantine; new and changed files are parsed; rows of removed
or changed files are dropped.  The result equals a full ingest of the current
listing, and rerunning with no change reproduces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.operators.ingest import decode_headers, parse_with_reasons
from courier.plans.archive import IngestResult, check_partition
from courier.schema import EMAIL_COLUMNS
from courier.sources.files import is_message_path, keep_listed
from courier.sources.sinks import write_table

FILE_IDENTITY = ["path", "modification_time", "length"]


def incremental_ingest(
    previous_listing: DataFrame,
    previous: IngestResult,
    current_listing: DataFrame,
    out_dir: str,
    **scan_options,
) -> IngestResult:
    """Email table and quarantine for ``current_listing``, reusing ``previous`` where files are unchanged.

    ``out_dir`` must differ from the folders ``previous`` was read from.
    """
    select = lambda listing: listing.where(is_message_path(F.col("path"), **scan_options))
    before = select(previous_listing).select(*FILE_IDENTITY)
    now = select(current_listing)
    # Compare listings on identity columns only; file bytes are read just for
    # the new or changed files, through a size-checked broadcast filter.
    identity = now.select(*FILE_IDENTITY)
    unchanged = identity.join(before, FILE_IDENTITY, "left_semi").select("path")
    fresh_paths = identity.join(before, FILE_IDENTITY, "left_anti").select("path")
    fresh = keep_listed(now, fresh_paths).select("path", "content")

    parsed = write_table(parse_with_reasons(decode_headers(fresh)), f"{out_dir}/parsed")
    kept_emails = previous.emails.join(unchanged.withColumnRenamed("path", "msg_key"), "msg_key", "left_semi")
    kept_quarantine = previous.quarantine.join(unchanged, "path", "left_semi")
    emails = write_table(
        kept_emails.select(*EMAIL_COLUMNS).unionByName(
            parsed.where(F.col("reason").isNull()).select(*EMAIL_COLUMNS)
        ),
        f"{out_dir}/emails",
    )
    quarantine = write_table(
        kept_quarantine.select("path", "reason").unionByName(
            parsed.where(F.col("reason").isNotNull()).select(F.col("msg_key").alias("path"), "reason")
        ),
        f"{out_dir}/quarantine",
    )
    check_partition(now.select("path"), emails, quarantine)
    return IngestResult(emails, quarantine)
