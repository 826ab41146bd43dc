"""Streaming ingest of message files and of manifest entries.

Files (or manifest URIs) arrive as a stream.  A streaming ``dropDuplicates`` on
the path keeps every file to one ingest, across restarts, because its state
is checkpointed with the query.  Each micro-batch parses its files and writes
its email rows and quarantine rows under ``batch=<id>``; a replayed batch
rewrites the same folder, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.operators.ingest import decode_headers, parse_with_reasons
from courier.schema import EMAIL_COLUMNS
from courier.sources.files import MissingFileError, is_message_path, keep_listed, uri_to_path


class IngestSink:
    """Per-batch email and quarantine folders below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, selected: DataFrame, batch_id: int) -> None:
        spark = selected.sparkSession
        parsed_path = f"{self.root}/parsed/batch={batch_id}"
        parse_with_reasons(decode_headers(selected)).write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        parsed.where(F.col("reason").isNull()).select(*EMAIL_COLUMNS).write.mode("overwrite").parquet(
            f"{self.root}/emails/batch={batch_id}"
        )
        parsed.where(F.col("reason").isNotNull()).select(F.col("msg_key").alias("path"), "reason").write.mode(
            "overwrite"
        ).parquet(f"{self.root}/quarantine/batch={batch_id}")

    def emails(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/emails").select(*EMAIL_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/quarantine").select("path", "reason")


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def stream_ingest_files(file_stream: DataFrame, sink: IngestSink, checkpoint: str, **scan_options) -> None:
    """Ingest the message files of a stream of listing rows (path, modification_time, length, content)."""
    selected = (
        file_stream.where(is_message_path(F.col("path"), **scan_options))
        .select("path", "content")
        .dropDuplicates(["path"])
    )
    _run(selected, sink.write, checkpoint)


def stream_ingest_manifest(uri_stream: DataFrame, files: DataFrame, sink: IngestSink, checkpoint: str) -> None:
    """Ingest the files named by a stream of manifest URIs, once per file under any spelling.

    ``files`` is the (static) listing the URIs name.  A URI naming no file
    fails the micro-batch, and with it the query.
    """
    paths = uri_stream.select(uri_to_path(F.col("uri")).alias("path"), "uri").dropDuplicates(["path"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = keep_listed(files.select("path"), batch.select("path"))
        missing = batch.join(found, "path", "left_anti").select("uri").limit(5).collect()
        if missing:
            raise MissingFileError(f"manifest names files that do not exist, e.g. {[r.uri for r in missing]}")
        sink.write(keep_listed(files, batch.select("path")).select("path", "content"), batch_id)

    _run(paths, handle, checkpoint)
