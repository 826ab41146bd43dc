"""Streaming over the journal: current versions, counts and response pairs.

Each micro-batch is cut to the newest version per ``msg_key`` and joined to the
versions stored up to the batch before.  Where a newer version arrives it gives a
change: a retraction (``op = -1``) of the old version and an insertion
(``op = +1``) of the new one.  Exact repeats and older versions arriving late give
nothing, and a replayed batch gives the same changes again.  Sinks consume them:

* :class:`CurrentTableSink` appends the winning versions per micro-batch; the
  current table is the latest version per key over that log.
* :class:`CountViewSink` turns changes into count deltas and commits the
  merged counts as a new version of a small table.
* :class:`PairLogSink` recomputes response pairs for the keys a batch touched
  against the current table (answers may arrive before or long after their
  original) and logs them with the keys touched.
* :class:`FastestResponsesSink` looks for the fastest responses in the current
  table, without keeping the slow ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.operators import responses, traffic
from courier.operators.keys import filter_by_keys
from courier.schema import JOURNAL_COLUMNS, TIMED_PAIR_COLUMNS
from courier.sources.journal import current_versions, journal_emails
from courier.sources.versioned import VersionedTable

VERSION_FIELDS = [
    ("msg_key", "string"),
    ("email_id", "string"),
    ("mailbox", "string"),
    ("sender", "string"),
    ("recipients", "array<string>"),
    ("subject", "string"),
    ("sent_ts", "bigint"),
    ("ingest_us", "bigint"),
]
CHANGE_DDL = "op int, " + ", ".join(f"{n} {t}" for n, t in VERSION_FIELDS)


def read_journal_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Journal rows arriving as parquet files in a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _as_journal(versions: DataFrame) -> DataFrame:
    return versions.select(
        *[c for c in JOURNAL_COLUMNS if c != "ingest_ts"], F.timestamp_micros("ingest_us").alias("ingest_ts")
    ).select(*JOURNAL_COLUMNS)


class CurrentTableSink:
    """The current-version table as a log of winning versions plus periodic snapshots.

    Each micro-batch writes its winning versions under ``<root>/log/batch=<id>``
    (a replayed batch rewrites the same folder).  Every ``snapshot_every``
    batches the merged table is committed as a snapshot, so reading it later
    merges only the log written since: recent keys replace the snapshot's rows
    through a size-checked broadcast anti-join, and the snapshot is scanned,
    not shuffled.  Changes only hold versions newer than any seen before, so a later log entry always wins over an earlier one.
    """

    def __init__(self, root: str, snapshot_every: int = 32):
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every

    def _snapshots(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/snapshots")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        inserted = _as_journal(changes.where(F.col("op") == 1))
        inserted.write.mode("overwrite").parquet(f"{self.root}/log/batch={batch_id}")
        if (batch_id + 1) % self.snapshot_every == 0:
            spark = changes.sparkSession
            self._snapshots(spark).commit(self.read(spark, up_to=batch_id), version=batch_id)

    def read(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """The current-version table as of batch ``up_to`` (default: all written batches)."""
        log = spark.read.parquet(f"{self.root}/log")
        if up_to is not None:
            log = log.where(F.col("batch") <= up_to)
        snapshots = self._snapshots(spark)
        taken = [v for v in snapshots.committed() if up_to is None or v <= up_to]
        if not taken:
            return current_versions(log.drop("batch")).select(*JOURNAL_COLUMNS)
        recent = current_versions(log.where(F.col("batch") > taken[-1]).drop("batch")).select(*JOURNAL_COLUMNS)
        base = filter_by_keys(snapshots.read(taken[-1]), recent.select("msg_key"), "msg_key", "left_anti")
        return base.select(*JOURNAL_COLUMNS).unionByName(recent)


def version_changes(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Changes that a batch of journal rows makes to the ``stored`` current versions (none: an empty table)."""
    fields = [c for c in JOURNAL_COLUMNS if c != "ingest_ts"]
    version = F.struct(*fields, F.unix_micros("ingest_ts").alias("ingest_us"))
    new = current_versions(batch.select(*JOURNAL_COLUMNS)).select("msg_key", version.alias("new"))
    if stored is None:
        return new.select(F.lit(1).alias("op"), "new.*")
    old = filter_by_keys(stored, new.select("msg_key"), "msg_key").select("msg_key", version.alias("old"))
    newer = new.join(old, "msg_key", "left").where(
        F.col("old").isNull() | (F.col("new.ingest_us") > F.col("old.ingest_us"))
    )
    signed = F.array(
        F.struct(F.lit(-1).alias("op"), F.col("old").alias("row")), F.struct(F.lit(1).alias("op"), F.col("new").alias("row"))
    )
    return newer.select(F.inline(F.filter(signed, lambda x: x["row"].isNotNull()))).select("op", "row.*")


def _e_changes(changes: DataFrame) -> DataFrame:
    """Changes of versions that belong to E, with distinct sorted recipients and their sign."""
    return changes.where(F.col("sender").isNotNull() & F.col("sent_ts").isNotNull()).select(
        "op", "msg_key", "sender", F.array_sort(F.array_distinct("recipients")).alias("recipients"), "sent_ts"
    )


VIEWS = {
    "direct_counts": (["recipient"], "direct_count"),
    "broadcast_counts": (["sender"], "broadcast_count"),
    "mail_class_counts": (["class"], "messages"),
    "daily_mail_volume": (["day"], None),
}
DAILY_MEASURES = ["messages", "direct_messages", "broadcast_messages", "no_recipient_messages"]


def count_deltas(view: str, changes: DataFrame) -> DataFrame:
    """Signed contributions of a batch of changes to a count view, summed per key."""
    e = _e_changes(changes)
    op = F.col("op").cast("long")
    size = F.size("recipients")
    if view == "direct_counts":
        rows = e.where(size == 1).select(F.get("recipients", 0).alias("recipient"), op.alias("direct_count"))
    elif view == "broadcast_counts":
        rows = e.where(size > 1).select("sender", op.alias("broadcast_count"))
    elif view == "mail_class_counts":
        rows = e.select(traffic.mail_class(F.col("recipients")).alias("class"), op.alias("messages"))
    elif view == "daily_mail_volume":
        rows = e.select(
            traffic.send_day(F.col("sent_ts")).alias("day"),
            op.alias("messages"),
            (op * (size == 1).cast("long")).alias("direct_messages"),
            (op * (size > 1).cast("long")).alias("broadcast_messages"),
            (op * (size == 0).cast("long")).alias("no_recipient_messages"),
        )
    else:
        raise ValueError(f"unknown view {view}")
    keys, measure = VIEWS[view]
    measures = DAILY_MEASURES if measure is None else [measure]
    return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


class CountViewSink:
    """A count view kept as versions of a small table, one version per micro-batch."""

    def __init__(self, spark: SparkSession, view: str, root: str):
        self.view = view
        self.table = VersionedTable(spark, root)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.committed():
            return
        keys, measure = VIEWS[self.view]
        measures = DAILY_MEASURES if measure is None else [measure]
        previous = [v for v in self.table.committed() if v < batch_id]
        delta = count_deltas(self.view, changes)
        merged = delta
        if previous:
            merged = self.table.read(previous[-1]).unionByName(delta)
        merged = merged.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
        nonzero = F.lit(False)
        for m in measures:
            nonzero = nonzero | (F.col(m) != 0)
        self.table.commit(merged.where(nonzero), version=batch_id)

    def read(self) -> DataFrame | None:
        return self.table.read()


class PairLogSink:
    """Response pairs touching each batch's keys, logged with the keys touched.

    A pair logged at batch b is final unless a later batch touched either of
    its messages; that batch recomputed every pair of the message, so the
    latest touch decides.  ``kind`` is ``exact`` or ``keyed``.
    """

    def __init__(self, current: CurrentTableSink, root: str, kind: str = "keyed"):
        self.current = current
        self.root = root.rstrip("/")
        self.kind = kind

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        touched = changes.select("msg_key").distinct()
        touched.write.mode("overwrite").parquet(f"{self.root}/touched/batch={batch_id}")
        touched = spark.read.parquet(f"{self.root}/touched/batch={batch_id}")
        # Both joins and the counts before them read the table; merge it from its log once per batch.
        emails = journal_emails(self.current.read(spark, up_to=batch_id)).persist()
        try:
            pairs = self._pairs_touching(emails, touched)
            pairs.write.mode("overwrite").parquet(f"{self.root}/pairs/batch={batch_id}")
        finally:
            emails.unpersist()

    def _pairs_touching(self, emails: DataFrame, touched: DataFrame) -> DataFrame:
        mine = emails.join(touched, "msg_key", "left_semi")
        # A partner of a touched message m is sent by one of m's recipients
        # (as m's response, or as the original m answers), so only those
        # senders' messages are matched; there is still no time limit.
        partners = emails.join(
            mine.select(F.explode("recipients").alias("sender")).distinct(), "sender", "left_semi"
        )
        between = responses.match_keyed_between if self.kind == "keyed" else responses.match_exact_between
        # Pairs of two touched messages come from the first join alone, so no pair comes twice.
        others = partners.join(touched, "msg_key", "left_anti")
        pairs = between(mine, partners).unionByName(between(others, mine))
        return responses.with_response_seconds(pairs)

    def read(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """The live pairs as of batch ``up_to`` (default: all written batches)."""
        pairs = spark.read.parquet(f"{self.root}/pairs")
        touched = spark.read.parquet(f"{self.root}/touched")
        if up_to is not None:
            pairs = pairs.where(F.col("batch") <= up_to)
            touched = touched.where(F.col("batch") <= up_to)
        last = touched.groupBy("msg_key").agg(F.max("batch").alias("last"))
        lo = last.select(F.col("msg_key").alias("original_key"), F.col("last").alias("lo"))
        lr = last.select(F.col("msg_key").alias("response_key"), F.col("last").alias("lr"))
        live = pairs.join(lo, "original_key").join(lr, "response_key").where(F.col("batch") == F.greatest("lo", "lr"))
        return live.select(*TIMED_PAIR_COLUMNS)


class FastestResponsesSink:
    """The ``n`` fastest responses, kept as versions of a small table, one version per micro-batch.

    They are looked for among messages sent shortly before or after an answer, so the
    work of a micro-batch grows with the current table and not with its response pairs.
    ``kind`` is ``exact`` or ``keyed``.
    """

    def __init__(self, current: CurrentTableSink, root: str, kind: str = "keyed", n: int = 5):
        self.current = current
        self.root = root.rstrip("/")
        self.kind = kind
        self.n = n

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        table = VersionedTable(spark, self.root)
        if batch_id in table.committed():
            return
        find = responses.fastest_responses_keyed if self.kind == "keyed" else responses.fastest_responses_exact
        # The table is read several times; merge it from its log once.
        emails = journal_emails(self.current.read(spark, up_to=batch_id)).persist()
        try:
            table.commit(find(emails, self.n), version=batch_id)
        finally:
            emails.unpersist()

    def read(self, spark: SparkSession) -> DataFrame | None:
        """``rank`` and the timed pairs as of the last micro-batch."""
        return VersionedTable(spark, self.root).read()


def run_changes(journal_stream: DataFrame, sinks: list, checkpoint: str, query_name: str | None = None) -> None:
    """Run the changes of a journal stream through ``sinks`` until the available input is processed.

    The versions seen so far are read from the :class:`CurrentTableSink` among the
    sinks, or else kept beside the checkpoint.
    """
    own = [sink for sink in sinks if isinstance(sink, CurrentTableSink)]
    versions = own[0] if own else CurrentTableSink(f"{checkpoint.rstrip('/')}-versions")
    sinks = sinks if own else [versions, *sinks]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stored = versions.read(batch.sparkSession, up_to=batch_id - 1) if batch_id else None
        changes = version_changes(batch, stored).persist()
        try:
            for sink in sinks:
                sink.apply(changes, batch_id)
        finally:
            changes.unpersist()

    writer = journal_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer.trigger(availableNow=True).start().awaitTermination()
