"""The journal's history as a stored table, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.operators.keys import filter_by_keys
from courier.plans.journal import merge_history
from courier.sources.versioned import VersionedTable

# Batches after which the whole history is written anew, so that reading stays cheap.
SNAPSHOT_EVERY = 16


class HistoryTable:
    """Every version of each stored message with the time it was current.

    A batch writes the histories of its own messages and leaves all others alone;
    reading takes each message's history from the last batch that had it.  Batches may
    come in any order, and more than once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.batches = VersionedTable(spark, f"{root.rstrip('/')}/batches")
        self.snapshots = VersionedTable(spark, f"{root.rstrip('/')}/snapshots")

    def _since_snapshot(self) -> tuple[int | None, list[int]]:
        """The number of the last snapshot and those of the batches written after it."""
        last = self.snapshots.latest_version()
        return last, [number for number in self.batches.committed() if last is None or number > last]

    def read(self) -> DataFrame | None:
        """The whole history, or None before the first batch."""
        last, numbers = self._since_snapshot()
        changed = None
        for number in numbers:
            batch = self.batches.read(number).withColumn("_batch", F.lit(number))
            changed = batch if changed is None else changed.unionByName(batch)
        if len(numbers) > 1:
            # Few messages come in several batches: find their older histories by the keys alone and leave those out.
            batches = changed.groupBy("msg_key").agg(F.sort_array(F.collect_set("_batch")).alias("b")).where(F.size("b") > 1)
            older = batches.select("msg_key", F.explode(F.slice("b", F.lit(1), F.size("b") - 1)).alias("_batch"))
            changed = filter_by_keys(changed, older, ["msg_key", "_batch"], "left_anti")
        changed = None if changed is None else changed.drop("_batch")
        base = None if last is None else self.snapshots.read(last)
        if base is None or changed is None:
            return changed if base is None else base
        return filter_by_keys(base, changed, "msg_key", "left_anti").unionByName(changed)

    def merge(self, batch: DataFrame, number: int | None = None) -> None:
        """Add journal rows.  A ``number`` that has been merged before is left as it is."""
        history = self.read()
        touched = None if history is None else filter_by_keys(history, batch.select("msg_key"), "msg_key")
        self.batches.commit(merge_history(touched, batch), number)
        if len(self._since_snapshot()[1]) >= SNAPSHOT_EVERY:
            self.snapshots.commit(self.read(), self.batches.latest_version())
