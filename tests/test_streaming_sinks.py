"""The streaming sinks, driven with hand-made change batches and with a real stream of journal files."""

import pytest
from pyspark.sql import functions as F

from courier.plans.journal import merge_latest
from courier.streaming.journal import CHANGE_DDL, CountViewSink, CurrentTableSink, run_changes, version_changes


def _changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE_DDL)


def test_current_table_with_snapshots(spark, out_dir):
    sink = CurrentTableSink(f"{out_dir}/current", snapshot_every=2)
    batches = [
        [(1, "k1", None, "m", "a", ["b"], "s", 10, 1), (1, "k2", None, "m", "a", [], None, 11, 1)],
        [(-1, "k1", None, "m", "a", ["b"], "s", 10, 1), (1, "k1", None, "m", "a", ["c"], "t", 10, 5)],
        [(1, "k3", None, "m", None, ["d"], "u", None, 2)],
        [(-1, "k2", None, "m", "a", [], None, 11, 1), (1, "k2", None, "m", "z", ["y"], "v", 12, 9)],
        [(1, "k4", None, "m", "q", ["r"], "w", 13, 3)],
    ]
    for batch_id, rows in enumerate(batches):
        sink.apply(_changes(spark, rows), batch_id)
    # Replaying a batch changes nothing.
    sink.apply(_changes(spark, batches[3]), 3)
    got = {r.msg_key: (r.sender, list(r.recipients), r.subject) for r in sink.read(spark).collect()}
    assert got == {"k1": ("a", ["c"], "t"), "k2": ("z", ["y"], "v"), "k3": (None, ["d"], "u"), "k4": ("q", ["r"], "w")}
    as_of_2 = {r.msg_key: r.subject for r in sink.read(spark, up_to=2).collect()}
    assert as_of_2 == {"k1": "t", "k2": None, "k3": "u"}


def test_latest_version_stream_equals_batch_merge(spark, small_dir, out_dir):
    log = spark.read.parquet(f"{small_dir}/message_log.parquet")
    # Deliver the journal as files in two halves, newest half first, so old rows arrive late.
    late_first = log.where(F.col("ingest_ts") >= F.lit("2020-06-01").cast("timestamp"))
    early = log.where(F.col("ingest_ts") < F.lit("2020-06-01").cast("timestamp"))
    inbox = f"{out_dir}/inbox"
    late_first.write.parquet(f"{inbox}/part-0")
    sink = CurrentTableSink(f"{out_dir}/current", snapshot_every=1)

    def run():
        stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(inbox)
        run_changes(stream, [sink], f"{out_dir}/checkpoint")

    run()
    early.write.parquet(f"{inbox}/part-1")
    run()
    got = sorted(sink.read(spark).collect())
    want = sorted(merge_latest(None, log).collect())
    assert got == want


def test_stream_jobs_equal_batch_answers(spark, small_dir, out_dir):
    from courier.operators import responses, traffic
    from courier.sources.journal import emails_from_journal
    from courier.streaming import jobs

    log = spark.read.parquet(f"{small_dir}/message_log.parquet")
    inbox = f"{out_dir}/inbox"
    log.write.parquet(f"{inbox}/part-0")

    def stream():
        return spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{inbox}/part-0")

    emails = emails_from_journal(log)
    counts = jobs.stream_count_view(spark, stream(), "direct_counts", f"{out_dir}/views", f"{out_dir}/cp1")
    assert sorted(counts.collect()) == sorted(traffic.direct_counts(emails).collect())
    top = jobs.top_from_counts(counts, "recipient", "direct_count", 3)
    assert sorted(top.collect()) == sorted(traffic.top_direct_recipients(emails, 3).collect())
    pairs = jobs.stream_pairs(spark, stream(), "keyed", f"{out_dir}/pairs", f"{out_dir}/cp2")
    assert sorted(pairs.collect()) == sorted(responses.keyed_response_times(emails).collect())
    current = jobs.stream_current_table(stream(), f"{out_dir}/current", f"{out_dir}/cp3")
    assert sorted(current.read(spark).collect()) == sorted(merge_latest(None, log).collect())


def test_pairs_of_a_batch_merge_the_table_once(spark, out_dir, monkeypatch):
    from courier.streaming.journal import PairLogSink

    current, kept = CurrentTableSink(f"{out_dir}/current"), []
    pairs = PairLogSink(current, f"{out_dir}/pairs", "exact")
    touching = pairs._pairs_touching
    monkeypatch.setattr(pairs, "_pairs_touching", lambda emails, touched: kept.append(emails.is_cached) or touching(emails, touched))
    # Made-up messages: b answers a.
    batch = _changes(spark, [(1, "o", None, "m", "a", ["b"], "plan", 0, 1), (1, "r", None, "m", "b", ["a"], "Re: plan", 10, 1)])
    for sink in (current, pairs):
        sink.apply(batch, 0)
    assert kept == [True]
    assert [(r.original_key, r.response_key) for r in pairs.read(spark).collect()] == [("o", "r")]


def test_two_versions_in_one_batch_and_a_later_correction(spark, out_dir):
    # Made-up messages: the first batch has a version without a send time and a newer one with it.
    schema = "msg_key string, email_id string, mailbox string, sender string, recipients array<string>, subject string, sent_ts bigint, ingest_ts timestamp"
    at = lambda second: F.timestamp_seconds(F.lit(second))
    row = lambda to, sent, second: spark.createDataFrame([("k", None, "m", "a", [to], "s", sent)], schema.rpartition(",")[0]).withColumn("ingest_ts", at(second))
    row("b", None, 1).unionByName(row("b", 100, 2)).coalesce(1).write.parquet(f"{out_dir}/inbox/0")
    view = CountViewSink(spark, "direct_counts", f"{out_dir}/view")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{out_dir}/inbox")
        run_changes(stream, [view], f"{out_dir}/checkpoint")

    run()
    assert [tuple(r) for r in view.read().collect()] == [("b", 1)]
    row("c", 100, 3).write.parquet(f"{out_dir}/inbox/1")
    run()
    assert [tuple(r) for r in view.read().collect()] == [("c", 1)]


def test_changes_run_without_python(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/message_log.parquet")
    plan = version_changes(log, log)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


@pytest.mark.parametrize("kind", ["exact", "keyed"])
def test_fastest_responses_follow_corrections_without_a_pair_log(spark, out_dir, kind):
    from courier.streaming.journal import FastestResponsesSink

    current = CurrentTableSink(f"{out_dir}/current", snapshot_every=2)
    fastest = FastestResponsesSink(current, f"{out_dir}/fastest", kind, n=2)
    # Made-up messages: b answers a after 10, 20 and 3000 seconds; the fastest answer turns out to be to someone else.
    o = (1, "o", None, "m", "a", ["b"], "plan", 0, 1)
    r1, r2, r3 = ((1, key, None, "m", "b", ["a"], "Re: plan", sent, 1) for key, sent in (("r1", 10), ("r2", 20), ("r3", 3000)))
    batches = [[o, r1, r3], [r2], [(-1, *r1[1:]), (1, "r1", None, "m", "b", ["c"], "Re: plan", 10, 2)]]
    seen = []
    for batch_id, rows in enumerate(batches):
        for sink in (current, fastest):
            sink.apply(_changes(spark, rows), batch_id)
        seen.append([(r["rank"], r.response_key, r.response_seconds) for r in fastest.read(spark).orderBy("rank").collect()])
    assert seen == [[(1, "r1", 10), (2, "r3", 3000)], [(1, "r1", 10), (2, "r2", 20)], [(1, "r2", 20), (2, "r3", 3000)]]
