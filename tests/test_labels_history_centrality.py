"""Category labels, the stored journal history and centrality, on small made-up tables."""

import datetime
import random

import numpy as np
from pyspark.sql import functions as F

from courier.operators.centrality import correspondent_pagerank
from courier.plans import archive, history, journal
from courier.schema import EMAIL_SCHEMA

from .conftest import bag


def test_labels_and_their_quarantine(spark, out_dir):
    # Made-up label files, some unusable on purpose.
    files = {
        "1/a.txt": b"From: a@example.com\n\n", "1/a.cats": b"1,2,3\r\n 1 , 2 ,4\n\n \t\n1,2\n3,1,1234567890\n003,1,0\n",
        "1/b.cats": b"1,1,1\n1,x,1\n", "2/c.txt": b"", "2/c.cats": b"", "2/d.cats": b"", "9/e.txt": b"", "9/e.cats": b"1,1,1",
        "1/f.TXT": b"", "1/f.cats": b"1,1,1", "1/x y.txt": b"", "1/x y.cats": "1,1,1\n1,1,١".encode(), "1/sub/a.cats": b"1,1,1",
    }
    rows = [(f"file:/archive/{name}", data) for name, data in files.items()]
    found = archive.ingest_mail_categories(spark.createDataFrame(rows, "path string, content binary"), out_dir)
    assert bag(found.labels.collect()) == bag(
        [("file:/archive/1/a.txt", 1, 2, 7), ("file:/archive/1/a.txt", 3, 1, 0), ("file:/archive/1/x y.txt", 1, 1, 1)]
    )
    assert bag(found.quarantine.collect()) == bag(
        [("file:/archive/1/a.cats", 5, "bad_line"), ("file:/archive/1/a.cats", 6, "bad_line"), ("file:/archive/1/x y.cats", 2, "bad_line")]
        + [(f"file:/archive/{name}.cats", None, "no_message") for name in ("1/b", "2/d", "1/f")]
    )


def test_history_takes_late_and_repeated_batches(spark, out_dir, monkeypatch):
    monkeypatch.setattr(history, "SNAPSHOT_EVERY", 3)
    rng = random.Random(1)
    start = datetime.datetime(2020, 1, 1)
    times = [(f"k{i % 7}", i) for i in range(30)]
    rows = [(key, None, "m", None if i % 5 == 0 else "s", ["b", "a", "b"], f"s{i}", i, start + datetime.timedelta(days=i)) for key, i in times]
    rng.shuffle(rows)
    schema = "msg_key string, email_id string, mailbox string, sender string, recipients array<string>, subject string, sent_ts long, ingest_ts timestamp"
    batches = [spark.createDataFrame(part, schema) for part in (rows[:12], rows[12:14], rows[:12], rows[14:] + rows[14:16])]
    table = history.HistoryTable(spark, out_dir)
    assert table.read() is None
    for number, batch in enumerate(batches):
        table.merge(batch, number)
    table.merge(batches[0], 2)
    whole = bag(journal.merge_history(None, spark.createDataFrame(rows, schema)).collect())
    assert bag(table.read().collect()) == whole and table.snapshots.latest_version() == 2
    # A batch writes the histories of its own messages only.
    keys = {row[0] for row in rows[12:14]}
    assert {row.msg_key for row in table.batches.read(1).select("msg_key").collect()} == keys and len(keys) < 7


def test_history_deals_whole_rows_once_and_reads_them_back_in_place(spark, out_dir):
    schema = "msg_key string, email_id string, mailbox string, sender string, recipients array<string>, subject string, sent_ts long, ingest_ts timestamp"
    times = [(f"k{i % 7}", datetime.datetime(2020, 1, 1 + i)) for i in range(20)]
    rows = spark.createDataFrame([(key, None, "m", "s", ["b"], "x", 1, time) for key, time in times], schema)

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert exchanges(journal.merge_history(None, rows)) == 1
    table = history.HistoryTable(spark, out_dir)
    table.merge(rows.where("msg_key < 'k4'"))
    table.merge(rows.where("msg_key > 'k2'"))
    read = table.read()
    # Only keys are dealt out, and no row is sorted to find its message's latest history.
    assert "Window" not in read._jdf.queryExecution().executedPlan().toString()
    assert bag(read.where("msg_key > 'k3'").collect()) == bag(journal.merge_history(None, rows.where("msg_key > 'k3'")).collect())
    assert read.count() == 20


def test_centrality_equals_a_dense_solution(spark):
    rng = random.Random(2)
    people = [f"p{i}" for i in range(25)]
    rows = [(f"k{i}", None, rng.choice(people[:18]), rng.sample(people, rng.randint(0, 4)), "s", i) for i in range(150)]
    rows.append(("k", None, "alone", [], None, 1))
    got = {row.address: row.score for row in correspondent_pagerank(spark.createDataFrame(rows, EMAIL_SCHEMA)).collect()}
    names = sorted({row[2] for row in rows} | {a for row in rows for a in row[3]})
    place = {name: i for i, name in enumerate(names)}
    sent = np.zeros((len(names), len(names)))
    for row in rows:
        for address in row[3]:
            sent[place[address], place[row[2]]] += 1
    total = sent.sum(axis=0)
    passed = np.where(total > 0, sent / np.maximum(total, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    assert got.keys() == place.keys() and all(abs(got[name] / exact[place[name]] - 1) < 0.01 for name in names)
    assert correspondent_pagerank(spark.createDataFrame([], EMAIL_SCHEMA)).select(F.sum("score")).first()[0] is None
