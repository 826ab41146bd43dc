"""Merging stored copies from two email tables."""

from courier.operators.mailboxes import consolidate
from courier.schema import EMAIL_SCHEMA


def test_copies_become_one_email(spark):
    # Made-up messages: <1> is stored three times, once with another subject; two have no id.
    archive = [("f1", "<1>", "a", ["b"], "s", 1), ("f2", None, "a", ["b"], "s", 1), ("f3", "", "a", [], None, 2)]
    journal = [("k2", "<1>", "a", ["b"], "t", 1), ("k1", "<1>", "a", ["b"], "s", 1), ("k3", "<2>", "c", ["d", "b"], None, 3)]
    tables = [spark.createDataFrame(rows, EMAIL_SCHEMA) for rows in (archive, journal)]
    got = {(r.source, r.msg_key): (r.archive_copies, r.journal_copies, r.consistent) for r in consolidate(*tables).collect()}
    assert got == {
        ("journal", "k1"): (1, 2, False),
        ("archive", "f2"): (1, 0, True),
        ("archive", "f3"): (1, 0, True),
        ("journal", "k3"): (0, 1, True),
    }
