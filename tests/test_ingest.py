"""Message-file parsing: the Spark operators against a plain-Python reading of the rules."""

import collections

import pytest
from pyspark.sql import functions as F

from courier.operators import ingest
from courier.plans import archive
from courier.sources.files import scan_mail_files

from . import plain_parser as plain


def _files(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/mail_files.parquet")


def _expected(spark, tables_dir):
    rows = _files(spark, tables_dir).select("path", "content").collect()
    return {r.path: plain.parse(r.path, r.content) for r in rows if plain.is_message_path(r.path)}


@pytest.fixture(scope="module")
def cases(spark, table_dirs):
    out = []
    for d in table_dirs:
        raw = ingest.decode_text(scan_mail_files(_files(spark, d)))
        out.append((d, raw, _expected(spark, d)))
    return out


def test_scan_selects_message_files(cases, spark):
    for d, raw, expected in cases:
        assert {r.msg_key for r in raw.select("msg_key").collect()} == set(expected)


def test_decode_text(cases):
    for d, raw, expected in cases:
        got = {r.msg_key: r.text for r in raw.collect()}
        assert got == {k: v["text"] for k, v in expected.items()}


def test_extract_headers(cases):
    cols = ["email_id", "from_hdr", "to_hdr", "cc_hdr", "bcc_hdr", "date_hdr"]
    for d, raw, expected in cases:
        for r in ingest.extract_headers(raw).collect():
            e = expected[r.msg_key]
            assert [r[c] for c in cols] == [e[c] for c in cols], r.msg_key
            assert r.subject == e["subject_raw"], r.msg_key


def test_sender_recipients_subject_date(cases):
    for d, raw, expected in cases:
        headers = ingest.read_headers(raw)
        parsed = {
            r.msg_key: r
            for r in headers.select(
                "msg_key",
                ingest.sender_column().alias("sender"),
                ingest.recipients_column().alias("recipients"),
                F.col("subject"),
            )
            .join(ingest.decode_subject(headers).withColumnRenamed("subject", "decoded"), "msg_key")
            .join(ingest.parse_sent_time(headers), "msg_key")
            .collect()
        }
        for key, e in expected.items():
            r = parsed[key]
            assert r.sender == e["sender"], key
            assert list(r.recipients) == e["recipients"], key
            assert r.decoded == e["subject"], key
            assert r.sent_ts == e["sent_ts"], key


def test_parse_emails_and_quarantine_partition_the_files(spark, table_dirs, out_dir):
    for i, d in enumerate(table_dirs):
        expected = _expected(spark, d)
        result = archive.ingest_mail_archive(_files(spark, d), f"{out_dir}/{i}")
        kept = {r.msg_key: r for r in result.emails.collect()}
        quarantined = {r.path: r.reason for r in result.quarantine.collect()}
        assert set(kept) | set(quarantined) == set(expected)
        assert not set(kept) & set(quarantined)
        for key, e in expected.items():
            if e["sender"] is None:
                assert quarantined[key] == "bad_sender"
            elif e["sent_ts"] is None:
                assert quarantined[key] == "bad_date"
            else:
                r = kept[key]
                assert (r.email_id, r.sender, list(r.recipients), r.subject, r.sent_ts) == (
                    e["email_id"], e["sender"], e["recipients"], e["subject"], e["sent_ts"]
                )


def test_session_time_zone_does_not_matter(spark, small_dir):
    raw = ingest.decode_text(scan_mail_files(_files(spark, small_dir)))
    before = sorted(ingest.parse_sent_time(ingest.read_headers(raw)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(ingest.parse_sent_time(ingest.read_headers(raw)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_archive_mail_class_counts(spark, table_dirs, out_dir):
    for i, d in enumerate(table_dirs):
        want = collections.Counter()
        for e in _expected(spark, d).values():
            if e["sender"] is not None and e["sent_ts"] is not None:
                n = len(e["recipients"])
                want["none" if n == 0 else "direct" if n == 1 else "broadcast"] += 1
        got = archive.archive_mail_class_counts(_files(spark, d), f"{out_dir}/{i}").collect()
        assert {r["class"]: r.messages for r in got} == dict(want)
