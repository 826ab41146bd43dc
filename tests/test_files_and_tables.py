"""Folder scans, manifests, per-file functions, written tables and journal upserts."""

import hashlib

import pytest
from pyspark.sql import functions as F

from courier.operators import audit
from courier.plans import archive, journal
from courier.sources import files as fs
from courier.sources.sinks import materialize_result

# A made-up archive listing for the tests.
TREE = {
    "file:/archive/1/a.txt": True,
    "file:/archive/8/b.txt": True,
    "file:/archive/1/s p.txt": True,
    "file:/archive/1/_u.txt": True,
    "file:/archive/1/.d.txt": True,
    "file:/archive/1/empty.txt": True,
    "file:/archive/1/a.cats": False,
    "file:/archive/1/B.TXT": False,
    "file:/archive/1/sub/n.txt": False,
    "file:/archive/2/d.txt/in.txt": False,
    "file:/archive/9/z.txt": False,
}


@pytest.fixture(scope="module")
def tree(spark):
    rows = [(p, bytearray(b"" if p.endswith("empty.txt") else p.encode())) for p in TREE]
    return spark.createDataFrame(rows, "path string, content binary")


def test_scan_selects_by_folder_and_name(tree):
    got = {r.path for r in fs.scan_mail_files(tree).collect()}
    assert got == {p for p, keep in TREE.items() if keep}


def test_manifest_spellings_read_once(spark, tree):
    manifest = spark.createDataFrame(
        [("file:///archive/1/a.txt",), ("file:/archive/1/a.txt",), ("/archive/1/a.txt",),
         ("file:///archive/1/s%20p.txt",), ("/archive/1/B.TXT",), ("file:///archive/1/empty.txt",)],
        "uri string",
    )
    got = {r.path: bytes(r.content) for r in fs.fetch_manifest(manifest, tree).collect()}
    assert set(got) == {"file:/archive/1/a.txt", "file:/archive/1/s p.txt", "file:/archive/1/B.TXT",
                        "file:/archive/1/empty.txt"}
    assert got["file:/archive/1/empty.txt"] == b""
    cover = {r.path: (r.listed, r.scanned, r.listings) for r in audit.manifest_coverage(manifest, tree).collect()}
    assert cover["file:/archive/1/a.txt"] == (True, True, 3)
    assert cover["file:/archive/1/B.TXT"] == (True, False, 1)
    assert cover["file:/archive/8/b.txt"] == (False, True, 0)


def test_manifest_naming_no_file_fails(spark, tree):
    manifest = spark.createDataFrame([("file:///archive/1/a.txt",), ("/archive/3/missing.txt",)], "uri string")
    with pytest.raises(fs.MissingFileError):
        fs.fetch_manifest(manifest, tree)


def test_map_files_runs_the_function_on_every_file(spark, small_dir):
    files = fs.scan_mail_files(spark.read.parquet(f"{small_dir}/mail_files.parquet"))

    def digest(path, content):
        return (path, hashlib.sha256(content).hexdigest())

    got = {r.path: r.sha for r in fs.map_files(files, digest, "path string, sha string").collect()}
    want = {r.path: hashlib.sha256(bytes(r.content)).hexdigest() for r in files.collect()}
    assert got == want


def test_materialize_round_trip_and_rewrite(spark, out_dir):
    rows = [("k1", None, "a", [], "", 1), ("k2", "<x>", "b", ["c", "d"], None, 2), ("k3", "<y>", "c", ["é"], "Ωmega " * 900, 3)]
    df = spark.createDataFrame(rows, "msg_key string, email_id string, sender string, recipients array<string>, subject string, sent_ts bigint")
    back = materialize_result(df, f"{out_dir}/t")
    assert sorted(back.collect()) == sorted(df.collect()) and back.schema == df.schema
    again = materialize_result(df.limit(1), f"{out_dir}/t")
    assert again.count() == 1


def test_ingest_manifest_job(spark, small_dir, out_dir):
    files = spark.read.parquet(f"{small_dir}/mail_files.parquet")
    manifest = spark.read.parquet(f"{small_dir}/mail_manifest.parquet")
    result = archive.ingest_mail_manifest(manifest, files, out_dir)
    listed = fs.fetch_manifest(manifest, files).select("path")
    keys = result.emails.select(F.col("msg_key").alias("path")).unionByName(result.quarantine.select("path"))
    assert sorted(keys.collect()) == sorted(listed.collect())


def test_read_listed_files_from_storage(spark, out_dir):
    import os

    folder = os.path.join(out_dir, "archive", "1")
    os.makedirs(folder)
    # Made-up files, one with bytes that are not valid UTF-8 on purpose.
    names = {"a.txt": b"From: a@example.com\n\nbody\n", "s p.txt": b"", "_u.txt": b"\xff\xfe"}
    for name, data in names.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    root = os.path.join(out_dir, "archive")
    uris = [f"file://{root}/1/a.txt", f"file:{root}/1/a.txt", f"{root}/1/s%20p.txt", f"file://{root}/1/_u.txt"]
    manifest = spark.createDataFrame([(u,) for u in uris], "uri string")
    got = {r.path: (bytes(r.content), r.length) for r in fs.read_listed_files(manifest, 2).collect()}
    assert got == {f"file:{root}/1/{n}": (d, len(d)) for n, d in names.items()}
    missing = spark.createDataFrame([(f"{root}/1/none.txt",)], "uri string")
    with pytest.raises(Exception, match="does not exist"):
        fs.read_listed_files(missing).collect()


def test_uris_of_other_stores_stay_as_they_are(spark):
    uris = ["hdfs://name:9000/mail/1/a%20b.txt", "s3://bucket/1/a.txt?region=eu-west-1", "/x/a%20b.txt", "file:///x/c", "1/a.txt"]
    table = spark.createDataFrame([(uri,) for uri in uris], "uri string")
    paths = [row.path for row in table.select(fs.uri_to_path(F.col("uri")).alias("path")).collect()]
    assert paths == [*uris[:2], "file:/x/a b.txt", "file:/x/c", None]
    assert [fs.storage_uri(path) for path in paths[:4]] == [*uris[:2], "file:///x/a%20b.txt", "file:///x/c"]
    assert fs._below("s3://bucket/mail/?region=eu-west-1", "1", "a%20 b.txt") == "s3://bucket/mail/1/a%2520%20b.txt?region=eu-west-1"
    # An in-memory store that pyarrow.fs knows; it is empty, so the file is looked for there and missed.
    with pytest.raises(Exception, match="does not exist: mock:///1/a.txt"):
        fs.read_listed_files(spark.createDataFrame([("mock:///1/a.txt",)], "uri string")).collect()


def test_files_are_dealt_by_size(spark):
    rows = [(f"file:/x/{i}", (1 << 40 if i % 100 == 0 else 1000) + i) for i in range(1600)]
    dealt = fs.deal_by_size(spark.createDataFrame(rows, "path string, length bigint"), 8)
    sizes = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.sum("length").alias("size"), F.count("*").alias("n")).collect()
    assert len(sizes) == 8 and sum(row.n for row in sizes) == 1600
    assert max(row["size"] for row in sizes) < sum(length for _, length in rows) / 3


def test_listed_names_are_taken_literally(spark, out_dir):
    import os

    os.makedirs(f"{out_dir}/a b/3")
    for name in ("x%20y.txt", "x y.txt", "_é?.txt", "no.TXT"):
        with open(f"{out_dir}/a b/3/{name}", "w") as file:
            file.write(name)
    got = fs.read_found_files(fs.list_mail_folder(spark, f"{out_dir}/a b"), 2).collect()
    assert {row.path: bytes(row.content).decode() for row in got} == {f"3/{n}": n for n in ("x%20y.txt", "x y.txt", "_é?.txt")}
    with pytest.raises(fs.MissingFileError):
        fs.list_mail_folder(spark, f"{out_dir}/a b/3")


def test_binary_file_scan_of_a_folder_tree(spark, out_dir):
    import os

    # A made-up archive on disk.
    layout = {"1/a.txt": b"x", "8/b.txt": b"y", "1/s p.txt": b"z", "1/a.cats": b"c", "1/B.TXT": b"u",
              "1/sub/n.txt": b"n", "2/d.txt/in.txt": b"i", "9/z.txt": b"9"}
    for rel, data in layout.items():
        path = os.path.join(out_dir, "archive", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    root = f"file:{out_dir}/archive"
    listing = fs.read_binary_files(spark, root)
    got = {r.path for r in fs.scan_mail_files(listing, root=root).collect()}
    assert got == {f"{root}/1/a.txt", f"{root}/8/b.txt", f"{root}/1/s p.txt"}


def test_partition_check_catches_lost_repeated_and_stray_files(spark):
    from courier.plans.archive import IngestCheckError, check_partition
    from courier.schema import EMAIL_SCHEMA

    selected = spark.createDataFrame([("p1",), ("p2",), ("p3",)], "path string")
    quarantine = spark.createDataFrame([("p3", "bad_date")], "path string, reason string")

    def emails(*keys):
        return spark.createDataFrame([(k, None, "a", ["b"], "s", 1) for k in keys], EMAIL_SCHEMA)

    check_partition(selected, emails("p1", "p2"), quarantine)
    for bad in (emails("p1"), emails("p1", "p2", "p2"), emails("p1", "p2", "p9"), emails("p1", "p2", "p3")):
        with pytest.raises(IngestCheckError):
            check_partition(selected, bad, quarantine)


def test_filter_by_keys_broadcasts_only_within_limits(spark):
    from courier.operators.keys import filter_by_keys

    df = spark.createDataFrame([(f"k{i}", i) for i in range(50)] + [(None, 99)], "k string, x int")
    keys = spark.createDataFrame([("k1",), ("k7",), ("k7",), ("zz",), (None,)], "k string")

    def run(**limits):
        semi = filter_by_keys(df, keys, "k", **limits)
        anti = filter_by_keys(df, keys, "k", "left_anti", **limits)
        plan = semi._jdf.queryExecution().executedPlan().toString()
        return sorted(r.x for r in semi.collect()), sorted(r.x for r in anti.collect()), "Broadcast" in plan

    small = run()
    assert small[:2] == ([1, 7], sorted(set(range(50)) - {1, 7}) + [99]) and small[2]
    for limits in ({"limit": 2}, {"byte_limit": 5}):
        got = run(**limits)
        assert got[:2] == small[:2] and not got[2]
