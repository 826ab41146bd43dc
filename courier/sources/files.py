"""Message files: folder scans, manifests and per-file user functions.

A file listing is a DataFrame with ``path``, ``modification_time``, ``length``
and ``content`` (the columns of Spark's ``binaryFile`` source).  It can come
from a parquet snapshot of a directory (:func:`read_file_table`) or straight
from storage (:func:`read_binary_files`).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courier.operators.keys import filter_by_keys

DEFAULT_ROOT = "file:/archive"
DEFAULT_DIRS = "[1-8]"
DEFAULT_SUFFIX = ".txt"
# File contents that a task holds before it passes them on.
BATCH_BYTES = 32 * 1024 * 1024
_FOUND_FILES = "path string, uri string, length bigint, changed bigint"


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """A parquet snapshot of a file listing (path, modification_time, length, content)."""
    return spark.read.parquet(path)


def read_binary_files(spark: SparkSession, root: str, dirs: str = DEFAULT_DIRS, glob: str = "*.txt") -> DataFrame:
    """List and read files below ``root/dirs`` with Spark's ``binaryFile`` source.

    Loading the folders with ``pathGlobFilter`` (rather than a ``*.txt`` path
    glob) keeps a folder named like a file out.  The source skips zero-byte
    files and names starting with ``_`` or ``.``; use a manifest to read those.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(f"{root.rstrip('/')}/{dirs}")
        .withColumnRenamed("modificationTime", "modification_time")
    )


def message_path_pattern(root: str = DEFAULT_ROOT, dirs: str = DEFAULT_DIRS, suffix: str = DEFAULT_SUFFIX) -> str:
    """Regex for message file paths: a file directly inside one of ``dirs`` ending in ``suffix``."""
    return f"^{re.escape(root.rstrip('/'))}/{dirs}/[^/]*{re.escape(suffix)}$"


def is_message_path(path: Column, root: str = DEFAULT_ROOT, dirs: str = DEFAULT_DIRS, suffix: str = DEFAULT_SUFFIX) -> Column:
    # The prefix test is pushed to the parquet scan; the regex then runs on fewer rows.
    prefix = root.rstrip("/") + "/"
    return path.startswith(prefix) & path.rlike(message_path_pattern(root, dirs, suffix))


def scan_mail_files(
    files: DataFrame, root: str = DEFAULT_ROOT, dirs: str = DEFAULT_DIRS, suffix: str = DEFAULT_SUFFIX
) -> DataFrame:
    """Message files of an archive listing, one row per file: ``path``, ``content``.

    Selected are files directly inside a folder matching ``dirs`` whose name ends
    in ``suffix`` (case-sensitive).  Names starting with ``_`` or ``.``, names with
    spaces and empty files count; nested folders and other suffixes do not.
    """
    return files.where(is_message_path(F.col("path"), root, dirs, suffix)).select("path", "content")


def uri_to_path(uri: Column) -> Column:
    """The listing path a manifest URI names.

    ``file:///x``, ``file:/x`` and the bare absolute path ``/x`` all name
    ``file:/x``; ``%20`` stands for a space.  URIs of other stores, such as
    ``hdfs://`` and ``s3://``, stay as they are.  Other forms give null.
    """
    decoded = F.replace(uri, F.lit("%20"), F.lit(" "))
    return (
        F.when(decoded.startswith("file:///"), F.concat(F.lit("file:/"), F.substring(decoded, 9, 1 << 30)))
        .when(decoded.startswith("file:/") & ~decoded.startswith("file://"), decoded)
        .when(decoded.startswith("/") & ~decoded.startswith("//"), F.concat(F.lit("file:"), decoded))
        .when(uri.rlike("^(?!file:)[A-Za-z][A-Za-z0-9+.-]*://."), uri)
    )


def manifest_paths(manifest: DataFrame) -> DataFrame:
    """Listing paths named by a manifest, with how many manifest rows name each."""
    return (
        manifest.select(uri_to_path(F.col("uri")).alias("path"), F.col("uri"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("listings"), F.min("uri").alias("uri"))
    )


def keep_listed(listing: DataFrame, keys: DataFrame, on: list[str] | str = "path") -> DataFrame:
    """Rows of ``listing`` whose ``on`` columns appear in ``keys``, bytes moved only for those.

    See :func:`courier.operators.keys.filter_by_keys` for the checked broadcast.
    """
    return filter_by_keys(listing, keys, on, "left_semi")


class MissingFileError(RuntimeError):
    """A manifest names a file that the listing does not hold."""


def check_manifest(manifest: DataFrame, files: DataFrame) -> None:
    """Fail when any manifest URI names no file of the listing.

    Only the path column of the listing is read (column pruning), and at most
    a handful of offending URIs reach the driver for the message.
    """
    listed = manifest_paths(manifest)
    missing = listed.join(files.select("path"), "path", "left_anti")
    sample = [row.uri for row in missing.select("uri").limit(5).collect()]
    if sample:
        raise MissingFileError(f"manifest names files that do not exist, e.g. {sample}")


def fetch_manifest(manifest: DataFrame, files: DataFrame, check: bool = True) -> DataFrame:
    """Bytes of every listed file, once per file: ``path``, ``content``.

    Listed files are read whatever their name or size.  A file listed several
    times, under any spelling, appears once.  With ``check`` (the default) a URI
    naming no file fails the job before anything is returned.
    """
    if check:
        check_manifest(manifest, files)
    listed = manifest_paths(manifest).select("path")
    return keep_listed(files, listed).select("path", "content")


def storage_uri(path: str) -> str:
    """The URI by which ``pyarrow.fs`` finds a path: local paths are percent-encoded, URIs of other stores stay as they are."""
    scheme, mark, _ = path.partition("://")
    if mark and scheme != "file":
        return path
    return "file:///" + quote(path.removeprefix("file:").lstrip("/"), safe="/:@")


def _below(folder_uri: str, *names: str) -> str:
    """The URI of something below a folder; options behind a question mark stay at the end."""
    folder, mark, options = folder_uri.partition("?")
    return "/".join([folder.rstrip("/"), *(quote(name, safe="") for name in names)]) + mark + options


def deal_by_size(files: DataFrame, partitions: int) -> DataFrame:
    """``files`` in ``partitions`` tasks that each get about as many bytes, by their ``path`` and ``length``.

    Files fall into as many groups as there are tasks, and each group deals its
    files to all tasks in turn, the largest first, starting with another task each.
    """
    group = F.pmod(F.xxhash64("path"), F.lit(partitions)).cast("int")
    place = F.row_number().over(Window.partitionBy("_group").orderBy(F.desc("length"), "path"))
    dealt = files.withColumn("_group", group).withColumn("_task", F.pmod(F.col("_group") + place, F.lit(partitions)).cast("int"))
    return dealt.repartitionById(partitions, F.col("_task")).drop("_group", "_task")


def _find_files(paths: DataFrame) -> DataFrame:
    """Size and time of every file of ``paths``; one that isn't there fails the job."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        for batch in batches:
            rows = []
            for path in batch["path"]:
                if path is None:
                    raise MissingFileError("a manifest URI names no file")
                uri = storage_uri(path)
                store, inner = pafs.FileSystem.from_uri(uri)
                info = store.get_file_info(inner)
                if info.type != pafs.FileType.File:
                    raise MissingFileError(f"manifest names a file that does not exist: {path}")
                rows.append((path, uri, info.size, (info.mtime_ns or 0) // 1000))
            yield pd.DataFrame(rows, columns=["path", "uri", "length", "changed"])

    return paths.select("path").mapInPandas(find, _FOUND_FILES)


def read_found_files(found: DataFrame, partitions: int | None = None) -> DataFrame:
    """The bytes of files whose ``path``, ``uri``, ``length`` and ``changed`` are known, dealt to tasks by size.

    Output: ``path``, ``modification_time``, ``length``, ``content``, like a listing.
    """
    partitions = partitions or int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["path", "modification_time", "length", "content"])
            out["modification_time"] = pd.to_datetime(out["modification_time"].astype("int64"), unit="us", utc=True)
            return out

        for batch in batches:
            rows, held = [], 0
            for path, uri, changed in zip(batch["path"], batch["uri"], batch["changed"], strict=True):
                store, inner = pafs.FileSystem.from_uri(uri)
                with store.open_input_stream(inner) as stream:
                    content = stream.read()
                rows.append((path, changed, len(content), content))
                held += len(content)
                if held > BATCH_BYTES:
                    yield frame(rows)
                    rows, held = [], 0
            yield frame(rows)

    schema = "path string, modification_time timestamp, length bigint, content binary"
    return deal_by_size(found, partitions).mapInPandas(fetch, schema)


def read_listed_files(manifest: DataFrame, partitions: int | None = None) -> DataFrame:
    """Read the bytes of every distinct file a manifest names, on the executors.

    Files can be in any store that ``pyarrow.fs`` knows.  Their sizes are looked up
    first, so that no task gets most of the bytes; only paths and sizes are
    shuffled.  A file that cannot be read fails the task and, after Spark's
    retries, the job.
    """
    partitions = partitions or int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return read_found_files(_find_files(manifest_paths(manifest).repartition(partitions, "path")), partitions)


def list_mail_folder(
    spark: SparkSession, root: str, dirs: tuple[str, ...] = tuple("12345678"), suffix: str = DEFAULT_SUFFIX
) -> DataFrame:
    """Every file named ``*<suffix>`` directly in one of the subfolders ``dirs`` of ``root``, for :func:`read_found_files`.

    ``root`` is a local path or the URI of a folder in any store that ``pyarrow.fs``
    knows.  Each subfolder is listed by a task of its own.  Empty files and names
    that start with ``_`` or ``.`` count, which Spark's own file sources leave out; a
    subfolder that does not exist gives nothing, but one of them must.
    """
    base = storage_uri(root)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        for batch in batches:
            for name in batch["dir"]:
                store, inner = pafs.FileSystem.from_uri(_below(base, name))
                if store.get_file_info(inner).type == pafs.FileType.Directory:
                    files = [f for f in store.get_file_info(pafs.FileSelector(inner)) if f.type == pafs.FileType.File]
                    rows = [(f"{name}/{f.base_name}", _below(base, name, f.base_name), f.size, (f.mtime_ns or 0) // 1000) for f in files]
                    rows = [row for row in rows if row[0].endswith(suffix)]
                    yield pd.DataFrame([(name, None, 0, 0), *rows], columns=["path", "uri", "length", "changed"])

    folders = spark.createDataFrame([(name,) for name in dirs], "dir string").repartition(len(dirs), "dir")
    found = folders.mapInPandas(listed, _FOUND_FILES)
    if found.isEmpty():
        raise MissingFileError(f"{root} has none of the folders {', '.join(dirs)}")
    return found.where("uri is not null")


def map_files(
    files: DataFrame,
    fn: Callable[[str, bytes], tuple | dict],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``fn(path, content)`` to each whole file; one output row per file.

    The function runs on the executors over Arrow batches
    (``spark.sql.execution.arrow.maxRecordsPerBatch`` bounds their memory) and
    must return a tuple or dict matching ``schema``.
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fn(p, bytes(c) if c is not None else b"") for p, c in zip(batch["path"], batch["content"])]
            frame = pd.DataFrame.from_records(
                [r if isinstance(r, dict) else dict(zip(names, r)) for r in rows], columns=names
            )
            yield frame

    return files.select("path", "content").mapInPandas(run, out_schema)
