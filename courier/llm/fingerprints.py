"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph hashes to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, every part modulo a power of two.  Paragraphs can
therefore be added to or taken from a fingerprint without reading the rest, and
their order does not matter.

A vector has two parts.  The exact part, four random 64-bit numbers from the
paragraph's SHA-256, tells different documents apart.  The likeness part has 256
counters of 32 bits: each run of three words in the paragraph adds +1 or -1 to
each of them, by a hash of the run.  Such counters keep distances, so two
fingerprints tell what share of their word runs two documents have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.exact_ids import map_with_exact_ids

EXACT = 4
COUNTERS = 256
_SALTS = np.random.default_rng(7).integers(0, 1 << 64, size=COUNTERS // 64, dtype=np.uint64)


class Fingerprint:
    """A sum of paragraph vectors."""

    def __init__(self, exact: np.ndarray, counters: np.ndarray):
        self.exact, self.counters = exact, counters

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.counters + other.counters)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.counters - other.counters)

    def __str__(self) -> str:
        return base64.b64encode(self.exact.astype("<u8").tobytes() + self.counters.astype("<i4").tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """The share of word runs in common, from 0 to 1; exactly 1 for equal fingerprints."""
        if (self.exact == other.exact).all():
            return 1.0
        a, b = self.counters.astype(np.float64), other.counters.astype(np.float64)
        size = a @ a + b @ b
        return float(np.clip(2 * (a @ b) / size, 0, 1)) if size else 0.0


def _mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit depending on all of theirs (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def fingerprint(text: str) -> Fingerprint:
    """The fingerprint of a text whose paragraphs end at line feeds."""
    from xxhash import xxh3_64_intdigest as digest

    exact = np.zeros(EXACT, dtype=np.uint64)
    # Two zeros stand before, between and after paragraphs, so no run of three mixes words of two of them.
    words = [0, 0]
    for paragraph in text.split("\n"):
        exact += np.frombuffer(hashlib.sha256(paragraph.encode()).digest(), dtype="<u8")
        words += map(digest, paragraph.split())
        words += (0, 0)
    hashed = np.array(words, dtype=np.uint64)
    runs = _mixed(_mixed(_mixed(hashed[:-2]) + hashed[1:-1]) + hashed[2:])
    # Blank lines have no words, so what stands around them says nothing about the text.
    runs = runs[(hashed[:-2] | hashed[1:-1] | hashed[2:]) != 0]
    ones = np.zeros(COUNTERS, dtype=np.int64)
    for low in range(0, len(runs), 4080):
        part = runs[low : low + 4080]
        bits = np.unpackbits(_mixed(part[:, None] ^ _SALTS).view(np.uint8), axis=1)
        full = len(bits) // 255 * 255
        # Sums of 255 bits fit a byte, which is by far the fastest way to add them up.
        ones += bits[:full].reshape(-1, 255, COUNTERS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[full:].sum(axis=0, dtype=np.uint8)
    return Fingerprint(exact, (2 * ones - len(runs)).astype(np.int32))


def replace_end(text: str, old: Fingerprint, keep: int, end: str) -> Fingerprint:
    """The fingerprint of ``text[:keep] + end``, from that of ``text`` and the paragraphs that change."""
    start = text.rfind("\n", 0, keep) + 1
    return old - fingerprint(text[start:]) + fingerprint(text[start:keep] + end)


def with_successors(docs: DataFrame, parts: int) -> DataFrame:
    """Rows of ``docs`` dealt into parts of consecutive ids, each part ending with the row that follows it.

    The order is by descending ``doc_id``, null last, then by a hash of the text;
    after the last row comes the first.  Adds ``part``, ``tie`` and ``guest``
    (true for the row that only follows).  Part borders are quantiles of the ids,
    so no row but those at the borders is moved twice.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("tie"))
    shares = [i / parts for i in range(1, parts)]
    borders = sorted({float(x) for x in ids.where("doc_id is not null").approxQuantile("doc_id", shares, 0.1 / parts)}) if shares else []

    @F.pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(len(borders) + 1 - np.searchsorted(borders, doc_id.fillna(-np.inf).to_numpy(dtype=float), side="right")).where(
            doc_id.notna().to_numpy(), len(borders) + 2
        )

    # One row per part: its first document, which also follows the part before it.
    order = F.struct(F.col("doc_id").isNotNull(), "doc_id", F.negative(F.col("tie")))
    firsts = ids.withColumn("part", part_of("doc_id")).groupBy("part").agg(F.max_by(F.struct("doc_id", "tie"), order).alias("first"))
    heads = sorted(firsts.collect(), key=lambda row: row.part)
    follows = [(row.first.doc_id, row.first.tie, heads[i - 1].part) for i, row in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(follows, "first_id bigint, first_tie bigint, before int")
    rows = docs.withColumn("tie", F.xxhash64("text")).withColumn("part", part_of("doc_id"))
    joined = rows.join(
        F.broadcast(guests), rows.doc_id.eqNullSafe(guests.first_id) & (rows.tie == guests.first_tie), "left"
    ).drop("first_id", "first_tie")
    places = F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")))
    return joined.withColumn("place", F.explode(F.filter(places, lambda x: x["part"].isNotNull()))).select(
        *docs.columns, "tie", "place.part", "place.guest"
    )


def compare_with_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every document and an edited text of it, and say how alike they are.

    The edited text is the document with its last third replaced by as much of
    the beginning of the next document, by descending ``doc_id``; after the last
    comes the first.  Its fingerprint is worked out from the changed paragraphs.

    Needs ``doc_id`` and ``text``; others are ignored.  A null text counts as
    empty; rows without an id come last, rows that share one are ordered by a hash
    of their text; a single row follows itself; an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed = with_successors(texts, parts)
    ordered = placed.repartition("part").sortWithinPartitions("part", "guest", F.col("doc_id").desc_nulls_last(), "tie")
    schema = (
        "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None  # the row whose successor is still to come
        for batch in batches:
            out = []
            for doc_id, text, part, guest in zip(batch["doc_id"], batch["text"], batch["part"], batch["guest"]):
                own = fingerprint(text)
                if before is not None and before[2] == part:
                    old_id, old_text, _, old = before
                    cut = len(old_text) // 3
                    keep, end = len(old_text) - cut, text[:cut]
                    edited = replace_end(old_text, old, keep, end)
                    digest = hashlib.sha256((old_text[:keep] + end).encode()).hexdigest()
                    likeness = old.likeness(edited), old.likeness(own)
                    out.append((old_id, len(old_text), digest, str(old), str(edited), *likeness))
                before = None if guest else (doc_id, text, part, own)
            yield pd.DataFrame(out, columns=["doc_id", *(c.split()[0] for c in schema.split(", "))])

    return map_with_exact_ids(ordered.select("doc_id", "text", "part", "guest"), compare, "doc_id", schema)
