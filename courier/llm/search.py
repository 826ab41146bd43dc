"""Ranked lexical search over every document, by reading lists of impacts until the ranking is certain.

Documents are indexed first: how often each of the items' terms occurs in each.
Every task then takes a range of documents and sorts, for each term, the documents
by the term's share of their score, its impact.  For each item it reads its terms'
lists from the top (the NRA algorithm): what a document has been seen with is a
lower bound of its score, and what it can still get from the unread parts of the
lists gives an upper bound.  Reading ends when every document that could still be
among the best has its exact score, so equal scores are told apart as well.  The
best of all ranges are ranked in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from courier.llm.words import split_words
from courier.session import scratch_path
from courier.sources.sinks import write_table

# Terms of items that are searched for in one pass over the documents, and their bytes.
ITEM_TERMS = 200_000
ITEM_BYTES = 8 << 20
# Documents, and occurrences of terms in them, that are ranked together in a task.
RANGE_DOCS = 1 << 16
RANGE_POSTINGS = 1 << 22
# Entries of each list that are read first; every further read takes twice as many.
FIRST_READ = 256

# Letters and digits of ASCII stay, capitals as small letters; bytes beyond ASCII belong to terms; all else is a space.
_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() and not chr(byte).isupper() else byte + 32 if chr(byte).isupper() else 32
    for byte in range(256)
)
_TERM = r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
_RESULT = "item int, doc_id long, score long"


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its distinct ``terms``; rows with the same id are one item."""
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.coalesce(F.regexp_extract_all(small, F.lit(_TERM), F.lit(1)), F.array().cast("array<string>"))
    return items.groupBy("item_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(terms)))).alias("terms"))


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Items in blocks of bounded size."""
    block, terms, size = [], 0, 0
    for row in items.toLocalIterator():
        block.append(row)
        terms += len(row.terms)
        size += sum(map(len, row.terms))
        if terms > ITEM_TERMS or size > ITEM_BYTES:
            yield block
            block, terms, size = [], 0, 0
    if block:
        yield block


def index_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For each document with any term at all: ``doc_id``, its length ``n`` in terms, and which of ``terms`` it has how often.

    ``at`` has their places in ``terms``, ``tf`` the occurrences.
    """
    shared = docs.sparkSession.sparkContext.broadcast([term.encode() + b" " for term in terms])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array([b"\xff ", *shared.value], pa.large_binary())
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                words = pc.index_in(split_words(part.column(1).cast(pa.binary()).to_pylist(), _TABLE), wanted)
                words = words.fill_null(-1).to_numpy()
                ends = np.flatnonzero(words == 0)
                lengths = np.diff(ends) - 1
                hits = np.flatnonzero(words > 0)
                doc = np.searchsorted(ends, hits) - 1
                pairs, tf = np.unique(doc * len(wanted) + words[hits] - 1, return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(len(part) + 1) * len(wanted)).astype(np.int32)
                at = pa.array((pairs % len(wanted)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(lengths.astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, at),
                        pa.ListArray.from_arrays(offsets, pa.array(tf.astype(np.int64))),
                    ],
                    ["doc_id", "n", "at", "tf"],
                ).filter(pa.array(lengths > 0))

    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(index, "doc_id long, n long, at array<int>, tf array<long>")


def best_of_range(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums of impacts, and the sums, equal ones by ascending id.

    Each list has document numbers and their impacts, highest first; ``ids`` has the
    documents' ids.  Sums of 0 don't count.
    """
    lower = np.zeros(len(ids), np.int64)
    seen = np.zeros((len(lists), len(ids)), bool)
    read, step = np.zeros(len(lists), np.int64), FIRST_READ
    open_lists = np.arange(len(lists))
    while True:
        for i in open_lists:
            docs, impacts = lists[i]
            part = slice(read[i], read[i] + step)
            lower[docs[part]] += impacts[part]
            seen[i, docs[part]] = True
            read[i] = min(read[i] + step, len(docs))
        step *= 2
        # What an unread document can still get from each list.
        rest = np.array([impacts[at] if at < len(impacts) else 0 for (_, impacts), at in zip(lists, read, strict=True)], np.int64)
        least = max(1, np.partition(lower, -k)[-k]) if len(ids) > k else 1
        possible = np.flatnonzero(lower + rest.sum() >= least)
        missing = ~seen[:, possible] & (rest > 0)[:, None]
        alive = lower[possible] + rest @ missing >= least
        open_lists = np.flatnonzero(missing[:, alive].any(axis=1))
        if not len(open_lists):
            found = possible[alive]
            found = found[np.lexsort((ids[found], -lower[found]))[:k]]
            return found, lower[found]


def _rank_block(index: DataFrame, block: list[Row], terms: list[str], k: int) -> DataFrame:
    """The ``k`` best documents for every item of a block: ``item`` (its place in the block), ``doc_id`` and ``score``."""
    totals = index.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("length")).first()
    holding = index.select(F.explode("at").alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("df"))
    df = {row["at"]: row["df"] for row in holding.toLocalIterator()}
    weights = np.zeros(len(terms), np.int64)
    for at, count in df.items():
        weights[at] = math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * count + 1)))
    places = {term: i for i, term in enumerate(terms)}
    wanted = [np.array([places[term] for term in row.terms], np.int64) for row in block]
    shared = index.sparkSession.sparkContext.broadcast((weights, wanted))
    n_docs, length = totals["docs"], totals["length"]

    def rank_range(batches: list[pa.RecordBatch], weights: np.ndarray, wanted: list[np.ndarray]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table["doc_id"].combine_chunks()
        order = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        at, tf = table["at"].combine_chunks(), table["tf"].combine_chunks()
        doc = np.repeat(np.arange(len(table)), at.value_lengths().to_numpy())
        at, tf = at.flatten().to_numpy(), tf.flatten().to_numpy()
        m = 50 + (50 * table["n"].to_numpy() * n_docs) // length
        impact = weights[at] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[doc]))
        by_impact = np.lexsort((-impact, at))
        at, doc, impact = at[by_impact], doc[by_impact], impact[by_impact]
        starts = np.searchsorted(at, np.arange(len(weights) + 1))
        items, docs, scores = [], [], []
        for item, places in enumerate(wanted):
            lists = [slice(starts[i], starts[i + 1]) for i in places if starts[i] < starts[i + 1] and weights[i] > 0]
            if lists:
                found, score = best_of_range([(doc[part], impact[part]) for part in lists], order, k)
                items.append(np.full(len(found), item, np.int32))
                docs.append(found)
                scores.append(score)
        if not items:
            return pa.RecordBatch.from_pydict({"item": pa.array([], pa.int32()), "doc_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        columns = [pa.array(np.concatenate(items)), ids.take(pa.array(np.concatenate(docs))), pa.array(np.concatenate(scores))]
        return pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        held, docs, postings = [], 0, 0
        for batch in batches:
            held.append(batch)
            docs += len(batch)
            postings += len(batch.column(2).flatten())
            if docs >= RANGE_DOCS or postings >= RANGE_POSTINGS:
                yield rank_range(held, weights, wanted)
                held, docs, postings = [], 0, 0
        if held:
            yield rank_range(held, weights, wanted)

    return index.mapInArrow(rank, _RESULT)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Scores weigh rare terms more and long documents less, and
    are whole numbers.  Documents without any of an item's terms aren't listed; equal
    scores go by ascending ``doc_id``, null ids first.  A null or empty text has no
    terms.  Repeated rows of ``docs`` are documents of their own; items with the same
    id count as one that has the terms of all.  Without items or documents the result
    is empty.  Each block of items takes one pass over the texts.
    """
    spark = docs.sparkSession
    ranked = []
    for block in _blocks(item_terms(items)):
        terms = sorted({term for row in block for term in row.terms})
        index = write_table(index_terms(docs, terms), scratch_path(spark, "search-index"))
        if index.isEmpty():
            continue
        best = _rank_block(index, block, terms, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"item int, item_id {dict(items.dtypes)['item_id']}")
        ranked.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not ranked:
        return spark.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long")
    result = ranked[0]
    for more in ranked[1:]:
        result = result.unionByName(more)
    return result
