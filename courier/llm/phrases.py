"""Collocations: phrases whose words stand together more often than apart, by Toivonen's sampling algorithm.

A phrase can only be frequent if the two phrases one word shorter inside it
are.  A sample of the documents, mined with a lowered threshold, proposes
frequent phrases.  A pass over all documents then counts the proposed phrases
exactly, and with them their negative border: phrases that were not proposed
although both their parts were.  A border phrase that turns out frequent was
missed by the sample, so longer phrases may have been missed too; further passes
count what it opens up, until the border holds.  The result is exact whatever the
sample was.

What has been proposed is sent to the tasks as a bit map of hashes, whose size
does not depend on the data.  Where two hashes fall on one bit, phrases are
counted that need not have been, and nothing else changes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courier.llm.memory import releasing
from courier.llm.words import END, split_words
from courier.session import scratch_path
from courier.sources.sinks import write_table

LONGEST = 4
LEAST = 30
SAMPLE = 0.125
SAMPLE_LEAST = 2
# Bits of the map of proposed phrases; 2 ** 26 take 8 MiB.  More bits save work on very large corpora.
MAP_BITS = 1 << 26
# Text of one language that a task counts at a time.
CHUNK_BYTES = 8 << 20

# What each byte of a text becomes: ends of pieces END, a tab a space, capital letters small ones.
_TABLE = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " + END * 10 + b"abcdefghijklmnopqrstuvwxyz")
_COUNTS = "lang string, phrase string, words int, hash long, n long"


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set in the map."""
    at = hashes & np.uint64(len(bits) * 8 - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of the phrase whose first and last parts have these hashes."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def _count_chunk(
    texts: list[bytes], lang: str, bits: np.ndarray, counted: np.ndarray | None, longest: int
) -> Iterator[tuple[pa.Array, int, np.ndarray, np.ndarray]]:
    """Phrases, their length, hash and count, for every phrase to be counted in texts of one language.

    These are the words, and longer phrases whose two parts have been proposed
    (``bits``), without those that an earlier pass counted, which had the map
    ``counted``.  The first pass also gives the number of words, as a phrase of none.
    """
    numbered = split_words(texts, _TABLE).dictionary_encode()
    codes = numbered.indices.to_numpy().astype(np.int64)  # 0 is the end of a piece
    # Phrases stay in Arrow arrays: there are millions of them, and each would be a Python object of its own.
    names = pc.binary_slice(numbered.dictionary.cast(pa.binary()), 0, -1)
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(name.as_buffer(), seed) for name in names), np.uint64, len(names))
    phrases = names
    counts = np.bincount(codes, minlength=len(names))
    if counted is None:
        yield pa.array([b""]), 0, np.zeros(1, np.int64), counts[1:].sum(keepdims=True)
    known = np.full(len(names), counted is not None)  # counted by an earlier pass; the ends of pieces never count
    known[0] = True
    word_at = codes
    for length in range(1, longest + 1):
        new = np.flatnonzero(~known)
        if len(new):
            yield phrases.take(pa.array(new)), length, hashes[new].view(np.int64), counts[new]
        if length == longest:
            return
        open_ = _passes(bits, hashes)
        open_[0] = False
        if not open_.any():
            return
        at = np.flatnonzero(open_[codes[:-1]] & open_[codes[1:]])
        if not len(at):
            return
        keys, first_at, numbers, counts = np.unique(
            codes[at] << 32 | codes[at + 1], return_index=True, return_inverse=True, return_counts=True
        )
        before, after = keys >> 32, keys & 0xFFFFFFFF
        was_open = known if counted is None else known & _passes(counted, hashes)
        known = np.concatenate([[True], was_open[before] & was_open[after]])
        ends = word_at[at[first_at] + length]
        longer = pc.binary_join_element_wise(phrases.take(pa.array(before)), names.take(pa.array(ends)), b" ")
        phrases = pa.concat_arrays([pa.array([b""]), longer])
        hashes = np.concatenate([hashes[:1], _joined(hashes[before], hashes[after])])
        counts = np.concatenate([[0], counts])
        codes = np.zeros(len(codes), np.int64)
        codes[at] = numbers + 1


def _count(texts: DataFrame, bits: np.ndarray, counted: np.ndarray | None, longest: int) -> DataFrame:
    """Exact counts over ``texts`` (``lang``, ``text``) of the phrases that this pass is to count."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((bits, counted))

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, counted = shared.value

        def flushed(lang: str, held: list[bytes]) -> Iterator[pa.RecordBatch]:
            for phrases, length, hashes, counts in _count_chunk(held, lang, bits, counted, longest):
                for low in range(0, len(phrases), 100_000):
                    part = slice(low, low + 100_000)
                    text = phrases[part].cast(pa.string())
                    same = [pa.array([x] * len(text), kind) for x, kind in ((lang, pa.string()), (length, pa.int32()))]
                    yield pa.RecordBatch.from_arrays(
                        [same[0], text, same[1], pa.array(hashes[part]), pa.array(counts[part].astype(np.int64))],
                        ["lang", "phrase", "words", "hash", "n"],
                    )

        waiting: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for lang, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                waiting[lang].append(text)
                size += len(text)
                if size > CHUNK_BYTES:
                    for name in list(waiting):
                        yield from flushed(name, waiting.pop(name))
                    size = 0
        for name in list(waiting):
            yield from flushed(name, waiting.pop(name))

    found = texts.mapInArrow(count, _COUNTS)
    return found.groupBy("lang", "phrase", "words", "hash").agg(F.sum("n").alias("n"))


def _with_bits(bits: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """The map with the bits of ``phrases`` set as well."""
    at = F.col("hash").bitwiseAND(len(bits) * 8 - 1)
    mask = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    rows = phrases.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(mask).alias("mask")).toArrow()
    wide = bits.copy().view(np.int64)
    wide[rows["at"].to_numpy()] |= rows["mask"].to_numpy()
    return wide.view(np.uint8)


def frequent_phrases(
    texts: DataFrame, least: int = LEAST, longest: int = LONGEST, proposed: np.ndarray | None = None
) -> tuple[DataFrame, np.ndarray]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences, with exact counts.

    ``texts`` has ``lang`` and ``text``, neither null.  Also returns the map of
    frequent phrases, which can be ``proposed`` for another table.  Each pass
    counts what no earlier pass has; the last one finds nothing that opens up
    longer phrases.  The number of words of a language stands beside its phrases, as
    a phrase of no words.
    """
    spark = texts.sparkSession
    bits, counted, found = np.zeros(MAP_BITS // 8, np.uint8) if proposed is None else proposed, None, []
    while True:
        counts = _count(texts, bits, counted, longest).where(F.col("n") >= least)
        found.append(write_table(counts, scratch_path(spark, "phrases")))
        grown = _with_bits(bits, found[-1].where(F.col("words").between(1, longest - 1)))
        if np.array_equal(grown, bits):
            break
        bits, counted = grown, bits
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("lang", "phrase", "words", "n"), bits


def _part(first: Column, length: Column) -> Column:
    """``length`` words of the phrase from word ``first`` on, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def score_collocations(phrases: DataFrame, covered_percent: int = 80) -> DataFrame:
    """Every phrase of two words or more that no longer one mostly covers, with its weakest cut.

    ``phrases`` is what :func:`frequent_phrases` gives, so it has every part of its phrases.
    """
    totals = phrases.where(F.col("words") == 0).select("lang", "n")
    wide = F.col("a").cast("decimal(20,0)")
    candidates = phrases.where(F.col("words") > 1).withColumnRenamed("n", "a")
    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _part(F.lit(1), F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.col("words") - F.col("k")))
    parts = phrases.select("lang", "phrase", "n")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("both", F.col("l").cast("decimal(20,0)") + F.col("r")).withColumn("wide", wide * 2_000_000)
    cuts = cuts.withColumn("score", F.expr("wide div both"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = candidates.where(F.col("words") > 2).select(
        "lang", "words", F.col("a").alias("longer"), "phrase", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length")
    )
    inner = inner.select("lang", "longer", "phrase", "length", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("from"))
    covers = inner.groupBy("lang", _part(F.col("from"), F.col("length")).alias("phrase")).agg(F.max("longer").alias("longer"))
    most = F.coalesce("longer", F.lit(0)).cast("decimal(20,0)") * 100
    kept = scored.join(covers, ["lang", "phrase"], "left").where(most < wide * covered_percent)
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(docs: DataFrame, least: int = LEAST, most: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """Each language's ``most`` best phrases of two to four words, out of those with ``least`` occurrences or more.

    ``docs`` has ``lang`` and ``text``; other columns are ignored.  Case of the
    letters A to Z is ignored, phrases end at punctuation and line ends, and
    overlapping occurrences count.  A null language is ``und``, a null text has no
    words, repeated rows count each time, and an empty table gives no rows.
    ``score`` compares a phrase with its two parts where it is cut most easily; a
    phrase mostly found within one longer phrase is left out.  Equal scores are
    ordered by count, then phrase.
    """
    texts = docs.where(F.length("text") > 0).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    _, proposed = frequent_phrases(texts.sample(sample, seed=0), SAMPLE_LEAST, LONGEST - 1)
    phrases, _ = frequent_phrases(texts, least, LONGEST, proposed)
    scored = score_collocations(phrases)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
