"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source size`` times on
average.  The whole part is taken for certain.  The fractions are settled
pairwise: of two documents one gives words' worth of its fraction to the other
until one of the two fractions is 0 or 1, with odds that leave each document's
expected copies unchanged.  The words taken stay the same at every step, so a
source misses its target by at most half a document.

The pairs form a reduction tree.  A block of documents, mixed by a hash, is
settled by one ``aggregate`` call, which leaves at most one open fraction; the
open ones of neighbouring blocks meet at the next level, and so on up to one per
source.  Each block takes its longest documents first, so that short ones settle
them and what stays open is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courier.session import scratch_path
from courier.sources.sinks import write_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK = 64
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than space and the ASCII controls from tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words each source should give: ``source``, ``source_size``, ``target``.

    Sources, ordered by code point with null last, take ``weights`` in turn and
    share the words of the whole table.  No target passes ``most_copies`` times
    its source's size; what is above is shared again by weight among the others
    until none is.
    """
    spark = sized.sparkSession
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = write_table(
        sizes.select("source", "source_size", weight.alias("weight"), (most_copies * F.col("source_size")).alias("most")),
        scratch_path(spark, "mix-sources"),
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight; it only grows, and each round fixes at least one more source at its most.
    rate, fixed = None, F.lit(False)
    while True:
        row = sources.agg(
            F.sum(F.when(fixed, F.col("most")).otherwise(0)).alias("given"),
            F.sum(F.when(fixed, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        new = (total - row["given"]) / row["weight"] if row["weight"] else rate
        if new == rate or new is None:
            break
        rate, fixed = new, F.col("weight") * F.lit(new) > F.col("most")
    share = F.least(F.col("weight") * F.lit(float(rate or 0)), F.col("most").cast("double"))
    return sources.select("source", "source_size", share.alias("target"))


def _draw(doc: Column, level: int, seed: int) -> Column:
    """A number in [0, 1) that depends on the two documents that meet, the level and the seed alone."""
    return F.pmod(F.xxhash64(doc, F.lit(level), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle(rows: Column, level: int, seed: int) -> Column:
    """Settle the fractions of an ordered array of rows: those that became whole, and at most one that is open.

    ``open`` is the open row, carried along; ``done`` has the rows with fraction
    0 or 1.  Between two rows of fractions p and q and sizes s and t, either p
    rises and q falls by the same number of words, or the other way round.
    """

    def step(state: Column, row: Column) -> Column:
        held = state["open"]
        p, s, q, t = held["fraction"], held["size"], row["fraction"], row["size"]
        up = F.least((1 - p) * s, q * t)  # words that can move from row to held
        down = F.least(p * s, (1 - q) * t)
        moved = F.when(_draw(F.struct(held["key"], row["key"]), level, seed) * (up + down) < down, up).otherwise(-down)
        # The side that reaches its limit is set to 0 or 1 exactly.
        new_p = F.when(moved == (1 - p) * s, 1.0).when(-moved == p * s, 0.0).otherwise(p + moved / s)
        new_q = F.when(moved == q * t, 0.0).when(-moved == (1 - q) * t, 1.0).otherwise(q - moved / t)
        one = held.withField("fraction", new_p)
        two = row.withField("fraction", new_q)
        whole = F.filter(F.array(one, two), lambda x: (x["fraction"] <= 0) | (x["fraction"] >= 1))
        rest = F.filter(F.array(one, two), lambda x: (x["fraction"] > 0) & (x["fraction"] < 1))
        settled = F.struct(F.get(rest, F.lit(0)).alias("open"), F.concat(state["done"], whole).alias("done"))
        return F.when(held.isNull(), F.struct(row.alias("open"), state["done"].alias("done"))).otherwise(settled)

    empty = F.filter(rows, lambda x: F.lit(False))
    return F.aggregate(rows, F.struct(F.get(empty, F.lit(0)).alias("open"), empty.alias("done")), step)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in the whole order, found by a range partitioning and the sizes of its partitions.

    Rows equal in every order column are interchangeable, so a rerun gives the
    same places whatever the partitioning.
    """
    placed = write_table(
        rows.withColumn("spread", F.monotonically_increasing_id())
        .repartitionByRange(*order, "spread")
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("at", F.monotonically_increasing_id() - F.shiftleft(F.col("part").cast("long"), 33))
        .drop("spread"),
        scratch_path(rows.sparkSession, "mix-order"),
    )
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", before.alias("before"))
    return placed.join(offsets, "part").withColumn("place", F.col("at") + F.col("before")).drop("part", "at", "before")


def take_copies(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words).  Returns one row
    per row of ``docs``: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``.  Rows of size 0 are never taken; null ids, null
    sources and repeated rows are documents like others; an empty table gives an
    empty result.  The same rows and seed give the same copies.
    """
    spark = docs.sparkSession
    sized = write_table(docs.select("doc_id", "source", "size"), scratch_path(spark, "mix-sizes"))
    targets = write_table(source_targets(sized, weights, most_copies), scratch_path(spark, "mix-targets"))
    shuffled = sized.withColumn("shuffle", F.xxhash64("doc_id", "size", F.lit(seed)))
    ranked = _ranked(shuffled, ["source", "shuffle", "doc_id", "size"]).drop("shuffle")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        ranked.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("wanted", F.when(F.col("size") > 0, wanted).otherwise(0.0))
        .select(
            (-F.col("size")).alias("large_first"),
            F.col("place").alias("key"),
            "doc_id",
            "source",
            F.col("size").cast("double").alias("size"),
            "source_size",
            "target",
            F.floor("wanted").alias("sure"),
            (F.col("wanted") - F.floor("wanted")).alias("fraction"),
        )
    )
    last = sized.count() - 1
    whole = (F.col("fraction") <= 0) | (F.col("fraction") >= 1)
    rows = write_table(rows, scratch_path(spark, "mix-level"))
    finished, open_rows, level, width = [rows.where(whole)], rows.where(~whole), 0, BLOCK
    fields = rows.columns
    while True:
        level += 1
        item = F.struct(*fields)
        settled = open_rows.groupBy("source", F.floor(F.col("key") / width).alias("block")).agg(
            _settle(F.array_sort(F.collect_list(item)), level, seed).alias("state")
        )
        every = F.concat(F.col("state.done"), F.filter(F.array("state.open"), lambda x: x.isNotNull()))
        rows = write_table(settled.select(F.inline(every)), scratch_path(spark, "mix-level"))
        finished.append(rows.where(whole))
        open_rows = rows.where(~whole)
        if width > last:
            break
        width *= BLOCK
    # At most one open fraction per source is left; the nearer whole number keeps the source closest to its target.
    finished.append(open_rows.withColumn("fraction", F.round("fraction")))
    settled = finished[0]
    for part in finished[1:]:
        settled = settled.unionByName(part)
    return settled.select(
        "doc_id",
        "source",
        F.col("size").cast("long").alias("size"),
        "source_size",
        "target",
        (F.col("sure") + F.round("fraction")).cast("long").alias("copies"),
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, perhaps not at all.

    Needs ``doc_id``, ``source`` and ``text``; all columns are kept.  Rows alike in
    these three are drawn one by one and then stand together.
    """
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    key = F.md5(F.concat_ws("\n", id_text, F.coalesce("source", F.lit("\n")), F.coalesce("text", F.lit(""))))
    sized = docs.select(key.alias("doc_id"), "source", count_words(F.col("text")).alias("size"))
    taken = take_copies(sized, weights, most_copies, seed).where(F.col("copies") > 0)
    copies = taken.groupBy(F.col("doc_id").alias("row_key_")).agg(F.sum("copies").cast("int").alias("row_copies_"))
    rows = docs.withColumn("row_key_", key).dropDuplicates(["row_key_"]).join(copies, "row_key_")
    return rows.withColumn("row_copies_", F.explode(F.array_repeat(F.lit(0), F.col("row_copies_")))).select(*docs.columns)
