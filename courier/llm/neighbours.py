"""Approximate nearest neighbours by cross-polytope hashing with several probes.

A table rotates every unit vector by fast pseudo-random rotations and files it
under the signed axis it lies closest to.  A query looks under the few axes that
it lies closest to itself, in every table, and what it finds there is ranked by
the exact cosine.  A query that finds too little there is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courier.session import scratch_path
from courier.sources.sinks import write_table

TABLES = 12
PROBES = 8
BLOCK = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors, padded to a power of two, after the table's three rounds of sign flips and Hadamard transforms."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rows = np.zeros((len(vectors), width))
    rows[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], size=(3, width))
    for flips in signs:
        rows = hadamard(rows * flips)
    return rows


def closest_axes(rows: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` signed axes closest to each row; axis i is 2i in its positive and 2i + 1 in its negative direction."""
    both = np.stack([rows, -rows], axis=2).reshape(len(rows), -1)
    probes = min(probes, both.shape[1])
    return np.argpartition(-both, probes - 1, axis=1)[:, :probes]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _filed(rows: DataFrame, id_name: str, tables: int, probes: int) -> DataFrame:
    """Each row once per table and probe: ``width`` of the vector, ``tab``, ``axis``, id and vector."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vec"].map(len)):
                vectors = np.stack(same["vec"].to_numpy()).astype(np.float64)
                for table in range(tables):
                    axes = closest_axes(rotated(vectors, table), probes)
                    each = np.repeat(np.arange(len(same)), axes.shape[1])
                    taken = same.iloc[each]
                    yield pd.DataFrame(
                        {"width": width, "tab": table, "axis": axes.ravel(), id_name: taken[id_name], "vec": taken["vec"]}
                    )

    return rows.select(id_name, "vec").mapInPandas(place, f"width int, tab int, axis int, {id_name} bigint, vec array<double>")


def _cosines(vectors: np.ndarray, norms: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Summed row by row, so that equal vectors get exactly equal scores.
    return (vectors * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))


def _met(stored: DataFrame, asked: DataFrame, place: list[str], k: int) -> DataFrame:
    """The ``k`` best vectors of each block for every query sent to the block's place: ``query_id``, ``vec_id``, ``score``.

    A place with many vectors is dealt to several tasks, each with a bounded
    block of them.
    """
    # One row per place, whatever the number of vectors.
    blocks = stored.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    held = stored.join(F.broadcast(blocks), place).select(
        *place, F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"), F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "vec"
    )
    sent = asked.join(F.broadcast(blocks), place).select(
        *place, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), F.col("query_id").alias("id"), "vec"
    )
    place = [*place, "block"]
    # One column for all ids, as pandas would round whole numbers in a column with nulls.
    met = held.unionByName(sent).repartition(*place).sortWithinPartitions(*place, "asks")

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, ids, held = None, [], []
        matrix = norms = None
        for batch in batches:
            found = []
            places = zip(*(batch[name].tolist() for name in place))
            for at, asks, name, vec in zip(places, batch["asks"], batch["id"], batch["vec"], strict=True):
                if at != here:
                    here, ids, held, matrix = at, [], [], None
                if not asks:
                    ids.append(int(name))
                    held.append(vec)
                    continue
                if not ids:
                    continue
                if matrix is None:
                    order = np.argsort(ids)
                    matrix, names = np.stack(held)[order], np.array(ids)[order]
                    norms = np.sqrt((matrix * matrix).sum(axis=1))
                scores = np.where(names == name, -np.inf, _cosines(matrix, norms, vec))
                best = np.argsort(-scores, kind="stable")[:k]
                found += [(int(name), int(names[i]), float(scores[i])) for i in best if scores[i] > -np.inf]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return met.mapInPandas(rank, "query_id bigint, vec_id bigint, score double")


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by largest cosine.

    Both have ``vec_id`` and ``embedding`` (others are ignored); a query's own id
    is no candidate.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id.  Vectors that are null, zero, or hold
    null or non-finite components take no part, and neither do rows without an
    id; vectors of different widths are never compared.  Rows that repeat an id
    count once.  An empty table gives an empty result.

    Of equal vectors only the ``k`` + 1 smallest ids are filed: no other can be
    among a query's nearest.  Queries for which the tables give fewer than ``k``
    are compared with all vectors of their width, so they get ``k`` or all there
    are.
    """
    clean = lambda rows: rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vec")
    )
    same = Window.partitionBy(F.xxhash64("vec"), "vec").orderBy("vec_id")
    index = clean(vectors).dropDuplicates(["vec_id"]).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    filed = _filed(index, "vec_id", tables, 1)
    sought = clean(queries).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    asked = _filed(sought, "query_id", tables, probes)
    found = _ranked(_met(filed, asked, ["width", "tab", "axis"], k), k)
    found = write_table(found, scratch_path(vectors.sparkSession, "nearest"))
    full = found.where(F.col("rank") == k).select("query_id")
    short = sought.join(full, "query_id", "left_anti")
    if short.isEmpty():
        return found
    width = F.size("vec").alias("width")
    compared = _met(index.select(width, "vec_id", "vec"), short.select(width, "query_id", "vec"), ["width"], k)
    return found.join(full, "query_id", "left_semi").unionByName(_ranked(compared, k))
