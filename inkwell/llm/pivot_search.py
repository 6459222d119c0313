"""Exact search for the highest inner products, with a table of distances to pivots.

Some rows are pivots, and a table holds every row's distance to each of them.
By the triangle inequality, a query and a row are at least as far apart as
their distances to any pivot differ.  The largest such difference bounds their
inner product from above.  A query takes the rows of a block in the order of
this bound and stops when no other row can reach its ``k`` best.

Rows are stored in blocks by their nearest pivot.  A query first searches one
block near it, and then visits only those blocks that can still improve on
what it found there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import saved

PIVOTS = 32
BLOCK_ROWS = 16_384
# Single precision gives exact products of whole numbers if both squared lengths are below this.
EXACT = 2**24


def sound(vector_col: str) -> Column:
    """Whether a vector takes part: not null, and without null or non-finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def choose_pivots(rows: DataFrame, pivots: int) -> dict[int, np.ndarray]:
    """Different vectors of each length, at most ``pivots``, those with the smallest hashes."""
    place = F.row_number().over(Window.partitionBy("length").orderBy("hash"))
    hashes = rows.select("length", F.xxhash64("vector").alias("hash")).distinct().withColumn("place", place).where(F.col("place") <= pivots)
    found = (rows.withColumn("hash", F.xxhash64("vector")).join(F.broadcast(hashes), ["length", "hash"])
             .groupBy("length", "hash").agg(F.first("vector").alias("vector")).orderBy("length", "hash").toPandas())
    return {int(n): np.stack(part["vector"]) for n, part in found.groupby("length")}


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot, in single precision."""
    square = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0)).astype(np.float32)


def highest_product(square: np.ndarray | float, other: np.ndarray | float, apart: np.ndarray, farthest: float) -> np.ndarray:
    """Upper bound of the inner product of vectors with these squared norms that are at least ``apart``.

    Distances up to ``farthest`` are rounded to single precision; the bound leaves room for that.
    """
    apart = np.maximum(apart - 1e-6 * farthest, 0.0)
    return (square + other - apart**2) / 2 + 1e-9 * (square + other)


@dataclass
class Block:
    """Rows in order of their ids, with a pivot table that has one line for each pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    table: np.ndarray

    def __post_init__(self):
        self.square = (self.vectors**2).sum(1)
        self.farthest = float(self.table.max())
        self.short = self.vectors.astype(np.float32) if self.square.max() < EXACT else None

    def best(self, own_id, query: np.ndarray, far: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``k`` best rows whose product is at least ``least``, ties to the smaller id."""
        apart, step = np.zeros(len(self.ids), np.float32), np.empty(len(self.ids), np.float32)
        for line, distance in zip(self.table, far):
            np.subtract(line, distance, out=step)
            np.maximum(apart, np.abs(step, out=step), out=apart)
        bound = highest_product(query @ query, self.square, apart.astype(float), self.farthest + float(far.max()))
        left = np.flatnonzero((bound >= least) & (self.ids != own_id))
        vectors, query = (self.vectors, query) if self.short is None or query @ query >= EXACT else (self.short, query.astype(np.float32))
        chosen, products, size = left[:0], np.zeros(0), 256
        while len(left):
            # The next rows are those with the highest bounds.
            order = np.argpartition(-bound[left], size) if len(left) > size else np.arange(len(left))
            next_, left = left[order[:size]], left[order[size:]]
            found = np.einsum("ij,j->i", vectors[next_], query)
            able = found >= least
            chosen, products = np.append(chosen, next_[able]), np.append(products, found[able])
            order = np.lexsort((chosen, -products))[:k]
            chosen, products = chosen[order], products[order]
            if len(chosen) == k:
                least = products[-1]
            left, size = left[bound[left] >= least], 8 * size
        return self.ids[chosen], products


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _answers(rows: DataFrame, visits: DataFrame, k: int, parts: int) -> DataFrame:
    """(query_id, block, id, score): the best rows of the block of each visit.

    ``visits`` are rows of the table with the block to search and ``least``, the smallest product of use.  Each task
    holds one block at a time, and the visits stream past it.
    """
    own = rows.select("block", F.lit(0).alias("visit"), "id", "length", "vector", "far", F.lit(0.0).alias("least"))
    both = own.unionByName(visits.select("block", F.lit(1).alias("visit"), "id", "length", "vector", "far", "least"))
    id_type = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, collected, block = None, [], None
        for batch in batches:
            numbers, visit = batch["block"].to_numpy(), batch["visit"].to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(numbers) != 0) | (np.diff(visit) != 0)) + 1), len(numbers)]
            for part in (batch.slice(s, e - s) for s, e in zip(cuts, cuts[1:]) if e > s):
                length, ids = part["length"][0].as_py(), part["id"].to_numpy(zero_copy_only=False)
                vectors, far = _matrix(part["vector"], length), _matrix(part["far"], len(part["far"][0]))
                if part["block"][0].as_py() != number:
                    number, collected, block = part["block"][0].as_py(), [], None
                if not part["visit"][0].as_py():
                    collected.append((ids, vectors, far))
                    continue
                if block is None:
                    i, v, f = (np.concatenate(x) for x in zip(*collected))
                    block, collected = Block(i, v, np.ascontiguousarray(f.T)), []
                found = [block.best(*visit, k) for visit in zip(ids, vectors, far, part["least"].to_numpy())]
                sizes = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array(np.repeat(ids, sizes), part["id"].type), "block": np.full(sum(sizes), number),
                    "id": pa.array(np.concatenate([f[0] for f in found]), part["id"].type), "score": np.concatenate([f[1] for f in found])})

    return (both.repartition(parts, "block").sortWithinPartitions("block", "visit", "id")
            .mapInArrow(search, f"query_id {id_type}, block bigint, id {id_type}, score double"))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS,
                 id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` rows with the highest inner products, highest first.

    Components are whole numbers whose products add up to less than 2**53, so
    scores are exact.  Ties go to the smaller id, and a query never finds its
    own id.  ``queries`` has the ids to search for, all taken from
    ``vectors``; null and repeated ones count once or not at all.

    Vectors that are null, or hold null or non-finite components, take no part,
    and neither do rows without an id.  Vectors of different lengths never
    meet.  Equal rows count once; of different vectors with one id, the
    smallest counts.
    """
    rows = (vectors.where(sound(vector_col) & F.col(id_col).isNotNull() & (F.size(vector_col) > 0))
            .groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(vector_col).cast("array<double>")).alias("vector"))
            .withColumn("length", F.size("vector")))
    rows = saved(rows, "search-vectors")
    centres = choose_pivots(rows, pivots)
    counts = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    # As many pivots as there are full blocks draw rows near them together.
    cells = {n: min(len(centres[n]), math.ceil(c / block_rows)) for n, c in counts.items()}
    id_type = rows.schema["id"].dataType.simpleString()

    def tabulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                far = distances(np.stack(part["vector"]), centres[length])
                yield part.assign(cell=far[:, :cells[length]].argmin(1), far=list(far))

    table = saved(rows.mapInPandas(tabulate, f"id {id_type}, vector array<double>, length int, cell int, far array<float>"), "pivot-table")
    # Per cell: its size, its range of distances to each pivot, and its longest vector.
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    ranges = (table.select("length", "cell", F.posexplode("far").alias("pivot", "distance")).groupBy("length", "cell", "pivot")
              .agg(F.min("distance").alias("low"), F.max("distance").alias("high")).orderBy("pivot").toPandas())
    sizes = table.groupBy("length", "cell").agg(F.count("*").alias("rows"), F.max(square).alias("square")).orderBy("length", "cell").toPandas()
    sizes["parts"] = np.ceil(sizes["rows"] / block_rows).astype(int)
    sizes["first"] = sizes["parts"].cumsum() - sizes["parts"]
    blocks = int(sizes["parts"].sum())
    of_cell = {key: (part["low"].to_numpy(), part["high"].to_numpy()) for key, part in ranges.groupby(["length", "cell"])}
    bounds: dict[int, list] = {n: [] for n in counts}
    for row in sizes.itertuples():
        bounds[row.length].append((range(row.first, row.first + row.parts), row.square, *of_cell[row.length, row.cell]))
    layout = vectors.sparkSession.createDataFrame(sizes[["length", "cell", "first", "parts"]],
                                                  "length int, cell int, first bigint, parts bigint")
    # A cell's rows are dealt over its blocks.
    placed = table.join(F.broadcast(layout), ["length", "cell"]).withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")))
    asked = placed.join(queries.select(F.col(id_col).alias("id")).distinct(), "id")
    near = saved(_answers(placed, asked.withColumn("least", F.lit(float("-inf"))), k, max(blocks, 1)), "near-products")

    @F.pandas_udf("array<bigint>")
    def worthwhile(length: pd.Series, vector: pd.Series, far: pd.Series, least: pd.Series, own: pd.Series) -> pd.Series:
        found = []
        for n, v, f, at_least, seen in zip(length, vector, far, least, own):
            able = [cell for cell, other, low, high in bounds[n]
                    if highest_product(v @ v, other, np.maximum(low - f, f - high).max(), high.max() + f.max()) >= at_least]
            found.append([b for cell in able for b in cell if b != seen])
        return pd.Series(found)

    least = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    visits = asked.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    visits = visits.withColumn("block", F.explode(worthwhile("length", "vector", "far", "least", "block")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.unionByName(_answers(placed, visits, k, max(blocks, 1))).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score"))
