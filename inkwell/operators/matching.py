"""The most similar article of another group from about the same days.

Articles are compared by the angle between their TF-IDF vectors.  Time is cut
into slots, and each task multiplies the vectors of one slot with those that
are near enough in time, block by block.  Products in single precision tell
which pairs can be the best; only these are measured in double precision.  So
no pair of articles is ever shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.hashing import NUM_BUCKETS
from inkwell.operators.features import MIN_DOC_FREQ, apply_weights, with_hashed_counts
from inkwell.session import fresh_dir

# Similarities this close count as equal.
TIE = 1e-9
# Vectors of each side that are multiplied at once, as full matrices.
BLOCK_ROWS = 1024
# Vectors of one slot that a task holds; fuller slots are dealt to several tasks.
GROUP_ROWS = 8192
# Pairs measured in double precision at once.
PAIRS = 2000


def document_weights(hashed: DataFrame, num_buckets: int = NUM_BUCKETS, min_doc_freq: int = MIN_DOC_FREQ) -> list[float]:
    """IDF weight of every bucket over the rows of ``hashed``, whose ``tf`` holds the counts."""
    rows = hashed.count()
    used = hashed.select(F.explode("tf.buckets").alias("bucket")).groupBy("bucket").count().where(F.col("count") >= min_doc_freq)
    weights = [0.0] * num_buckets
    for r in used.select("bucket", F.log((rows + 1.0) / (F.col("count") + 1.0)).alias("weight")).collect():
        weights[r.bucket] = r.weight
    return weights


@dataclass
class Vectors:
    """Sparse vectors at length 1: vector ``i`` has ``buckets`` and ``values`` from ``starts[i]`` to ``starts[i + 1]``."""

    keys: np.ndarray
    times: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def read(cls, parts: list[pa.RecordBatch]) -> Vectors:
        rows = pa.Table.from_batches(parts).combine_chunks()
        sizes = pc.list_value_length(rows["buckets"]).to_numpy()
        values = pc.list_flatten(rows["values"]).to_numpy()
        starts = np.append(0, np.cumsum(sizes, dtype=np.int64))
        lengths = np.sqrt(np.add.reduceat(values * values, starts[:-1]))
        return cls(rows["key"].to_numpy(), rows["time"].to_numpy(), starts, pc.list_flatten(rows["buckets"]).to_numpy(), values / np.repeat(lengths, sizes))

    def matrix(self, first: int, last: int, width: int, kind: type) -> np.ndarray:
        starts = self.starts[first:last + 1]
        full, own = np.zeros((len(starts) - 1, width), kind), slice(starts[0], starts[-1])
        full[np.repeat(np.arange(len(starts) - 1), np.diff(starts)), self.buckets[own]] = self.values[own]
        return full

    def products(self, matrix: np.ndarray, lines: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner product of each of ``lines`` of ``matrix`` with the vector at the same place of ``rows``."""
        found = [np.zeros(0)]
        for at in range(0, len(rows), PAIRS):
            line, row = lines[at:at + PAIRS], rows[at:at + PAIRS]
            sizes = self.starts[row + 1] - self.starts[row]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1]) + np.repeat(self.starts[row] - (ends - sizes), sizes)
            found.append(np.add.reduceat(matrix[np.repeat(line, sizes), self.buckets[places]] * self.values[places], ends - sizes))
        return np.concatenate(found)


class Matches:
    """The best partners so far of the vectors of one slot."""

    def __init__(self, own: Vectors, span: int, block_rows: int):
        self.own, self.span, self.block_rows = own, span, block_rows
        self.best = np.zeros(len(own.keys))
        # Twice what rounding to single precision can add to a product, or take from it.
        self.slack = (np.diff(own.starts) + 4) * np.finfo(np.float32).eps + TIE
        self.found = pd.DataFrame({"row": np.zeros(0, np.int64), "partner": np.zeros(0, object), "similarity": np.zeros(0)})

    def meet(self, others: Vectors) -> None:
        width, step, found = int(max(self.own.buckets.max(), others.buckets.max())) + 1, self.block_rows, [self.found]
        for first in range(0, len(self.own.keys), step):
            rows = slice(first, first + step)
            exact = self.own.matrix(first, first + step, width, np.float64)
            short = exact.astype(np.float32)
            for start in range(0, len(others.keys), step):
                near = short @ others.matrix(start, start + step, width, np.float32).T
                near[np.abs(self.own.times[rows, None] - others.times[None, start:start + step]) > self.span] = 0
                least = np.maximum(near.max(1), self.best[rows]) - self.slack[rows]
                line, other = np.nonzero((near > 0) & (near >= least[:, None]))
                similarity = others.products(exact, line, other + start)
                np.maximum.at(self.best, line + first, similarity)
                found.append(pd.DataFrame({"row": line + first, "partner": others.keys[other + start], "similarity": similarity}))
        found = pd.concat([f for f in found if len(f)] or [self.found])
        # Of equal similarities, only the smallest partner can win.
        found = found[found["similarity"] >= self.best[found["row"]] - TIE]
        self.found = found.sort_values("partner").drop_duplicates(["row", "similarity"])

    def result(self) -> pd.DataFrame:
        first = self.found.drop_duplicates("row")
        return pd.DataFrame({"key": self.own.keys[first["row"]], "partner": first["partner"], "similarity": first["similarity"]})


def most_similar(left: DataFrame, right: DataFrame, span: int, block_rows: int = BLOCK_ROWS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(key, partner, similarity) of the most similar ``right`` vector at most ``span`` in ``time`` from each ``left`` one.

    Both sides have a unique ``key``, ``time`` and ``vector`` (see
    :func:`tfidf_vectors`).  Vectors that share no bucket are no partners, so
    some keys have no row.  Equal similarities go to the smallest partner.

    A task holds up to about ``group_rows`` left vectors of a slot, while the
    right ones stream past them.
    """
    def rows(vectors: DataFrame, side: int) -> DataFrame:
        return (vectors.where(F.size("vector.buckets") > 0)
                .select("key", "time", F.floor(F.col("time") / span).alias("slot"), F.lit(side).alias("side"), "vector.buckets", "vector.values"))

    left, right = rows(left, 0), rows(right, 1)
    # One row for each slot in use.
    counts = left.groupBy("slot").agg(F.ceil(F.count("*") / group_rows).alias("parts")).collect()
    slots = left.sparkSession.createDataFrame([tuple(r) for r in counts], "slot bigint, parts bigint")
    own = left.join(F.broadcast(slots), "slot").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    around = right.withColumn("slot", F.explode(F.array(*[F.col("slot") + i for i in (-1, 0, 1)]))).join(F.broadcast(slots), "slot")
    both = own.unionByName(around.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))).drop("parts")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, collected, matches = None, [], None
        for batch in batches:
            names = np.stack([batch[c].to_numpy() for c in ("slot", "part", "side")], 1)
            cuts = [0, *(np.flatnonzero((np.diff(names, axis=0) != 0).any(1)) + 1), len(names)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                *name, side = names[start].tolist()
                if name != group:
                    if matches:
                        yield pa.RecordBatch.from_pandas(matches.result(), schema, preserve_index=False)
                    group, collected, matches = name, [], None
                if side == 0:
                    collected.append(batch.slice(start, end - start))
                elif collected:
                    matches = matches or Matches(Vectors.read(collected), span, block_rows)
                    matches.meet(Vectors.read([batch.slice(start, end - start)]))
        if matches:
            yield pa.RecordBatch.from_pandas(matches.result(), schema, preserve_index=False)

    schema = pa.schema([("key", pa.string()), ("partner", pa.string()), ("similarity", pa.float64())])
    tasks = min(max(sum(r.parts for r in counts), 1), 2000)
    return (both.repartition(tasks, "slot", "part").sortWithinPartitions("slot", "part", "side")
            .mapInArrow(search, "key string, partner string, similarity double"))


def tfidf_vectors(articles: DataFrame, key_col: str = "url", content_col: str = "content") -> DataFrame:
    """``articles`` with ``key`` and ``vector`` (buckets and values) instead of their text, weighted over exactly these rows."""
    folder = fresh_dir(articles.sparkSession, "hashed-articles")
    with_hashed_counts(articles.withColumnRenamed(key_col, "key"), content_col).drop(content_col).write.parquet(folder)
    hashed = articles.sparkSession.read.parquet(folder)
    return apply_weights(hashed, document_weights(hashed)).withColumn("vector", F.struct("buckets", "values")).drop("buckets", "values")
