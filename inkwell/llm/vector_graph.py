"""Approximate nearest neighbours from a robust-pruned directed graph.

Vectors are dealt to shards of bounded size.  In each shard every vector is
looked up by a greedy search, which proposes its neighbours.  Pruning drops a
neighbour if a kept one is much closer to it than the new vector is, so edges
lead in different directions and searches need few steps.  A beam search then
queries each shard's graph, and the best results of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import saved

SHARD_ROWS = 4096
QUERY_ROWS = 8192
DEGREE, BUILD_BEAM, BATCH = 24, 48, 256
# How much closer a kept neighbour must be to make another one needless, in the two passes.
RELAXATIONS = (1.0, 1.2)


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int,
                ) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest rows found for each query, nearest first, and their squared distances.

    All queries take their steps together: each expands its nearest row that is not yet expanded.  -1 fills up.
    """
    n, m = len(vectors), len(queries)
    rows = np.full((m, beam), -1)
    far = np.full((m, beam), np.inf, np.float32)
    open_ = np.zeros((m, beam), bool)
    seen = np.zeros((m, n + 1), bool)
    rows[:, 0], far[:, 0], open_[:, 0] = start, ((queries - vectors[start])**2).sum(1), True
    seen[:, start] = seen[:, n] = True
    active = np.arange(m)
    while len(active):
        at = open_[active].argmax(1)
        node = rows[active, at]
        open_[active, at] = False
        next_ = edges[node]
        fresh = ~seen[active[:, None], next_]
        seen[active[:, None], next_] = True
        gap = vectors[np.minimum(next_, n - 1)] - queries[active, None]
        distance = np.where(fresh, np.einsum("ijk,ijk->ij", gap, gap), np.inf).astype(np.float32)
        all_far = np.concatenate([far[active], distance], 1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, order, 1)
        rows[active] = np.take_along_axis(np.concatenate([rows[active], next_], 1), order, 1)
        open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh], 1), order, 1)
        active = active[open_[active].any(1)]
    return np.where(np.isfinite(far), rows, -1), far


def prune(vectors: np.ndarray, own: int, candidates: np.ndarray, relaxation: float) -> np.ndarray:
    """At most ``DEGREE`` of the candidates: the nearest first, without those that a kept one covers."""
    candidates = np.unique(candidates)
    candidates = candidates[(candidates != own) & (candidates >= 0) & (candidates < len(vectors))]
    points = vectors[candidates]
    distance = ((points - vectors[own])**2).sum(1)
    order = np.argsort(distance, kind="stable")
    candidates, points, distance = candidates[order], points[order], distance[order]
    square = (points**2).sum(1)
    between = np.maximum(square[:, None] + square - 2 * points @ points.T, 0)
    # Distances are squared, so the relaxation is as well.
    covers = relaxation**2 * between <= distance
    left, kept = np.ones(len(candidates), bool), []
    while len(kept) < DEGREE and left.any():
        best = int(left.argmax())
        kept.append(best)
        left &= ~covers[best]
        left[best] = False
    return candidates[kept]


def build(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of each row (the number of rows fills up), and the row where searches start."""
    n, rng = len(vectors), np.random.default_rng(seed)
    edges = np.full((n, DEGREE), n)
    if n > 1:
        edges[:] = rng.integers(0, n, edges.shape)
    start = int(((vectors - vectors.mean(0))**2).sum(1).argmin())
    for relaxation in RELAXATIONS:
        for batch in np.array_split(rng.permutation(n), math.ceil(n / BATCH)):
            near, _ = beam_search(vectors, edges, start, vectors[batch], BUILD_BEAM)
            back: dict[int, list[int]] = {}
            for own, found in zip(batch.tolist(), near):
                chosen = prune(vectors, own, np.concatenate([found, edges[own]]), relaxation)
                edges[own] = n
                edges[own, :len(chosen)] = chosen
                for other in chosen.tolist():
                    back.setdefault(other, []).append(own)
            for other, new in back.items():
                old = edges[other][edges[other] < n]
                both = np.union1d(old, new)
                if len(both) > DEGREE:
                    both = prune(vectors, other, both, relaxation)
                edges[other] = n
                edges[other, :len(both)] = both
    return connect(vectors, edges, start), start


def connect(vectors: np.ndarray, edges: np.ndarray, start: int) -> np.ndarray:
    """Add a column of edges that makes every row reachable; pruning can leave far-off rows without a way in."""
    n = len(vectors)
    edges = np.concatenate([edges, np.full((n, 1), n)], 1)
    reached = np.zeros(n + 1, bool)
    reached[n] = True

    def reach(row: int) -> None:
        reached[row], new = True, np.array([row])
        while len(new):
            new = np.unique(edges[new])
            new = new[~reached[new]]
            reached[new] = True

    reach(start)
    lost = np.flatnonzero(~reached)
    for batch in np.array_split(lost, math.ceil(len(lost) / BATCH)) if len(lost) else []:
        near, _ = beam_search(vectors, edges, start, vectors[batch], BUILD_BEAM)
        for row, at in zip(batch.tolist(), near[:, 0].tolist()):
            if not reached[row]:
                while edges[at, -1] < n:
                    at = edges[at, -1]
                edges[at, -1] = row
                reach(row)
    return edges


def usable(vector_col: str) -> Column:
    """Whether a vector takes part: not null, not all zero, and without null or non-finite components."""
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(v, lambda x: x != 0), F.lit(False))


def _upto(n: int) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, beam: int = 96, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` nearest vectors found for each query, nearest first.

    ``score`` is the Euclidean distance in double precision.  Ties go to the
    smaller id, and a query never finds its own id.  Vectors that are null,
    zero, or hold null or non-finite components take no part, and vectors of
    different lengths never meet.  Equal vectors are indexed once with their
    ``k`` + 1 smallest ids, which are all that an answer can need.  Queries
    with repeated ids count once.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + 0.0).alias("vector")
    sound = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), vector)
    order = Window.partitionBy("vector").orderBy("id")
    points = (sound.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
              .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    points = saved(points.withColumn("length", F.size("vector")), "distinct-vectors")
    asked = saved(queries.where(usable(vector_col)).select(F.col(id_col).alias("query_id"), vector)
                  .dropDuplicates(["query_id"]).withColumn("length", F.size("vector")), "query-vectors")
    shards = max(1, math.ceil(points.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))

    def index(part: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(part["vector"])
        edges, start = build((data - data.mean(0)).astype(np.float32))
        return pd.DataFrame({"length": part["length"].iloc[:1], "shard": part["shard"].iloc[:1], "start": start,
                             "vectors": [data.tobytes()], "edges": [edges.astype(np.int32).tobytes()], "ids": [list(part["ids"])]})

    id_type = vectors.schema[id_col].dataType.simpleString()
    graphs = saved(dealt.groupBy("length", "shard").applyInPandas(
        index, f"length int, shard bigint, start int, vectors binary, edges binary, ids array<array<{id_type}>>"), "vector-graphs")

    def search(graph: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graph) and len(part):
            g = graph.iloc[0]
            data = np.frombuffer(g["vectors"]).reshape(-1, g["length"])
            edges = np.frombuffer(g["edges"], np.int32).reshape(len(data), -1)
            centre = data.mean(0)
            for block in np.array_split(np.arange(len(part)), math.ceil(len(part) / BATCH)):
                wanted = np.stack(part["vector"].iloc[block])
                near, _ = beam_search((data - centre).astype(np.float32), edges, int(g["start"]),
                                      (wanted - centre).astype(np.float32), beam)
                for query, exact, found in zip(part["query_id"].iloc[block], wanted, near):
                    found = found[found >= 0]
                    distance = np.sqrt(((data[found] - exact)**2).sum(1))
                    hits = sorted((d, i) for d, f in zip(distance.tolist(), found.tolist()) for i in g["ids"][f] if i != query)
                    out += [(query, i, d) for d, i in hits[:k]]
        return pd.DataFrame(out, columns=["query_id", id_col, "score"])

    query_block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    each_shard = asked.withColumn("block", query_block).withColumn("shard", F.explode(_upto(shards)))
    each_block = graphs.withColumn("block", F.explode(_upto(blocks)))
    keys = ["length", "shard", "block"]
    found = each_block.groupBy(*keys).cogroup(each_shard.groupBy(*keys)).applyInPandas(
        search, f"query_id {id_type}, `{id_col}` {id_type}, score double")
    best = Window.partitionBy("query_id").orderBy("score", id_col)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
