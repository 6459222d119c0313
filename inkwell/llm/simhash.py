"""Near-duplicate texts by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in at most ``max_distance`` bits are
linked.  Candidates come from the generalised pigeonhole principle: the bits
are grouped into partitions, correlated bits together, and each partition gets
a threshold of its own.  If the thresholds add up to ``max_distance`` minus the
number of partitions plus one, two linked fingerprints agree within the
threshold in at least one partition.  Dynamic programming chooses thresholds
with the fewest estimated candidates.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import saved, text_bytes
from inkwell.llm.graph import components

BITS = 64
# Buckets up to this size are compared pair by pair; larger ones by shared neighbours.
PAIR_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, as an unsigned number.

    Words are runs without ASCII white space, with A-Z in lower case.  Each
    shingle, repeats included, is hashed with XXH64 (seed 42).  A bit is set if
    more than half of the hashes have it.  Shorter texts are one shingle; a
    text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total, n = np.zeros(BITS, np.int64), len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(42))
    while len(part := np.fromiter(itertools.islice(hashes, 1 << 16), np.uint64)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits are stored in a signed bigint."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col), simhash(text_bytes(text_col)).alias("fingerprint"))


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many fingerprints have both."""

    def count(batches):
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            for part in np.array_split(batch["fingerprint"].to_numpy(np.int64), len(batch) // 100_000 + 1):
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
                n += len(part)
        i, j = np.indices(both.shape)
        yield pd.DataFrame({"i": np.append(i, -1), "j": np.append(j, -1), "n": np.append(both, n).astype(np.int64)})

    rows = (distinct.select("fingerprint").mapInPandas(count, "i int, j int, n bigint")
            .groupBy("i", "j").agg(F.sum("n").alias("n")).toPandas())
    both = np.zeros((BITS, BITS))
    cells = rows[rows.i >= 0]
    both[cells.i, cells.j] = cells.n
    return int(rows[rows.i < 0].n.sum()), both


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(sorted(left), key=lambda b: sum(related[b, list(left)]))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: sum(related[b, group])))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def thresholds(n: int, both: np.ndarray, groups: list[list[int]], max_distance: int) -> tuple[float, list[int]]:
    """Estimated cost and the threshold of each group; -1 leaves a group out."""
    share = np.diag(both) / max(n, 1)
    best = {0: (0.0, [])}
    for group in groups:
        # Chances that two fingerprints differ in 0, 1, ... of the group's bits.
        differ = np.array([1.0])
        for bit in group:
            apart = 2 * share[bit] * (1 - share[bit])
            differ = np.convolve(differ, [1 - apart, apart])
        cost = {-1: 0.0}
        for t in range(max_distance + 1):
            keys = sum(math.comb(len(group), d) for d in range(t + 1))
            cost[t] = n * keys + n * n / 2 * differ[:t + 1].sum()
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t, more in cost.items():
                if (total := used + t + 1) not in step or spent + more < step[total][0]:
                    step[total] = (spent + more, [*chosen, t])
        best = step
    return best[max_distance + 1]


def plan(n: int, both: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds: the number of groups with the lowest estimated cost."""
    options = []
    for parts in range(1, max_distance + 3):
        groups = group_bits(n, both, parts)
        cost, chosen = thresholds(n, both, groups, max_distance)
        options.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(options, key=lambda x: x[0])[1]


def _signed(bits) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(bits, radius: int):
    return [_signed(c) for d in range(1, radius + 1) for c in itertools.combinations(bits, d)]


def links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most ``max_distance`` bits apart.

    Within small buckets these are exactly the linked pairs.  In a bucket with
    more fingerprints, each of them names every value within half the distance.
    Two fingerprints name a common value exactly if they are linked, so tying
    all to the first that names it joins the same fingerprints, with a number
    of rows in proportion to the bucket and no limit on its size.
    """
    n, both = bit_statistics(distinct)
    fp = F.col("fingerprint")
    keys = []
    for i, (bits, threshold) in enumerate(plan(n, both, max_distance)):
        own = fp.bitwiseAND(F.lit(_signed(bits)))
        keys.append(F.struct(F.lit(i).alias("part"), own.alias("value"), F.lit(True).alias("own")))
        keys += [F.struct(F.lit(i).alias("part"), own.bitwiseXOR(F.lit(m)).alias("value"), F.lit(False).alias("own"))
                 for m in _flips(bits, threshold)]
    probes = distinct.select("fingerprint", F.inline(F.array(*keys)))
    size = probes.groupBy("part", "value").agg(F.count("*").alias("size"), F.max("own").alias("any_own"))
    full = saved(probes.join(size.where("size > 1 AND any_own").drop("any_own"), ["part", "value"]), "buckets")

    small = full.where(F.col("size") <= PAIR_BUCKET)
    left = small.where("own").select("part", "value", fp.alias("a"))
    right = small.select("part", "value", fp.alias("b"), "own")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = (left.join(right, ["part", "value"]).where((F.col("a") < F.col("b")) | (~F.col("own") & (F.col("a") != F.col("b"))))
             .where(near).select("a", "b"))

    crowded = full.where(F.col("size") > PAIR_BUCKET).select("fingerprint").distinct()
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    named = [F.struct(fp.alias("value"), F.lit(True).alias("inner"))]
    named += [F.struct(fp.bitwiseXOR(F.lit(m)).alias("value"), F.lit(len_ <= inner).alias("inner"))
              for len_ in range(1, outer + 1) for m in [_signed(c) for c in itertools.combinations(range(BITS), len_)]]
    around = crowded.select("fingerprint", F.inline(F.array(*named)))
    # At most as many fingerprints name a value as lie within ``outer`` bits of it.
    met = around.groupBy("value").agg(F.min(F.when(F.col("inner"), fp)).alias("a"), F.collect_set("fingerprint").alias("b"))
    shared = met.where(F.col("a").isNotNull() & (F.size("b") > 1)).select("a", F.explode("b").alias("b")).where("a != b")
    return pairs.union(shared)


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_distance``
    differing bits reach, the row's own id included.  Texts that are null,
    empty or without words have fingerprint 0 and are linked like any other.
    Null ids never name a component unless it has no other id.  Repeated rows
    give repeated results.  Other columns of ``docs`` are not read.
    """
    prints = saved(fingerprints(docs, text_col, id_col, shingle_words), "fingerprints")
    first = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = components(links(first, max_distance)).withColumnRenamed("node", "fingerprint")
    placed = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    Rows with the same id and text count as one document.  Different texts
    under one id stay apart, so that no component loses its only document.
    """
    # One key for the join and for dropping repeats, so texts are shuffled once.
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.withColumn("_key", key)
    keep = near_duplicates(keyed, text_col, "_key", **options).where(F.col("_key") == F.col("component_id")).select("_key")
    return keyed.join(keep, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
