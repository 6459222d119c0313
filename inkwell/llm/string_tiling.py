"""Benchmark passages inside documents, found by greedy string tiling.

A benchmark item leaks if most of it can be tiled with word sequences of the
document, in any order.  So a passage is found even if its sentences were
moved, as long as the pieces have at least ``min_match`` words.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import saved

WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def rolling_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash (modulo 2**64) of each run of ``length`` numbers."""
    total = np.zeros(max(len(ids) - length + 1, 0), np.uint64)
    for k in range(length if len(total) else 0):
        total = total * _BASE + ids[k:k + len(total)]
    return total


class Items:
    """Benchmark items with an index of their seeds, the runs of ``min_match`` words."""

    def __init__(self, items: list[tuple], min_match: int):
        self.min_match = min_match
        self.names = [name for name, _ in items]
        self.number: dict[str, int] = {}
        self.words = [np.array([self.number.setdefault(w, len(self.number) + 1) for w in words], np.uint64)
                      for _, words in items]
        self.seeds = defaultdict(list)
        for k, words in enumerate(self.words):
            for i, h in enumerate(rolling_hashes(words, min_match).tolist()):
                self.seeds[h].append((k, i))
        self.sorted_seeds = np.array(sorted(self.seeds), np.uint64)

    def matches(self, text: str | None) -> list[tuple]:
        """(item, matched words, words of the item, tiles) of each item that shares a seed with the text."""
        words = words_of(text)
        ids = np.fromiter(map(self.number.get, words, repeat(0)), np.uint64, len(words))
        hashes = rolling_hashes(ids, self.min_match)
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        at = np.flatnonzero(unknown[self.min_match:] == unknown[:-self.min_match]) if len(hashes) else []
        if not len(at) or not len(self.sorted_seeds):
            return []
        place = np.minimum(np.searchsorted(self.sorted_seeds, hashes[at]), len(self.sorted_seeds) - 1)
        shared = defaultdict(list)
        for j in at[self.sorted_seeds[place] == hashes[at]].tolist():
            for k, i in self.seeds[int(hashes[j])]:
                shared[k].append((j - i, i))
        return [(k, *self._tile(k, ids, pairs)) for k, pairs in shared.items()]

    def _tile(self, k: int, ids: np.ndarray, pairs: list[tuple[int, int]]) -> tuple[int, int, list]:
        """Mark the longest match that is still free in both texts, until none is long enough."""
        item, least = self.words[k], self.min_match
        runs: list[list[int]] = []
        for shift, i in sorted(pairs):
            if runs and runs[-1][0] == shift and i <= runs[-1][1] + runs[-1][2] - least + 1:
                runs[-1][2] = i + least - runs[-1][1]
            elif np.array_equal(item[i:i + least], ids[i + shift:i + shift + least]):
                runs.append([shift, i, least])
        heap = [(-length, i, i + shift) for shift, i, length in runs]
        heapq.heapify(heap)
        used_item, used_text, tiles = np.zeros(len(item), bool), set(), []
        while heap:
            length, i, j = heapq.heappop(heap)
            free = [not used_item[i + n] and j + n not in used_text for n in range(-length)]
            if all(free):
                used_item[i:i - length] = True
                used_text.update(range(j, j - length))
                tiles.append((i, j, -length))
                continue
            start = None
            for n, ok in enumerate([*free, False]):
                if ok and start is None:
                    start = n
                elif not ok and start is not None:
                    if n - start >= least:
                        heapq.heappush(heap, (start - n, i + start, j + start))
                    start = None
        return int(used_item.sum()), len(item), sorted(tiles)


def leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id",
          item_col: str = "item_id", item_text_col: str = "text", min_match: int = 5, threshold: float = 0.8,
          block_words: int = 1_000_000) -> DataFrame:
    """(id, item, coverage, matched_words, item_words, tiles) of each benchmark item that a document contains.

    ``coverage`` is the share of the item's words that lie in tiles; pairs
    below ``threshold`` are left out.  A tile is (item_at, text_at, length) in
    words.  Words are runs of letters, digits and underscores in lower case.

    The benchmark is read in blocks of at most ``block_words`` words (or one
    longer item), and each block is compared with all documents, so a
    benchmark of any size works.  Null and empty texts contain nothing; items
    with fewer than ``min_match`` words can't be found.  Repeated documents
    and items give repeated rows.  Other columns are not read.
    """
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = (f"`{id_col}` {id_type.simpleString()}, `{item_col}` {item_type.simpleString()}, coverage double, "
              "matched_words int, item_words int, tiles array<struct<item_at:int,text_at:int,length:int>>")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for block in _blocks(benchmark.select(item_col, item_text_col), min_match, block_words):
        rows = texts.mapInPandas(_search(Items(block, min_match), threshold, id_col, item_col), schema)
        found = rows if found is None else found.union(rows)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def _blocks(benchmark: DataFrame, min_match: int, block_words: int):
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        words = words_of(text)
        if len(words) < min_match:
            continue
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    if block:
        yield block


def _search(items: Items, threshold: float, id_col: str, item_col: str):
    def search(batches):
        for batch in batches:
            rows = [(doc, items.names[k], n / size, n, size, [dict(zip(("item_at", "text_at", "length"), t)) for t in tiles])
                    for doc, text in zip(batch["id"], batch["text"])
                    for k, n, size, tiles in items.matches(text) if n >= threshold * size]
            yield pd.DataFrame(rows, columns=[id_col, item_col, "coverage", "matched_words", "item_words", "tiles"])

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.

    Texts are told apart by their hash, so missing or repeated ids don't matter.
    """
    texts = docs.select(F.xxhash64(text_col).alias("_leak"), text_col)
    # Once written, the size of this table is known, and a small one spares the texts a shuffle.
    found = saved(leaks(texts, benchmark, text_col=text_col, id_col="_leak", **options).select("_leak").distinct(), "leaks")
    return docs.join(found, F.xxhash64(docs[text_col]) == found["_leak"], "left_anti")
