"""Removing long word sequences that an earlier document already has.

Every run of ``window`` words gets a rolling hash.  A run is removed if its
hash also occurs in a document with a smaller id; the removed runs merge into
maximal intervals.

Most runs occur once, and sending all their hashes over the network would cost
several times the size of the texts.  So each run first names an anchor: the
smallest hash among its shorter word groups.  Equal runs have equal anchors,
and neighbouring runs mostly share theirs, so there are few of them.  Only
runs whose anchor occurs in several documents are hashed and counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import Sieve, saved, sieve, text_bytes

ANCHOR_WORDS = 10
TEXTS_AT_ONCE = 500
_BASE = 0x9E3779B97F4A7C15
# Rows without an id come after all others.
_LAST = 2**63 - 1


class WordHashes(dict):
    """XXH64 of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(words: list[bytes], known: WordHashes) -> np.ndarray:
    if len(known) > 500_000:
        known.clear()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of each run of ``length`` words, put together from runs of doubled lengths."""
    total, done, part, size = None, 0, hashes, 1
    while length:
        if length & 1:
            # Append the next ``size`` words to the run so far.
            total = part if total is None else total[:len(part) - done] * np.uint64(pow(_BASE, size, 2**64)) + part[done:]
            done += size
        length >>= 1
        if length:
            part = part[:-size] * np.uint64(pow(_BASE, size, 2**64)) + part[size:]
            size *= 2
    return total


def run_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of each run of ``length`` values."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each run of ``window`` words."""
    group = min(ANCHOR_WORDS, window)
    mixed = run_hashes(hashes, group)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return run_minima(mixed ^ (mixed >> np.uint64(29)), window - group + 1)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few hundred rows at a time, so that a task holds few texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _numbers(names: str, rows: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """One batch of whole numbers from the columns of several texts."""
    if rows:
        columns = [pa.array(np.concatenate(column).view(np.int64)) for column in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names.split())


def _anchor_rows(window: int):
    def rows(batches):
        known = WordHashes()
        for part in _parts(batches):
            found = []
            for doc, text in zip(part["id"].to_pylist(), part["text"].to_pylist(), strict=True):
                words = text.split()
                if len(words) >= window:
                    own = np.unique(anchors(word_hashes(words, known), window))
                    found.append((own, np.full(len(own), doc, np.int64)))
            yield from _numbers("anchor id", found)

    return rows


def _window_rows(window: int):
    def rows(batches):
        known = WordHashes()
        for part in _parts(batches):
            found = []
            for doc, version, text, shared in zip(*(part[c].to_pylist() for c in ("id", "version", "text")), part["anchors"], strict=True):
                words = text.split()
                if len(words) < window:
                    continue
                hashes = word_hashes(words, known)
                at = np.flatnonzero(np.isin(anchors(hashes, window), shared.values.to_numpy().view(np.uint64)))
                found.append((run_hashes(hashes, window)[at], np.full(len(at), doc, np.int64), (version << 32) + at))
            yield from _numbers("hash id spot", found)

    return rows


def _cut(window: int, id_col: str, elsewhere: Sieve | None = None):
    """The rows that are returned; those which ``elsewhere`` holds are left to another call."""
    removed_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches):
        for part in _parts(batches):
            if elsewhere:
                part = part.filter(pa.array(~elsewhere.holds(part["place"].to_numpy())))
            n_words, removed, kept_texts = [], [], []
            for text, starts in zip(part["text"].to_pylist(), part["starts"], strict=True):
                words = text.split()
                intervals = []
                if starts.is_valid:
                    starts = np.unique(starts.values.to_numpy() & 0xFFFFFFFF)
                    edge = np.flatnonzero(np.diff(starts) > window) + 1
                    intervals = [(int(run[0]), int(run[-1]) + window) for run in np.split(starts, edge)]
                kept, at = [], 0
                for start, end in intervals:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                n_words.append(len(words))
                removed.append([{"start": a, "end": b} for a, b in intervals])
                kept_texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([part["own_id"], pa.array(n_words, pa.int64()), pa.array(removed, removed_type),
                                              pa.array(kept_texts, pa.string())], [id_col, "n_words", "removed", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", window: int = 50) -> DataFrame:
    """(id, n_words, removed, kept_text) of every row of ``docs``.

    ``removed`` holds the (start, end) word ranges, the end excluded, covered
    by runs of ``window`` words that also start in a document with a smaller
    id.  ``kept_text`` has the other words, joined by one space.  Words are
    runs without ASCII white space.  All runs are judged on the texts as given.

    Null texts have no words; texts shorter than ``window`` lose nothing.
    Rows with the same id don't remove each other's words.  A null id counts
    as larger than all others.  Ids are integers; other columns are not read.
    """
    own = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LAST))
    version = F.hash(F.col(text_col)).bitwiseAND(0x7FFFFFFF).cast("bigint")
    texts = docs.select(own.alias("id"), version.alias("version"), text_bytes(text_col).alias("text"),
                        F.col(id_col).alias("own_id"))
    named = saved(texts.select("id", "text").mapInArrow(_anchor_rows(window), "anchor bigint, id bigint"), "anchors")
    repeated = named.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    wanted = saved(named.join(repeated.select("anchor"), "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors")),
                   "repeated-anchors")
    perhaps = sieve(wanted, "id")
    runs = saved(texts.select("id", "version", "text").where(perhaps("id")).join(wanted, "id").mapInArrow(
        _window_rows(window), "hash bigint, id bigint, spot bigint"), "repeated-runs")
    first = runs.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    late = runs.join(first.select("hash", "first"), "hash").where("id > first")
    starts = saved(late.groupBy("id", F.shiftright("spot", 32).alias("version")).agg(F.collect_list("spot").alias("starts")),
                   "removed-runs")
    perhaps = sieve(starts, "id")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_words bigint, removed array<struct<start:bigint,end:bigint>>, kept_text string"
    changed = texts.where(perhaps("id")).join(starts, ["id", "version"], "left").select("own_id", "text", "starts")
    same = texts.select("own_id", "text", F.lit(None).cast("array<bigint>").alias("starts"), perhaps.place("id").alias("place"))
    return changed.mapInArrow(_cut(window, id_col), schema).union(same.mapInArrow(_cut(window, id_col, perhaps), schema))
