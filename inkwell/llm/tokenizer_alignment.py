"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so the places where both end a token cut a
text into groups.  Tokens that share bytes are linked, and an id pair counts
the documents that link it.  Most groups hold one token of each side with the
same bytes.  An array from A-ids to the B-ids with the same bytes is known
before any text is read, so these links need no pair: a vector as long as A's
vocabulary counts them.  Only links between ids with different bytes are
shuffled and counted as pairs.

The counts map one vocabulary to the other, for instance to move embeddings or
token statistics between models.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkwell.llm.common import saved

# Characters of text aligned at once; a longer text is aligned alone.
CHUNK_CHARS = 1 << 20
# Different words whose alignment a task remembers.
WORDS_HELD = 300_000
# Words encoded at once; an encoding takes far more memory than its ids.
WORDS_LEARNED = 10_000
# The space between two words; other white space stays with the word after it.
CUT = re.compile(r" (?<=\S )(?=\s*\S)")
# At most so many pair counts go to every task (16 bytes each); rarer pairs meet theirs in a join.
FREQUENT_PAIRS = 1_000_000


def byte_characters() -> dict[str, int]:
    """The byte of each character in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, and those from U+0100 on for the other bytes in order.
    """
    shown = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabularies:
    """Byte-level BPE tokenizer A and SentencePiece tokenizer B, with the bytes of each id.

    ``same`` has the B-id with the same bytes for each A-id, or -1.
    """

    a_json: str
    b_model: bytes
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    same: np.ndarray

    def load(self) -> tuple[Tokenizer, sentencepiece.SentencePieceProcessor]:
        a = Tokenizer.from_str(self.a_json)
        a.encode_special_tokens = True  # their strings in a text are ordinary text
        return a, sentencepiece.SentencePieceProcessor(model_proto=self.b_model)


def read_vocabularies(folder: str | None = None, a_name: str = "byte_bpe_50k.json",
                      b_name: str = "piece_bpe_32k.model") -> Vocabularies:
    """Read both tokenizer files; the folder defaults to the one that TOKENIZER_DIR names."""
    root = Path(folder or os.environ["TOKENIZER_DIR"])
    found = Vocabularies((root / a_name).read_text("utf-8"), (root / b_name).read_bytes(), [], [], np.zeros(0, np.int64))
    a, b = found.load()
    byte, tokens = byte_characters(), a.get_vocab(with_added_tokens=True)
    found.a_bytes = [b""] * (max(tokens.values()) + 1)
    for token, number in tokens.items():
        found.a_bytes[number] = bytes(byte.get(c, 0) for c in token)
    ids, of = range(b.vocab_size()), {}
    pieces = [b.id_to_piece(i) for i in ids]
    if any(re.search("[^▁]▁", p) for p in pieces):
        raise ValueError(f"{b_name} has pieces that join two words")
    found.b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]
    # Whole pieces replace the tokens of single bytes.
    for single in (True, False):
        of |= {found.b_bytes[i]: i for i in ids if b.is_byte(i) == single and not b.is_control(i) and not b.is_unknown(i)}
    found.same = np.array([of.get(x, -1) for x in found.a_bytes], np.int64)
    return found


def chunks(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``CHUNK_CHARS`` characters."""
    for batch in batches:
        lengths = [len(t or "") for t in batch[text_col].to_pylist()]
        piece = np.cumsum(lengths) // CHUNK_CHARS
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(lengths)] if lengths else []
        yield from (batch.slice(s, e - s) for s, e in zip(starts, starts[1:]) if e > s)


def _lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """``values`` as one list for each of ``n`` rows; ``owner`` has their rows, in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


class Aligner:
    """Aligns texts word by word; words that were aligned before are looked up.

    No token joins a word to the space after it, so both sides end a token at
    every cut, and the tokens of a text are those of its words.
    """

    def __init__(self, vocabularies: Vocabularies):
        self.v = vocabularies
        self.a, self.b = vocabularies.load()
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in side]) for side in (self.v.a_bytes, self.v.b_bytes))
        self.size = max(len(self.v.a_bytes), len(self.v.b_bytes))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        # Numbers of A-tokens, B-tokens and groups by word; then the links of all words, and where each word's start.
        self.sizes, self.links, self.starts = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each word, with a space before it, by A and B; none where a side has other bytes."""
        given = [f" {w}" for w in words]
        a = [e.ids for e in self.a.encode_batch_fast(given, add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        for i, own in enumerate(map(str.encode, given)):
            if any(b"".join(map(side.__getitem__, ids)) != own for side, ids in ((self.v.a_bytes, a[i]), (self.v.b_bytes, b[i]))):
                a[i], b[i] = [], []
        return a, b

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet."""
        a_lists, b_lists = self.encode(words)
        n = len(words)
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (a_lists, b_lists))
        a, b = (np.fromiter((i for x in side for i in x), np.int64) for side in (a_lists, b_lists))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        # Between two neighbouring ends lies one token of each side: a link.
        ends = np.union1d(a_ends, b_ends)
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        shared = (a_ends[at_a] == ends) & (b_ends[at_b] == ends)
        row = np.repeat(np.arange(n), n_a)[at_a]
        self.groups += self.write(a, b, a_ends, b_ends, ends[shared], n_a + n_b)
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, np.bincount(row[shared], minlength=n)], 1)])
        self.starts = np.append(self.starts, len(self.links) + np.searchsorted(row, np.arange(1, n + 1)))
        self.links = np.append(self.links, a[at_a] * self.size + b[at_b])
        self.number.update(zip(words, range(len(self.number), len(self.number) + n)))

    def write(self, a, b, a_ends, b_ends, group_ends, sizes) -> list[str]:
        """Each word's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        codes = np.empty(len(a) + len(b), np.int64)
        # The A-ids of a group come after all earlier groups, its B-ids after its A-ids.
        before = np.append(0, np.searchsorted(b_ends, group_ends, "right"))
        codes[np.arange(len(a)) + before[a_group]] = a + self.size * (group_ends[a_group] == a_ends)
        before = np.searchsorted(a_ends, group_ends, "right")
        codes[np.arange(len(b)) + before[b_group]] = b + 2 * self.size * (group_ends[b_group] == b_ends)
        cuts = np.append(0, np.cumsum(sizes))
        return ["".join(map(self.written.__getitem__, codes[s:e].tolist()))[:-1] for s, e in zip(cuts, cuts[1:])]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        words = [CUT.split(t) if t else [] for t in texts]
        if len(self.number) > WORDS_HELD:
            self.forget()
        new = list({w: None for own in words for w in own if w not in self.number})
        for at in range(0, len(new), WORDS_LEARNED):
            self.learn(new[at:at + WORDS_LEARNED])
        numbers = [list(map(self.number.__getitem__, own)) for own in words]
        # A word that doesn't come back byte by byte has no tokens, and then its text has none.
        numbers = [own if all(map(self.groups.__getitem__, own)) else [] for own in numbers]
        n, known = len(texts), max(len(self.number), 1)
        row = np.repeat(np.arange(n), [len(own) for own in numbers])
        word = np.fromiter((i for own in numbers for i in own), np.int64, len(row))
        sizes = [np.bincount(row, self.sizes[word, side], n).astype(np.int64) for side in range(3)]
        # Different words of each text, how often they occur, and then their links.
        places, times = np.unique(row * known + word, return_counts=True)
        row, word = places // known, places % known
        lengths = self.starts[word + 1] - self.starts[word]
        each = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(self.starts[word], lengths)
        pairs, at = np.unique(np.repeat(row, lengths) * self.size**2 + self.links[each], return_inverse=True)
        times = np.bincount(at, np.repeat(times, lengths), len(pairs)).astype(np.int64)
        owner, first, second = pairs // self.size**2, pairs // self.size % self.size, pairs % self.size
        own = self.v.same[first] == second
        return {
            "n_a": pa.array(sizes[0]), "n_b": pa.array(sizes[1]), "n_groups": pa.array(sizes[2]),
            "groups": pa.array([";".join(map(self.groups.__getitem__, own)) for own in numbers], pa.string()),
            "same": _lists(owner[own], n, pa.array(first[own], pa.int32())),
            "same_times": _lists(owner[own], n, pa.array(times[own], pa.int32())),
            "pairs": _lists(owner[~own], n, pa.array((first * self.size + second)[~own])),
            "pair_times": _lists(owner[~own], n, pa.array(times[~own], pa.int32())),
        }


ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, groups string, same array<int>, same_times array<int>, "
           "pairs array<bigint>, pair_times array<int>")


def align(docs: DataFrame, vocabularies: Vocabularies, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Id, numbers of A-tokens, B-tokens and groups, and the groups, of every whole text.

    ``groups`` is written as ``a1,a2|b1;a3|b2,b3``: A-ids, then B-ids of each
    group.  The other columns hold the text's different links, and how often
    each occurs: A-ids linked to the B-id with ``same`` bytes, and other
    ``pairs``.  Texts that are null or empty, or that a tokenizer doesn't give
    back byte by byte, have no tokens.  Each of several equal rows is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(shared.value)
        for part in chunks(batches, "text"):
            yield pa.RecordBatch.from_pydict({"id": part["id"], **aligner.align(part["text"].to_pylist())})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(aligned, f"id {id_type}, {ALIGNED}").withColumnRenamed("id", id_col))


@dataclass
class PairCounts:
    """How many documents link each id pair.

    ``same`` counts A-ids linked to the B-id with the same bytes, ``best`` has
    the highest count of each A-id, and ``others`` (pair, n) all other pairs.
    """

    same: np.ndarray
    best: np.ndarray
    others: DataFrame


def count_pairs(aligned: DataFrame, vocabularies: Vocabularies) -> PairCounts:
    """Count the documents of each linked id pair; ``aligned`` comes from :func:`align` and is best written first."""
    n_a, size = len(vocabularies.a_bytes), max(len(vocabularies.a_bytes), len(vocabularies.b_bytes))

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_a, np.int64)
        for batch in batches:
            n += np.bincount(batch["same"].flatten().to_numpy(), minlength=n_a)
        a = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"a": a, "n": n[a]})

    def whole(counts: DataFrame) -> np.ndarray:
        """Counts by A-id as a vector; their number is bounded by the vocabulary."""
        table, n = counts.toPandas(), np.zeros(n_a, np.int64)
        n[table["a"]] = table["n"]
        return n

    same = whole(aligned.select("same").mapInArrow(vector, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n")))
    others = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "id-pairs")
    best = whole(others.groupBy(F.expr(f"pair div {size}").alias("a")).agg(F.max("n").alias("n")))
    return PairCounts(same, np.maximum(same, best), others)


def with_pair_counts(aligned: DataFrame, counts: PairCounts, vocabularies: Vocabularies,
                     frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace the links of :func:`align` by ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the counts of all of a text's links.  ``n_best`` is the number of its links whose count is
    the highest of their A-id, ties included.
    """
    size = max(len(vocabularies.a_bytes), len(vocabularies.b_bytes))
    # The smallest power of two that at most ``frequent_pairs`` counts reach.
    least, reached = 1, 0
    for row in sorted(counts.others.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("pairs")).collect(), reverse=True):
        reached += row["pairs"]
        if reached > frequent_pairs:
            least = 2 ** row["bits"]
            break
    frequent = counts.others.where(F.col("n") >= least).toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (counts.same, counts.best, frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))
    kept = [c for c in aligned.columns if c not in ("same", "same_times", "pairs", "pair_times")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best, pairs, pair_n = shared.value
        for batch in batches:
            rows = len(batch)

            def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
                return np.repeat(np.arange(rows), batch[name].value_lengths().to_numpy()), batch[name].flatten().to_numpy()

            owner, a = flat("same")
            times = flat("same_times")[1]
            n_best = np.bincount(owner, times * (same[a] == best[a]), rows)
            total = np.bincount(owner, times * same[a].astype(float), rows)
            owner, pair = flat("pairs")
            times = flat("pair_times")[1]
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            n, place = pair_n[at[known]], owner[known]
            n_best += np.bincount(place, times[known] * (n == best[pair[known] // size]), rows)
            total += np.bincount(place, times[known] * n.astype(float), rows)
            yield pa.RecordBatch.from_pydict({
                **{c: batch[c] for c in kept}, "n_best": n_best.astype(np.int64), "count_sum": total.astype(np.int64),
                "rare": _lists(owner[~known], rows, pa.array(pair[~known])),
                "rare_times": _lists(owner[~known], rows, pa.array(times[~known], pa.int32()))})

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    found = saved(aligned.mapInArrow(scored, f"{fields}, n_best bigint, count_sum bigint, rare array<bigint>, rare_times array<int>")
                  .withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    # Rare pairs meet their counts, and the highest count of their A-id, in joins.
    highest = aligned.sparkSession.createDataFrame(pd.DataFrame({"a": np.arange(len(counts.best)), "highest": counts.best}))
    rare = (counts.others.where(F.col("n") < least).withColumn("a", F.expr(f"pair div {size}"))
            .join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("top")))
    more = (found.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_times").alias("times"))))
            .join(rare, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("top")).alias("more_best"),
                                                   F.sum(F.col("times") * F.col("n")).alias("more_sum")))

    def both(own: str, more: str) -> Column:
        return (F.col(own) + F.coalesce(F.col(more), F.lit(0))).alias(own)

    return found.join(more, "row", "left").select(*kept, both("n_best", "more_best"), both("count_sum", "more_sum"))
