"""Hierarchical Pitman-Yor language model, for the perplexity of texts.

Each word is a context, and each context is a restaurant in the Chinese-
restaurant process.  Its customers are the words seen after the context, and
all customers at a table share a word.  Each table sends one customer to the
parent restaurant, which all contexts share: that of words without context.
Its own parent is the uniform choice among the known words and one unknown
word.  Every Gibbs sweep seats the parent's customers and then those of all
contexts, whose tables are the parent's customers in the next sweep.

Words are dealt to blocks by their keys.  A word's block has its customers in
the parent restaurant and, as it is a context too, its own restaurant.  Each
text's tokens go to the blocks of their contexts once: pairs are counted
there, and later scored there.  Between sweeps, blocks only tell each other
numbers of customers and tables by word.  A pair seen once always has one
table, so only repeated pairs are seated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.common import text_bytes

STRENGTH = 1.0
CONTEXT_DISCOUNT = 0.7
END = b"\n"
BURN_IN, SAMPLES = 5, 10
# Texts share one list of words until they have about so many (of eight bytes).
SHARED_WORDS = 500_000
# Bytes of text whose tokens one block gets on average.
BLOCK_SIZE = 3 << 23


def word_key(word: bytes) -> int:
    """XXH64 of a word as a signed number; words are compared by it."""
    value = xxhash.xxh64_intdigest(word)
    return value - 2**64 if value >> 63 else value


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables after seating all customers of each dish.

    With n customers of the dish at t tables, the next one opens a table with
    chance ``new_table / (new_table + n - discount * t)``.  The first 16 are
    seated one by one.  Later ones come in groups that double in size, and the
    number of tables that a group opens is drawn at once from its mean chance.
    """
    tables, most = np.minimum(customers, 1).astype(float), int(customers.max(initial=0))
    at = np.arange(len(customers))
    for seated in range(1, min(16, most)):
        at = at[customers[at] > seated]
        tables[at] += rng.random(len(at)) * (new_table[at] + seated - discount * tables[at]) < new_table[at]
    seated = 16
    while seated < most:
        at = at[customers[at] > seated]
        group, weight = np.minimum(customers[at].astype(np.int64), 2 * seated) - seated, new_table[at]
        start = weight + seated - discount * tables[at]
        tables[at] += rng.binomial(group, np.minimum(weight * np.log1p(group / start) / group, 1))
        seated *= 2
    return tables


def numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words; then each token's word and the word before, as places among them; then text lengths.

    Tokens are words, runs without ASCII white space with A-Z in lower case,
    and then the end.  A text starts after an end, which is also what the text
    before it ends with.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_binary()).view(pa.large_string())))
    words = split.flatten().dictionary_encode()
    number, text = words.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    # White space at either end of a text leaves an empty word there.
    real = (pc.binary_length(words.dictionary).to_numpy() > 0)[number]
    lengths = np.bincount(text[real], minlength=len(texts)) + 1
    own, is_word = np.zeros(lengths.sum(), np.int32), np.ones(lengths.sum(), bool)
    is_word[np.cumsum(lengths) - 1] = False
    own[is_word] = number[real] + 1
    found = [END, *words.dictionary.view(pa.large_binary()).to_pylist()]
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)).view(np.int64), own, np.append(0, own)[:-1], lengths


def pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for a word and the one before; pairs are compared by it."""
    turned = context.view(np.uint64)
    return ((turned << np.uint64(17)) | (turned >> np.uint64(47))).view(np.int64) ^ word


def chance(own, passed, p, size):
    """Probability of a word after a context that has ``own`` (customers less discounts) of it."""
    return (own + passed * p) / size


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``np.searchsorted``, which is much faster if what it looks for is sorted too."""
    order = np.argsort(wanted)
    at = np.empty(len(wanted), np.int64)
    at[order] = np.searchsorted(keys, wanted[order])
    return at


def _short(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _places(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of numbers below ``size``, and the place of each number among them."""
    place = np.zeros(size, np.int64)
    place[numbers] = 1
    found = np.flatnonzero(place)
    place[found] = np.arange(len(found))
    return found, _short(place[numbers])


def _deal(blocks: int, size: int):
    """Tokens of each group of texts, for the blocks of their contexts."""

    def groups(rows):
        group, room = [], size
        for row in rows:
            group.append(row)
            room -= len(row[2]) + 1
            if room <= 0:
                yield group
                group, room = [], size
        if group:
            yield group

    def deal(part, rows):
        for number, group in enumerate(groups(rows)):
            ids, held_out, texts = zip(*group, strict=True)
            keys, own, before, lengths = numbered([bytes(t) for t in texts])
            name, held_out = (part, number), np.array(held_out)
            yield (part + number) % blocks, ("texts", name, ids, held_out, lengths)
            text = np.repeat(np.arange(len(texts)), lengths)
            home = (keys % blocks).astype(np.min_scalar_type(blocks))[before]
            order = np.argsort(home, kind="stable")
            ends = np.cumsum(np.bincount(home, minlength=blocks))
            for block, at in enumerate(np.split(order, ends[:-1])):
                if len(at):
                    contexts, context = _places(before[at], len(keys))
                    words, word = _places(own[at], len(keys))
                    of_text = _short(np.bincount(text[at], minlength=len(texts)))
                    yield block, ("tokens", name, held_out, of_text, keys[contexts], context, keys[words], word)
        # Python processes outlive their tasks, and Arrow would keep what it freed while others work.
        pa.default_memory_pool().release_unused()

    return deal


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    keys = np.sort(np.concatenate(parts))
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def _added_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """(context, word, n, asked) with each pair once, by :func:`pair_key`; ``asked`` tells if a held-out text has it.

    Empties ``parts``, so that they don't take memory beside their sums.
    """
    columns = [list(x) for x in zip(*parts, strict=True)]
    parts.clear()
    context, word, n, asked = (np.concatenate(columns.pop(0)) for _ in range(4))
    if not len(n):
        return context, word, n, asked
    key = pair_key(context, word)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    del key
    return context[order[first]], word[order[first]], np.add.reduceat(n[order], first), np.maximum.reduceat(asked[order], first)


NO_PAIRS = (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, bool))


@dataclass
class Block:
    """Words of one block, and the stored pairs whose contexts they are."""

    number: int
    keys: np.ndarray  # of its words, sorted
    n: np.ndarray  # occurrences of each
    seen: np.ndarray  # words after each
    context: np.ndarray  # of each stored pair, as a place in ``keys``; pairs are sorted by their pair_key
    word: np.ndarray  # as a place in ``others``
    pair_n: np.ndarray
    others: np.ndarray  # keys of all words after its contexts, by block, those of repeated pairs first
    parts: list[tuple[int, int, int]]  # for each block, where its words start in ``others``, where repeated ones end, and all
    asked: dict[int, tuple[np.ndarray, int]] = field(default_factory=dict)  # by block, places of the words it has, and how many are repeated
    once: np.ndarray | None = None  # each word's occurrences in pairs seen once
    again: np.ndarray | None = None  # and its number of repeated pairs

    def repeated(self) -> np.ndarray:
        return np.flatnonzero(self.pair_n > 1)


def _block(number: int, blocks: int, pairs: tuple[np.ndarray, ...], keys: np.ndarray, n: np.ndarray, seen: np.ndarray, words: np.ndarray) -> Block:
    """``keys`` and ``words`` are sorted."""
    context, word, pair_n, _ = pairs
    place = np.searchsorted(words, word)
    rare = np.ones(len(words), bool)
    rare[place[pair_n > 1]] = False
    home = words % blocks
    order = np.lexsort((rare, home))
    turned = np.empty(len(words), np.int64)
    turned[order] = np.arange(len(words))
    ends = np.cumsum(np.bincount(home, minlength=blocks))
    starts, often = np.append(0, ends)[:-1], np.bincount(home[~rare], minlength=blocks)
    return Block(number, keys, _short(n), _short(seen), _short(np.searchsorted(keys, context)), _short(turned[place]), _short(pair_n), words[order],
                 [(int(a), int(a + k), int(b)) for a, k, b in zip(starts, often, ends, strict=True)])


def _count(blocks: int, at_once: int):
    """The block of the tokens that arrive."""

    def count(block, mail):
        parts, rows, limit, words, contexts = [NO_PAIRS], 0, at_once, [NO_PAIRS[0]], [NO_PAIRS[0]]
        for _, (kind, *message) in mail:
            if kind != "tokens":
                continue
            _, held_out, of_text, context_keys, context, word_keys, word = message
            words.append(word_keys)
            contexts.append(context_keys)
            pair, held_out = context.astype(np.int64) * len(word_keys) + word, np.repeat(held_out, of_text)
            for asked in (False, True):
                found, n = np.unique(pair[held_out == asked], return_counts=True)
                parts.append((context_keys[found // len(word_keys)], word_keys[found % len(word_keys)], n * (not asked), np.full(len(n), asked)))
                rows += len(n)
            if rows > limit:
                parts, words, contexts = [_added_up(parts)], [_distinct(words)], [_distinct(contexts)]
                rows, limit = 0, max(at_once, len(parts[0][0]) // 2)
        total, words, contexts = _added_up(parts), _distinct(words), _distinct(contexts)
        # Every occurrence of a word is a context once, as each text ends with an end.
        n = np.bincount(np.searchsorted(contexts, total[0]), total[2], len(contexts)).astype(np.int64)
        # Any other pair of a training text was seen once, and any other pair of a held-out text never.
        stored = (total[2] > 1) | (total[2] == 1) & total[3]
        yield block, ("block", _block(block, blocks, tuple(x[stored] for x in total), contexts, n, n, words))

    return count


def _meet(*parts: RDD) -> RDD:
    """What the parts have for each block, in one partition; all are dealt alike."""
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def _sorted(arrived: Iterable) -> dict[str, list]:
    """Messages by kind."""
    found = defaultdict(list)
    for _, (kind, *message) in arrived:
        found[kind].append(message[0] if len(message) == 1 else message)
    return found


def _ask(item) -> Iterator:
    """Tell each block which of its words this one has after its contexts, and how often in repeated pairs."""
    number, (_, block) = item
    at = block.repeated()
    n = np.bincount(block.word[at], block.pair_n[at], len(block.others)).astype(np.int64)
    again = np.bincount(block.word[at], minlength=len(block.others))
    for home, (start, often, end) in enumerate(block.parts):
        if end > start:
            yield home, ("ask", number, block.others[start:end], _short(n[start:often]), _short(again[start:often]))


def _answerable(arrived: Iterable) -> Iterator:
    """The block with the places of the words that others ask for."""
    found = _sorted(arrived)
    for block in found["block"]:
        block.once, block.again = block.n.astype(float), np.zeros(len(block.keys))
        for asking, words, n, again in found["ask"]:
            places = _short(_find(block.keys, words))
            block.asked[asking] = places, len(n)
            block.once[places[:len(n)]] -= n
            block.again[places[:len(n)]] += again
        yield block.number, ("block", block)


@dataclass(frozen=True)
class Level:
    """What turns a word's customers and tables in the parent restaurant into its chance there."""

    discount: float
    unknown: float
    size: float

    def chance(self, customers, tables):
        return (customers - self.discount * tables + self.unknown) / self.size


def _seat_parent(seed: list[int], weight: float, discount: float, before: Level | None):
    """Customers and tables of the parent restaurant, whose customers are the tables of all contexts.

    ``before`` is given if the chances of the sweep before belong to the samples, whose sum is kept.
    """

    def seated(arrived):
        found = _sorted(arrived)
        for block in found["block"]:
            customers = block.once.copy() if found["parent"] else block.once + block.again
            for asking, opened in found["opened"]:
                places, often = block.asked[asking]
                customers[places[:often]] += opened
            tables = seat(customers, np.full(len(customers), weight), discount, np.random.default_rng([*seed, block.number]))
            total = 0.0
            for *last, total in found["parent"]:
                total = total + before.chance(*last) if before else total
            yield block.number, ("parent", customers, tables, total)

    return seated


def _tell(arrived: Iterable) -> Iterator:
    """Tell each block the parent's customers and tables of the repeated words it has."""
    found = _sorted(arrived)
    for block in found["block"]:
        (customers, tables, _), = found["parent"]
        for asking, (places, often) in block.asked.items():
            yield asking, ("parent", block.number, _short(customers[places[:often]]), _short(tables[places[:often]]))


def _once(block: Block, at: np.ndarray) -> np.ndarray:
    """Pairs seen once after each word, if those at ``at`` are repeated."""
    return block.seen - np.bincount(block.context[at], block.pair_n[at], len(block.keys))


def _new_tables(block: Block, at: np.ndarray, opened: list[np.ndarray], p: np.ndarray) -> np.ndarray:
    """Weight of a new table for each repeated pair; before the first sweep, each has one table."""
    tables = opened[0] if opened else np.bincount(block.context[at], minlength=len(block.keys))
    return (STRENGTH + CONTEXT_DISCOUNT * (_once(block, at) + tables))[block.context[at]] * p[block.word[at]]


def _seat_contexts(seed: list[int], level: Level):
    """Number of tables of repeated pairs, by context; and by word, for the words' blocks."""

    def seated(arrived):
        found = _sorted(arrived)
        for block in found["block"]:
            p, at = np.zeros(len(block.others)), block.repeated()
            for home, customers, tables in found["parent"]:
                start, often, _ = block.parts[home]
                p[start:often] = level.chance(customers.astype(float), tables)
            new_table = _new_tables(block, at, found["tables"], p)
            tables = seat(block.pair_n[at], new_table, CONTEXT_DISCOUNT, np.random.default_rng([*seed, block.number]))
            yield block.number, ("tables", np.bincount(block.context[at], tables, len(block.keys)))
            sums = np.bincount(block.word[at], tables, len(block.others)).astype(np.int64)
            for home, (start, often, _) in enumerate(block.parts):
                if often > start:
                    yield home, ("opened", block.number, _short(sums[start:often]))

    return seated


def _mean(parent: list, last: Level) -> np.ndarray:
    """Each word's mean chance over the samples, the last of which isn't in the sum yet."""
    (customers, tables, total), = parent
    return (total + last.chance(customers, tables)) / SAMPLES


def _average(last: Level):
    """Tell each block the mean chances of the words it has."""

    def averaged(arrived):
        found = _sorted(arrived)
        for block in found["block"]:
            p = _mean(found["parent"], last)
            for asking, (places, _) in block.asked.items():
                yield asking, ("word", block.number, _short(block.n[places]), p[places])

    return averaged


@dataclass
class Seated:
    """Chances of one block: of its words, of the words after them, and of its stored pairs."""

    p: np.ndarray
    size: np.ndarray  # customers of each word as a context, and strength
    passed: np.ndarray  # weight of its parent
    tables: np.ndarray  # of each stored pair
    other_n: np.ndarray
    other_p: np.ndarray


def _finish(seed: list[int], last: Level):
    """Mean number of tables of each pair over ``SAMPLES`` seatings, and what follows from it."""

    def finished(arrived):
        found = _sorted(arrived)
        for block in found["block"]:
            n, p, at = np.zeros(len(block.others), np.int64), np.zeros(len(block.others)), block.repeated()
            for home, word_n, word_p in found["word"]:
                start, _, end = block.parts[home]
                n[start:end], p[start:end] = word_n, word_p
            new_table, rng = _new_tables(block, at, found["tables"], p), np.random.default_rng([*seed, block.number])
            tables = np.ones(len(block.pair_n))
            tables[at] = sum(seat(block.pair_n[at], new_table, CONTEXT_DISCOUNT, rng) for _ in range(SAMPLES)) / SAMPLES
            opened = np.bincount(block.context[at], tables[at], len(block.keys))
            passed = STRENGTH + CONTEXT_DISCOUNT * (_once(block, at) + opened)
            yield block.number, ("seated", Seated(_mean(found["parent"], last), block.seen + STRENGTH, passed, tables, n, p))

    return finished


@dataclass
class Model:
    """The seated restaurants, dealt to blocks; ``unknown`` is the probability of a word that was never seen."""

    spark: SparkSession
    blocks: RDD
    seated: RDD
    unknown: float
    tokens: int
    distinct: int

    def _table(self, columns, schema: str) -> DataFrame:
        def rows(arrived):
            found = _sorted(arrived)
            for block, seated in zip(found["block"], found["seated"], strict=True):
                yield from zip(*(x.tolist() for x in columns(block, seated)), strict=True)

        return self.spark.createDataFrame(_meet(self.blocks, self.seated).mapPartitions(rows), schema)

    @property
    def words(self) -> DataFrame:
        """word, word_n, p (without context), and for the word as a context ``size`` (its customers and strength) and
        ``passed`` (the weight of its parent)."""
        return self._table(lambda b, s: (b.keys, b.n, s.p, s.size, s.passed), "word bigint, word_n bigint, p double, size double, passed double")

    @property
    def pairs(self) -> DataFrame:
        """context, word, n and tables of the stored pairs."""
        return self._table(lambda b, s: (b.keys[b.context], b.others[b.word], b.pair_n, s.tables),
                           "context bigint, word bigint, n bigint, tables double")


def _sent(rows: RDD, kind: str, blocks: int) -> RDD:
    """The messages of a kind, each at the block it is for."""
    return rows.mapPartitions(lambda items: (x for x in items if x[1][0] == kind)).partitionBy(blocks)


def _stored(rows: RDD) -> RDD:
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _seat_all(spark: SparkSession, counted: RDD, blocks: int, seed: int) -> Model:
    """Seat the customers of all blocks."""
    counted = _stored(counted)
    asked = _sent(counted.flatMap(_ask), "ask", blocks)
    dealt = _stored(_meet(counted, asked).mapPartitions(_answerable, True))

    def sizes(item):
        block = item[1][1]
        customers = (block.once + block.again)[block.n > 0]
        return np.array([block.n.sum(), len(customers), (customers == 1).sum(), (customers == 2).sum()])

    total, distinct, single, double = (int(x) for x in dealt.map(sizes).sum())
    counted.unpersist()
    # The usual estimate of the discount from the words with one and two customers.
    discount = min(max(single / max(single + 2 * double, 1), 0.1), 0.9)
    tables, unknown_sum, level, parent, contexts, old = float(distinct), 0.0, None, None, None, []
    for sweep in range(BURN_IN + SAMPLES):
        weight = (STRENGTH + discount * tables) / (distinct + 1)
        arrived = _meet(dealt, parent, _sent(contexts, "opened", blocks)) if contexts else dealt
        parent = _stored(arrived.mapPartitions(_seat_parent([seed, sweep, 0], weight, discount, level if sweep > BURN_IN else None), True))
        customers, tables = (float(x) for x in parent.map(lambda x: np.array([x[1][1].sum(), x[1][2].sum()])).sum())
        for rows in old:
            rows.unpersist()
        old = [parent] + ([contexts] if contexts and sweep < BURN_IN + SAMPLES - 1 else [])
        level = Level(discount, (STRENGTH + discount * tables) / (distinct + 1), customers + STRENGTH)
        if sweep >= BURN_IN:
            unknown_sum += level.unknown / level.size
        if sweep < BURN_IN + SAMPLES - 1:
            told = _sent(_meet(dealt, parent).mapPartitions(_tell), "parent", blocks)
            arrived = _meet(dealt, contexts, told) if contexts else _meet(dealt, told)
            contexts = _stored(arrived.mapPartitions(_seat_contexts([seed, sweep, 1], level), True))
    told = _sent(_meet(dealt, parent).mapPartitions(_average(level)), "word", blocks)
    seated = _stored(_meet(dealt, contexts, parent, told).mapPartitions(_finish([seed, BURN_IN + SAMPLES], level), True))
    return Model(spark, dealt, seated, unknown_sum / SAMPLES, total, distinct)


def learn(words: DataFrame, pairs: DataFrame, seed: int, contexts: DataFrame | None = None) -> Model:
    """Seat all customers of given counts: ``words`` (word, n) and ``pairs`` (context, word, n).

    ``contexts`` (context, seen) counts the words after each context; by
    default every occurrence of a word is one.  Pairs seen once can be left out.
    """
    spark, blocks = words.sparkSession, words.sparkSession.sparkContext.defaultParallelism
    contexts = words.select(F.col("word").alias("context"), F.col("n").alias("seen")) if contexts is None else contexts
    both = (words.select("word", "n", F.lit(0).alias("seen")).union(contexts.select("context", F.lit(0), "seen"))
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))
    rows = (both.rdd.map(lambda r: (r[0] % blocks, ("word", *r)))
            .union(pairs.select("context", "word", "n").rdd.map(lambda r: (r[0] % blocks, ("pair", *r, 0)))))

    def count(number, arrived):
        found = _sorted(arrived)
        keys, n, seen = np.array(sorted(found["word"]), np.int64).reshape(-1, 3).T
        stored = _added_up([tuple(np.array(found["pair"], np.int64).reshape(-1, 4).T)])
        yield number, ("block", _block(number, blocks, stored, keys, n, seen, np.unique(stored[1])))

    return _seat_all(spark, rows.partitionBy(blocks).mapPartitionsWithIndex(count, True), blocks, seed)


def _score(blocks: int, share: float):
    """Sums of each text's tokens in a block."""

    def scored(arrived):
        for _, (kind, *message) in arrived:
            if kind == "block":
                block, = message
                by_key = np.argsort(block.others)
                others = block.others[by_key]
                pairs = pair_key(block.keys[block.context], block.others[block.word])
            elif kind == "seated":
                seated, = message
                # The last number stands for pairs that aren't stored.
                customers = np.append(block.pair_n - CONTEXT_DISCOUNT * seated.tables, 0.0)
            elif kind == "texts":
                yield sum(message[0]) % blocks, ("texts", *message)
            else:
                name, held_out, of_text, context_keys, context, word_keys, word = message
                at, text = _find(block.keys, context_keys), np.repeat(np.arange(len(of_text)), of_text)
                passed, size = seated.passed[at][context], seated.size[at][context]
                at = by_key[_find(others, word_keys)]
                n, p = seated.other_n[at], seated.other_p[at][word]
                wanted = pair_key(context_keys[context], word_keys[word])
                at = _find(pairs, wanted)
                at[np.append(pairs, 0)[at] != wanted] = len(pairs)
                own = np.where((at == len(pairs)) & ~held_out[text], 1 - CONTEXT_DISCOUNT, customers[at])
                values = (n > 0)[word], np.log10((n + 0.1) / share)[word], np.log10(chance(own, passed, p, size))
                yield sum(name) % blocks, ("sums", name, np.stack([np.bincount(text, v, len(of_text)) for v in values]))

    return scored


def score(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", held_out_col: str = "held_out",
          frequent_pairs: int = 1_000_000, seed: int = 0) -> DataFrame:
    """Score every text, learning from the rows whose ``held_out_col`` is not true.

    Returns id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score.  ``score`` is the log10 probability of
    the text's tokens (see :func:`numbered`); its perplexity is
    ``10 ** (-score / n_tokens)``.  ``base_score`` is that of plain word
    frequencies with 0.1 added to each count.

    A task that counts pairs adds them up whenever more than ``frequent_pairs``
    have arrived.  Null texts count as empty, which is just an end.  Repeated
    rows are scored, and learned from, each.  Without training rows, every word
    is the unknown word.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(held_out_col), F.lit(False)).alias("held_out"), text_bytes(text_col).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(size // BLOCK_SIZE + 1, spark.sparkContext.defaultParallelism)
    tokens = texts.rdd.mapPartitionsWithIndex(_deal(blocks, 8 * SHARED_WORDS)).partitionBy(blocks)
    model = _seat_all(spark, tokens.mapPartitionsWithIndex(_count(blocks, frequent_pairs), True), blocks, seed)
    total, share = model.tokens, float(model.tokens + 0.1 * (model.distinct + 1))

    def rows(arrived):
        found = _sorted(arrived)
        sums = defaultdict(float)
        for name, values in found["sums"]:
            sums[name] = sums[name] + values
        for name, ids, held_out, lengths in found["texts"]:
            known, base, after = sums[name]
            yield from zip(ids, held_out.tolist(), lengths.tolist(), known.astype(np.int64).tolist(), [total] * len(ids),
                           base.tolist(), after.tolist(), strict=True)

    scored = _meet(model.blocks, model.seated, tokens).mapPartitions(_score(blocks, share)).partitionBy(blocks).mapPartitions(rows)
    id_type = docs.schema[id_col].dataType.simpleString()
    return spark.createDataFrame(scored, f"`{id_col}` {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                         "base_score double, score double", verifySchema=False)
