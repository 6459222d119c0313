"""Grouping spelling variants: words that differ by one letter, led by the most frequent.

Two words are near if a one-edit transducer maps one to the other.  The pairs
are the paths of a composition: vocabulary acceptor, transducer, acceptor.  The
acceptors are minimised, so words with equal ends share states and the ends of
two words are compared once for all beginnings.

The composition is divided by its initial states.  Near words agree before or
after the middle of the shorter one, so each word waits at two states: one that
its first half reaches, with its second half still to read, and the reverse.
States where many words wait are divided again, until the edit's place is
known; then only the alphabet's size bounds how many can wait.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import saved

RUN = "[A-Za-zÀ-ÿ]+"
# Words that may wait at one initial state before it is divided.
STATE_WORDS = 5000
# States and remembered comparisons that a task holds before it starts afresh.
STATES_HELD = 300_000


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the words with enough letters and occurrences; only A-Z are lower-cased, null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(RUN), F.lit(0))).alias("run")).where(F.length("run") >= least_length)
    # Lower-casing each different run is far cheaper than lower-casing the texts.
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return (runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


class Acceptor:
    """A minimised acceptor that grows by sets of equally long words, each with its own initial state."""

    def __init__(self):
        # Arcs by state; state 0 accepts only the empty word.
        self.arcs: list[dict[str, int]] = [{}]
        self.known: dict[tuple, int] = {(): 0}
        self.common: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str]) -> int:
        """The initial state of ``words``, which are sorted, different and equally long."""
        path: list[dict[str, int]] = [{} for _ in range(len(words[0]) + 1)]
        for word, after in zip(words, [*words[1:], None]):
            # What the next word doesn't share is complete: equal states become one.
            shared = -1 if after is None else len(os.path.commonprefix([word, after]))
            for depth in range(len(word), max(shared, 0), -1):
                path[depth - 1][word[depth - 1]] = self._state(path[depth])
                path[depth] = {}
        return self._state(path[0])

    def _state(self, arcs: dict[str, int]) -> int:
        key = tuple(arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
        return self.known[key]

    def both(self, one: int, other: int) -> list[str]:
        """Words that both states accept."""
        if one == 0 or other == 0:
            return [""] if one == other else []
        key = (one, other) if one <= other else (other, one)
        if key not in self.common:
            a, b = self.arcs[key[0]], self.arcs[key[1]]
            self.common[key] = [c + rest for c in a if c in b for rest in self.both(a[c], b[c])]
        return self.common[key]

    def replaced(self, state: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one letter."""
        arcs = list(self.arcs[state].items())
        for at, (c, next_) in enumerate(arcs):
            yield from ((c + u, c + v) for u, v in self.replaced(next_))
            yield from ((c + rest, d + rest) for d, other in arcs[at + 1:] for rest in self.both(next_, other))

    def inserted(self, short: int, long: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``short`` and one from ``long`` that has one letter more.

        A letter added to a run of the same letter counts as its last.
        """
        for c, next_ in self.arcs[long].items():
            yield from ((rest, c + rest) for rest in self.both(short, next_) if rest[:1] != c)
            if c in self.arcs[short]:
                yield from ((c + u, c + v) for u, v in self.inserted(self.arcs[short][c], next_))


def _waiting(words: DataFrame, start, end) -> DataFrame:
    """Words by initial state: what comes before and after the ``start`` to ``end`` part of the shorter word is read.

    ``size`` is the length of the shorter word of a pair; the word itself has as many letters, or one more.
    """
    own = F.length("word")
    rest = F.substring("word", start + 1, end - start + own - F.col("size"))
    state = F.concat_ws("/", "size", start, end, F.substring("word", F.lit(1), start), F.substring("word", end + 1 + own - F.col("size"), own))
    return words.select("word", "n", "size", start.alias("start"), end.alias("end"), state.alias("state"), rest.alias("rest"))


def _halves(words: DataFrame, start, end) -> DataFrame:
    middle = F.floor((start + end) / 2).cast("int")
    return _waiting(words, start, middle).unionByName(_waiting(words, middle, end))


def initial_states(words: DataFrame, state_words: int = STATE_WORDS) -> DataFrame:
    """Every word's initial states, none with more than ``state_words`` words unless its edit has one place left."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    states = saved(_halves(words.select("word", "n", sizes).where("size > 0"), F.lit(0), F.col("size")), "initial-states")
    parts = []
    while True:
        crowded = saved(states.where("end - start > 1").groupBy("state").count().where(F.col("count") > state_words).select("state"), "crowded-states")
        if crowded.isEmpty():
            break
        parts.append(states.join(crowded, "state", "left_anti"))
        states = saved(_halves(states.join(crowded, "state", "left_semi"), F.col("start"), F.col("end")), "initial-states")
    for part in parts:
        states = states.unionByName(part)
    return states


def near_words(words: DataFrame, state_words: int = STATE_WORDS) -> DataFrame:
    """(word, near, near_n): all ordered pairs of ``words`` (word, n) that one inserted, deleted or replaced letter tells apart."""

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acceptor, left = Acceptor(), None
        for batch in batches:
            # The last state of a batch may go on in the next one.
            batch = batch if left is None else pd.concat([left, batch])
            last = batch["state"] == batch["state"].iloc[-1]
            left = batch[last]
            yield pairs(acceptor, batch[~last])
            if len(acceptor.arcs) + len(acceptor.common) > STATES_HELD:
                acceptor = Acceptor()
        if left is not None:
            yield pairs(acceptor, left)

    def pairs(acceptor: Acceptor, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, at in rows.groupby("state", sort=False).indices.items():
            if len(at) < 2:
                continue
            group = rows.iloc[at]
            own = {r: (w, n) for r, w, n in zip(group["rest"], group["word"], group["n"])}
            part = int(group["end"].iloc[0] - group["start"].iloc[0])
            short, long = ([r for r in own if len(r) == size] for size in (part, part + 1))
            if not short:
                continue
            start = acceptor.add(short)
            near = list(acceptor.replaced(start))
            if long:
                # A letter added at the end of this part is also one added at the start of the next.
                inner = group["end"].iloc[0] < group["size"].iloc[0]
                near += [(u, v) for u, v in acceptor.inserted(start, acceptor.add(long)) if not (inner and v.startswith(u))]
            found += [(*own[u], *own[v]) for u, v in near]
        table = pd.DataFrame(found, columns=["word", "n", "near", "near_n"])
        turned = table.rename(columns={"word": "near", "n": "near_n", "near": "word", "near_n": "n"})
        return pd.concat([table, turned])[["word", "near", "near_n"]]

    return (initial_states(words, state_words).repartition("state").sortWithinPartitions("state", "rest")
            .mapInPandas(compose, "word string, near string, near_n bigint"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the form at the end of each chain, whose length doubles with each join."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "word-roots")
        if step.where("moved").isEmpty():
            return step.drop("moved")
        reached = step.drop("moved")


def variants(words: DataFrame, times: float = 2, state_words: int = STATE_WORDS) -> DataFrame:
    """Each word of ``words`` (word, n; different words) with the form it is a variant of.

    ``form`` is its near word with the largest n (ties: the first in code-point
    order), if that is at least ``times`` its own, else null; ``form_n`` is the
    form's n.  ``root`` follows the forms to the last one, and is the word
    itself without a form.  ``n_near`` counts the near words.
    """
    words = saved(words.where(F.length("word") > 0), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, state_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    follows = -F.col("best.less") >= F.col("n") * times
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.near")).alias("form"),
        F.when(follows, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
