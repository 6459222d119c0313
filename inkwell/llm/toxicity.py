"""Toxicity scores learned from many weak voters.

Words, and beginnings of words, that are much more frequent in toxic texts
become lexicon voters; a few patterns vote as well.  A generative label model
estimates how often each voter is right, and which voters merely repeat each
other.  Its posterior labels train a linear classifier, which scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import saved, sieve

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 9)
# Log-likelihood gain an entry needs, far beyond what chance gives among millions of entries.
LEAST_GAIN = 10
PATTERNS = {"shouting": re.compile(r"\b[A-Z]{4,} [A-Z]{4,}\b"), "exclaiming": re.compile(r"!{3,}")}


def entries(word: str) -> list[str]:
    """The lexicon entries that a word matches: itself, and its beginnings with a star."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


class Votes(dict):
    """The number of the voter of each word (the first entry that has one), or -1."""

    def __init__(self, lexicon: list[str]):
        super().__init__()
        self.voter = {entry: i for i, entry in enumerate(lexicon)}

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = vote = next((self.voter[e] for e in entries(word) if e in self.voter), -1)
        return vote


def width(lexicon_size: int) -> int:
    """Number of values that describe a text."""
    return lexicon_size + len(PATTERNS) + 3


def describe(text: str | None, votes: Votes) -> np.ndarray:
    """Votes (0 or 1) of the lexicon, the patterns and a voter for texts without hits; then hits and their share as logs."""
    words = WORD.findall(text.lower()) if text else []
    found = np.fromiter(map(votes.__getitem__, words), np.int64, len(words))
    found = found[found >= 0]
    k = len(votes.voter)
    x = np.zeros(width(k))
    x[found] = 1
    x[-3] = not len(found)
    x[k:k + len(PATTERNS)] = [bool(text and p.search(text)) for p in PATTERNS.values()]
    x[-2:] = np.log1p(len(found)), np.log1p(1000 * len(found) / max(len(words), 1))
    return x


def mine_lexicon(labelled: DataFrame, size: int) -> list[str]:
    """Entries with the strongest lean towards toxic texts (log-likelihood ratio), without repeats of one another."""

    def table(seen: dict[int, Counter]) -> pd.DataFrame:
        rows = [(e, seen[1][e], seen[0][e]) for e in seen[1]]
        return pd.DataFrame([*rows, *((e, 0, n) for e, n in seen[0].items() if e not in seen[1])],
                            columns=["entry", "toxic", "clean"])

    def count(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update({e for w in set(WORD.findall(text.lower())) for e in entries(w)})
                seen[toxic][""] += 1
                if len(seen[0]) + len(seen[1]) > 1_000_000:
                    yield table(seen)
                    seen = {0: Counter(), 1: Counter()}
        yield table(seen)

    counts = labelled.mapInPandas(count, "entry string, toxic bigint, clean bigint").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = saved(counts.where("toxic >= 3"), "lexicon-counts")
    totals = counts.where("entry = ''").first()
    if totals is None or not totals.clean:
        return []
    a, b = F.col("toxic"), F.col("clean")
    share = totals.toxic / (totals.toxic + totals.clean)
    gain = a * F.log(a / ((a + b) * share)) + b * F.log(F.greatest(b, F.lit(0.5)) / ((a + b) * (1 - share)))
    top = (counts.where((F.col("entry") != "") & (a / totals.toxic > 5 * b / totals.clean)).withColumn("gain", gain)
           .where(F.col("gain") >= LEAST_GAIN).orderBy(F.desc("gain"), "entry").limit(20 * size).toPandas())
    chosen: list[str] = []
    for entry in top["entry"]:
        stem = entry.rstrip("*")
        if not any(c.endswith("*") and stem.startswith(c[:-1]) or entry.endswith("*") and c.startswith(stem) for c in chosen):
            chosen.append(entry)
        if len(chosen) == size:
            break
    return chosen


@dataclass
class LabelModel:
    """What each voter's vote adds to the log odds of a toxic text; a voter that doesn't vote abstains."""

    start: float
    vote: np.ndarray

    def posterior(self, votes: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Chance that each row is toxic; ``known`` labels (0 or 1, NaN for none) count as a voter right 9 times in 10."""
        logit = self.start + votes @ self.vote
        logit = logit + np.log(9) * np.nan_to_num(2 * known - 1)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 20) -> LabelModel:
    """Estimate each voter's rates in toxic and clean rows by expectation maximisation.

    Voters that agree beyond what the labels explain share their weight.
    """
    p = np.where(np.isnan(known), np.nanmean(known), 0.05 + 0.9 * np.nan_to_num(known))
    for _ in range(rounds):
        clean, toxic = ((votes.T @ w + 0.5) / (w.sum() + 1) for w in (1 - p, p))
        rest = votes - np.outer(1 - p, clean) - np.outer(p, toxic)
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        related = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum((related**2).sum(0), 1)
        share = np.clip(p.mean(), 1e-3, 1 - 1e-3)
        model = LabelModel(float(np.log(share / (1 - share))), weight * np.log(toxic / clean))
        p = model.posterior(votes, known)
    return model


@dataclass
class Model:
    lexicon: list[str]
    weights: np.ndarray
    bias: float


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic",
          lexicon_size: int = 200, max_rows: int = 12_000) -> Model:
    """Mine the lexicon from all labelled rows, and fit on at most about ``max_rows``, those whose hashed ids are smallest.

    Labels other than 0 and 1 are ignored.  Without both labels the model has
    no voters and gives every text the share of toxic labels.
    """
    own = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    n = own.count()
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    labelled = sieve(own, "id")
    # Only labelled texts move, and they move in the same way at every size.
    rows = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where(labelled("id"))
            .join(own.hint("merge"), "id"))
    lexicon = mine_lexicon(rows.select("text", "toxic"), lexicon_size)
    rows = rows.where(place < int(1_000_000 * min(1.0, max_rows / max(n, 1))))

    @F.pandas_udf("array<float>")
    def described(texts: pd.Series) -> pd.Series:
        votes = Votes(lexicon)
        return texts.map(lambda t: describe(t, votes))

    seen = saved(rows.select(F.col("toxic").cast("double").alias("toxic"), described("text").alias("x")), "toxicity-votes")
    table = seen.toPandas()
    if table["toxic"].nunique() < 2:
        share = float(np.clip(table["toxic"].mean() if len(table) else 0.0, 1e-3, 1 - 1e-3))
        return Model(lexicon, np.zeros(width(len(lexicon))), float(np.log(share / (1 - share))))
    judge = fit_label_model(np.stack(table["x"])[:, :-2], table["toxic"].to_numpy())

    @F.pandas_udf("double")
    def posterior(x: pd.Series, toxic: pd.Series) -> pd.Series:
        return pd.Series(judge.posterior(np.stack(x)[:, :-2], toxic.to_numpy()))

    # A posterior label becomes two weighted rows, one for each class.
    chance = seen.withColumn("p", posterior("x", "toxic"))
    both = F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                   F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")))
    rows = chance.select(array_to_vector("x").alias("features"), F.inline(both))
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows)
    return Model(lexicon, fitted.coefficients.toArray(), float(fitted.intercept))


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; null and empty texts get the score of a text without hits.

    A column of ``docs`` that is already called ``toxicity`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        votes = Votes(model.lexicon)
        return texts.map(lambda t: float(1 / (1 + np.exp(-(model.weights @ describe(t, votes) + model.bias))))).astype(float)

    return docs.withColumn("toxicity", scored(F.col(text_col)))
