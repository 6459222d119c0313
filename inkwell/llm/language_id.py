"""Language of each text: the family first, then the language within it.

Texts are described by the shares of their byte triples.  A logistic model
tells language families apart.  Within a family, one linear support vector
machine for every two languages votes, because closely related languages
differ in few features that a single model over all languages would miss.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import saved

# Language families by ISO 639-1 code; other languages form a family of their own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
}
UNKNOWN = "und"
FEATURES = 2048


def features(text: str) -> np.ndarray:
    """Square roots of the shares of the text's byte triples, in ``FEATURES`` buckets."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    total = np.zeros(FEATURES)
    for at in range(0, len(data) - 2, 1 << 20):
        part = data[at:at + (1 << 20) + 2]
        triples = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        total += np.bincount((triples * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(total / max(total.sum(), 1))


@dataclass
class Model:
    """Weights of the family classes, and of each pair of languages within a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    family_bias: np.ndarray
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]]

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language, and the family's probability times the share of the language's duels it wins (smoothed)."""
        if not self.families:
            return UNKNOWN, 0.0
        z = self.family_weights @ x + self.family_bias
        p = np.exp(z - z.max())
        p /= p.sum()
        best = int(p.argmax())
        chance = dict.fromkeys(self.families[best], 1.0)
        for a, b in combinations(self.families[best], 2):
            weights, bias = self.pairs[a, b]
            second = 1 / (1 + np.exp(-2 * np.clip(weights @ x + bias, -30, 30)))
            chance[a] *= 1 - second
            chance[b] *= second
        language = max(sorted(chance), key=chance.get)
        return language, float(p[best] * chance[language] / sum(chance.values()))


def training_rows(labelled: DataFrame, text_col: str, lang_col: str, id_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language: those whose hashed ids are smallest.

    The limits come from ids and languages alone, so texts outside the sample are never moved.
    """
    place = F.xxhash64(F.col(id_col))
    order = Window.partitionBy("lang").orderBy("place")
    limits = (labelled.select(F.col(lang_col).alias("lang"), place.alias("place"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
              .groupBy("lang").agg(F.max("place").alias("limit")).collect())
    # One number for each language.
    limit = F.create_map(*[F.lit(v) for row in limits for v in row]) if limits else F.lit(None).cast("map<string,bigint>")
    return labelled.where(place <= F.element_at(limit, F.col(lang_col))).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          per_language: int = 1000) -> Model:
    """Fit the models on at most ``per_language`` texts of each language (more only if ids repeat)."""

    @F.pandas_udf("array<float>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float32))

    usable = labelled.where(F.col(lang_col).isNotNull() & has_letter(text_col))
    rows = training_rows(usable, text_col, lang_col, id_col, per_language)
    rows = saved(rows.select("lang", described("text").alias("x")), "language-features")
    languages = [r.lang for r in rows.select("lang").distinct().orderBy("lang").collect()]
    rows = rows.select("lang", array_to_vector("x").alias("features")).coalesce(4).cache()
    family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
    grouped: dict[str, list[str]] = {}
    for lang in languages:
        grouped.setdefault(family_of.get(lang, f"only {lang}"), []).append(lang)
    families = list(grouped.values())
    weights, bias = np.zeros((len(families), FEATURES)), np.zeros(len(families))
    if len(families) > 1:
        label = _number(rows, {lang: i for i, family in enumerate(families) for lang in family})
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=50, standardization=False).fit(label)
        weights, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    pairs = {}
    for family in families:
        for a, b in combinations(family, 2):
            label = _number(rows.where(F.col("lang").isin(a, b)), {a: 0, b: 1})
            model = LinearSVC(regParam=1e-4, maxIter=50, standardization=False).fit(label)
            pairs[a, b] = model.coefficients.toArray(), float(model.intercept)
    rows.unpersist()
    return Model(families, weights, bias, pairs)


def _number(rows: DataFrame, numbers: dict[str, int]) -> DataFrame:
    return rows.replace({k: str(v) for k, v in numbers.items()}, subset="lang").select(
        F.col("lang").cast("double").alias("label"), "features")


def has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``, a struct of ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter gets ``und`` and score 0.  A column
    of ``docs`` that is already called ``language`` is replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        rows = [(UNKNOWN, 0.0) if t is None else model.predict(features(t)) for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.withColumn("language", predicted(F.when(has_letter(text_col), F.col(text_col))))
