"""Logistic-regression classifiers over TF-IDF features.

Features are computed once per cohort, written to the shared checkpoint
folder (cutting lineage, so a lost executor does not re-read and re-tokenise
the corpus) and reused for fitting and for scoring.  Accuracies are plain
DataFrame aggregations over the scored rows.
"""

from __future__ import annotations

import math
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.hashing import NUM_BUCKETS
from inkwell.functions.split import split_side
from inkwell.operators.cohorts import HELD_OUT, TEST, TRAIN
from inkwell.functions.text import tokenize
from inkwell.operators.features import MIN_DOC_FREQ
from inkwell.session import reliable_checkpoint

REG_PARAM = 0.3
# Iteration budget that lets L-BFGS reach the optimum on these problems.
CONVERGED_MAX_ITER = 300
CONVERGED_TOL = 1e-10
# The budget of a quick, unconverged fit (MLlib's own defaults).
QUICK_MAX_ITER = 20
QUICK_TOL = 1e-6


class CohortError(ValueError):
    """A cohort cannot be used to train a classifier."""


class ConvergenceWarning(UserWarning):
    """A fit that should reach the optimum used up its iterations before."""


@dataclass
class TrainedClassifier:
    """Fitted IDF weights and classifier, with the cohort's scored rows."""

    features: IDFModel
    model: LogisticRegressionModel
    scored: DataFrame  # cohort columns + split, probability, prediction


def logistic_regression(max_iter: int = CONVERGED_MAX_ITER, tol: float = CONVERGED_TOL,
                        reg_param: float = REG_PARAM) -> LogisticRegression:
    """Binomial logistic regression with intercept and an L2 penalty on standardised weights."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, tol=tol,
                              regParam=reg_param, elasticNetParam=0.0, family="binomial",
                              standardization=True, fitIntercept=True, threshold=0.5)


def fit_model(train: DataFrame, max_iter: int = CONVERGED_MAX_ITER, tol: float = CONVERGED_TOL,
              reg_param: float = REG_PARAM) -> LogisticRegressionModel:
    """Fit ``features`` and ``label``; warns if a fit to the optimum stops at its iteration limit."""
    model = logistic_regression(max_iter, tol, reg_param).fit(train)
    if tol <= CONVERGED_TOL and model.summary.totalIterations >= max_iter:
        warnings.warn(f"the classifier did not converge in {max_iter} iterations", ConvergenceWarning, stacklevel=2)
    return model


def require_both_classes(train: DataFrame) -> None:
    labels = train.select("label").distinct().limit(3).collect()
    found = sorted(r.label for r in labels)
    if found != [0.0, 1.0]:
        raise CohortError(f"training rows must hold both labels 0 and 1, found {found}")


def _scored(model: LogisticRegressionModel, featurized: DataFrame) -> DataFrame:
    out = model.transform(featurized)
    return (out.withColumn("probability", vector_to_array("probability")[1])
            .drop("rawPrediction", "features", "raw_features", "tokens"))


def hash_rows(df: DataFrame, content_col: str = "content", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Replace the text by its hashed term counts (``raw_features``), ready for IDF and fitting."""
    tokens = df.withColumn("tokens", tokenize(content_col))
    tf = HashingTF(inputCol="tokens", outputCol="raw_features", numFeatures=num_buckets)
    return tf.transform(tokens).drop("tokens", content_col)


def hashed_checkpoint(df: DataFrame, content_col: str = "content",
                      num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Hash once and write the term counts to the shared checkpoint folder.

    Every IDF fit, model fit and scoring pass then reads these vectors
    instead of re-reading and re-tokenising the text, and a lost executor
    recomputes from the checkpoint.
    """
    return reliable_checkpoint(hash_rows(df, content_col, num_buckets))


def _fit_idf(rows: DataFrame, min_doc_freq: int) -> IDFModel:
    return IDF(inputCol="raw_features", outputCol="features", minDocFreq=min_doc_freq).fit(rows)


def train_classifier(cohort: DataFrame, key: str = "url", seed: int = 100, share: float = 0.7,
                     idf_scope: str = "cohort", num_buckets: int = NUM_BUCKETS,
                     min_doc_freq: int = MIN_DOC_FREQ, max_iter: int = CONVERGED_MAX_ITER,
                     tol: float = CONVERGED_TOL, reg_param: float = REG_PARAM,
                     content_col: str = "content") -> TrainedClassifier:
    """Featurize, split and fit a two-class cohort (``label`` 0.0 / 1.0).

    ``cohort`` holds either text (``content_col``) or hashed term counts from
    :func:`hashed_checkpoint`.  ``idf_scope`` 'cohort' fits IDF on every
    cohort row before the split; 'train' fits it on the training rows only.
    The split hashes ``key`` (null keys train).  Raises when training rows
    lack a class.
    """
    if "raw_features" not in cohort.columns:
        cohort = hashed_checkpoint(cohort, content_col, num_buckets)
    split = cohort.withColumn("split", split_side(key, seed, share, TRAIN, TEST))
    if idf_scope == "cohort":
        idf = _fit_idf(split, min_doc_freq)
    elif idf_scope == "train":
        idf = _fit_idf(split.where(F.col("split") == TRAIN), min_doc_freq)
    else:
        raise ValueError("idf_scope must be 'cohort' or 'train'")
    featurized = idf.transform(split).drop("raw_features")
    train = featurized.where(F.col("split") == TRAIN)
    require_both_classes(train)
    model = fit_model(train, max_iter, tol, reg_param)
    return TrainedClassifier(idf, model, _scored(model, featurized))


def score_rows(trained: TrainedClassifier, rows: DataFrame, split: str = HELD_OUT,
               refit_idf: bool = True, min_doc_freq: int = MIN_DOC_FREQ,
               content_col: str = "content", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Score other rows (text or hashed term counts) with a trained classifier.

    With ``refit_idf`` the IDF weights are fitted again on ``rows`` themselves;
    otherwise the classifier's own IDF weights are reused.
    """
    if "raw_features" not in rows.columns:
        rows = hash_rows(rows, content_col, num_buckets)
    idf = _fit_idf(rows, min_doc_freq) if refit_idf else trained.features
    featurized = idf.transform(rows.withColumn("split", F.lit(split))).drop("raw_features")
    return _scored(trained.model, featurized)


def correct_col():
    return (F.col("prediction") == F.col("label")).cast("long")


def accuracy_by(scored: DataFrame, *group_cols: str) -> DataFrame:
    """rows, correct and accuracy per group of scored rows."""
    return (scored.groupBy(*group_cols)
            .agg(F.count("*").alias("rows"), F.sum(correct_col()).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def coefficients(model: LogisticRegressionModel, spark) -> DataFrame:
    """Non-zero coefficients by bucket, and the intercept with a null bucket.

    The model holds one coefficient per bucket, a bounded vector.
    """
    coef = model.coefficients.toArray()
    rows = [(int(i), float(c)) for i, c in enumerate(coef) if c != 0.0]
    rows.append((None, float(model.intercept)))
    return spark.createDataFrame(rows, "bucket int, coefficient double")


def text_classifier(trained: TrainedClassifier, num_buckets: int = NUM_BUCKETS) -> PipelineModel:
    """The classifier with its own bucket weights, from ``tokens`` on, in a form that can be saved and loaded."""
    hashing = HashingTF(inputCol="tokens", outputCol="raw_features", numFeatures=num_buckets)
    return PipelineModel(stages=[hashing, trained.features, trained.model])


def with_probability(df: DataFrame, classifier: PipelineModel, out: str, content_col: str = "content") -> DataFrame:
    """Add the probability of label 1 by a :func:`text_classifier`; null and blank texts are scored without tokens."""
    scored = classifier.transform(df.withColumn("tokens", tokenize(content_col)))
    return (scored.withColumn(out, vector_to_array("probability")[1])
            .drop("tokens", "raw_features", "features", "rawPrediction", "probability", "prediction"))


@dataclass
class TunedClassifier:
    """``report`` has a row per penalty; ``features`` and ``model`` are fitted on all rows with the chosen one."""

    report: DataFrame
    penalty: float
    features: IDFModel
    model: LogisticRegressionModel


def tune_penalty(rows: DataFrame, held: DataFrame, fold_col: str, penalties=(0.03, 0.1, 0.3, 1.0, 3.0),
                 min_doc_freq: int = MIN_DOC_FREQ, parallelism: int = 4) -> TunedClassifier:
    """Choose the penalty that does best on folds which the model hasn't seen.

    ``rows`` and ``held`` hold hashed term counts and ``label``.  Every fold is
    scored by models of all other folds; folds that leave a single class to
    fit are skipped.  ``held`` only measures the result: it never takes part in
    the choice.  Equal accuracies go to the greater penalty.
    """

    def right_answers(train: DataFrame, test: DataFrame) -> tuple[int, list[int], IDFModel, list[LogisticRegressionModel]]:
        idf = _fit_idf(train, min_doc_freq)
        features = idf.transform(train).select("features", "label").persist()
        try:
            models = [fit_model(features, reg_param=p) for p in penalties]
        finally:
            features.unpersist()
        scored = idf.transform(test).select("features", "label")
        for i, model in enumerate(models):
            scored = model.transform(scored).withColumnRenamed("prediction", f"prediction_{i}").drop("rawPrediction", "probability")
        n, *right = scored.agg(F.count("*"), *[F.count_if(F.col(f"prediction_{i}") == F.col("label")) for i in range(len(models))]).first()
        return n, right, idf, models

    # One row per fold and label: the outlets' places in a manifest.
    sizes = rows.groupBy(fold_col, "label").count().collect()
    folds = [f for f in sorted({r[fold_col] for r in sizes}) if len({r.label for r in sizes if r[fold_col] != f}) == 2]
    if not folds:
        raise CohortError("no fold leaves both labels to fit on")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        final = pool.submit(right_answers, rows, held)
        found = list(pool.map(lambda f: right_answers(rows.where(F.col(fold_col) != f), rows.where(F.col(fold_col) == f)), folds))
        n_held, held_right, idf, models = final.result()
    n = sum(size for size, *_ in found)
    right = [sum(r[i] for _, r, *_ in found) for i in range(len(penalties))]
    best = max(range(len(penalties)), key=lambda i: (right[i], penalties[i]))
    report = [(float(p), len(folds), n, right[i] / n, held_right[i] / n_held if n_held else None, i == best) for i, p in enumerate(penalties)]
    table = rows.sparkSession.createDataFrame(
        report, "penalty double, folds int, rows bigint, accuracy double, held_out_accuracy double, chosen boolean")
    return TunedClassifier(table, penalties[best], idf, models[best])


def with_naive_bayes(rows: DataFrame, train: DataFrame, out: str, num_buckets: int = NUM_BUCKETS):
    """Add the prediction (0.0 or 1.0) of a naive Bayes model of ``train``, with one added to each bucket's count.

    Both hold ``tf`` (buckets and counts) and ``label``.  Ties give 0.0.
    """
    priors = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    counts = {label: [0.0] * num_buckets for label in (0.0, 1.0)}
    each = train.select("label", F.inline(F.arrays_zip(F.col("tf.buckets").alias("bucket"), F.col("tf.counts").alias("n"))))
    for r in each.groupBy("label", "bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.label][r.bucket] = r.n

    def score(label: float):
        total = math.log(sum(counts[label]) + num_buckets)
        chances = F.lit([math.log(n + 1) - total for n in counts[label]])
        used = F.zip_with("tf.buckets", "tf.counts", lambda b, n: n * F.element_at(chances, b + 1))
        return F.aggregate(used, F.lit(math.log(priors[label] / sum(priors.values()))), lambda a, x: a + x)

    return rows.withColumn(out, (score(1.0) > score(0.0)).cast("double"))
