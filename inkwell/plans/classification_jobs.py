"""Classification jobs: stance and topic classifiers and their reports.

Stance: camp a (label 0) against camp b (label 1), without each camp's
highest-position outlet, which is kept for scoring on unseen outlets.
Topic: neutral outlets (0) against the same stance outlets (1).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.split import split_side
from inkwell.functions.timeparts import epoch_ms_in_range
from inkwell.functions.text import tokenize
from inkwell.operators import classify
from inkwell.operators.classify import (
    CONVERGED_MAX_ITER,
    CONVERGED_TOL,
    QUICK_MAX_ITER,
    QUICK_TOL,
    accuracy_by,
    hashed_checkpoint,
    score_rows,
    train_classifier,
)
from inkwell.operators.cohorts import HELD_OUT, TEST, TRAIN, stance_cohorts, topic_cohort, union_corpora
from inkwell.operators.features import token_buckets, with_hashed_counts
from inkwell.operators.quality import publication_month
from inkwell.operators.tokens import top_k_per_group
from inkwell.plans import common
from inkwell.session import fresh_dir, reliable_checkpoint
from inkwell.sources.manifest import (
    NEUTRAL_CAMP,
    STANCE_CAMPS,
    require_holdout_ready,
    require_unique_outlets,
)

_COLUMNS = ["url", "content"]


def _cohorts(spark: SparkSession, tables_dir: str, camps=STANCE_CAMPS, extra_columns=(), counts: bool = False):
    return _cohorts_of(common.articles(spark, tables_dir, [*_COLUMNS, *extra_columns]), common.manifest(spark, tables_dir), camps, counts)


def _cohorts_of(articles: DataFrame, m: DataFrame, camps=STANCE_CAMPS, counts: bool = False):
    """Hashed rows of the manifest outlets of ``camps``, and the stance cohorts built from them.

    Text is tokenised and hashed once and checkpointed; every fit and score
    below reads the checkpointed term counts.  With ``counts`` they are also
    kept as columns (``tf``).
    """
    # Manifest checks come first: they are cheap, and the hashing pass is not.
    require_unique_outlets(m)
    require_holdout_ready(m)
    listed = m.where(F.col("camp").isin(*camps)).select("outlet")
    arts = articles.join(listed, "outlet")
    hashed = hashed_checkpoint(with_hashed_counts(arts) if counts else arts)
    main, held = stance_cohorts(hashed, m, check=False)
    return hashed, m, main, held


def _stance(spark, tables_dir, idf_scope="cohort", max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL):
    hashed, m, main, held = _cohorts(spark, tables_dir)
    trained = train_classifier(main, idf_scope=idf_scope, max_iter=max_iter, tol=tol)
    return trained, held, hashed, m


def _held_scored(trained, held, idf_scope="cohort"):
    return score_rows(trained, held, HELD_OUT, refit_idf=(idf_scope == "cohort"))


def _report_rows(spark, tables_dir, idf_scope="cohort", max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL):
    """Scored rows of every task and split, as (task, split, outlet, camp, label, prediction)."""
    return _scored_tasks(_cohorts(spark, tables_dir, (*STANCE_CAMPS, NEUTRAL_CAMP)), idf_scope, max_iter, tol)


def accuracy_report(articles: DataFrame, manifest: DataFrame) -> DataFrame:
    """The five accuracies (task, split, accuracy) of any articles with outlet, url and content."""
    rows = _scored_tasks(_cohorts_of(articles.select("outlet", *_COLUMNS), manifest, (*STANCE_CAMPS, NEUTRAL_CAMP)))
    return accuracy_by(rows, "task", "split").select("task", "split", "accuracy")


def _scored_tasks(cohorts, idf_scope="cohort", max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL) -> DataFrame:
    hashed, m, main, held = cohorts
    stance = train_classifier(main, idf_scope=idf_scope, max_iter=max_iter, tol=tol)
    topic = train_classifier(topic_cohort(hashed, m, check=False), idf_scope=idf_scope,
                             max_iter=max_iter, tol=tol)
    cols = ["split", "outlet", "camp", "label", "prediction"]
    return union_corpora([
        stance.scored.select(F.lit("stance").alias("task"), *cols),
        _held_scored(stance, held, idf_scope).select(F.lit("stance").alias("task"), *cols),
        topic.scored.select(F.lit("topic").alias("task"), *cols),
    ])


REPORT_SCHEMA = "task string, split string, accuracy double"


def _write_and_read(spark: SparkSession, report: DataFrame, folder: str | None, name: str) -> DataFrame:
    target = folder or fresh_dir(spark, name)
    report.write.mode("overwrite").json(target)
    return spark.read.schema(REPORT_SCHEMA).json(target)


def classification_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Five accuracies: stance and topic on training and test rows, stance on held-out outlets.

    The report is written as JSON lines, replacing any earlier one, and read back.
    """
    report = accuracy_by(_report_rows(spark, tables_dir), "task", "split").select("task", "split", "accuracy")
    return _write_and_read(spark, report, folder, "classification-report")


def classification_report_train_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with IDF fitted on each task's training rows only."""
    rows = _report_rows(spark, tables_dir, idf_scope="train")
    return accuracy_by(rows, "task", "split").select("task", "split", "accuracy")


def twenty_iteration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as a 20-iteration optimiser leaves it (not converged)."""
    rows = _report_rows(spark, tables_dir, max_iter=QUICK_MAX_ITER, tol=QUICK_TOL)
    return accuracy_by(rows, "task", "split").select("task", "split", "accuracy")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_report_rows(spark, tables_dir)
            .groupBy("task", "split", "label", "prediction").agg(F.count("*").alias("rows")))


def _task_accuracy(trained) -> DataFrame:
    return accuracy_by(trained.scored, "split").select("split", "accuracy", "rows")


def stance_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test accuracy of the stance classifier."""
    trained, _, _, _ = _stance(spark, tables_dir)
    return _task_accuracy(trained)


def topic_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test accuracy of the topic classifier."""
    hashed, m, _, _ = _cohorts(spark, tables_dir, (*STANCE_CAMPS, NEUTRAL_CAMP))
    return _task_accuracy(train_classifier(topic_cohort(hashed, m, check=False)))


def unseen_outlet_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stance accuracy on each held-out outlet and on both together (outlet null)."""
    trained, held, _, _ = _stance(spark, tables_dir)
    scored = _held_scored(trained, held)
    return (scored.rollup("outlet")
            .agg(F.count("*").alias("rows"), F.avg(classify.correct_col().cast("double")).alias("accuracy")))


def unseen_outlet_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    trained, held, _, _ = _stance(spark, tables_dir)
    return _held_scored(trained, held).select("outlet", "url", "label", "probability", "prediction")


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero coefficients of the stance classifier by bucket, and its intercept."""
    trained, _, _, _ = _stance(spark, tables_dir)
    return classify.coefficients(trained.model, spark)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stance probabilities and predictions of the test-split rows."""
    trained, _, _, _ = _stance(spark, tables_dir)
    return (trained.scored.where(F.col("split") == TEST)
            .select("outlet", "url", "label", "probability", "prediction"))


def train_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    trained, _, _, _ = _stance(spark, tables_dir)
    return (accuracy_by(trained.scored.where(F.col("split") == TRAIN))
            .select("rows", "accuracy"))


def test_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rows, correct predictions and accuracy of the stance classifier per split."""
    trained, _, _, _ = _stance(spark, tables_dir)
    named = trained.scored.withColumn(
        "split", F.when(F.col("split") == TRAIN, F.lit("train")).otherwise(F.lit("test")))
    return accuracy_by(named, "split").select("split", "rows", "correct", "accuracy")


def train_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stance cohort row with its side and the fitted model's prediction."""
    trained, _, _, _ = _stance(spark, tables_dir)
    side = F.when(F.col("split") == TRAIN, F.lit("train")).otherwise(F.lit("test"))
    return trained.scored.select("outlet", "url", "label", side.alias("side"), "prediction")


def accuracy_by_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stance accuracy per outlet on test rows and on the held-out outlets."""
    trained, held, _, _ = _stance(spark, tables_dir)
    cols = ["outlet", "camp", "label", "prediction"]
    scored = union_corpora([
        trained.scored.where(F.col("split") == TEST).select(*cols, F.lit(False).alias("held_out")),
        _held_scored(trained, held).select(*cols, F.lit(True).alias("held_out")),
    ])
    return (accuracy_by(scored, "outlet", "camp", "held_out")
            .select("outlet", "camp", "held_out", "rows", "accuracy"))


def leave_one_outlet_out(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Accuracy on each stance outlet of a classifier trained on all the others.

    One fit per outlet, as in cross-validation.  The cohort is hashed once;
    each fit reads the checkpointed term counts, fits IDF on the other
    outlets' rows and reuses it for the left-out rows.  Up to ``parallelism``
    fits run at once as concurrent Spark jobs.
    """
    hashed, m, _, _ = _cohorts(spark, tables_dir)
    stance_m = m.where(F.col("camp").isin(*STANCE_CAMPS))
    labelled = (hashed.join(stance_m.select("outlet", "camp"), "outlet")
                .withColumn("label", F.when(F.col("camp") == STANCE_CAMPS[1], 1.0).otherwise(0.0)))
    outlets = sorted(r.outlet for r in labelled.select("outlet").distinct().collect())

    def fit_without(outlet: str) -> DataFrame:
        # Every row of the other outlets trains: a share of 1.0 puts all rows on the train side.
        trained = train_classifier(labelled.where(F.col("outlet") != outlet), share=1.0)
        scored = score_rows(trained, labelled.where(F.col("outlet") == outlet), "left_out", refit_idf=False)
        return accuracy_by(scored, "outlet", "camp").select("outlet", "camp", "rows", "accuracy")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(lambda o: reliable_checkpoint(fit_without(o)), outlets))
    return union_corpora(parts)


def tune_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each penalty on outlets that the stance classifier never saw, and the one chosen by it.

    The outlets at one position of both camps are left out together.
    """
    return tuned_stance_classifier(spark, tables_dir).report


def tuned_stance_classifier(spark: SparkSession, tables_dir: str) -> classify.TunedClassifier:
    """The stance classifier with the penalty that :func:`tune_penalty` reports as chosen."""
    _, m, main, held = _cohorts(spark, tables_dir)
    return classify.tune_penalty(main.join(m.select("outlet", "position"), "outlet"), held, "position")


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of a majority guess, naive Bayes and the stance classifier on the same splits."""
    _, _, main, held = _cohorts(spark, tables_dir, counts=True)
    trained = train_classifier(main)
    columns = ["split", "label", "tf", F.col("prediction").alias("logistic")]
    rows = union_corpora([trained.scored.select(*columns), _held_scored(trained, held).select(*columns)])
    train = trained.scored.where(F.col("split") == TRAIN)
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first().label
    rows = classify.with_naive_bayes(rows, train, "naive_bayes").withColumn("majority", F.lit(majority))
    each = F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in ("majority", "naive_bayes", "logistic")])
    return accuracy_by(rows.select("split", "label", F.inline(each)), "model", "split").select("model", "split", "rows", "accuracy")


def save_classifiers(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Train the stance and the topic classifier and save each with its own bucket weights, replacing earlier ones."""
    hashed, m, main, _ = _cohorts(spark, tables_dir, (*STANCE_CAMPS, NEUTRAL_CAMP))
    for task, cohort in (("stance", main), ("topic", topic_cohort(hashed, m, check=False))):
        classify.text_classifier(train_classifier(cohort)).write().overwrite().save(f"{folder}/{task}")


def outlet_stance_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stance probability per stance outlet and publication month.

    The converged stance classifier scores every row of the stance outlets:
    its own cohort rows with the cohort's features, and the held-out outlets'
    rows with IDF refitted on them.  A camp-b outlet whose mean drifts toward
    camp a over the months changes its wording, whatever its stance.
    """
    hashed, m, main, held = _cohorts(spark, tables_dir, extra_columns=["timestamp"])
    trained = train_classifier(main)
    cols = ["outlet", "camp", "timestamp", "probability"]
    scored = union_corpora([trained.scored.select(*cols), _held_scored(trained, held).select(*cols)])
    return (scored.where(epoch_ms_in_range("timestamp"))
            .groupBy("outlet", "camp", publication_month().alias("month"))
            .agg(F.count("*").alias("articles"), F.avg("probability").alias("mean_probability")))


def top_features(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most positive and k most negative buckets, with the training tokens in them."""
    hashed, m, main, _ = _cohorts(spark, tables_dir)
    trained = train_classifier(main)
    coef = classify.coefficients(trained.model, spark).where(F.col("bucket").isNotNull())
    top_b = top_k_per_group(coef.withColumn("_g", F.lit(1)), ["_g"],
                            [F.desc("coefficient"), F.asc("bucket")], k).where(F.col("coefficient") > 0)
    top_a = top_k_per_group(coef.withColumn("_g", F.lit(1)), ["_g"],
                            [F.asc("coefficient"), F.asc("bucket")], k).where(F.col("coefficient") < 0)
    chosen = (top_b.select("bucket", "coefficient", F.lit("b").alias("direction"))
              .unionByName(top_a.select("bucket", "coefficient", F.lit("a").alias("direction"))))
    text_main, _ = stance_cohorts(common.articles(spark, tables_dir, _COLUMNS), m, check=False)
    train_rows = text_main.where(split_side("url", 100, 0.7, TRAIN, TEST) == TRAIN)
    train_tokens = (train_rows
                    .select(F.explode(F.array_distinct(tokenize("content"))).alias("token")).distinct())
    tokens = (token_buckets(train_tokens).join(F.broadcast(chosen.select("bucket")), "bucket")
              .groupBy("bucket").agg(F.sort_array(F.collect_list("token")).alias("tokens")))
    return (chosen.join(tokens, "bucket", "left")
            .select("direction", "bucket", "coefficient",
                    F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens")))
