"""Classifiers: cohorts, a brute-force fit of the same objective, and controls."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from inkwell.functions.split import split_side
from inkwell.operators import classify
from inkwell.operators.cohorts import TEST, TRAIN, cohort_sizes, stance_cohorts, topic_cohort
from inkwell.plans import classification_jobs as jobs
from inkwell.plans import common


def _brute_force_logistic(x, y, reg=0.3, steps=6000):
    """Minimise mean log loss + reg/2 * sum((w_j s_j)^2) by accelerated gradient descent."""
    s = x.std(axis=0, ddof=1)
    keep = s > 0
    z = x[:, keep] / s[keep]
    n, d = z.shape
    lip = np.linalg.norm(z, 2) ** 2 / (4 * n) + reg
    v = np.zeros(d)
    b = 0.0
    yv, yb = v.copy(), b
    t = 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(z @ yv + yb)))
        gv = z.T @ (p - y) / n + reg * yv
        gb = np.mean(p - y)
        v_new, b_new = yv - gv / lip, yb - gb / lip * 4
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        yv = v_new + (t - 1) / t_new * (v_new - v)
        yb = b_new + (t - 1) / t_new * (b_new - b)
        v, b, t = v_new, b_new, t_new
    w = np.zeros(x.shape[1])
    w[keep] = v / s[keep]
    return w, b


def test_converged_model_matches_brute_force(spark, sf0001):
    arts = common.articles(spark, sf0001, ["url", "content"])
    main, _ = stance_cohorts(arts, common.manifest(spark, sf0001))
    trained = classify.train_classifier(main, max_iter=1000, tol=1e-12)
    feats = trained.features.transform(
        classify.hash_rows(main).withColumn("split", split_side("url", 100, 0.7, TRAIN, TEST)))
    rows = feats.select("split", "label", vector_to_array("features").alias("x")).collect()
    train = [r for r in rows if r.split == TRAIN]
    x = np.array([r.x for r in train])
    y = np.array([r.label for r in train])
    w, b = _brute_force_logistic(x, y)
    mine = 1 / (1 + np.exp(-(np.array([r.x for r in rows]) @ w + b)))
    got = np.array([r.probability for r in trained.scored.select("probability").collect()])
    # Row order differs between the two plans, so the sorted probabilities are compared.
    assert np.allclose(np.sort(mine), np.sort(got), atol=2e-3)
    assert np.isclose(trained.model.intercept, b, atol=5e-2)


def test_one_class_training_is_an_error(spark, sf0001):
    arts = common.articles(spark, sf0001, ["url", "content"])
    main, _ = stance_cohorts(arts, common.manifest(spark, sf0001))
    with pytest.raises(classify.CohortError):
        classify.train_classifier(main.where(F.col("label") == 0.0))


def test_held_out_outlets_never_train(spark, sf001):
    arts = common.articles(spark, sf001, ["url", "content"])
    m = common.manifest(spark, sf001)
    main, held = stance_cohorts(arts, m)
    topic = topic_cohort(arts, m)
    held_outlets = {r.outlet for r in held.select("outlet").distinct().collect()}
    assert held_outlets == {"the_upland_times", "riverside_sentinel"}
    assert not held_outlets & {r.outlet for r in main.select("outlet").distinct().collect()}
    assert not held_outlets & {r.outlet for r in topic.select("outlet").distinct().collect()}


def test_cohort_sizes_cover_splits(spark, sf001):
    sizes = {(r.task, r.split, r.label): r.rows for r in
             cohort_sizes(common.articles(spark, sf001, ["url"]), common.manifest(spark, sf001)).collect()}
    assert {k[1] for k in sizes} == {"training_set", "test_set", "additional_test_set"}
    stance_main = sum(v for (t, s, _), v in sizes.items() if t == "stance" and s != "additional_test_set")
    topic_pos = sum(v for (t, _, lab), v in sizes.items() if t == "topic" and lab == 1.0)
    assert stance_main == topic_pos


def test_report_has_five_rows(spark, sf001):
    for fn in (jobs.classification_report, jobs.classification_report_train_idf):
        rows = {(r.task, r.split): r.accuracy for r in fn(spark, sf001).collect()}
        assert set(rows) == {("stance", "training_set"), ("stance", "test_set"),
                             ("stance", "additional_test_set"), ("topic", "training_set"),
                             ("topic", "test_set")}
        assert all(0.0 <= a <= 1.0 for a in rows.values())
        assert rows[("stance", "training_set")] > 0.9


def test_no_signal_control_is_near_chance(spark, sf001):
    arts = common.articles(spark, sf001, ["url", "content"]).where(F.col("url").isNotNull())
    # Labels drawn from a hash of the url carry no information about the text.
    noise = arts.withColumn("label", (F.pmod(F.xxhash64("url", F.lit("noise")), F.lit(2))).cast("double"))
    trained = classify.train_classifier(noise)
    acc = {r.split: r.accuracy for r in classify.accuracy_by(trained.scored, "split").collect()}
    assert 0.3 <= acc[TEST] <= 0.7


def test_confusion_counts_agree_with_report(spark, sf001):
    conf = jobs.confusion_counts(spark, sf001).collect()
    report = {(r.task, r.split): r.accuracy for r in jobs.classification_report(spark, sf001).collect()}
    for key, acc in report.items():
        cells = [r for r in conf if (r.task, r.split) == key]
        total = sum(r.rows for r in cells)
        correct = sum(r.rows for r in cells if r.label == r.prediction)
        assert abs(correct / total - acc) < 0.03


def test_leave_one_outlet_out_covers_each_stance_outlet(spark, sf001):
    got = {r.outlet: (r.camp, r.rows, r.accuracy) for r in jobs.leave_one_outlet_out(spark, sf001).collect()}
    arts = common.articles(spark, sf001, [])
    m = common.manifest(spark, sf001).where(F.col("camp").isin("a", "b"))
    expected = {r.outlet: (r.camp, r["count"]) for r in arts.join(m, "outlet").groupBy("outlet", "camp").count().collect()}
    assert {k: v[:2] for k, v in got.items()} == expected
    assert all(0.0 <= v[2] <= 1.0 for v in got.values())


def test_outlet_stance_scores_cover_stance_rows(spark, sf001):
    rows = jobs.outlet_stance_scores(spark, sf001).collect()
    assert rows and all(0.0 <= r.mean_probability <= 1.0 for r in rows)
    arts = common.articles(spark, sf001, ["timestamp"]).where(
        F.col("timestamp").between(946684800000, 1893456000000))
    m = common.manifest(spark, sf001).where(F.col("camp").isin("a", "b"))
    assert sum(r.articles for r in rows) == arts.join(m, "outlet").count()
    by_camp = {}
    for r in rows:
        by_camp.setdefault(r.camp, []).append(r.mean_probability)
    assert sum(by_camp["b"]) / len(by_camp["b"]) > sum(by_camp["a"]) / len(by_camp["a"])


def test_scoring_reads_checkpoint_not_text(spark, sf0001):
    arts = common.articles(spark, sf0001, ["url", "content"])
    main, _ = stance_cohorts(arts, common.manifest(spark, sf0001))
    trained = classify.train_classifier(main)
    plan = trained.scored._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
    assert "content" not in trained.scored.columns
