"""Reports, penalties and model comparisons against models that numpy fits to the same rows."""

import datetime as dt
import hashlib
import json
import os

import numpy as np
import pandas as pd
import pytest

from inkwell.operators import classify
from inkwell.plans import classification_jobs as jobs
from inkwell.streaming import feed_stream
from tests.test_model_results import BUCKETS, counts


def weights(x):
    df = (x > 0).sum(0)
    return np.where(df >= 5, np.log((len(x) + 1) / (df + 1)), 0)


def fitted(x, y, penalty=0.3):
    """Margins of the converged classifier for any rows: Newton's method on one weight per training row."""
    spread = x.std(0, ddof=1)
    used = spread > 0
    z, n = x[:, used] / spread[used], len(x)
    gram, a, b = z @ z.T, np.zeros(n), 0.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-(gram @ a + b)))
        w = p * (1 - p)
        slope = np.append(penalty * n * a + p - y, (p - y).sum())
        if np.abs(slope).max() < 1e-9:
            break
        inner = penalty * n * np.eye(n) + w[:, None] * gram
        a_b = np.linalg.solve(np.block([[inner, w[:, None]], [(w @ gram)[None], np.array([[w.sum()]])]]), slope)
        a, b = a - a_b[:-1], b - a_b[-1]
    return lambda rows: rows[:, used] / spread[used] @ (z.T @ a) + b


@pytest.fixture(scope="module")
def rows(sf001):
    found = pd.read_parquet(os.path.join(sf001, "articles.parquet"))
    outlets = pd.read_parquet(os.path.join(sf001, "outlets.parquet"))
    found["outlet"] = found["source_file"].str.replace(r"\.[^.]*$", "", regex=True)
    found = found.merge(outlets, on="outlet").reset_index(drop=True)
    top = found["camp"].map(outlets.groupby("camp")["position"].max())
    found["held"] = found["camp"].isin(["a", "b"]) & (found["position"] == top)
    found["train"] = [u is None or int(hashlib.md5(f"100:{u}".encode()).hexdigest()[:8], 16) % 10_000 < 7000 for u in found["url"]]
    return found, counts(found["content"])


def accuracy(margins, labels):
    return float(((margins > 0) == (labels == 1)).mean())


def expected_report(rows):
    table, x = rows
    want = {}
    for task, own, label in (("stance", table["camp"].isin(["a", "b"]) & ~table["held"], table["camp"] == "b"),
                             ("topic", ~table["held"], table["camp"] != "neutral")):
        own, label, train = own.to_numpy(), label.to_numpy(), table["train"].to_numpy()
        idf = weights(x[own])
        model = fitted(x[own & train] * idf, label[own & train].astype(float))
        for split, at in (("training_set", own & train), ("test_set", own & ~train)):
            want[task, split] = accuracy(model(x[at] * idf), label[at])
        if task == "stance":
            held = table["held"].to_numpy()
            want[task, "additional_test_set"] = accuracy(model(x[held] * weights(x[held])), label[held])
    return want


def test_report_and_topic_accuracies(spark, sf001, rows):
    want = expected_report(rows)
    found = {(r.task, r.split): r.accuracy for r in jobs.classification_report(spark, sf001).collect()}
    assert found == {k: pytest.approx(v, abs=0.005) for k, v in want.items()}
    topic = {r.split: r.accuracy for r in jobs.topic_classification(spark, sf001).collect()}
    assert topic == {s: pytest.approx(v, abs=0.005) for (task, s), v in want.items() if task == "topic"}


def test_penalty_is_chosen_on_unseen_outlets(spark, sf001, rows):
    table, x = rows
    stance, label = table["camp"].isin(["a", "b"]).to_numpy(), (table["camp"] == "b").to_numpy(float)
    held, place = table["held"].to_numpy(), table["position"].to_numpy()
    found = {r.penalty: r for r in jobs.tune_penalty(spark, sf001).collect()}
    assert list(found) == [0.03, 0.1, 0.3, 1.0, 3.0] and [r.chosen for r in found.values()].count(True) == 1
    assert found[max(found, key=lambda p: (found[p].accuracy, p))].chosen
    own = stance & ~held
    for penalty in (0.1, 3.0):
        right = 0
        for fold in np.unique(place[own]):
            train, test = own & (place != fold), own & (place == fold)
            idf = weights(x[train])
            right += accuracy(fitted(x[train] * idf, label[train], penalty)(x[test] * idf), label[test]) * test.sum()
        idf = weights(x[own])
        unseen = accuracy(fitted(x[own] * idf, label[own], penalty)(x[held] * idf), label[held])
        row = found[penalty]
        assert (row.folds, row.rows) == (len(np.unique(place[own])), own.sum())
        assert (row.accuracy, row.held_out_accuracy) == (pytest.approx(right / own.sum(), abs=0.01), pytest.approx(unseen, abs=0.02))


def test_naive_bayes_and_majority(spark, sf001, rows):
    table, x = rows
    label, train = (table["camp"] == "b").to_numpy(), table["train"].to_numpy()
    stance, held = table["camp"].isin(["a", "b"]).to_numpy(), table["held"].to_numpy()
    fit = stance & ~held & train
    scores = []
    for c in (False, True):
        n = x[fit & (label == c)].sum(0)
        scores.append(np.log((label[fit] == c).mean()) + x @ np.log((n + 1) / (n.sum() + BUCKETS)))
    found = {(r.model, r.split): (r.rows, r.accuracy) for r in jobs.compare_classifiers(spark, sf001).collect()}
    assert len(found) == 9
    most = label[fit].mean() > 0.5
    for split, at in (("training_set", fit), ("test_set", stance & ~held & ~train), ("additional_test_set", held)):
        assert found["naive_bayes", split] == (at.sum(), pytest.approx(((scores[1] > scores[0]) == label)[at].mean()))
        assert found["majority", split] == (at.sum(), pytest.approx((label[at] == most).mean()))
        assert found["logistic", split][1] == pytest.approx(expected_report(rows)["stance", split], abs=0.005)


def test_a_fit_that_stops_early_is_reported(spark):
    rng = np.random.default_rng(1)
    texts = [(float(i % 2), " ".join(rng.choice([f"w{j + 3 * (i % 2)}" for j in range(9)], 20))) for i in range(60)]
    cohort = spark.createDataFrame([(label, text, str(i)) for i, (label, text) in enumerate(texts)], "label double, content string, url string")
    with pytest.warns(classify.ConvergenceWarning):
        classify.train_classifier(cohort, max_iter=2)


def test_arriving_articles_are_labelled_once(spark, sf001, tmp_path):
    # Made-up feed lines; the third is broken.
    at = dt.datetime(2021, 1, 1)
    first = [("x.json", json.dumps({"url": "u1", "content": "perhaps the vote"}), at), ("x.json", json.dumps({"content": None}), at), ("x.json", "{", at)]
    more = [("y.json", json.dumps({"url": "u1", "content": "perhaps the vote"}), at), ("y.json", json.dumps({"url": "u2", "content": ""}), at)]
    jobs.save_classifiers(spark, sf001, f"{tmp_path}/models")
    for lines in (first, more, []):
        if lines:
            spark.createDataFrame(lines, feed_stream.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        feed_stream.label_arriving_articles(spark, *[f"{tmp_path}/{d}" for d in ("landing", "models", "labels", "bad", "progress")])
    found = feed_stream.labelled_articles(spark, f"{tmp_path}/labels").collect()
    assert sorted((r.source_file, r.url or "") for r in found) == [("x.json", ""), ("x.json", "u1"), ("y.json", "u1"), ("y.json", "u2")]
    same = [{(r.topic_probability, r.stance_probability, r.prediction) for r in found if (r.url == "u1") == full} for full in (True, False)]
    assert [len(s) for s in same] == [1, 1]
    for r in found:
        assert r.prediction == ("neutral" if r.topic_probability <= 0.5 else "b" if r.stance_probability > 0.5 else "a")
    assert spark.read.json(f"{tmp_path}/bad").count() == 1
