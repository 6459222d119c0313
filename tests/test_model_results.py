"""Stance-model jobs against features, gradient and predictions computed with numpy from the raw tables."""

import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest

from inkwell.functions.hashing import bucket_of
from inkwell.plans import classification_jobs as jobs

BUCKETS = 10_000


def counts(texts):
    x = np.zeros((len(texts), BUCKETS))
    for row, text in enumerate(texts):
        words = re.findall("[a-z0-9_]+", (text or "").lower())
        if words:
            np.add.at(x[row], bucket_of(words), 1)
    return x


def weighted(x):
    df = (x > 0).sum(0)
    return x * np.where(df >= 5, np.log((len(x) + 1) / (df + 1)), 0)


@pytest.fixture(scope="module")
def data(sf001):
    rows = pd.read_parquet(os.path.join(sf001, "articles.parquet"))
    outlets = pd.read_parquet(os.path.join(sf001, "outlets.parquet"))
    rows["outlet"] = rows["source_file"].str.replace(r"\.[^.]*$", "", regex=True)
    rows = rows.merge(outlets[outlets["camp"].isin(["a", "b"])], on="outlet")
    rows["label"] = (rows["camp"] == "b").astype(float)
    top = outlets.groupby("camp")["position"].max()
    held = rows["position"] == rows["camp"].map(top)

    def train_side(url):
        return url is None or int(hashlib.md5(f"100:{url}".encode()).hexdigest()[:8], 16) % 10_000 < 7000

    rows["train"] = rows["url"].map(train_side)
    return rows[~held].reset_index(drop=True), rows[held].reset_index(drop=True)


@pytest.fixture(scope="module")
def model(spark, sf001):
    found = jobs.fit_logistic(spark, sf001).toPandas()
    weights = np.zeros(BUCKETS)
    own = found[found["bucket"].notna()]
    weights[own["bucket"].astype(int)] = own["coefficient"]
    return weights, float(found[found["bucket"].isna()]["coefficient"].iloc[0])


def chance(x, model):
    return 1 / (1 + np.exp(-(x @ model[0] + model[1])))


def same_rows(found, rows, p):
    want = rows.assign(probability=p)[["outlet", "url", "label", "probability"]]
    keys = ["outlet", "url", "label", "probability"]
    found, want = (d.fillna({"url": ""}).sort_values(keys).reset_index(drop=True) for d in (found, want))
    assert list(found["url"]) == list(want["url"]) and list(found["label"]) == list(want["label"])
    assert np.allclose(found["probability"], want["probability"], atol=1e-6)
    assert ((found["probability"] > 0.5) == (found["prediction"] == 1)).all()


def test_coefficients_are_the_minimum(data, model):
    rows, _ = data
    x, train = weighted(counts(rows["content"])), rows["train"].to_numpy()
    rest = chance(x[train], model) - rows["label"][train]
    slope = x[train].T @ rest / train.sum() + 0.3 * model[0] * x[train].var(0, ddof=1)
    assert np.abs(slope).max() < 1e-5 and abs(rest.mean()) < 1e-6


def test_predictions_and_accuracies(spark, sf001, data, model):
    rows, held = data
    p = chance(weighted(counts(rows["content"])), model)
    test = ~rows["train"].to_numpy()
    same_rows(jobs.predict(spark, sf001).toPandas(), rows[test], p[test])
    right = (p > 0.5) == (rows["label"] == 1)
    want = {"train": (int((~test).sum()), right[~test].mean()), "test": (int(test.sum()), right[test].mean())}
    found = jobs.test_accuracy(spark, sf001).collect()
    assert {r.split: (r.rows, pytest.approx(r.accuracy)) for r in found} == want
    row = jobs.train_accuracy(spark, sf001).first()
    assert (row.rows, row.accuracy) == (want["train"][0], pytest.approx(want["train"][1]))
    sides = jobs.train_classifier_job(spark, sf001).toPandas()
    assert sides.groupby("side").size().to_dict() == {k: v[0] for k, v in want.items()}
    assert sides["prediction"].sum() == (p > 0.5).sum()

    q = chance(weighted(counts(held["content"])), model)
    same_rows(jobs.unseen_outlet_predictions(spark, sf001).toPandas(), held, q)
    right = pd.Series((q > 0.5) == (held["label"] == 1)).groupby(held["outlet"]).mean()
    found = {r.outlet: r.accuracy for r in jobs.unseen_outlet_accuracy(spark, sf001).collect()}
    assert {k: v for k, v in found.items() if k} == {k: pytest.approx(v) for k, v in right.items()}
