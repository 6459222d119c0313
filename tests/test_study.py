"""Subjects, matched articles and the study from files on small hand-made corpora."""

import json
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from inkwell.functions.hashing import bucket_of
from inkwell.operators import matching
from inkwell.plans.study import study_from_files
from inkwell.sources.manifest import ManifestError


def plain_vectors(texts):
    counts = [Counter(bucket_of(re.findall("[a-z0-9_]+", (t or "").lower())).tolist()) for t in texts]
    used = Counter(b for c in counts for b in c)
    return [{b: n * math.log((len(texts) + 1) / (used[b] + 1)) for b, n in c.items() if used[b] >= 5} for c in counts]


@pytest.mark.parametrize("first_words", [1, 8])
def test_most_similar_matches_all_pairs(spark, first_words):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary[:rng.choice([10, 40])], k=rng.randint(1, 15))) for _ in range(120)]
    # Copies tie, and a word that most rows share makes one hot key.
    texts = [t + " common" if i % 3 else t for i, t in enumerate(texts)] + texts[:20] + ["", None, "unknown"]
    rows = [(f"k{i:03}", "ab"[i % 2], rng.randint(0, 60), t) for i, t in enumerate(texts)]
    vectors = matching.tfidf_vectors(spark.createDataFrame(rows, "url string, camp string, time bigint, content string"))
    found = matching.most_similar(*[vectors.where(f"camp = '{c}'").select("key", "time", "vector") for c in "ab"], 5, first_words)
    plain, want = plain_vectors(texts), {}
    for i, (key, camp, time, _) in enumerate(rows):
        near = []
        for j, (other, _, then, _) in enumerate(rows):
            if camp == "a" and rows[j][1] == "b" and abs(time - then) <= 5:
                dot = sum(v * plain[j].get(b, 0) for b, v in plain[i].items())
                if dot > 0:
                    near.append((dot / math.sqrt(sum(v * v for v in plain[i].values()) * sum(v * v for v in plain[j].values())), other))
        if near:
            want[key] = min(o for s, o in near if s >= max(near)[0] - 1e-9), pytest.approx(max(near)[0])
    assert {r.key: (r.partner, r.similarity) for r in found.collect()} == want


def test_full_slots_are_dealt_out_and_pairs_are_not_shuffled(spark):
    rng = random.Random(5)
    rows = [(f"k{i:03}", "ab"[i % 2], rng.randint(0, 9), " ".join(rng.choices("uvwxyz", k=4))) for i in range(80)]
    vectors = matching.tfidf_vectors(spark.createDataFrame(rows, "url string, camp string, time bigint, content string"))
    a, b = (vectors.where(f"camp = '{c}'").select("key", "time", "vector") for c in "ab")
    dealt = matching.most_similar(a, b, 5, 3, group_rows=4)
    assert sorted(dealt.collect()) == sorted(matching.most_similar(a, b, 5).collect())
    assert "Aggregate" not in dealt._jdf.queryExecution().optimizedPlan().toString()


def test_study_stops_at_broken_input(spark, tmp_path):
    # Made-up articles of six outlets, then a broken line.
    outlets = [("a1", "a", 0), ("a2", "a", 1), ("b1", "b", 0), ("b2", "b", 1), ("n1", "neutral", 0)]
    for outlet, camp, _ in [*outlets, ("unlisted", "x", 0)]:
        lines = [json.dumps({"url": f"{outlet}/{i}", "content": f"perhaps {camp} {camp}{i % 3} words"}) for i in range(12)]
        (tmp_path / f"{outlet}.json").write_text("\n".join(lines) + "\n")
    manifest = spark.createDataFrame(outlets, "outlet string, camp string, position int")
    reports = f"{tmp_path}-reports"
    found = study_from_files(spark, str(tmp_path), manifest, ["perhaps", "never"], reports).collect()
    assert {(r.subject, r.item, r.total_tokens, r.rate) for r in found if r.report == "keywords"} == {(o, "perhaps", 48, 250.0) for o, _, _ in outlets}
    assert {(r.subject, r.item) for r in found if r.report == "accuracy"} == {
        ("stance", "training_set"), ("stance", "test_set"), ("stance", "additional_test_set"), ("topic", "training_set"), ("topic", "test_set")}
    for broken in (manifest.union(manifest.limit(1)), manifest.where("outlet <> 'b2'")):
        with pytest.raises(ManifestError):
            study_from_files(spark, str(tmp_path), broken, ["perhaps"], reports)
    (tmp_path / "a1.json").write_text('{"url": "u"\n')
    with pytest.raises(Exception, match="Malformed records"):
        study_from_files(spark, str(tmp_path), manifest, ["perhaps"], reports)
