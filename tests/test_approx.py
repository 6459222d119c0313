"""Approximate aggregates against exact answers on the real tables."""

import pytest
from pyspark.sql import functions as F

from inkwell.operators import tokens
from inkwell.plans import common


@pytest.fixture(scope="module")
def arts(spark, data_root):
    df = common.articles(spark, f"{data_root}/sf0.01", ["content"]).cache()
    yield df
    df.unpersist()


def test_approx_top_tokens_bounds(arts):
    exact = tokens.token_counts(arts)
    totals = {r.outlet: r.total_tokens for r in tokens.token_totals(arts).collect()}
    exact_rows = {(r.outlet, r.token): r.occurrences for r in exact.collect()}
    got = {(r.outlet, r.token): (r.estimated_occurrences, r.total_tokens)
           for r in tokens.approx_top_tokens(arts).collect()}
    for (outlet, token), n in exact_rows.items():
        if n >= 0.01 * totals[outlet]:
            assert (outlet, token) in got
    for (outlet, token), (est, total) in got.items():
        assert total == totals[outlet]
        assert exact_rows[(outlet, token)] >= 0.009 * total
        assert abs(est - exact_rows[(outlet, token)]) <= 0.001 * total


def test_approx_vocabulary_within_five_percent(arts):
    exact = {r.outlet: (r.distinct_tokens, r.total_tokens) for r in tokens.vocabulary_size(arts).collect()}
    for r in tokens.approx_vocabulary_size(arts).collect():
        d, t = exact[r.outlet]
        assert abs(r.distinct_tokens_estimate - d) <= 0.05 * d
        assert r.total_tokens == t


def test_approx_quantiles_rank_error(arts):
    lengths = tokens.article_lengths(arts).groupBy("outlet").agg(F.sort_array(F.collect_list("length")).alias("l"))
    by_outlet = {r.outlet: r.l for r in lengths.collect()}
    for r in tokens.approx_article_length_quantiles(arts).collect():
        values = by_outlet[r.outlet]
        n = len(values)
        assert r.articles == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = -(-q * n // 1)  # nearest rank, 1-based
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_exact_quantiles_are_nearest_rank(arts):
    lengths = tokens.article_lengths(arts).groupBy("outlet").agg(F.sort_array(F.collect_list("length")).alias("l"))
    by_outlet = {r.outlet: r.l for r in lengths.collect()}
    for r in tokens.article_length_quantiles(arts).collect():
        values = by_outlet[r.outlet]
        n = len(values)
        for q, v in ((50, r.p50), (90, r.p90), (99, r.p99)):
            rank = -(-q * n // 100)
            assert v == values[rank - 1]
        assert r.max_tokens == values[-1]
