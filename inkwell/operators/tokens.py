"""Token-level operators: explode, count, totals, vocabulary, top tokens, lengths.

Inputs are article tables with an ``outlet`` column and a ``content`` column.
Tokenising is a Catalyst expression and explode is a codegen'd Generate, so a
scan, tokenise and partial aggregation run as one pipelined stage; only the
partially aggregated rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import tokenize


def with_tokens(articles: DataFrame, content_col: str = "content", out: str = "tokens") -> DataFrame:
    """Add the ordered token list of each article."""
    return articles.withColumn(out, tokenize(content_col))


def explode_tokens(articles: DataFrame, group_cols=("outlet",), content_col: str = "content") -> DataFrame:
    """One row per token occurrence: the group columns and ``token``."""
    return articles.select(*group_cols, F.explode(tokenize(content_col)).alias("token"))


def token_counts(articles: DataFrame, group_cols=("outlet",), content_col: str = "content") -> DataFrame:
    """Occurrences of every token per group (map-side combined before the shuffle)."""
    return (explode_tokens(articles, group_cols, content_col)
            .groupBy(*group_cols, "token").agg(F.count("*").alias("occurrences")))


def token_counts_and_totals(articles: DataFrame, group_cols=("outlet",),
                            content_col: str = "content") -> DataFrame:
    """Token occurrences per group, plus one row with a null token holding the group total.

    Both come from one scan and one aggregation; consumers split them by
    filtering on the token, and Spark reuses the shared exchange.
    """
    rows = articles.select(*group_cols, tokenize(content_col).alias("_t"))
    total = F.array(F.struct(F.lit(None).cast("string").alias("token"), F.size("_t").cast("long").alias("c")))
    each = F.transform("_t", lambda t: F.struct(t.alias("token"), F.lit(1).cast("long").alias("c")))
    # is_total is an aggregate, so filters on it stay above the aggregation and
    # both consumers share one scan and one exchange.
    return (rows.select(*group_cols, F.inline(F.concat(total, each)))
            .groupBy(*group_cols, "token")
            .agg(F.sum("c").alias("occurrences"), F.max(F.col("token").isNull()).alias("is_total")))


def token_totals(articles: DataFrame, group_cols=("outlet",), content_col: str = "content") -> DataFrame:
    """All tokens of each group and its article rows; groups without tokens are dropped."""
    return (articles.groupBy(*group_cols)
            .agg(F.sum(F.size(tokenize(content_col))).cast("long").alias("total_tokens"),
                 F.count("*").alias("articles"))
            .where(F.col("total_tokens") > 0))


def vocabulary_size(articles: DataFrame) -> DataFrame:
    """Exact distinct tokens and token total per outlet, with their ratio."""
    counts = token_counts(articles)
    return (counts.groupBy("outlet")
            .agg(F.count("*").alias("distinct_tokens"),
                 F.sum("occurrences").cast("long").alias("total_tokens"))
            .withColumn("type_token_ratio", F.col("distinct_tokens") / F.col("total_tokens")))


def approx_vocabulary_size(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens per outlet (one small shuffle)."""
    return (explode_tokens(articles).groupBy("outlet")
            .agg(F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens_estimate"),
                 F.count("*").alias("total_tokens")))


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, by ``order_cols``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most k rows per group however large the
    group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_tokens(articles: DataFrame, k: int = 20) -> DataFrame:
    """Each outlet's k most frequent tokens with their share of its tokens."""
    both = token_counts_and_totals(articles)
    counts = both.where(~F.col("is_total")).drop("is_total")
    totals = both.where(F.col("is_total")).select("outlet", F.col("occurrences").alias("_total"))
    top = top_k_per_group(counts, ["outlet"], [F.desc("occurrences"), F.asc("token")], k)
    return (top.join(totals, "outlet")
            .select("outlet", F.col("rank").cast("int"), "token", "occurrences",
                    (F.col("occurrences") / F.col("_total")).alias("share")))


def approx_top_tokens(articles: DataFrame, min_share: float = 0.01, max_items: int = 10000) -> DataFrame:
    """Tokens holding at least ``min_share`` of an outlet's tokens, in one pass.

    Uses Spark's frequent-items sketch (``approx_top_k``), merged across tasks.
    With ``max_items`` counters the count error stays far below 0.1% of the
    outlet's tokens, so reporting estimates of at least 0.95 x min_share keeps
    every token at min_share and none under 0.9 x min_share.
    """
    k = int(1.0 / (0.95 * min_share)) + 1
    sketch = (explode_tokens(articles).groupBy("outlet")
              .agg(F.expr(f"approx_top_k(token, {k}, {max_items})").alias("_top"),
                   F.count("*").alias("total_tokens")))
    return (sketch.select("outlet", "total_tokens", F.inline("_top"))
            .select("outlet", F.col("item").alias("token"),
                    F.col("count").cast("long").alias("estimated_occurrences"), "total_tokens")
            .where(F.col("estimated_occurrences") >= F.lit(0.95 * min_share) * F.col("total_tokens")))


def article_lengths(articles: DataFrame, content_col: str = "content") -> DataFrame:
    return articles.select("outlet", F.size(tokenize(content_col)).cast("long").alias("length"))


def article_length_quantiles(articles: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of article length per outlet.

    Lengths are first counted per (outlet, length), so each outlet's work is
    bounded by its number of distinct lengths, not its number of articles.
    """
    hist = article_lengths(articles).groupBy("outlet", "length").agg(F.count("*").alias("n"))
    w = Window.partitionBy("outlet").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("outlet")
    cum = (hist.withColumn("cum", F.sum("n").over(w))
           .withColumn("articles", F.sum("n").over(wall)))
    aggs = []
    for q in quantiles:
        pct = int(round(q * 100))
        # smallest length whose cumulative count reaches q of the articles (exact integers)
        reached = F.col("cum") * F.lit(100) >= F.col("articles") * F.lit(pct)
        aggs.append(F.min(F.when(reached, F.col("length"))).alias(f"p{pct}"))
    return (cum.groupBy("outlet")
            .agg(F.max("articles").cast("long").alias("articles"), *aggs,
                 F.max("length").alias("max_tokens")))


def approx_article_length_quantiles(articles: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of the articles)."""
    lengths = article_lengths(articles)
    pq = F.percentile_approx("length", list(quantiles), accuracy)
    out = lengths.groupBy("outlet").agg(F.count("*").alias("articles"), pq.alias("_q"))
    cols = [F.col("_q")[i].cast("long").alias(f"p{int(round(q * 100))}") for i, q in enumerate(quantiles)]
    return out.select("outlet", "articles", *cols)


def distinctive_tokens(articles: DataFrame, k: int = 15, min_count: int = 5) -> DataFrame:
    """Tokens an outlet over-uses against all other outlets (smoothed log-odds).

    score = ln((a+.5)/(n-a+.5)) - ln((b+.5)/(r-b+.5)) for a token's count a in
    the outlet (n tokens) and b in all others (r tokens).
    """
    both = token_counts_and_totals(articles)
    counts = both.where(~F.col("is_total")).drop("is_total")
    per_token = Window.partitionBy("token")
    # One row per outlet: its total and the total of all outlets (a small global window).
    totals = (both.where(F.col("is_total")).select("outlet", F.col("occurrences").alias("n"))
              .withColumn("grand", F.sum("n").over(Window.partitionBy())))
    scored = (counts.withColumn("token_all", F.sum("occurrences").over(per_token))
              .where(F.col("occurrences") >= min_count)
              .join(totals, "outlet")
              .withColumn("a", F.col("occurrences").cast("double"))
              .withColumn("b", (F.col("token_all") - F.col("occurrences")).cast("double"))
              .withColumn("r", (F.col("grand") - F.col("n")).cast("double"))
              .withColumn("score",
                          F.log((F.col("a") + 0.5) / (F.col("n") - F.col("a") + 0.5))
                          - F.log((F.col("b") + 0.5) / (F.col("r") - F.col("b") + 0.5))))
    top = top_k_per_group(scored, ["outlet"], [F.desc("score"), F.asc("token")], k)
    return top.select("outlet", F.col("rank").cast("int"), "token", "occurrences", "score")
