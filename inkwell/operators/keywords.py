"""Keyword operators: counts, totals, rates, profiles and the keyword report.

The core is :func:`keyword_counts_with_totals`: one scan that tokenises each
article once, keeps only the tokens found in the keyword set, and emits per
article one extra entry carrying its token count.  A single grouped
aggregation then yields both the keyword counts and the group totals, and
map-side combining means each task shuffles at most groups x (keywords + 1)
rows, whatever the corpus size or skew between outlets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.rates import rate_per_thousand
from inkwell.functions.text import tokenize


def _hits(tokens, keywords):
    kw = list(keywords)
    return F.filter(tokens, lambda t: t.isin(kw))


def filter_keywords(counts: DataFrame, keywords) -> DataFrame:
    """Keep token-count rows whose token equals a keyword exactly."""
    return counts.where(F.col("token").isin(list(keywords)))


def keyword_entry_counts(articles: DataFrame, keywords, group_cols=("outlet",),
                         content_col: str = "content") -> DataFrame:
    """Per group: keyword occurrences, plus one row with a null token holding the token total.

    Every group with at least one row gets its total row.
    """
    group_cols = list(group_cols)
    per_article = articles.select(*group_cols, tokenize(content_col).alias("_t"))
    per_article = per_article.select(
        *group_cols,
        F.size("_t").cast("long").alias("_n"),
        _hits(F.col("_t"), keywords).alias("_hits"))
    total_entry = F.array(F.struct(F.lit(None).cast("string").alias("token"), F.col("_n").alias("c")))
    hit_entries = F.transform("_hits", lambda t: F.struct(t.alias("token"), F.lit(1).cast("long").alias("c")))
    entries = per_article.select(*group_cols, F.inline(F.concat(total_entry, hit_entries)))
    return (entries.groupBy(*group_cols, "token")
            .agg(F.sum("c").cast("long").alias("occurrences")))


def keyword_counts_with_totals(articles: DataFrame, keywords, group_cols=("outlet",),
                               content_col: str = "content") -> DataFrame:
    """Per group and keyword: occurrences and the group's token total.

    Groups without any keyword occurrence are absent (an inner join in
    meaning); keywords that never occur are absent.
    """
    group_cols = list(group_cols)
    agg = keyword_entry_counts(articles, keywords, group_cols, content_col)
    # At most keywords + 1 rows per group reach this window.
    w = Window.partitionBy(*group_cols)
    return (agg.withColumn("total_tokens",
                           F.max(F.when(F.col("token").isNull(), F.col("occurrences"))).over(w))
            .where(F.col("token").isNotNull() & (F.col("total_tokens") > 0))
            .select(*group_cols, "token", F.col("occurrences").cast("long"),
                    F.col("total_tokens").cast("long")))


def join_totals(keyword_counts: DataFrame, totals: DataFrame, on=("outlet",)) -> DataFrame:
    """Attach group totals to keyword counts; groups without a keyword match drop out."""
    return keyword_counts.join(totals.select(*on, "total_tokens"), list(on), "inner")


def keyword_rates(articles: DataFrame, keywords, group_cols=("outlet",)) -> DataFrame:
    """Occurrences, total and rate per 1,000 tokens (rounded half up) per group and keyword."""
    counts = keyword_counts_with_totals(articles, keywords, group_cols)
    return counts.withColumn("rate", rate_per_thousand("occurrences", "total_tokens"))


def keyword_profiles(keyword_counts: DataFrame, group_col: str = "outlet") -> DataFrame:
    """One sorted list of (token, occurrences) per group."""
    return (keyword_counts.groupBy(group_col)
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("token"), F.col("occurrences").cast("long").alias("occurrences"))))
                 .alias("profile")))


def keyword_map(rates: DataFrame, group_col: str = "outlet") -> DataFrame:
    """Report records: name, total_tokens and a keyword-to-rate map per group.

    Each group holds at most one entry per keyword, so the collected list is
    bounded by the keyword list.
    """
    entries = F.sort_array(F.collect_list(F.struct("token", "rate")))
    return (rates.groupBy(group_col)
            .agg(F.max("total_tokens").cast("long").alias("total_tokens"),
                 F.map_from_entries(entries).alias("tokens"))
            .select(F.col(group_col).alias("name"), "total_tokens", "tokens"))


def keyword_report(articles: DataFrame, keywords) -> DataFrame:
    """The keyword report: per outlet its token total and keyword rates as a map."""
    return keyword_map(keyword_rates(articles, keywords))


def article_keyword_rates(articles: DataFrame, keywords, id_cols=("outlet", "url", "scraped_at"),
                          content_col: str = "content") -> DataFrame:
    """Per article and keyword it uses: occurrences, article length and rate.

    Counting happens inside each row (no shuffle): the keyword hits of an
    article are few, so counting each distinct hit is cheap.
    """
    per_article = articles.select(*id_cols, tokenize(content_col).alias("_t"))
    per_article = per_article.select(
        *id_cols, F.size("_t").cast("long").alias("tokens_in_article"),
        _hits(F.col("_t"), keywords).alias("_hits"))
    counted = F.transform(
        F.array_distinct("_hits"),
        lambda k: F.struct(k.alias("token"),
                           F.size(F.filter("_hits", lambda x: x == k)).cast("long").alias("occurrences")))
    return (per_article.select(*id_cols, "tokens_in_article", F.inline(counted))
            .withColumn("rate", rate_per_thousand("occurrences", "tokens_in_article"))
            .select(*id_cols, "token", "occurrences", "tokens_in_article", "rate"))


def keyword_document_frequency(articles: DataFrame, keywords, content_col: str = "content") -> DataFrame:
    """Share of each outlet's articles using each keyword at least once.

    One pass: every article contributes a row to its outlet's article count
    and one row per distinct keyword it uses.
    """
    per_article = articles.select("outlet", F.array_distinct(_hits(tokenize(content_col), keywords)).alias("_k"))
    entries = F.concat(F.array(F.lit(None).cast("string")), F.col("_k"))
    agg = (per_article.select("outlet", F.explode(entries).alias("token"))
           .groupBy("outlet", "token").agg(F.count("*").alias("articles_with")))
    w = Window.partitionBy("outlet")
    return (agg.withColumn("articles", F.max(F.when(F.col("token").isNull(), F.col("articles_with"))).over(w))
            .where(F.col("token").isNotNull())
            .select("outlet", "token", "articles_with", "articles",
                    (F.col("articles_with") / F.col("articles")).alias("share")))


@F.pandas_udf(T.DoubleType())
def _two_sided_normal_p(z: pd.Series) -> pd.Series:
    erfc = np.vectorize(math.erfc, otypes=[float])
    vals = z.to_numpy(dtype=float, na_value=np.nan)
    out = erfc(np.abs(vals) / math.sqrt(2.0))
    out[np.isnan(vals)] = np.nan
    return pd.Series(out)


def keyword_significance(camp_counts: DataFrame, camp_a: str = "a", camp_b: str = "b") -> DataFrame:
    """Two-proportion z-test per keyword between two camps' pooled rates.

    ``camp_counts`` is :func:`keyword_entry_counts` grouped by camp: keyword
    occurrences plus one null-token row per camp holding its token total, so
    a camp without any keyword still has its total.  The table has one row
    per keyword, so the normal tail is computed in a small pandas UDF.
    """
    # camp_counts holds at most camps x (keywords + 1) rows, so one global window is small.
    everything = Window.partitionBy()
    total = F.col("token").isNull()
    j = (camp_counts.where(F.col("camp").isin(camp_a, camp_b))
         .withColumn("n_a", F.max(F.when(total & (F.col("camp") == camp_a), F.col("occurrences"))).over(everything))
         .withColumn("n_b", F.max(F.when(total & (F.col("camp") == camp_b), F.col("occurrences"))).over(everything))
         .where(~total)
         .groupBy("token")
         .agg(F.sum(F.when(F.col("camp") == camp_a, F.col("occurrences")).otherwise(0)).alias("x_a"),
              F.sum(F.when(F.col("camp") == camp_b, F.col("occurrences")).otherwise(0)).alias("x_b"),
              F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b")))
    xa, xb = F.col("x_a").cast("double"), F.col("x_b").cast("double")
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    p = (xa + xb) / (na + nb)
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    z = F.when(se > 0, (xb / nb - xa / na) / se)
    return (j.select("token",
                     F.when(na > 0, xa * 1000.0 / na).alias("rate_a"),
                     F.when(nb > 0, xb * 1000.0 / nb).alias("rate_b"),
                     z.alias("z"))
            .withColumn("p_value", _two_sided_normal_p("z")))


def keyword_rate_dispersion(articles: DataFrame, keywords, content_col: str = "content") -> DataFrame:
    """Per outlet and keyword: the spread of per-article rates next to the pooled rate.

    Over the outlet's articles that have tokens, each article's rate is
    occurrences x 1000 / its tokens (0 when it lacks the keyword).
    mean_rate and stddev_rate (population) describe those rates;
    pooled_rate is the outlet-level rate, unrounded.  A mean far from the
    pooled rate, or a large spread, shows a few articles driving the rate.

    One pass: each article emits one entry per distinct keyword it uses (with
    its rate) plus one entry carrying its token count, and a single grouped
    aggregation of sums and squared sums gives every statistic.
    """
    per_article = articles.select("outlet", tokenize(content_col).alias("_t"))
    per_article = per_article.select("outlet", F.size("_t").cast("long").alias("_n"),
                                     _hits(F.col("_t"), keywords).alias("_hits"))
    counted = F.transform(
        F.array_distinct("_hits"),
        lambda k: F.struct(k.alias("token"),
                           F.size(F.filter("_hits", lambda x: x == k)).cast("long").alias("occ"),
                           F.lit(0).cast("long").alias("n")))
    article_entry = F.array(F.struct(F.lit(None).cast("string").alias("token"),
                                     F.lit(0).cast("long").alias("occ"), F.col("_n").alias("n")))
    # Articles without tokens give no entries; a filter would tokenize them a second time.
    entries = (per_article.select("outlet", "_n", F.inline(F.when(F.col("_n") > 0, F.concat(article_entry, counted))))
               .withColumn("rate", F.col("occ") * 1000.0 / F.col("_n")))
    agg = (entries.groupBy("outlet", "token")
           .agg(F.count("*").alias("articles_with"), F.sum("occ").alias("occurrences"),
                F.sum("n").alias("tokens"), F.sum("rate").alias("s1"),
                F.sum(F.col("rate") * F.col("rate")).alias("s2")))
    # At most keywords + 1 rows per outlet reach this window.
    w = Window.partitionBy("outlet")
    outlet_row = F.col("token").isNull()
    with_totals = (agg.withColumn("articles", F.max(F.when(outlet_row, F.col("articles_with"))).over(w))
                   .withColumn("total_tokens", F.max(F.when(outlet_row, F.col("tokens"))).over(w))
                   .where(~outlet_row))
    mean = F.col("s1") / F.col("articles")
    var = F.greatest(F.col("s2") / F.col("articles") - mean * mean, F.lit(0.0))
    return with_totals.select(
        "outlet", "token", "articles", "articles_with", "occurrences",
        mean.alias("mean_rate"), F.sqrt(var).alias("stddev_rate"),
        (F.col("occurrences") * 1000.0 / F.col("total_tokens")).alias("pooled_rate"))


def keyword_rate_trend(articles: DataFrame, keywords, group_col: str = "camp",
                       month_col: str = "month") -> DataFrame:
    """Least-squares trend of each keyword's monthly rate within each group.

    For every group (e.g. camp) the months with tokens form the x axis
    (months since year 0); a keyword's rate per 1,000 tokens in a month is y,
    0 in months without it.  slope is in rate per month; r2 is the share of
    variance the line explains (null when the rate never varies).

    No grid of months x keywords is built: n, sum x and sum x^2 come from the
    group's monthly totals, and only months where the keyword occurs add to
    sum y, sum xy and sum y^2.
    """
    entries = keyword_entry_counts(articles, keywords, [group_col, month_col])
    x = (F.year(month_col) * 12 + F.month(month_col) - 1).cast("double")
    w = Window.partitionBy(group_col, month_col)
    monthly = (entries.withColumn("_x", x)
               .withColumn("_total", F.max(F.when(F.col("token").isNull(), F.col("occurrences"))).over(w))
               .where(F.col("_total") > 0))
    months = (monthly.where(F.col("token").isNull()).groupBy(group_col)
              .agg(F.count("*").alias("n"), F.sum("_x").alias("sx"), F.sum(F.col("_x") * F.col("_x")).alias("sxx")))
    rate = F.col("occurrences") * 1000.0 / F.col("_total")
    hits = (monthly.where(F.col("token").isNotNull()).withColumn("_y", rate)
            .groupBy(group_col, "token")
            .agg(F.count("*").alias("months_with"), F.sum("_y").alias("sy"),
                 F.sum(F.col("_x") * F.col("_y")).alias("sxy"), F.sum(F.col("_y") * F.col("_y")).alias("syy")))
    j = hits.join(months, group_col)
    n = F.col("n").cast("double")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    return j.select(group_col, "token", F.col("n").alias("months"), "months_with",
                    F.when(vx > 0, cov / vx).alias("slope"),
                    F.when((vx > 0) & (vy > 0), cov * cov / (vx * vy)).alias("r2"))
