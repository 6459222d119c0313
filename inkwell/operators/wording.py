"""What words are used with, which phrases set camps apart, and which terms rise.

Counts are combined in every task before they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import tokenize
from inkwell.functions.timeparts import epoch_ms_in_range, utc_month
from inkwell.operators.tokens import token_counts_and_totals, top_k_per_group
from inkwell.session import reliable_checkpoint

# Occurrences of phrases that a task counts.
PHRASES_PER_TASK = 1_000_000


def surplus(x: Column, n: Column, y: Column, m: Column) -> Column:
    """z score of the share x / n against y / m under their pooled share; 0 if everything counts."""
    pooled = (x + y) / (n + m)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return F.when(x + y == n + m, 0.0).otherwise((x / n - y / m) / spread)


def keyword_collocates(articles: DataFrame, keywords: list[str], group_col: str = "camp", distance: int = 5,
                       least: int = 5, content_col: str = "content") -> DataFrame:
    """Tokens found at most ``distance`` places from a keyword at least ``least`` times in a group.

    ``together`` counts their meetings, ``near`` all meetings of the keyword
    and ``occurrences`` the collocate.  ``score`` is the log of how much more
    often they meet than if the keyword stood among the group's tokens at
    random.  Null content has no tokens; repeated rows count each time.
    """
    tokens = articles.select(group_col, tokenize(content_col).alias("_tokens"))
    places = F.filter(F.transform("_tokens", lambda t, i: F.when(t.isin(keywords), i + 1)), lambda i: i.isNotNull())

    def around(place: Column) -> Column:
        start = F.greatest(place - distance, F.lit(1))
        near = F.concat(F.slice("_tokens", start, place - start), F.slice("_tokens", place + 1, F.lit(distance)))
        return F.transform(near, lambda t: F.struct(F.element_at("_tokens", place).alias("keyword"), t.alias("collocate")))

    # Only the pairs leave the row, so long articles aren't copied for each keyword.
    # The pairs and the counts are each used twice.  A join drops null keys from its own input, which would make the two uses
    # differ and scan the articles again; no token is null, so saying so beforehand lets Spark reuse the shuffled rows.
    met = (tokens.select(group_col, F.inline(F.flatten(F.transform(places, around)))).where("keyword is not null and collocate is not null")
           .groupBy(group_col, "keyword", "collocate").agg(F.count("*").alias("together")))
    near = met.groupBy(group_col, "keyword").agg(F.sum("together").alias("near"))
    counts = token_counts_and_totals(articles, [group_col], content_col)
    single = counts.where(~F.col("is_total")).select(group_col, F.coalesce("token", F.lit("")).alias("collocate"), "occurrences")
    totals = counts.where("is_total").select(group_col, F.col("occurrences").alias("_all"))
    score = F.log(F.col("together") * F.col("_all") / (F.col("near") * F.col("occurrences").cast("double")))
    return (met.where(F.col("together") >= least).join(near, [group_col, "keyword"]).join(single, [group_col, "collocate"])
            .join(totals, group_col).select(group_col, "keyword", "collocate", "together", "near", "occurrences", score.alias("score")))


def camp_phrases(articles: DataFrame, camps: tuple[str, str] = ("a", "b"), k: int = 50, content_col: str = "content") -> DataFrame:
    """Each camp's ``k`` two-word phrases that it favours most over the other and that at least half of its outlets use.

    ``articles`` has outlet and camp.  A phrase is two neighbouring tokens of one article.  Outlets without any phrase
    don't count; if a camp has none, there is nothing to compare and no row.

    An article is much smaller than the list of its phrases, and an outlet repeats its own phrases most.  So articles are
    dealt out first, outlet by outlet, to as many tasks as get about ``PHRASES_PER_TASK`` each; only the counts of these
    tasks are shuffled by phrase.
    """
    tokens = articles.where(F.col("camp").isin(*camps)).select("camp", "outlet", tokenize(content_col).alias("_tokens"))
    n_pairs = F.greatest(F.size("_tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("_tokens", F.lit(1), n_pairs), F.slice("_tokens", F.lit(2), n_pairs), lambda a, b: F.concat(a, F.lit(" "), b))
    # One row per outlet.
    totals = reliable_checkpoint(tokens.groupBy("camp", "outlet").agg(F.sum(n_pairs).alias("n")).where("n > 0"))
    tasks = math.ceil((totals.agg(F.sum("n")).first()[0] or 1) / PHRASES_PER_TASK)

    # All phrases in a row, sorted by outlet and cut into equal stretches: an article goes to a random place of its outlet's part.
    earlier = Window.orderBy("camp", "outlet").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("camp", "outlet", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    task = F.floor((F.col("_start") + F.rand(0) * F.col("n")) / PHRASES_PER_TASK).cast("int")
    same_outlet = (F.col("t.camp") == F.col("p.camp")) & F.col("t.outlet").eqNullSafe(F.col("p.outlet"))
    dealt = (articles.alias("t").join(F.broadcast(parts.alias("p")), same_outlet)
             .select(task.alias("_task"), "t.camp", F.col("_start").alias("_outlet"), F.col(f"t.{content_col}").alias("_content"))
             .repartitionById(tasks, "_task").select("_task", "camp", "_outlet", tokenize("_content").alias("_tokens")))
    by_task = (dealt.select("_task", "camp", "_outlet", F.explode(pairs).alias("phrase"))
               .groupBy("_task", "camp", "_outlet", "phrase").agg(F.count("*").alias("n")))
    # Phrases are held twice there, by outlet and by camp, so a task gets half as many.
    by_outlet = by_task.repartition(2 * tasks, "phrase").groupBy("phrase", "camp", "_outlet").agg(F.sum("n").alias("n"))

    def of(camp: str, *columns: Column) -> list[Column]:
        return [F.when(F.col("camp") == camp, c) for c in columns]

    one, other = camps
    phrases = by_outlet.groupBy("phrase").agg(*[
        F.struct(F.coalesce(F.sum(n), F.lit(0)).alias("n"), F.count(n).alias("outlets")).alias(f"in_{i}")
        for i, (n,) in enumerate((of(one, F.col("n")), of(other, F.col("n"))))])
    sizes = totals.agg(*[
        F.struct(F.sum(n).alias("n"), F.count(n).alias("outlets")).alias(f"all_{i}")
        for i, (n,) in enumerate((of(one, F.col("n")), of(other, F.col("n"))))]).where("all_0.outlets > 0 and all_1.outlets > 0")

    def side(camp: str, own: int) -> Column:
        return F.struct(F.lit(camp).alias("camp"), F.col(f"in_{own}.n").alias("occurrences"), F.col(f"in_{1 - own}.n").alias("other_occurrences"),
                        F.col(f"in_{own}.outlets").alias("outlets"), (2 * F.col(f"in_{own}.outlets") >= F.col(f"all_{own}.outlets")).alias("_spread"),
                        surplus(F.col(f"in_{own}.n"), F.col(f"all_{own}.n"), F.col(f"in_{1 - own}.n"), F.col(f"all_{1 - own}.n")).alias("z"))

    # ``sizes`` is one row.
    both = phrases.join(F.broadcast(sizes)).select("phrase", F.inline(F.array(side(one, 0), side(other, 1))))
    top = top_k_per_group(both.where("z > 0 and _spread"), ["camp"], [F.desc("z"), F.asc("phrase")], k)
    return top.select("camp", "rank", "phrase", "occurrences", "other_occurrences", "outlets", "z")


def trending_terms(articles: DataFrame, k: int = 20, least_outlets: int = 2, content_col: str = "content") -> DataFrame:
    """Each month's ``k`` terms whose share of articles rises most over all earlier months.

    ``articles`` has outlet and timestamp (epoch milliseconds); rows without a
    plausible one are left out.  A term must be used by ``least_outlets``
    outlets in the month.  ``articles`` counts the month's articles that use
    the term, and ``earlier_articles`` those before; the counts of earlier
    months are carried on, not taken again.
    """
    dated = articles.where(epoch_ms_in_range("timestamp")).select(
        utc_month("timestamp").alias("month"), "outlet", F.array_distinct(tokenize(content_col)).alias("_terms"))
    used = (dated.select("month", "outlet", F.explode("_terms").alias("term")).groupBy("term", "month", "outlet").agg(F.count("*").alias("n"))
            .groupBy("term", "month").agg(F.sum("n").alias("articles"), F.count("*").alias("_outlets")))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row a month, of 30 years.
    months = dated.groupBy("month").agg(F.count("*").alias("_all")).withColumn("_earlier", F.sum("_all").over(before))
    earlier = F.sum("articles").over(Window.partitionBy("term").orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    scored = (used.withColumn("earlier_articles", F.coalesce(earlier, F.lit(0))).join(F.broadcast(months.where("_earlier > 0")), "month")
              .withColumn("z", surplus(F.col("articles"), F.col("_all"), F.col("earlier_articles"), F.col("_earlier"))))
    top = top_k_per_group(scored.where((F.col("z") > 0) & (F.col("_outlets") >= least_outlets)), ["month"], [F.desc("z"), F.asc("term")], k)
    return top.select("month", "rank", "term", "articles", "earlier_articles", "z")
