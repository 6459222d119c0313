"""The outlet manifest (outlet, camp, position) and keyword lists.

Both are small parameter tables typed by a user.  Checks on them run as tiny
Spark aggregations whose results (a handful of findings) are the only thing
brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STANCE_CAMPS = ("a", "b")
NEUTRAL_CAMP = "neutral"


class ManifestError(ValueError):
    """The manifest cannot drive an analysis."""


def duplicate_outlets(manifest: DataFrame) -> list[str]:
    rows = (manifest.groupBy("outlet").count().where(F.col("count") > 1)
            .select("outlet").collect())
    return sorted(r.outlet for r in rows)


def require_unique_outlets(manifest: DataFrame) -> None:
    dups = duplicate_outlets(manifest)
    if dups:
        raise ManifestError(f"outlets listed more than once in the manifest: {dups}")


def holdout_outlets(manifest: DataFrame, camps=STANCE_CAMPS, check: bool = True) -> DataFrame:
    """Mark the highest-position outlet of each stance camp as held out.

    Raises when a stance camp has fewer than two outlets or shares its top
    position between outlets.
    """
    if check:
        require_holdout_ready(manifest, camps)
    top = F.max("position").over(Window.partitionBy("camp"))
    return manifest.select(
        "outlet", "camp", "position",
        (F.col("camp").isin(list(camps)) & (F.col("position") == top)).alias("held_out"),
    )


def require_holdout_ready(manifest: DataFrame, camps=STANCE_CAMPS) -> None:
    stats = (manifest.where(F.col("camp").isin(list(camps)))
             .groupBy("camp")
             .agg(F.count("*").alias("n"), F.max("position").alias("top"))
             .collect())
    seen = {r.camp: r for r in stats}
    problems = []
    for camp in camps:
        if camp not in seen or seen[camp].n < 2:
            problems.append(f"camp {camp!r} has fewer than two outlets")
    if problems:
        raise ManifestError("; ".join(problems))
    tops = (manifest.where(F.col("camp").isin(list(camps)))
            .withColumn("top", F.max("position").over(Window.partitionBy("camp")))
            .where(F.col("position") == F.col("top"))
            .groupBy("camp").count().where(F.col("count") > 1).collect())
    if tops:
        raise ManifestError(
            "top position shared within camp(s): " + ", ".join(sorted(r.camp for r in tops)))


def validate_manifest(manifest: DataFrame, articles: DataFrame) -> DataFrame:
    """Findings about the manifest and the uploaded files, one row each.

    check is 'duplicate_outlet', 'small_stance_camp', 'no_articles' or
    'unlisted_file'; no row means all is well.  ``articles`` needs an
    ``outlet`` column.
    """
    counts = articles.groupBy("outlet").agg(F.count("*").alias("rows"))
    listed = manifest.groupBy("outlet").agg(F.count("*").alias("listings"))
    dup = (listed.where(F.col("listings") > 1).join(counts, "outlet", "left")
           .select(F.lit("duplicate_outlet").alias("check"), "outlet",
                   F.lit(None).cast("string").alias("detail"),
                   F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    camps = F.array(*[F.lit(c) for c in STANCE_CAMPS])
    per_camp = (manifest.where(F.col("camp").isin(list(STANCE_CAMPS)))
                .groupBy("camp").agg(F.count_distinct("outlet").alias("n")))
    all_camps = (manifest.sparkSession.range(1).select(F.explode(camps).alias("camp"))
                 .join(per_camp, "camp", "left"))
    small = (all_camps.where(F.coalesce("n", F.lit(0)) < 2)
             .select(F.lit("small_stance_camp").alias("check"),
                     F.lit(None).cast("string").alias("outlet"),
                     F.col("camp").alias("detail"),
                     F.lit(None).cast("long").alias("rows")))
    no_articles = (listed.join(counts, "outlet", "left_anti")
                   .select(F.lit("no_articles").alias("check"), "outlet",
                           F.lit(None).cast("string").alias("detail"),
                           F.lit(0).cast("long").alias("rows")))
    unlisted = (counts.join(listed, "outlet", "left_anti")
                .select(F.lit("unlisted_file").alias("check"), "outlet",
                        F.lit(None).cast("string").alias("detail"),
                        F.col("rows").cast("long")))
    return dup.unionByName(small).unionByName(no_articles).unionByName(unlisted)


def require_valid_manifest(findings: DataFrame) -> None:
    """Stop when the findings hold a duplicate outlet or a too-small stance camp."""
    fatal = findings.where(F.col("check").isin("duplicate_outlet", "small_stance_camp")).collect()
    if fatal:
        msg = ", ".join(f"{r.check}({r.outlet or r.detail})" for r in fatal)
        raise ManifestError(f"manifest cannot drive an analysis: {msg}")


def keyword_list(keyword_lists: DataFrame, list_name: str) -> list[str]:
    """Distinct entries of one keyword list, as typed (no trimming or lower-casing).

    People type these lists, so one travels with the query plan as a literal
    set, whatever its length; each token is then looked up where it is read.
    """
    rows = (keyword_lists.where(F.col("list_name") == F.lit(list_name))
            .select("keyword").distinct().collect())
    return sorted(r.keyword for r in rows if r.keyword is not None)
