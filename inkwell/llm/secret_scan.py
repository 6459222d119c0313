"""Secrets in texts, told apart by who uses them.

Patterns propose candidates in every text.  The hash of each candidate's value
is then counted over the whole corpus: a value that several owners use is a
widely copied example, a value that only one or two owners use looks like a
live credential.  Long mixed strings without any keyword beside them are too
weak a sign alone; they count as secrets only if their ownership is narrow.

Only column expressions are used.  Spark has no function that returns the
positions of all matches, so the text between matches (``split``) and the
matches (``regexp_extract_all``) give them as running sums of lengths.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import saved

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
OPAQUE = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}"
# Kind, pattern, group that holds the secret value, least length of that value.
PATTERNS = (("assign", ASSIGN, 1, 8), ("access", ACCESS, 0, 16), ("hex", HEX, 0, 32), ("opaque", OPAQUE, 0, 24))
BASE_KINDS = ("assign", "access", "hex")
# Each match holds one of these, in any case; finding them is cheaper than the pattern.
SIGNS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",)}
_ORDER = {kind: i for i, (kind, *_rest) in enumerate(PATTERNS)}


def _has_any(text: Column, signs: tuple[str, ...]) -> Column:
    return reduce(or_, [F.lower(text).contains(sign) for sign in signs])


def _mixed(value: Column) -> Column:
    """Whether a value has a digit and letters of both cases, as generated keys do."""
    return value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")


def _hits(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Each match with the length of the text before it (since the match before)."""
    p = F.lit(pattern)
    gaps, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, p, F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, p, F.lit(group))
    found = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")), lambda x, i: F.struct(
        F.lit(_ORDER[kind]).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"),
        F.length(x["whole"]).alias("length"), F.when(_mixed(x["value"]) | F.lit(kind != "opaque"), F.length(x["value"]))
        .otherwise(0).alias("value_length"),
        F.sha2(x["value"], 256).alias("value_hash")))
    # Most texts have no match; they need no more than the test for one.
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,length:int,value_length:int,value_hash:string>>")
    likely = text.rlike(pattern) if kind not in SIGNS else _has_any(text, SIGNS[kind]) & text.rlike(pattern)
    # The last gap follows the last match and has no match of its own.
    return F.when(likely, F.filter(found, lambda x: x["length"].isNotNull())).otherwise(none)


def find_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id",
                 shared_owners: int = 3) -> DataFrame:
    """Every row of ``docs`` without its text, with the secrets found in it.

    ``secrets`` is an array of (kind, start, end, live, owners, repositories),
    sorted by start and then kind.  Positions count characters from 0, the end
    excluded.  ``live`` is false for a value that ``shared_owners`` or more
    distinct owners use.  Strings of kind ``opaque`` are listed only if live
    and outside all other spans.

    Null and empty texts have no secrets; a null owner or repository is not
    counted, so a value without any known owner is live.  Repeated rows each
    get their own result.  Columns of ``docs`` other than the three named are
    dropped, so their names cannot clash.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    rows = docs.select(F.col(text_col).alias("_text"), F.col(repository_col).alias("repository"),
                       F.col(owner_col).alias("owner"))
    rows = saved(rows.select(
        F.monotonically_increasing_id().alias("row_id"), "repository", "owner",
        F.xxhash64("_text").alias("text_hash"),
        F.concat(*[_hits(text, kind, pattern, group) for kind, pattern, group, _least in PATTERNS]).alias("hits"),
    ), "secret-candidates")
    return _judge(rows, shared_owners).select(
        F.col("repository").alias(repository_col), F.col("owner").alias(owner_col), "text_hash", "secrets")


def _judge(rows: DataFrame, shared_owners: int) -> DataFrame:
    least = F.element_at(F.array(*[F.lit(n) for *_rest, n in PATTERNS]), F.col("kind") + 1)
    before = Window.partitionBy("row_id", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    spans = (rows.where(F.size("hits") > 0).select("row_id", "repository", "owner", F.inline("hits"))
             .withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
             .where(F.col("value_length") >= least)
             .select("row_id", "repository", "owner", "kind", "start", "end", "value_hash"))
    # One row per value and owner (or repository) reaches the shuffle from each task.
    use = spans.groupBy("value_hash").agg(F.countDistinct("owner").alias("owners"),
                                          F.countDistinct("repository").alias("repositories"))
    base = F.col("kind") < len(BASE_KINDS)
    beside = Window.partitionBy("row_id").orderBy("start", "kind")
    base_end = F.max(F.when(base, F.col("end"))).over(beside.rowsBetween(Window.unboundedPreceding, -1))
    base_start = F.min(F.when(base, F.col("start"))).over(beside.rowsBetween(1, Window.unboundedFollowing))
    covered = F.coalesce(base_end > F.col("start"), F.lit(False)) | F.coalesce(base_start < F.col("end"), F.lit(False))
    judged = (spans.withColumn("covered", covered).where(base | ~F.col("covered"))
              .join(use, "value_hash").withColumn("live", F.col("owners") < shared_owners)
              .where(base | F.col("live")))
    name = F.element_at(F.array(*[F.lit(k) for k in _ORDER]), F.col("kind") + 1)
    hit = F.struct("start", F.col("kind").alias("rank"), name.alias("kind"), "end", "live", "owners", "repositories")
    per_row = judged.groupBy("row_id").agg(F.array_sort(F.collect_list(hit)).alias("hit"))
    out = F.transform("hit", lambda h: F.struct(*[h[c].alias(c) for c in (
        "kind", "start", "end", "live", "owners", "repositories")]))
    joined = rows.drop("hits").join(per_row.select("row_id", out.alias("secrets")), "row_id", "left")
    none = F.array().cast(joined.schema["secrets"].dataType)
    return joined.withColumn("secrets", F.coalesce("secrets", none))


def redact_live(docs: DataFrame, found: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every live secret in its text replaced by ``mark``.

    ``found`` is the result of :func:`find_secrets` over the same rows.
    Widely copied examples stay.  Rows with a null text stay as they are.
    """
    live = F.filter("secrets", lambda s: s["live"])
    spans = (found.where(F.size(live) > 0)
             .select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), live.alias("_live"))
             .dropDuplicates(["_id", "_hash"]))
    joined = docs.join(spans, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash")), "left")
    text = F.col(text_col)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(done, s):
        # Spans that overlap one already replaced only extend it.
        fresh = s["start"] >= done["at"]
        kept = F.substring(text, done["at"].cast("int") + 1, F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["out"], F.when(fresh, F.concat(kept, F.lit(mark))).otherwise("")).alias("out"))

    clean = F.aggregate("_live", start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
    return joined.withColumn(text_col, F.when(F.col("_live").isNotNull(), clean).otherwise(text)).select(*docs.columns)
