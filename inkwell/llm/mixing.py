"""Mixing sources to target weights, with budgets handed down a tree.

The columns of ``levels`` form a tree, such as domain, language and source.
The token budget starts at the root.  Each node shares its budget among its
children by weight; a child that can't use its share leaves the rest to its
siblings, and only what a whole family can't use passes to the parent's
siblings.  A leaf then gives whole epochs of its documents plus a prefix, by
tokens, of one more epoch in an order that the seed fixes.  Documents can't be
divided, so a prefix may end before or after the document that crosses its
budget: siblings make up for what is left, and then their ancestors' siblings.

Only column expressions are used, and no step orders a whole leaf: documents
are first totalled by ranges of their order, and only the range in which the
budget ends is looked at document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import saved

RANGES = 4096


def word_count(text_col: str) -> Column:
    """Number of words, a word being a run without ASCII white space; null: 0."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # White space at either end adds an empty piece.
    pieces = F.size(F.split(text, r"[ \t-\r]+")) - text.rlike(r"\A[ \t-\r]").cast("int") - text.rlike(r"[ \t-\r]\z").cast("int")
    return F.when(text == "", 0).otherwise(pieces).cast("bigint")


def _order(seed: int, epoch: Column, id_col: str) -> Column:
    """A document's place in an epoch, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col(id_col)), 1)


def node_path(columns: list[str]) -> Column:
    """The path of a tree node: its level values joined by ``/``; null counts as empty, a slash in a value as %2F."""
    return F.concat_ws("/", *[F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit("/"), F.lit("%2F"))
                              for c in columns])


def share_out(nodes: DataFrame) -> DataFrame:
    """Add ``budget`` to ``nodes``: the ``total`` of their ``parent``, shared by ``weight`` up to each ``most``.

    Children are taken by how little they can use for their weight.  As long
    as the next child's share is more than it can use, it gets all it can use;
    the others share the rest by weight.
    """
    order = Window.partitionBy("parent").orderBy(F.col("most") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    full = F.col("most") * F.sum("weight").over(after) <= left * F.col("weight") * (1 + 1e-12)
    family = Window.partitionBy("parent")
    used = F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    share = F.greatest(F.col("total") - used, F.lit(0.0)) * F.col("weight") / open_weight
    return nodes.withColumn("full", full).withColumn("budget", F.when(F.col("full"), F.col("most")).otherwise(share)).drop("full")


def budgets(supply: DataFrame, levels: list[str], weights: DataFrame, total: float, max_epochs: int) -> DataFrame:
    """(leaf, tokens, budget) of each leaf of ``supply`` (the levels and tokens)."""
    weights = weights.groupBy("node").agg(F.max(F.col("weight").cast("double")).alias("weight"))
    for depth in range(1, len(levels) + 1):
        nodes = supply.groupBy(node_path(levels[:depth]).alias("node"), node_path(levels[:depth - 1]).alias("parent")).agg(
            (F.sum("tokens") * max_epochs).cast("double").alias("most"), F.sum("tokens").alias("tokens"))
        if depth == 1:
            nodes = nodes.withColumn("total", F.lit(float(total)))
        else:
            nodes = nodes.join(above, "parent")
        nodes = nodes.join(weights, "node", "left").withColumn(
            "weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0))
        shared = saved(share_out(nodes).select("node", "tokens", "budget"), "budgets")
        above = shared.select(F.col("node").alias("parent"), F.col("budget").alias("total"))
    return shared.withColumnRenamed("node", "leaf")


def cut_points(tokens: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Where each leaf's budget ends.

    Per leaf: the number of whole ``epochs``, what the leaf still needs after
    them (``need``), the ``place`` of the document in the next epoch that
    crosses the budget, its tokens (``size``), and those ``before`` it.
    ``tokens`` has leaf, id and tokens of every document.
    """
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    plan = leaves.select("leaf", epochs.alias("epochs"), F.greatest(F.col("budget") - epochs * F.col("tokens"), F.lit(0.0)).alias("need"))
    bits = RANGES.bit_length() - 1
    placed = (tokens.join(plan, "leaf").withColumn("place", _order(seed, F.col("epochs"), "id"))
              .withColumn("range", F.shiftright("place", 63 - bits)))
    beyond = F.col("need") + 1e-6
    ranges = placed.groupBy("leaf", "need", "range").agg(F.sum("tokens").alias("sum"))
    so_far = F.sum("sum").over(Window.partitionBy("leaf").orderBy("range"))
    # The range in which the running total first exceeds the budget.
    last = (ranges.withColumn("upto", so_far).where(F.col("upto") > beyond).groupBy("leaf")
            .agg(F.min(F.struct("range", (F.col("upto") - F.col("sum")).alias("start"))).alias("at")).select("leaf", "at.*"))
    # Rows with one id share a place.
    places = placed.join(last, ["leaf", "range"]).groupBy("leaf", "need", "start", "place").agg(F.sum("tokens").alias("size"))
    upto = F.col("start") + F.sum("size").over(Window.partitionBy("leaf").orderBy("place"))
    crossing = (places.withColumn("upto", upto).where(F.col("upto") > beyond).groupBy("leaf")
                .agg(F.min(F.struct("place", "size", (F.col("upto") - F.col("size")).alias("before"))).alias("at")).select("leaf", "at.*"))
    return plan.join(crossing, "leaf", "left")


def round_off(cuts: DataFrame, depth: int) -> DataFrame:
    """Add ``cut``, the first place beyond each leaf's prefix, to :func:`cut_points`.

    Every prefix first ends before the document that crosses its budget.  The
    leaves of a family then add theirs, the ones with most of it inside the
    budget first, as long as that brings the family closer to its budget.  What
    a family can't even out is evened out among all leaves of its parent.
    """
    # A leaf without a crossing document gives all that it has.
    cuts = cuts.withColumn("added", F.col("place").isNull()).withColumn("left", F.when(F.col("added"), 0.0).otherwise(F.col("need") - F.col("before")))
    for level in range(depth - 1, -1, -1):
        family = Window.partitionBy(F.substring_index("leaf", "/", level) if level else F.lit(""))
        size = F.when(~F.col("added"), F.col("size")).otherwise(0)
        next_ = family.orderBy("added", F.desc(F.col("left") / F.col("size")), "leaf").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fits = ~F.col("added") & (F.sum(size).over(next_) - F.col("size") / 2 <= F.sum("left").over(family))
        cuts = (cuts.withColumn("fits", fits).withColumn("left", F.col("left") - F.when(F.col("fits"), F.col("size")).otherwise(0))
                .withColumn("added", F.col("added") | F.col("fits")).drop("fits"))
    return cuts.withColumn("cut", F.coalesce(F.col("place") + F.col("added").cast("bigint"), F.lit(2**63 - 1)))


def mix(docs: DataFrame, weights: DataFrame, levels: list[str], total: float | None = None, max_epochs: int = 4,
        seed: int = 0, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``copies``: how often each chosen document is repeated in the mix.

    ``weights`` has node (see :func:`node_path`) and weight; nodes it does not
    name, and weights that are null or not above 0, weigh 1.  ``total`` is the
    token budget; by default it is the number of tokens in ``docs``.  No
    document is used more than ``max_epochs`` times.

    Documents that are never chosen are left out, as are those without words.
    Rows with the same id share one place in the order, so they are chosen or
    left out together.  A column of ``docs`` named ``copies`` is replaced.
    """
    counted = docs.select(F.col(id_col).alias("id"), node_path(levels).alias("leaf"), *[
        F.col(c).alias(f"level_{i}") for i, c in enumerate(levels)], word_count(text_col).alias("tokens"))
    counted = saved(counted.where("tokens > 0"), "token-counts")
    named = [f"level_{i}" for i in range(len(levels))]
    supply = saved(counted.groupBy(*named).agg(F.sum("tokens").alias("tokens")), "supply")
    if total is None:
        total = supply.agg(F.sum("tokens")).first()[0] or 0
    leaves = budgets(supply, named, weights, total, max_epochs)
    cuts = saved(cut_points(counted.select("leaf", "id", "tokens"), leaves, seed), "crossings")
    cuts = saved(round_off(cuts, len(levels)), "cuts").select(
        F.col("leaf").alias("_leaf"), F.col("epochs").alias("_epochs"), F.col("cut").alias("_cut"))
    extra = (_order(seed, F.col("_epochs"), id_col) < F.col("_cut")).cast("int")
    rows = docs.drop("copies").where(F.col(text_col).rlike(r"[^ \t-\r]"))
    return (rows.join(cuts, node_path(levels) == F.col("_leaf")).withColumn("copies", F.col("_epochs") + extra)
            .where("copies > 0").select(*rows.columns, "copies"))
