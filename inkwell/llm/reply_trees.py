"""Chat training texts from trees of replies.

Every message but the first of a tree answers another one.  Each path from the
root to a leaf is a possible conversation.  The paths of a tree are ranked by
the mean score of their messages, and the best ones become texts.

Paths are found by repeated self-joins that double the step each time: a tree
of depth 1,000 takes ten joins.  Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.common import saved

TURN, END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates treat as control marks.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(rf"\Q{c[1:]}\E" for c in CONTROL)


def escape(text: Column) -> Column:
    """Break up control marks in ``text`` with a backslash after their first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_REST})", "$1$2")


def _header(role: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit("\n"))


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables (tree, id, up) for steps of 1, 2, 4, ... replies, and (tree, id, total, depth) of each message's path.

    Messages on a cycle of replies never reach a root and are left out.
    """
    bound = messages.count()
    state = messages.select("tree", "id", F.col("parent").alias("up"), F.col("score").alias("total"),
                            F.lit(1).cast("bigint").alias("depth"))
    steps, done, reach = [], state.where("up IS NULL"), 1
    state = saved(state.where("up IS NOT NULL"), "reply-steps")
    while reach <= bound and not state.isEmpty():
        steps.append(state.select("tree", "id", "up"))
        above = state.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("t"),
                             F.col("depth").alias("d"))
        ended = done.select("tree", F.col("id").alias("up"), F.lit(None).cast(state.schema["up"].dataType).alias("next"),
                            F.col("total").alias("t"), F.col("depth").alias("d"))
        state = saved(state.join(above.union(ended), ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("t")).alias("total"),
            (F.col("depth") + F.col("d")).alias("depth")), "reply-steps")
        done = done.union(state.where("up IS NULL"))
        state = state.where("up IS NOT NULL")
        reach *= 2
    return steps, done


def conversations(messages: DataFrame, top: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The ``top`` best paths of each tree, one row each, as formatted text.

    ``messages`` has tree, id, parent (null or unknown: a root), score, role
    and text; (tree, id) is unique, and other columns are ignored.  The result
    has tree, leaf, rank (from 1), score, turns, formatted and ``loss_spans``:
    the (start, end) character ranges of ``formatted`` that hold the texts of
    ``trained_role``, which are those a model should learn to write.

    A null text or role counts as empty, a null score as 0; a line break in a
    role becomes a space.  Equal scores rank the smaller leaf first.  Repeated
    (tree, id) rows must be told apart beforehand; no messages give no rows.
    """
    clean = messages.select("tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
                            F.regexp_replace(F.coalesce("role", F.lit("")), "[\r\n]", " ").alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    known = clean.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    ids = saved(clean.select("tree", "id", "parent", "score").join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("parent"), "score"), "replies")
    steps, paths = _jumps(ids)
    answered = ids.where("parent IS NOT NULL").select("tree", F.col("parent").alias("id"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = (paths.join(answered, ["tree", "id"], "left_anti")
              .select("tree", F.col("id").alias("leaf"), (F.col("total") / F.col("depth")).alias("score"), "depth")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    chosen = saved(chosen, "chosen-paths")
    # Steps of 1, 2, 4, ... from all messages found so far reach every ancestor once.
    on_path = chosen.select("tree", "leaf", "rank", "depth", F.col("leaf").alias("id"), F.col("depth").alias("turn"))
    for k, step in enumerate(steps):
        up = on_path.join(step, ["tree", "id"]).select(
            "tree", "leaf", "rank", "depth", F.col("up").alias("id"), (F.col("turn") - 2**k).alias("turn"))
        on_path = saved(on_path.union(up), "path-messages")
    texts = on_path.join(clean.select("tree", "id", "role", "text"), ["tree", "id"])
    turn = F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    rows = texts.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turn"))
    return _format(rows, trained_role).join(chosen.select("tree", "leaf", "score"), ["tree", "leaf"]).select(
        "tree", "leaf", "rank", "score", "turns", "formatted", "loss_spans")


def _format(rows: DataFrame, trained_role: str) -> DataFrame:
    part = F.transform("turn", lambda t: F.concat(_header(t["role"]), t["text"], F.lit(END + "\n")))
    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def place(done, t):
        start = done["at"] + F.length(_header(t["role"]))
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END) + 1).alias("at"), F.when(
            t["role"] == trained_role, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return rows.select("tree", "leaf", "rank", F.size("turn").cast("bigint").alias("turns"),
                       F.concat_ws("", part).alias("formatted"),
                       F.aggregate("turn", zero, place, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""
    parts = F.split(formatted, rf"\Q{TURN}\E", -1)
    parts = F.slice(parts, F.lit(2), F.size(parts))
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2,
                             F.length(p) - F.length(F.substring_index(p, "\n", 1)) - 2 - len(END))).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.concat_ws("", F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))))
