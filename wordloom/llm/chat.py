"""Reply trees as training conversations.

Messages answer one another, so a discussion is a tree.  Each chosen way from
its first message to a last reply becomes one conversation in a marked-up
text, of which the assistant's words are the part to learn from.

The template writes a turn as ``### role``, the text and ``</turn>``, each on
its own line or lines.  A backslash goes before every backslash, ``###`` and
``</turn>`` inside a text, so an unmarked ``</turn>`` at the start of a line is
always the template's own, and taking the backslashes out again gives the text
back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"(\\|###|</turn>)"
TURN_END = "\n</turn>\n"


def escape(text: Column) -> Column:
    """``text`` with a backslash before each control string; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of reply trees, one row per message on a path.

    ``messages`` has ``tree_id``, ``message_id`` (unique within its tree) and
    ``parent_id``, the message it answers.  A message is a root if that is null,
    missing, or not an earlier message (a smaller id), which also rules out
    circles.  Returns tree_id, leaf_id, message_id and ``up`` (steps from the
    leaf).

    Each round joins the paths known so far with the ancestors twice as far
    up, so a thread of a thousand replies takes ten rounds.  Every round is
    checkpointed.
    """
    known = messages.select("tree_id", "message_id").distinct()
    answers = messages.where(F.col("parent_id") < F.col("message_id")).select("tree_id", "message_id", "parent_id")
    answers = answers.join(known.withColumnRenamed("message_id", "parent_id"), ["tree_id", "parent_id"], "left_semi")
    answered = answers.select("tree_id", F.col("parent_id").alias("message_id"))
    leaf = F.col("message_id").alias("leaf_id")
    paths = known.join(answered, ["tree_id", "message_id"], "left_anti").select("tree_id", leaf, "message_id", F.lit(0).alias("up"))
    jumps, reach = answers.select("tree_id", "message_id", F.col("parent_id").alias("to_id")).checkpoint(), 1
    while not jumps.isEmpty():
        further = paths.join(jumps, ["tree_id", "message_id"])
        further = further.select("tree_id", "leaf_id", F.col("to_id").alias("message_id"), (F.col("up") + reach).alias("up"))
        paths = paths.unionByName(further).checkpoint()
        onward = jumps.select("tree_id", F.col("message_id").alias("to_id"), F.col("to_id").alias("next_id"))
        jumps = jumps.join(onward, ["tree_id", "to_id"]).select("tree_id", "message_id", F.col("next_id").alias("to_id"))
        jumps, reach = jumps.checkpoint(), reach * 2
    return paths


def format_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The best ``branches`` paths of each tree (None: all) as conversations.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``; further columns are ignored.  Of rows that repeat a
    message id one is used, the smallest by value; rows without a tree or
    message id are left out.  Null scores count as 0, null roles and texts as
    empty; line breaks in a role become spaces.  Branches rank by the mean
    score of their messages, ties by leaf.

    Returns tree_id, leaf_id, ``rank`` (from 1), ``formatted`` (the text) and
    ``loss_spans`` (start, from 0, and length in characters of each assistant
    text within it).
    """
    row = F.struct("parent_id", "role", "text", "score")
    messages = messages.select("tree_id", "message_id", row.alias("row")).dropna(subset=["tree_id", "message_id"])
    messages = messages.groupBy("tree_id", "message_id").agg(F.min("row").alias("row")).select("tree_id", "message_id", "row.*")
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    turn = F.concat("head", "body", F.lit(TURN_END))
    start = F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("head")
    turns = (
        reply_paths(messages)
        .join(messages, ["tree_id", "message_id"])
        .withColumn("head", F.concat(F.lit("### "), role, F.lit("\n")))
        .withColumn("body", escape(F.col("text")))
        .select(
            "tree_id",
            "leaf_id",
            F.coalesce("score", F.lit(0.0)).alias("score"),
            F.struct(
                (-F.col("up")).alias("at"),
                turn.alias("turn"),
                F.when(role == "assistant", F.struct(start.alias("start"), F.length("body").alias("length"))).alias("span"),
            ).alias("turn"),
        )
    )
    threads = turns.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.sort_array(F.collect_list("turn")).alias("turns"))
    threads = threads.select(
        "tree_id",
        "leaf_id",
        F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")).alias("rank"),
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"),
    )
    return threads if branches is None else threads.where(F.col("rank") <= branches)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) through
    :func:`format_trees`: every row answers the one before it.

    Rows go by turn, null turns first, ties by role and text; each row is a
    turn of its own, repeated ones too.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("message_id"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent_id", F.col("message_id") - 1)
    return format_trees(messages).withColumnRenamed("tree_id", "conv_id")


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation, in order."""
    turns = F.split(formatted, r"\n</turn>\n")
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda turn: F.struct(
            F.regexp_extract(turn, r"^### ([^\n]*)\n", 1).alias("role"),
            unescape(F.regexp_replace(turn, r"^### [^\n]*\n", "")).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask as its author wrote it, nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"]))), ""
    )
