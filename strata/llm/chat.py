"""Chat formatting from trees of replies.

Messages answer each other, so a conversation is a path from a first message to
one that nobody answered.  Paths are found by self-joins that double their
reach each time: after k joins every message knows the one 2**k steps above it,
and 400 turns take nine joins.  Branches are ranked by score, and each chosen
path is formatted as one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

# What the template writes around turns. Texts cannot hold these strings: a
# backslash goes behind their first character, and a second one behind each backslash.
TURN, SAYS, DONE = "<turn>", "<says>", "</turn>"
ASSISTANT = "assistant"
CONTROL = r"<(turn>|says>|/turn>)"


def escape(text: Column) -> Column:
    """A text without control strings; ``unescape`` restores it exactly."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def enumerate_paths(messages: DataFrame) -> DataFrame:
    """All paths from a root to a leaf: ``tree``, ``leaf``, ``message`` and ``above``.

    ``messages`` has tree, message (unique in its tree) and parent (null for a
    root).  Returns one row for each message of each path; ``above`` counts
    from 0 at the leaf.  Messages whose parent is missing are roots.  Messages
    on a circle of parents have no root and are left out.
    """
    nodes = messages.select("tree", "message", "parent")
    known = nodes.select("tree", F.col("message").alias("parent")).distinct()
    # jumps[k] tells who stands 2**k steps above, for those who have someone there.
    jumps = [_checkpointed(nodes.join(known, ["tree", "parent"], "left_semi")
                           .select("tree", "message", F.col("parent").alias("up")))]
    total = jumps[0].count()
    while 2 ** len(jumps) <= 2 * total and not jumps[-1].isEmpty():
        last = jumps[-1]
        above = last.select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        jumps.append(_checkpointed(last.join(above, ["tree", "up"])
                                   .select("tree", "message", F.col("next").alias("up"))))
    # Whoever still has someone above after more steps than there are messages hangs on a circle.
    circling = jumps.pop().select("tree", "message")
    answered = nodes.select("tree", F.col("parent").alias("message")).distinct()
    paths = (nodes.join(answered, ["tree", "message"], "left_anti")
             .join(circling, ["tree", "message"], "left_anti")
             .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above")))
    for k in reversed(range(len(jumps))):
        reached = F.array(F.struct("message", "above"),
                          F.struct(F.col("up").alias("message"), (F.col("above") + 2 ** k).alias("above")))
        paths = (paths.join(jumps[k], ["tree", "message"], "left")
                 .select("tree", "leaf", F.inline(F.filter(reached, lambda x: x["message"].isNotNull()))))
    return paths


def format_chats(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Format the best branches of every reply tree as conversations.

    ``messages`` has tree, message, parent, role, text and score.  A branch
    scores the mean of its messages; ties go to the smaller leaf.  ``branches``
    limits how many of a tree are returned, None returns all.  A null text or
    role counts as empty, a null score as 0, and null is a tree like others.  Returns ``tree``, ``leaf``,
    ``rank``, ``formatted`` and ``loss``: the spans (start, length in
    characters) of assistant texts in ``formatted``, as they stand there.
    """
    # In a struct, a null tree equals itself, so that joins keep its messages.
    messages = messages.withColumn("tree", F.struct(F.col("tree").alias("id")))
    parts = messages.select("tree", "message", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    paths = enumerate_paths(messages)
    if branches is not None:
        best = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
        chosen = (paths.join(parts.select("tree", "message", "score"), ["tree", "message"])
                  .groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
                  .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches))
        paths = paths.join(chosen.select("tree", "leaf", "rank"), ["tree", "leaf"])
    else:
        paths = paths.withColumn("rank", F.lit(None).cast("int"))
    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    said = escape(F.col("text"))
    rows = (paths.join(parts.drop("score"), ["tree", "message"])
            .select("tree", "leaf", "rank", (-F.col("above")).alias("order"), "role",
                    F.char_length(opening).alias("opens"), F.char_length(said).alias("says"),
                    F.concat(opening, said, F.lit(DONE)).alias("turn")))
    before = (Window.partitionBy("tree", "leaf", "rank").orderBy("order")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("at", F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0)))
    span = F.struct((F.col("at") + F.col("opens")).alias("start"), F.col("says").alias("length"))
    turns = F.sort_array(F.collect_list(F.struct("order", "turn")))
    loss = F.sort_array(F.collect_list(F.when(F.col("role") == ASSISTANT, span)))
    return (rows.groupBy("tree", "leaf", "rank")
            .agg(F.array_join(F.transform(turns, lambda t: t["turn"]), "").alias("formatted"),
                 loss.alias("loss"))
            .withColumn("tree", F.col("tree.id")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    turns = F.slice(F.split(formatted, DONE), 1, F.size(F.split(formatted, DONE)) - 1)
    parts = F.transform(turns, lambda t: F.split(F.substring(t, len(TURN) + 1, 2 ** 31 - 1), SAYS))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def threads(turns: DataFrame, tree_column: str = "conv_id") -> DataFrame:
    """Messages of plain conversations, whose turns each answer the one before.

    ``turns`` has the id column, turn, role and text.  Turns are ordered by
    number, null first; ties by role and text, so repeated rows follow each other.
    """
    order = Window.partitionBy(tree_column).orderBy("turn", "role", "text")
    return turns.select(F.col(tree_column).alias("tree"), F.row_number().over(order).cast("long").alias("message"),
                        "role", "text", F.lit(None).cast("double").alias("score")).withColumn(
        "parent", F.when(F.col("message") > 1, F.col("message") - 1))
