"""Conversations out of reply trees.

Messages answer one another, so a tree holds many conversations, one per leaf.
Self-joins that double their reach each round link every message to its root;
a branch's score is the mean of its messages' scores, and the best branches are
written out in a chat template.  The rounds grow with the logarithm of the
longest conversation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that this or other common templates give a meaning; never left as they are inside a text.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_FIRST = "([" + "".join(sorted({re.escape(c[0]) for c in CONTROL})) + "])"
_REST = "(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of control strings, and one more where some are there already."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each turn answers the one before.

    ``turns`` has ``conv_id, turn, role, text``.  Turns of one number follow
    each other by role and text; NULL text and role are empty.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("at", F.row_number().over(order))
    return rows.select("conv_id", F.struct("conv_id", "at").alias("id"),
                       F.when(F.col("at") > 1, F.struct("conv_id", (F.col("at") - 1).alias("at"))).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree: ``conv_id, rank, formatted, loss``.

    ``messages`` has ``conv_id, id, parent`` (NULL for a root), ``role, text,
    score``; ids are unique.  ``loss`` lists where assistant texts lie in
    ``formatted`` as (start, length) in code points.  Branches of equal score
    are ranked by leaf id.  Messages whose parent is missing belong to no tree
    and are left out; so are replies in a circle.
    """
    messages = cut_lineage(messages)
    reach = messages.select("id", F.col("parent").alias("up"), F.lit(1).alias("steps"), F.coalesce("score", F.lit(0.0)).alias("total"))
    jumps = [reach.select("id", "up")]
    rounds = 0
    while reach.where("up is not null").limit(1).count():
        if rounds > 40:
            raise ValueError("some replies answer each other in a circle")
        above = reach.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("total").alias("add"))
        # Where the way up is at its end nothing is added; where a parent is missing the message goes.
        longer = reach.where("up is not null").join(above, "up").select(
            "id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), (F.col("total") + F.col("add")).alias("total"))
        reach = cut_lineage(reach.where("up is null").unionByName(longer))
        jumps.append(reach.select("id", "up"))
        rounds += 1

    parents = messages.select(F.col("parent").alias("id")).distinct()
    leaves = (reach.join(parents, "id", "left_anti").join(messages.select("conv_id", "id"), "id")
                   .withColumn("rank", F.row_number().over(
                       Window.partitionBy("conv_id").orderBy((F.col("total") / F.col("steps")).desc(), "id")))
                   .where(F.col("rank") <= branches))
    # Each round adds the messages that lie 1, 2, 4, ... steps above those found so far.
    path = leaves.select("conv_id", "rank", "id", F.col("steps").alias("depth"))
    for k, jump in enumerate(jumps[:-1]):
        above = path.join(jump.where("up is not null"), "id").select(
            "conv_id", "rank", F.col("up").alias("id"), (F.col("depth") - (1 << k)).alias("depth"))
        path = cut_lineage(path.unionByName(above))

    turns = path.join(messages.select("id", "role", "text"), "id")
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    turns = turns.select("conv_id", "rank", "depth", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    whole = F.concat("head", "body", F.lit(END))
    so_far = Window.partitionBy("conv_id", "rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("whole", whole).withColumn("end", F.sum(F.length("whole")).over(so_far))
    span = F.struct((F.col("end") - len(END) - F.length("body")).alias("start"), F.length("body").alias("length"))
    return turns.groupBy("conv_id", "rank").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("depth", "whole"))), lambda t: t["whole"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation as (role, text), unescaped."""
    turns = F.split(formatted, re.escape(END), -1)
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    parts = F.transform(turns, lambda t: F.split(F.substring(t, len(START) + 1, 1 << 30), re.escape(MIDDLE), -1))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def loss_texts(formatted: str, loss: str) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(loss, lambda s: unescape(F.substring(F.col(formatted), (s["start"] + 1).cast("int"), s["length"])))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back from the result, one row each."""
    done = format_conversations(linear_replies(conversations))
    done = done.select("conv_id", "formatted", read_turns("formatted").alias("turns"),
                       F.array_join(loss_texts("formatted", "loss"), "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
