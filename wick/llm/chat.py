"""Reply trees rendered as training conversations.

Messages name the message they answer. Iterated self-joins double the reach of
every message's pointer towards its root, so root-to-leaf paths of any length
take a logarithmic number of joins. Branches are ranked by mean score, and each
chosen path becomes one text with a loss mask over the assistant's turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wick.session import staged

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<|`` gains a backslash inside.

    One more is added where backslashes already stand there, so the change can
    be undone exactly.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def choose_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best root-to-leaf paths as rows of tree, leaf, id and depth.

    ``messages`` holds tree, id, parent and score; ids are unique in a tree. A
    message whose parent is missing is a root. Messages on a cycle have no root
    and take no part. Branches rank by mean score (null: 0), then length, then
    smaller leaf id.
    """
    nodes = staged(messages.select("tree", "id", F.col("parent").alias("up"),
                                   F.coalesce("score", F.lit(0.0)).cast("double").alias("gain"),
                                   F.lit(1).cast("long").alias("depth")), "tree")
    leaves = nodes.select("tree", "id").join(
        nodes.select("tree", F.col("up").alias("id")).distinct(), ["tree", "id"], "left_anti")
    jumps, open_before = [], -1
    while True:
        above = nodes.select("tree", F.col("id").alias("up"), F.col("up").alias("next"),
                             F.col("gain").alias("more"), F.col("depth").alias("further"))
        # A pointer that leads nowhere ends here; the others jump twice as far.
        reached = nodes.where("up is not null").join(above, ["tree", "up"], "left")
        found = F.col("further").isNotNull()
        jumps.append(reached.where(found).select("tree", "id", "up"))
        nodes = staged(nodes.where("up is null").unionByName(reached.select(
            "tree", "id", F.col("next").alias("up"),
            (F.col("gain") + F.coalesce("more", F.lit(0.0))).alias("gain"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"))), "tree")
        pending = nodes.where(F.col("up").isNotNull()).count()
        if pending in (0, open_before):
            break
        open_before = pending
    rooted = nodes.where(F.col("up").isNull()).select("tree", "id", "gain", "depth")
    order = Window.partitionBy("tree").orderBy((F.col("gain") / F.col("depth")).desc(),
                                               F.col("depth").desc(), "id")
    best = (leaves.join(rooted, ["tree", "id"]).withColumn("nth", F.row_number().over(order))
            .where(F.col("nth") <= per_tree))
    path = best.select("tree", F.col("id").alias("leaf"), "id")
    for jump in reversed(jumps):
        # Written each time, as every round reads the rows of the last one twice.
        path = staged(path, "path")
        path = path.unionByName(path.join(jump, ["tree", "id"]).select(
            "tree", "leaf", F.col("up").alias("id")))
    return path.join(rooted, ["tree", "id"]).select("tree", "leaf", "id", "depth")


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen path: tree, leaf, ``formatted`` and ``loss_spans``.

    ``messages`` also holds role and text; a null counts as empty. A turn reads
    ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Spans give
    start and length, in code points, of every assistant text.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|n|>")
    said = messages.select("tree", "id", F.coalesce("role", F.lit("")).alias("role"),
                           F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                           escape(F.coalesce("text", F.lit(""))).alias("body"))
    turns = (choose_paths(messages, per_tree).join(said, ["tree", "id"]).groupBy("tree", "leaf")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "head", "body", "role")))
                  .alias("turns")))
    tail = F.lit(f"{END}\n")

    def mask(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        size = F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + F.length(tail)).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    nothing = F.array().cast("array<struct<start:int,length:int>>")
    return turns.select(
        "tree", "leaf", F.array_join(F.transform("turns", lambda t: F.concat(
            t["head"], t["body"], tail)), "").alias("formatted"),
        F.aggregate("turns", F.struct(F.lit(0).alias("at"), nothing.alias("spans")), mask,
                    lambda done: done["spans"]).alias("loss_spans"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.removesuffix(f"{END}\n").partition("\n")
        turns.append((unescape(role.replace("<|n|>", "\n")), unescape(text)))
    return turns


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for tree, text, spans in zip(batch.tree, batch.formatted, batch.loss_spans, strict=True):
            turns = parse(text)
            learnt = "".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in spans)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((tree, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                         hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                          "loss_sha256", "formatted_chars"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and digest what can be read back from them.

    ``conversations`` holds conv_id, turn, role and text. Every row answers the
    one before it by turn; rows of one turn follow each other by role and text.
    Turns without a conv_id belong to no known conversation and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nth = F.row_number().over(order)
    messages = staged(conversations.select(
        F.col("conv_id").alias("tree"), nth.alias("id"), "role", "text"), "messages")
    messages = messages.select("*", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
                               F.lit(0.0).alias("score"))
    return format_conversations(messages).select("tree", "formatted", "loss_spans").mapInPandas(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                  "loss_sha256 string, formatted_chars long")
