"""Cheapest repair of damaged conversations by the auction shortest-path algorithm.

A conversation should hold an optional system turn and then user and assistant
turns in alternation. Its repairs are paths through a lattice whose nodes say
how many turns are read and who spoke last; keeping, reassigning, deleting and
inserting turns are arcs with whole-number costs. The auction extends a path
along the arc of least cost plus price, and contracts it where a node's price
has to rise. The prices it ends with leave slack on no arc of any cheapest
path, so following the arcs without slack in alphabetical order gives the first
of the cheapest repairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What edits cost, by the letter that stands for them in an audit.
KEEP, REASSIGN, DELETE, INSERT = 0, 1, 2, 5
#: What a turn that breaks off costs if it stays.
BROKEN_OFF = 5
#: Turns after which the auction starts again from settled prices.
STRETCH = 16
SPACE = " \t\n\v\f\r"
#: Roles that may stay, by initial; any other role; a turn that has to go.
KNOWN, OTHER, GONE = "sua", "o", "x"
NAMES = {"u": "user", "a": "assistant"}
END = (-1, "")

COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
           "repaired"]
REPAIR_SCHEMA = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                 "cost long, audit string, repaired array<struct<role:string,text:string>>")


def reply_to(last: str) -> str:
    """Who speaks after ``last``, by initial: the assistant answers the user only."""
    return "a" if last == "u" else "u"


def arcs(turns: str, node: tuple[int, str]) -> Iterator[tuple[str, int, tuple[int, str]]]:
    """Edit, cost and next node of every arc from ``node``, by the edit's letter.

    ``turns`` holds one letter a turn: its role's initial, as a capital if the
    text breaks off, or :data:`GONE`.
    """
    at, last = node
    speaker = reply_to(last)
    if at == len(turns):
        if last in ("", "a"):
            yield "", 0, END
        yield "I", INSERT, (at, speaker)
        return
    yield "D", DELETE, (at + 1, last)
    yield "I", INSERT, (at, speaker)
    if turns[at] != GONE:
        extra, initial = BROKEN_OFF * turns[at].isupper(), turns[at].lower()
        if initial == speaker or (initial == "s" and last == ""):
            yield "K", KEEP + extra, (at + 1, initial)
        if initial != speaker:
            yield "R", REASSIGN + extra, (at + 1, speaker)


def auction(turns: str) -> dict[tuple[int, str], int]:
    """Node prices under which no arc of a cheapest path from the start has slack.

    Stretches are solved from the last to the first, so that a path only ever
    runs to the next node whose price is final.
    """
    price: dict[tuple[int, str], int] = defaultdict(int)
    final = {END}
    for at in range(len(turns) // STRETCH * STRETCH, -1, -STRETCH):
        for last in ("", "s", "u", "a") if at else ("",):
            path = [(at, last)]
            while path[-1] not in final:
                node = path[-1]
                least, following = min((cost + price[after], after)
                                       for _, cost, after in arcs(turns, node))
                if price[node] == least:
                    path.append(following)
                else:
                    price[node] = least
                    if len(path) > 1:
                        path.pop()
            final.update(path)
    return price


@lru_cache(1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, the alphabetically first of equals."""
    price = auction(turns)
    edits, path, dead = [], [(0, "")], set()
    while path[-1] != END:
        tight = next(((edit, after) for edit, cost, after in arcs(turns, path[-1])
                      if price[path[-1]] == cost + price[after] and after not in dead), None)
        if tight is None:
            # This node is no part of a cheapest path.
            dead.add(path.pop())
            edits.pop()
        else:
            edits.append(tight[0])
            path.append(tight[1])
    return price[0, ""], "".join(edits)


def apply_edits(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The (role, text) turns that ``audit`` leaves of ``turns``."""
    rest, repaired, last = iter(turns), [], ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = NAMES[reply_to(last)]
        last = role[0]
        repaired.append((role, text))
    return repaired


def judge(turns: list[tuple[str, str]]) -> tuple[str, int, int, int, int]:
    """Letters for :func:`arcs`; how many turns are blank, repeated, broken off and out of turn.

    Only the first of these faults counts for a turn. A pair of neighbours is
    out of turn unless user and assistant alternate, after an optional system.
    """
    letters, seen, faults = [], set(), {"blank": 0, "repeated": 0, "broken off": 0}
    for turn in turns:
        said = turn[1].strip(SPACE)
        fault = ("blank" if not said else "repeated" if turn in seen
                 else "broken off" if said[-1] not in ".!?" else None)
        seen.add(turn)
        letter = turn[0][:1] if turn[0][:1] in KNOWN else OTHER
        if fault:
            faults[fault] += 1
            letter = letter.upper() if fault == "broken off" else GONE
        letters.append(letter)
    pairs = zip(turns, turns[1:], strict=False)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
    return "".join(letters), *faults.values(), illegal


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, gaps, roles, texts in batch.itertuples(index=False):
            turns = list(zip(roles, texts, strict=True))
            letters, *faults = judge(turns)
            cost, audit = cheapest_edits(letters)
            repaired = [{"role": role, "text": text} for role, text in apply_edits(audit, turns)]
            rows.append((conv_id, gaps, *faults, cost, audit, repaired))
        yield pd.DataFrame(rows, columns=COLUMNS)


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``conversations`` holds conv_id, turn, role and text; other columns are
    ignored. Rows are taken by turn, nulls first, and rows of one turn by role
    and text. A null role or text counts as empty; rows without a conv_id belong
    to no conversation and are left out. ``gaps`` counts turn numbers missing
    between the least and the greatest. A conversation is repaired as one
    record, since its cheapest edits can depend on its last turn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    records = (conversations.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
               .agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
                    F.sort_array(F.collect_list(turn)).alias("turns"))
               .select("conv_id", "gaps", F.col("turns.role").alias("roles"),
                       F.col("turns.text").alias("texts")))
    key = conversations.schema["conv_id"].dataType.simpleString()
    return records.mapInPandas(_repair, REPAIR_SCHEMA.format(key))


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of the repaired turns for each of ``conv_ids``.

    The digest covers ``role:text`` of every turn, joined by line breaks. An id
    without any turns gets zeros, an empty audit and the digest of nothing.
    """
    said = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    told = repair(conversations).withColumn("said", F.array_join(said, "\n"))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in COLUMNS[1:-2]]
    return conv_ids.select("conv_id").distinct().join(told, "conv_id", "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("said", F.lit("")), 256).alias("repaired_sha256"))
