"""Repair of damaged conversations at least cost, by bidirectional Dijkstra over the edit lattice.

A lattice node says how many turns are used up and which role has to follow.
Its edges are the edits: Keep, Rerole, Delete and Insert.  One search starts at
the beginning, one at the end; when they have met, all crossings of equal cost
are finished, and of the cheapest edits those are taken whose initials, put
together, come first in the alphabet.

The search of one conversation sees one letter for each turn, never a text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.running import running_total

REROLE, DELETE, INSERT, UNMENDED = 1, 2, 5, 5
#: What has to follow: an opening (system or user), a user's turn after the system's, an assistant's turn, or a user's turn or the end.
OPENING, FIRST_USER, ASSISTANT, NEXT_USER = range(4)
KEEPS = {(OPENING, "s"): FIRST_USER, (OPENING, "u"): ASSISTANT, (FIRST_USER, "u"): ASSISTANT, (ASSISTANT, "a"): NEXT_USER, (NEXT_USER, "u"): ASSISTANT}
#: Where a turn of the expected role (user, or else assistant) leads.
FOLLOWS = (ASSISTANT, ASSISTANT, NEXT_USER, ASSISTANT)

#: A turn's letter: its role's initial (x for others), in capitals if the text breaks off, or a dot if it must go.
MUST_GO = "."
#: Turns whose letters are put together at a time.
TURNS_PER_BLOCK = 10_000
EDITS_PER_BATCH = 50_000

WHITE = " \t\n\x0b\x0c\r"


def _edges(turns: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edit initial, cost and next node of each edge that leaves ``node``."""
    at, state = divmod(node, 4)
    if at < len(turns):
        turn = turns[at]
        yield "D", DELETE, node + 4
        if turn != MUST_GO:
            extra = UNMENDED if turn.isupper() else 0
            kept = KEEPS.get((state, turn.lower()))
            if kept is not None:
                yield "K", extra, 4 * (at + 1) + kept
            yield "R", REROLE + extra, 4 * (at + 1) + FOLLOWS[state]
    yield "I", INSERT, 4 * at + FOLLOWS[state]


def _edges_into(turns: str, node: int) -> Iterator[tuple[int, int]]:
    """Cost and earlier node of each edge that leads to ``node``."""
    at, state = divmod(node, 4)
    for earlier in range(4 * max(at - 1, 0), 4 * at + 4):
        for _, cost, reached in _edges(turns, earlier):
            if reached == node:
                yield cost, earlier


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost of making ``turns`` (a letter each) a whole conversation, and the initials of the edits.

    A whole conversation is empty, or an optional system turn and then pairs
    of user and assistant.  Of equally cheap edits, the initials that come
    first in ASCII order win.
    """
    ends = [4 * len(turns) + OPENING, 4 * len(turns) + NEXT_USER]
    reach = ({OPENING: 0}, dict.fromkeys(ends, 0))
    heaps = ([(0, OPENING)], [(0, end) for end in ends])
    settled: tuple[dict[int, int], dict[int, int]] = ({}, {})
    best = float("inf") if turns else 0
    # a cheapest path may hide behind the heaps until their least costs add up to more than the best crossing
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        steps = _edges_into(turns, node) if side else ((c, n) for _, c, n in _edges(turns, node))
        for step, other in steps:
            if cost + step < reach[side].get(other, float("inf")):
                reach[side][other] = cost + step
                heapq.heappush(heaps[side], (cost + step, other))
            if other in reach[1 - side]:
                best = min(best, cost + step + reach[1 - side][other])

    # cost to the end of all nodes on a cheapest path: those behind a crossing are known, those before it follow from them
    left = dict.fromkeys(ends, 0) | settled[1]
    for node, cost in reversed(settled[0].items()):
        if node not in left and any(left.get(n) == best - cost - c for _, c, n in _edges(turns, node)):
            left[node] = best - cost
    node, audit = OPENING, []
    while node not in ends or left[node]:
        initial, _, node = min(edge for edge in _edges(turns, node) if left.get(edge[2]) == left[node] - edge[1])
        audit.append(initial)
    return int(best), "".join(audit)


_remembered = lru_cache(maxsize=50_000)(cheapest_edits)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(_remembered if len(t) < 50 else cheapest_edits)(t) for t in batch.column("turns").to_pylist()]
        yield batch.append_column("cost", pa.array([f[0] for f in found], pa.int64())).append_column("audit", pa.array([f[1] for f in found], pa.string()))


def _repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each audit leaves: the place of the old turn (below 0 if it is new) and the new role, if any."""
    for batch in batches:
        for conv_id, start, turns, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "start", "turns", "audit")), strict=True):
            edits = np.frombuffer(audit.encode(), np.uint8)
            new, stays = edits == ord("I"), edits != ord("D")
            place = np.where(new, -1 - np.arange(len(edits)), start + np.cumsum(~new) - 1)[stays]
            edits, step = edits[stays], np.arange(stays.sum())
            system = len(edits) > 0 and edits[0] == ord("K") and turns[int(place[0] - start)].lower() == "s"
            role = np.where(edits == ord("K"), None, np.where((step - system) % 2 == 0, "user", "assistant"))
            for i in range(0, len(edits), EDITS_PER_BATCH):
                part = slice(i, i + EDITS_PER_BATCH)
                yield pa.RecordBatch.from_pydict(
                    {"conv_id": pa.array([conv_id] * len(step[part]), batch.schema.field("conv_id").type), "step": step[part], "place": place[part], "new_role": pa.array(role[part], pa.string())}
                )


class RepairedConversations:
    """What ``repair_conversations`` finds.

    ``report`` has a row for each conversation: conv_id; gaps, the turn numbers
    missing between the least and the greatest; the numbers of blank,
    duplicate and truncated turns, each turn counted at its first fault;
    illegal, the neighbours whose roles cannot follow one another; the cost of
    the repair, and audit, the initials of its edits.

    ``turns`` has the repaired turns: conv_id, step (from 0), role and text.
    """

    def __init__(self, report: DataFrame, turns: DataFrame):
        self.report = report
        self.turns = turns


def repair_conversations(turns: DataFrame) -> RepairedConversations:
    """Mend conversations (conv_id, turn, role, text) so that user and assistant take turns.

    Turns are taken by number, nulls first, those of equal number by role and
    text.  Blank turns and repeats of an earlier role and text are deleted; a
    text that does not end in ``.``, ``!`` or ``?`` is truncated, and keeping it
    costs as much as a new turn.  A null role or text counts as one space; a
    null conv_id is a conversation of its own.  Other columns are ignored, and
    an empty table gives empty results.

    A conversation of very many turns is numbered and judged by many tasks;
    one task then holds one letter for each of its turns.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = running_total(rows, F.lit(1), "conv_id", "turn", "role", "text", total="place")

    shown = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    judged = placed.select(
        "conv_id", "turn", "place", "role", F.md5("text").alias("text_key"),
        (shown == "").alias("blank"), (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("truncated"), F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
    )
    # the place is unique, so that an oft-repeated turn is no hot key
    firsts = judged.groupBy("conv_id", "role", "text_key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    judged = judged.join(firsts, "place", "left").withColumn("duplicate", ~F.col("blank") & F.col("is_first").isNull())
    judged = judged.withColumn("truncated", F.col("truncated") & ~F.col("blank") & ~F.col("duplicate"))
    judged = judged.withColumn("letter", F.when(F.col("blank") | F.col("duplicate"), MUST_GO).when(F.col("truncated"), F.upper("initial")).otherwise(F.col("initial")))

    blocks = judged.groupBy("conv_id", F.floor(F.col("place") / TURNS_PER_BLOCK).alias("block")).agg(
        *(F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        F.min("place").alias("start"),
        F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.expr("listagg(initial, '') within group (order by place)").alias("initials"),
        F.expr("listagg(letter, '') within group (order by place)").alias("turns"),
    )
    whole = blocks.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        F.min("start").alias("start"),
        (F.max("high") - F.min("low") + 1).alias("span"),
        F.expr("listagg(initials, '') within group (order by block)").alias("initials"),
        F.expr("listagg(turns, '') within group (order by block)").alias("turns"),
    )
    numbers = judged.groupBy("conv_id").agg(F.count_distinct("turn").alias("numbers")).withColumnRenamed("conv_id", "numbered")
    whole = whole.join(numbers, whole.conv_id.eqNullSafe(F.col("numbered"))).drop("numbered")
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    whole = whole.withColumns({"gaps": F.coalesce(F.col("span") - F.col("numbers"), F.lit(0)), "illegal": (F.length("initials") - 1 - legal).cast("long")}).drop("initials", "span", "numbers")
    planned = whole.mapInArrow(_plans, T.StructType([*whole.schema, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])).checkpoint()

    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = planned.select("conv_id", "start", "turns", "audit").mapInArrow(_repaired_turns, f"conv_id {kind}, step long, place long, new_role string")
    repaired = edits.join(placed.select("place", "role", "text"), "place", "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    report = planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return RepairedConversations(report, repaired)
