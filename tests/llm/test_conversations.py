"""Repaired conversations against a search of all edits.  All turns are made up for the test."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from ledgerlens.llm.conversations import cheapest_edits, repair_conversations
from ledgerlens.llm.running import running_total


def all_edits(turns: str) -> tuple[int, str]:
    """Least (cost, initials) over every sequence of edits, built from the end."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(at: int, last: str, inserts: int) -> tuple[float, str]:
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        steps = []
        if at < len(turns):
            steps.append(("D", 2, at + 1, last, inserts))
            if turns[at] != ".":
                extra = 5 * turns[at].isupper()
                if turns[at].lower() in after[last]:
                    steps.append(("K", extra, at + 1, turns[at].lower(), inserts))
                steps += [("R", 1 + extra, at + 1, role, inserts) for role in "ua" if role in after[last]]
        if inserts:
            steps += [("I", 5, at, role, inserts - 1) for role in "ua" if role in after[last]]
        for initial, cost, *rest in steps:
            total, audit = best(*rest)
            found.append((cost + total, initial + audit))
        return min(found, default=(float("inf"), ""))

    return best(0, "", 3)


def test_edits_equal_a_search_of_all():
    rng = random.Random(3)
    for _ in range(3000):
        turns = "".join(rng.choice("uuaasxUAS.") for _ in range(rng.randrange(9)))
        assert cheapest_edits(turns) == all_edits(turns), turns
    assert cheapest_edits("ua" * 20_000 + "a") == (2, "K" * 39_999 + "DK")


def by_hand(rows):
    """The report of one conversation and its repaired turns, row by row."""
    rows = sorted(((t is not None, t or 0, r or " ", x or " ") for t, r, x in rows))
    seen, letters = set(), ""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "." if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, audit = all_edits(letters)
    numbers = {t for known, t, _, _ in rows if known}
    roles = [r[:1] for _, _, r, _ in rows]
    kept, left = [], list(rows)
    for edit in audit:
        row = left.pop(0) if edit != "I" else None
        expected = "assistant" if kept and kept[-1][0][:1] == "u" else "user"
        if edit != "D":
            kept.append((row[2] if edit == "K" else expected, row[3] if row else ""))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts.values(), sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit), kept


def test_conversations_equal_a_row_by_row_repair(spark):
    """Null and repeated turns, roles and ids, blank texts, gaps, and columns whose names the job uses."""
    rng = random.Random(5)
    texts = ["Yes.", "No", "Why?", " \n", "", None, "It is. \t", "é!", "a" * 30_000 + "."]
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]), rng.choice(texts), "x") for _ in range(220)]
    rows += [(100, 1, "user", "Hello.", "x")] * 30
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    found = repair_conversations(table)
    reports = {r[0]: tuple(r)[1:] for r in found.report.collect()}
    repaired = {}
    for r in found.turns.orderBy("conv_id", "step").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(reports) == {r[0] for r in rows}
    for conv_id, report in reports.items():
        want, kept = by_hand([r[1:4] for r in rows if r[0] == conv_id])
        assert report == want, conv_id
        assert repaired.get(conv_id, []) == kept, conv_id
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept))
    empty = repair_conversations(table.limit(0))
    assert empty.report.count() == 0 and empty.turns.count() == 0


def test_running_total_splits_one_key(spark):
    rows = spark.range(10_000).select(F.lit(1).alias("key"), (F.col("id") % 7).alias("size"))
    found = running_total(rows, F.col("size"), "key").orderBy("before", "size").collect()
    assert found[0].before == 0
    assert all(b.before == a.before + a.size for a, b in zip(found, found[1:]) if a.size)
