"""Spelling variants against a comparison of every two words.  All words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spellings
from ledgerlens.llm.spellings import group_spellings


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes the difference."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(texts, least_letters, least_count, times):
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    rows = {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if near(word, w))
        usual = around and -around[0][0] >= times * n
        rows[word] = [around[0][1] if usual else None, None, n, len(around), -around[0][0] if usual else None]
    for word, row in rows.items():
        row[1] = word
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {(word, *row) for word, row in rows.items()}


@pytest.mark.parametrize(("least_letters", "least_count", "times", "cell"), [(6, 5, 5, 8_000), (2, 1, 2, 8_000), (3, 1, 2, 20)])
def test_variants_equal_brute_force(spark, monkeypatch, least_letters, least_count, times, cell):
    """Chains of variants, crowded halves, capitals and accents; a small cell cuts the crowded halves into blocks."""
    monkeypatch.setattr(spellings, "WORDS_PER_CELL", cell)
    rng = random.Random(cell + least_count)
    texts = [None, "", " \n\t-1", "x" * 9000 + " " + "x" * 9000 + "y", "Ödland ödland Ābcdefgh ábcdefg"]
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 11)))
        n = rng.choice([1, 6, 30, 200])
        for _ in range(6):
            texts.append(", ".join(rng.choice([word, word.capitalize()]) for _ in range(n)))
            i, n = rng.randrange(len(word) + 1), max(n // rng.choice([1, 5, 6]), 1)
            word = word[:i] + rng.choice(["", "a", "b"]) + word[i + rng.choice([0, 1]) :]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    found = group_spellings(table, least_letters, least_count, times)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == by_hand(texts, least_letters, least_count, times)
    assert group_spellings(table.limit(0)).count() == 0
