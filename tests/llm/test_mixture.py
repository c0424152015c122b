"""Source mixtures against linear programs solved by trying every split, and on odd rows."""

from __future__ import annotations

import itertools
import random

import pytest

from ledgerlens.llm.mixture import mix_sources, route_words, source_targets


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert source_targets({"a": 100, "b": 100}, [3, 1], 200, 2) == {"a": 150, "b": 50}
    # a can give 20 at most; b and None share the other 280 as 1 to 2, which is more than None has
    assert source_targets({"a": 10, "b": 200, None: 50}, [3, 1, 2], 300, 2) == {"a": 20, "b": 180, None: 100}
    assert source_targets({"a": 0, "b": 0}, [3, 1], 0, 2) == {"a": 0, "b": 0}
    assert source_targets({}, [], 0, 2) == {}


def cheapest(patterns, quotas, most):
    """Most words that can be sent, and the least number of repetitions, over all whole amounts."""
    best = (0, 0)
    for given in itertools.product(*(range(most * size + 1) for size in patterns.values())):
        # Hall's condition: no group of patterns gives more than its sources take
        groups = itertools.chain.from_iterable(itertools.combinations(range(len(given)), k) for k in range(1, len(given) + 1))
        names = list(patterns)
        if all(sum(given[i] for i in g) <= sum(quotas.get(s, 0) for s in set().union(*(names[i] for i in g))) for g in groups):
            repeated = sum(max(0, words - size * k) for words, size in zip(given, patterns.values()) for k in range(1, most))
            best = max(best, (sum(given), -repeated))
    return best


def test_flow_equals_the_cheapest_of_all():
    rng = random.Random(2)
    for _ in range(150):
        groups = [("a",), ("b",), ("a", "b"), ("b", None), ("a", "b", None), ()]
        patterns = {g: rng.randrange(4) for g in rng.sample(groups, 3)}
        quotas = {s: rng.randrange(7) for s in ("a", "b", None)}
        given = route_words(patterns, quotas, 2)
        repeated = sum(max(0, given[p] - size) for p, size in patterns.items())
        assert all(given[p] <= 2 * size for p, size in patterns.items())
        assert (sum(given.values()), -repeated) == cheapest(patterns, quotas, 2), (patterns, quotas)


@pytest.mark.parametrize("scale", [1, 2000])
def test_sources_come_near_their_quotas(spark, scale):
    """Overlapping sources, nulls, repeated rows, a hot source, and a column that the job replaces."""
    rng = random.Random(scale)
    kinds = [["a"], ["a"], ["a"], ["b"], ["a", "b"], ["b", None, "b"], [None], [], None, ["unknown"]]
    rows = [(i, rng.choice(kinds), rng.choice([0, 1, 5, 9, 30]) * scale, "x") for i in range(3000)] + [(None, ["a"], None, "x")] * 5 + [(7, ["b"], 3 * scale, "x")] * 40
    table = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long, Copies string").repartition(6)
    quotas = {"a": 20_000 * scale, "b": 1_234 * scale, None: 10**9}
    found = [tuple(r) for r in mix_sources(table, quotas).collect()]
    assert sorted(map(repr, found)) == sorted(repr(tuple(r)) for r in mix_sources(table.repartition(3), quotas).collect())
    assert sorted(repr(r[:3]) for r in found) == sorted(repr(r[:3]) for r in rows)
    assert all(0 <= copies <= 2 for _, _, size, copies in found if size)
    taken, whole = {}, {}
    for _, sources, size, copies in found:
        key = tuple(sorted(set(sources or []), key=str))
        taken[key] = taken.get(key, 0) + (size or 0) * copies
        whole[key] = whole.get(key, 0) + (size or 0)
    assert taken[()] == taken[("unknown",)] == 0
    # the greedy source takes all that it can get twice; what is left for the others fills their quotas
    assert taken[(None,)] == 2 * whole[(None,)]
    total = sum(taken.values()) - taken[(None,)]
    wanted = route_words({tuple(sorted(k, key=lambda s: (s is None, s))): n for k, n in whole.items()}, quotas, 2)
    assert abs(total - (sum(wanted.values()) - 2 * whole[(None,)])) <= 30 * scale


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, sources array<string>, size long"), {"a": 5}).count() == 0
