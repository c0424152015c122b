"""Text operators against brute-force versions and on odd rows.

All texts are made up for the tests, personal data included.
"""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import similar_texts as similar_texts_module
from ledgerlens.llm.contamination import shared_passages
from ledgerlens.llm.graphs import components
from ledgerlens.llm.language import document_languages, label_languages, train
from ledgerlens.llm.pseudonyms import pseudonymise
from ledgerlens.llm.quality_rules import judge_quality
from ledgerlens.llm.revisits import resolve_revisits
from ledgerlens.llm.shards import assign_shards
from ledgerlens.llm.similar_texts import similar_texts
from ledgerlens.llm.text_model import score_texts
from ledgerlens.llm.url_rules import UrlRule, judge_urls

SCHEMA = "doc_id long, text string, score string, `a b` int"


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls, empty and blank texts, ties, repeated rows, a long text, and columns whose names the operators use."""
    rows = [(1, None, "x", 1), (2, "", "x", 1), (3, " \n\t", None, None), (4, "a", "x", 1), (4, "a", "x", 1), (None, "a b c", "x", 1), (5, "the cat sat " * 3000, "x", 1), (6, "\x00\x1c é", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def operators(spark):
    bench = spark.createDataFrame([(1, "the cat sat the cat"), (None, "a b"), (2, None), (3, "")], "item_id long, text string")
    model = train(["the cat sat on the mat", "der hund und die katze"], ["en", "de"])
    return {
        "similar": similar_texts,
        "passages": lambda d: shared_passages(d, bench),
        "languages": lambda d: label_languages(d, model),
        "no languages": lambda d: label_languages(d, None),
        "pseudonyms": lambda d: pseudonymise(d, "k"),
        "quality": judge_quality,
        "shards": lambda d: assign_shards(d, 3),
        "scores": lambda d: score_texts(d, d),
    }


def test_odd_rows_and_empty_tables(spark, odd_rows):
    for name, operator in operators(spark).items():
        found = operator(odd_rows)
        assert len(set(found.columns)) == len(found.columns), name
        assert found.count() == odd_rows.count(), name
        assert operator(odd_rows.limit(0)).count() == 0, name


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    found = {r.vertex: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (3, 90), (1, 80)])
def test_similar_texts_equal_brute_force(spark, size, percent):
    """Chains of small edits: some links exist only through other texts."""
    rng = random.Random(size * percent)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 3, 6, 12, 40, 150]))]
        for _ in range(10):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 3])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(300)}"
    rows = list(enumerate(texts))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))})
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_marks_travel_in_ten_bytes_unchanged():
    texts = [" ".join(f"w{i * k % 997}" for i in range(400)) for k in range(1, 30)]
    packets = list(similar_texts_module._packets(iter([pa.RecordBatch.from_pydict({"text": [*texts, texts[0] + " more"]})]), 5, 80, 64))
    held = [p.schema.field(c).type.value_type.bit_width for p in packets for c in ("marks", "sets", "needs")]
    assert sum(held) == 80 * len(packets)
    marks, keys, needs = np.array([5 << 32 | 0xFFFFFFFF, 5 << 32], np.uint64), np.array([(1 << 40) - 1, 1 << 39], np.uint64), np.array([127, 0], np.int16)
    assert [c.tolist() for c in similar_texts_module._widen(5, *similar_texts_module._narrow(marks, keys, needs))] == [marks.tolist(), keys.tolist(), needs.tolist()]


def test_sets_with_one_key_are_compared(spark, monkeypatch):
    """With keys of one bit nearly all sets count as one while their marks travel."""
    monkeypatch.setattr(similar_texts_module, "KEY_BITS", 1)
    texts = [" ".join(f"w{k * 100 + i}" for i in range(60)) for k in range(6)]
    rows = list(enumerate([*texts, *(f"{t} more" for t in texts)]))
    found = {r.doc_id: r.component_id for r in similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i % 6 for i in range(12)}


def test_shared_passages_of_short_and_long_items(spark):
    bench = spark.createDataFrame([(1, "one two three"), (2, " ".join(f"w{i}" for i in range(12)))], "item_id long, text string")
    texts = ["x One, TWO; three y", "w0 w1 w2 w3 w4 w5 w6 w7 w8", "z " + " ".join(f"w{i}" for i in range(1, 12)), "one two"]
    found = {r.doc_id: r for r in shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].item_ids) for i in range(4)] == [(5, 3, ["1"]), (9, 0, []), (12, 11, ["2"]), (2, 0, [])]


def test_pseudonyms_keep_format_and_links(spark):
    text = "call +1 (411) 555-1507 or 10.0.0.7, card 4539578763621486 not 4539578763621487, born 1999-02-28, v1.2.3"
    rows = spark.createDataFrame([(1, text), (2, "card 4539 5787 6362 1486"), (3, "plain 12")], "doc_id long, text string")
    first, second, third = (r.text for r in pseudonymise(rows, "k").orderBy("doc_id").collect())
    assert third == "plain 12" and "4539578763621487" in first and "v1.2.3" in first
    assert not any(x in first for x in ("555-1507", "10.0.0.7", "4539578763621486", "1999-02-28"))
    assert second.removeprefix("card ").replace(" ", "") in first
    assert pseudonymise(rows, "other").first().text != first


def test_shards_are_level_and_gapless(spark):
    rng = random.Random(3)
    rows = [(i, "x" * int(rng.paretovariate(2) * 50)) for i in range(3000)] + [(10_000 + i, "same text") for i in range(3000)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    sizes, slots = np.zeros(7), [[] for _ in range(7)]
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean() and all(sorted(s) == list(range(len(s))) for s in slots)


def test_equal_texts_that_fit_a_shard_stay_together(spark, monkeypatch):
    """Groups of 0.3 to 0.9 of a shard, with one cell and with several."""
    rng = random.Random(6)
    rows = [f"{i} " + "x" * rng.randrange(100) for i in range(3000)] + [f"copies {k}" for k in range(3) for _ in range(600 * (k + 1))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for per_task in (1_000_000, 700):
        monkeypatch.setattr("ledgerlens.llm.shards.GROUPS_PER_TASK", per_task)
        found = assign_shards(docs, 6).collect()
        sizes, shards = Counter(), {}
        for r in found:
            sizes[r.shard] += r.size
            shards.setdefault(rows[r.doc_id], set()).add(r.shard)
        assert max(map(len, shards.values())) == 1
        assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 6


def test_longest_url_rule_decides(spark):
    rules = (UrlRule("block", "com", "/"), UrlRule("allow", "a.com", "/x"))
    urls = ["http://A.com/x1?q", "https://b.a.com/y", "http://xa.com/x", "http://a.org/x", None, "no address", "http://a.com?x"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [("a.com/x", "allow"), ("com/", "block"), ("com/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_revisits_take_the_latest_matching_response(spark):
    rows = [
        (1, "http://a.com:80/#x", "2024-01-01", 200, {"ETag": '"1"', "Content-Type": "text/html"}, "old"),
        (2, "https://A.com/", "2024-01-03", 200, {"ETag": '"2"'}, "new"),
        (3, "http://a.com", "2024-01-02", 304, {"etag": 'W/"1"', "Date": "later", "Content-Length": "0"}, None),
        (4, "http://a.com", "2024-01-04", 304, {"etag": '"1"'}, None),
        (5, "http://b.com", "2024-01-04", 304, None, None),
        (6, None, None, 304, {"Date": "a", "date": "b"}, None),
        (7, "http://a.com", "2024-01-04", None, None, "other"),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, day string, status int, headers map<string,string>, payload string").withColumn("captured_at", F.to_timestamp("day"))
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {i: r.outcome for i, r in found.items()} == {1: "response", 2: "response", 3: "resolved", 4: "changed", 5: "missing", 6: "missing", 7: "response"}
    assert (found[3].source_id, found[3].payload) == (1, "old")
    assert found[3].headers == {"etag": 'W/"1"', "content-type": "text/html", "date": "later"}


def test_scores_use_contexts_that_occur_once(spark):
    """Against a context tree in plain Python; the common text outweighs the rare ones by far."""
    rng = random.Random(4)
    rare = ["".join(rng.choice("abcdxyz") for _ in range(30)) for _ in range(20)]
    common = " ".join(["ab"] * 300_000)
    asked = [*rare[:5], "unseen abc", rare[0][:9] + "q", ""]

    def runs(text):
        coded = b"\n" * 5 + text.encode() + b"\n"
        return [(coded[i - 5 : i], coded[i]) for i in range(5, len(coded))]

    counts = Counter()
    for run in itertools.chain(runs(common), *map(runs, rare)):
        for bit in range(8):
            for depth in range(6):
                counts[run[0][5 - depth :], run[1] >> 8 - bit, bit, run[1] >> 7 - bit & 1] += 1
    longer, own = Counter(), {}
    for context, *place in sorted({key[:3] for key in counts}, key=lambda key: -len(key[0])):
        zeros, ones = (counts[context, *place, b] for b in (0, 1))
        estimate = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        total = estimate if len(context) == 5 else np.logaddexp(estimate, longer[context, *place]) - math.log(2)
        own[context, *place] = 1.0 if len(context) == 5 else math.exp(estimate - math.log(2) - total)
        if context:
            longer[context[1:], *place] += total

    def chance(context, byte, bit):
        mixed, left = 0.0, 1.0
        for depth in range(6):
            key = context[5 - depth :], byte >> 8 - bit, bit
            zeros, ones = (counts[*key, b] for b in (0, 1))
            weight = own.get(key, float(depth == 5) or 0.5)
            mixed, left = mixed + left * weight * (ones + 0.5) / (zeros + ones + 1), left * (1 - weight)
        return mixed if byte >> 7 - bit & 1 else 1 - mixed

    expected = [sum(math.log10(chance(*run, bit)) for run in runs(text) for bit in range(8)) for text in asked]
    training = spark.createDataFrame([(t,) for t in [common, *rare]], "text string")
    found = score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), training).orderBy("doc_id").collect()
    assert [r.score for r in found] == pytest.approx(expected, abs=1e-6)


def test_scores_do_not_depend_on_what_is_sent_to_executors(spark, monkeypatch):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(rng.choice(["one", "two", "three", "x"]) for _ in range(40))) for i in range(50)], "doc_id long, text string")
    scores = [r.score for r in score_texts(docs, docs.where("doc_id > 9")).orderBy("doc_id").collect()]
    monkeypatch.setattr("ledgerlens.llm.text_model.HEAD_RUNS", 20)
    assert [r.score for r in score_texts(docs, docs.where("doc_id > 9")).orderBy("doc_id").collect()] == pytest.approx(scores)


def test_held_out_languages(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang").collect()}
    held_out = [r for r in document_languages(spark, source).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.98
