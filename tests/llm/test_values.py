"""Values of the text operators on odd rows, checked against plain Python.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerlens.llm import quality_rules
from ledgerlens.llm.contamination import shared_passages
from ledgerlens.llm.pseudonyms import pseudonymise
from ledgerlens.llm.quality_rules import judge_quality
from ledgerlens.llm.revisits import resolve_revisits
from ledgerlens.llm.url_rules import UrlRule, judge_urls


def test_pseudonyms_link_equal_values_and_stay_valid(spark):
    phones = ["+1 411 555 1507", "+14115551507", "+1-411-5551507", "+49 30 5551507", "+49305551507"]
    numbers = ["123-45-6789", "000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "899-99-9999", "001-01-0001"]
    table = spark.createDataFrame(list(enumerate([*phones, *numbers, None, "", "no data"])), "n_replaced long, text string").withColumn("id", F.monotonically_increasing_id())
    found = [r.text for r in pseudonymise(table, "k").orderBy("id").collect()]
    digits = [re.sub(r"\D", "", t) for t in found[:5]]
    assert digits[0] == digits[1] == digits[2] != "14115551507" and digits[0][0] == "1"
    assert digits[3] == digits[4] and digits[3][:2] == "49"
    assert [re.sub(r"\d", "0", t) for t in found[:5]] == [re.sub(r"\d", "0", t) for t in phones]
    changed = dict(zip(numbers, found[5:12]))
    assert [n for n in numbers if changed[n] == n] == ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567"]
    for n in ("123-45-6789", "899-99-9999", "001-01-0001"):
        area, group, serial = map(int, changed[n].split("-"))
        assert 0 < area < 900 and area != 666 and group and serial
    assert found[12:] == [None, "", "no data"]


def test_url_rules_equal_a_search_of_all(spark):
    """Hosts that share bits in a small filter, a host of very many labels, repeats, nulls and clashing names."""
    rng = random.Random(1)
    rules = [UrlRule(rng.choice(["allow", "block"]), f"h{i}.com", "/") for i in range(1, 400, 7)] + [UrlRule("block", "com", "/a"), UrlRule("allow", "x.h3.com", "/a/")]
    urls = [f"http://{rng.choice(['', 'x.', 'y.x.'])}h{rng.randrange(400)}.com/{rng.choice(['', 'a', 'a/b'])}" for _ in range(3000)]
    urls += [None, "", "http://", "https://" + "a." * 40_000 + "h8.com/", "http://h8.com/"] * 2
    table = spark.createDataFrame([(u, "x") for u in urls], "url string, Rule2 string").repartition(3)

    def verdict(url):
        host, path = re.match(r"[^/]*://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
        fits = [r for r in rules if host and ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return (url, best and best.host + best.path, best.verdict if best else "allow")

    found = judge_urls(table, tuple(rules)).select("url", "rule", "verdict").collect()
    assert Counter(map(tuple, found)) == Counter(map(verdict, urls))


def test_one_key_may_share_all_bits_with_another(spark):
    found = judge_urls(spark.createDataFrame([("http://h3571.com/",), ("http://h3898.com/",)], "url string"), (UrlRule("block", "h3571.com", "/"),))
    assert sorted(r.verdict for r in found.collect()) == ["allow", "block"]


def test_repeated_revisits_keep_their_number(spark):
    rows = [(1, "http://a.com/", "2024-01-01", 200, "body")] + [(2, "http://a.com/", "2024-01-02", 304, None)] * 3 + [(None, "http://a.com/", "2024-01-02", 304, None)] * 2
    records = spark.createDataFrame(rows, "record_id long, url string, day string, status int, payload string").withColumn("captured_at", F.to_timestamp("day")).withColumn("headers", F.lit(None).cast("map<string,string>"))
    found = Counter((r.record_id, r.outcome, r.payload) for r in resolve_revisits(records).collect())
    assert found == {(1, "response", "body"): 1, (2, "resolved", "body"): 3, (None, "missing", None): 2}
    assert resolve_revisits(records.limit(0)).count() == 0


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


@pytest.mark.parametrize("packed", [1 << 24, 5])
def test_quality_measures_equal_brute_force(spark, monkeypatch, packed):
    """Both ways of finding repeated windows: packed into one number, and by pairs for longer texts."""
    monkeypatch.setattr(quality_rules._repeated_words, "__defaults__", (packed,))
    rng = random.Random(packed)
    texts = [None, "", " \n\x0b", "a b c a b c", "é x\x1cy # *|\n# *|\n"]
    texts += ["".join(rng.choice(["the", "cat", "é", "#x", "w%d" % rng.randrange(90)]) + rng.choice([" ", " ", "\n", "\t"]) for _ in range(rng.choice([5, 60, 300]))) for _ in range(40)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    found = judge_quality(table).orderBy("doc_id").select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert [tuple(r) for r in found] == [measures(t) for t in texts]


def test_stop_words_count_with_capitals_and_marks(spark):
    text = " ".join(f"The, word{i}" for i in range(40))
    assert judge_quality(spark.createDataFrame([(text,)], "text string")).first().kept


def test_passages_equal_brute_force(spark):
    rng = random.Random(9)

    def word_list(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(i, " ".join(rng.choice("abcde") for _ in range(rng.choice([0, 1, 3, 12, 30])))) for i in range(25)] + [(99, None), (98, "É é-x")]
    docs = [None, "", "É, É é x", "z " * 20_000]
    for _ in range(40):
        part = rng.choice(items)[1] or ""
        docs.append(" ".join([*(rng.choice("vwxyz") for _ in range(8)), part[rng.randrange(6) * 2 :].upper(), *(rng.choice("wxyz") for _ in range(8))]))

    def expected(text):
        words, hit, names = word_list(text), set(), []
        for name, item in items:
            own = word_list(item)
            size, before = min(10, len(own)), len(names)
            for k in range(len(own) - size + 1 if own else 0):
                places = [i for i in range(len(words) - size + 1) if words[i : i + size] == own[k : k + size]]
                hit |= {i + j for i in places for j in range(size)}
                if places and len(names) == before:
                    names.append(name)
        return len(words), len(hit), len(names)

    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, item_id string")
    found = shared_passages(table, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").select("n_words", "n_hit", F.size("item_ids")).collect()
    assert [tuple(r) for r in found] == [expected(t) for t in docs]
