"""Allow and block rules for web addresses, held in Bloom filter cascades.

A rule names a host, with all its subdomains, and the start of a path.  The
cascade makes membership exact for the addresses at hand without a join: its
first level encodes the listed keys; the second encodes the keys of the corpus
that pass the first by mistake; the third the listed keys that pass the
second, and so on until no mistake is left.  A key is listed if the number of
levels that it passes is odd.

The levels are built from the corpus's complete set of distinct keys, level by
level, as distributed aggregates.  What goes to every task are the bits, about
BITS_PER_KEY for each listed key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.workspace import shared_root
from ledgerlens.sources.tables import table_path

BITS_PER_KEY, HASHES = 12, 4


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str


#: Rules of the ready-made report, by host and start of the path.
REPORT_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Every text of a rule's form that would fit, longest first.

    A rule's form is its number of domain labels and the length of its path,
    so a host of very many labels gives no more texts than others.
    """
    labels = F.length(host) - F.length(F.translate(host, ".", "")) + 1
    forms = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    texts = (F.when((labels >= n) & (F.length(path) >= size), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size))) for n, size in forms)
    keys = F.filter(F.array(*texts), lambda k: k.isNotNull())
    longest_first = F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))
    return F.when(host != "", longest_first).otherwise(F.array().cast("array<string>"))


def _bit(place: Column) -> Column:
    """The bit of ``place`` in its word of 64 bits."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


class Level:
    """One Bloom filter as a column test."""

    def __init__(self, keys: DataFrame, number: int) -> None:
        """Encode the ``key`` column; only words of 64 bits with a bit set are collected.

        Each ``number`` has hashes of its own, so that two keys with equal bits
        in one level differ in a later one.
        """
        self.number = number
        self.words = max(1, keys.count() * BITS_PER_KEY // 64 + 1)
        places = F.array(*(self._place(F.col("key"), i) for i in range(HASHES)))
        bits = keys.select(F.explode(places).alias("p")).groupBy((F.col("p") / 64).cast("int").alias("word"))
        held = {r.word: r.bits for r in bits.agg(F.bit_or(_bit(F.col("p"))).alias("bits")).collect()}
        self.bits = F.array(*(F.lit(held.get(i, 0)).cast("long") for i in range(self.words)))

    def _place(self, key: Column, turn: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.number * HASHES + turn)), F.lit(self.words * 64))

    def passes(self, key: Column) -> Column:
        def is_set(place: Column) -> Column:
            return F.get(self.bits, (place / 64).cast("int")).bitwiseAND(_bit(place)) != 0

        return reduce(Column.__and__, [is_set(self._place(key, i)) for i in range(HASHES)])


class Cascade:
    """Exact membership of ``listed`` keys among the keys of ``universe`` (both with a column key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        inside, outside = listed.select("key").distinct(), universe.select("key").distinct().join(listed, "key", "left_anti")
        self.levels: list[Level] = []
        inside, outside = inside.checkpoint(), outside.checkpoint()
        while not inside.isEmpty():
            self.levels.append(Level(inside, len(self.levels)))
            inside, outside = outside.where(self.levels[-1].passes(F.col("key"))).checkpoint(), inside

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed; true for no other key of the universe."""
        found = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels) - 1, -1, -1):
            found = F.when(self.levels[i].passes(key), found).otherwise(F.lit(i % 2 == 1))
        return found


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict for the ``url`` of each row.

    The longest rule that fits decides; without one, rule is null and the
    verdict is ``otherwise``, as no listed key covers the address.  A null
    url, or one without ://, has an empty host and path and fits no rule.
    Columns of these names are replaced; others stay, and rows keep their
    number.
    """
    spark = pages.sparkSession
    shared_root(spark)
    new = ["host", "path", "rule", "verdict"]
    rows = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c not in new), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not rules:
        return rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keys = rule_keys(F.col("host"), F.col("path"), rules)
    universe = rows.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct().checkpoint()
    listed = spark.createDataFrame([(r.host + r.path, r.verdict) for r in rules], "key string, verdict string")
    known = Cascade(listed.select("key"), universe)
    blocked = Cascade(listed.where("verdict = 'block'").select("key"), listed.select("key"))
    rule = F.get(F.filter(keys, known.holds), F.lit(0))
    judged = rows.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isNull(), otherwise).when(blocked.holds(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the report's rules for every page's address."""
    pages = spark.read.parquet(table_path(source_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, REPORT_RULES).select("page_id", "host", "path", "rule", "verdict")
