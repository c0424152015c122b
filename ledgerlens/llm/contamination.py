"""Benchmark passages inside training texts, found by winnowed fingerprints.

A passage is a window of consecutive benchmark words.  Each window of a text
is marked by the smallest hash among the word k-grams in it; neighbouring
windows mostly share their mark, so a text keeps few marks.  Equal windows
have equal marks, so every shared window shows up in a join of the marks.  The
windows behind a hit are then compared word by word and give the exact
extent of what is shared.

Everything runs as built-in expressions and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import bind, run_hashes, small_side, up_to
from ledgerlens.plans.workspace import shared_root
from ledgerlens.sources.tables import table_path

WINDOW_WORDS = 10
#: Words in a hashed k-gram, at most; the mark is the smallest of a window's k-gram hashes.
GRAM_WORDS = 4

#: All ASCII characters that separate words.
_SEPARATORS = "".join(c for c in map(chr, range(128)) if c not in string.ascii_letters + string.digits)


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + " " * len(_SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def window_marks(words: Column, length: int) -> Column:
    """The mark of every window of ``length`` words, in order."""
    gram = min(GRAM_WORDS, length)
    grams = length - gram + 1
    return bind(run_hashes(words, gram), lambda g: F.transform(up_to(F.size(g) - grams), lambda i: F.array_min(F.slice(g, i + 1, grams))))


def _windows(words: Column, starts: Column, length: int) -> Column:
    return bind(words, lambda w: F.transform(starts, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(w, i + 1, length), " ").alias("passage"))))


def _shared_windows(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """(text_id, start, length, item_id) for every window of ``length`` words that a text shares with an item."""
    everywhere = up_to(F.size("words") - length)
    wanted = items.select("item_id", F.explode(_windows(F.col("words"), everywhere, length)).alias("w")).select("item_id", "w.passage").distinct()
    wanted = wanted.withColumn("mark", F.get(window_marks(F.split("passage", " "), length), F.lit(0))).checkpoint()
    marks = small_side(wanted.select("mark").distinct().checkpoint())

    found = texts.select("text_id", F.explode(F.array_distinct(window_marks(plain_words(F.col("text")), length))).alias("mark"))
    hits = found.join(marks, "mark", "left_semi").groupBy("text_id").agg(F.collect_set("mark").alias("marks")).checkpoint()

    marked = texts.join(small_side(hits), "text_id").select("text_id", "marks", plain_words(F.col("text")).alias("words"))
    near = bind(window_marks(F.col("words"), length), lambda m: F.filter(up_to(F.size(m) - 1), lambda i: F.array_contains("marks", F.get(m, i))))
    windows = marked.select("text_id", F.explode(_windows(F.col("words"), near, length)).alias("w")).select("text_id", "w.start", "w.passage")
    return windows.join(small_side(wanted.select("passage", "item_id")), "passage").select("text_id", "start", F.lit(length).alias("length"), "item_id").distinct()


def shared_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each row's ``text`` occurs in ``benchmark`` (item_id, text).

    A window is ``window_words`` neighbouring words of an item; an item with
    fewer words is one window.  Adds n_words, n_hit (words inside a shared
    window), item_ids (of items with a shared window, sorted as text) and
    contaminated.  Columns of these names are replaced, others stay, and rows
    keep their number.  Null and empty texts have no words and no hit; null
    and empty items have no window; an item without an id counts as a hit but
    is not listed.
    """
    shared_root(documents.sparkSession)
    new = ["n_words", "n_hit", "item_ids", "contaminated"]
    text_id = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = documents.select(text_id.alias("text_id"), "text").where("text is not null")
    items = benchmark.select(F.col("item_id").cast("string"), plain_words(F.col("text")).alias("words")).where(F.size("words") > 0).checkpoint()
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window_words)).alias("n")).distinct().collect()]

    kept = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c not in new), F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")).cast("long").alias("n_words"))
    kept = kept.withColumn("n_words", F.coalesce("n_words", F.lit(0))).withColumn("text id of passages", text_id)
    found = None
    for length in lengths:
        of_length = items if length == window_words else items.where(F.size("words") == length)
        of_length = of_length.where(F.size("words") >= length)
        windows = _shared_windows(texts, of_length, length)
        found = windows if found is None else found.union(windows)
    if found is None:
        return kept.drop("text id of passages").withColumns({"n_hit": F.lit(0).cast("long"), "item_ids": F.array().cast("array<string>"), "contaminated": F.lit(False)})

    # spans in order of their start: each adds the words behind the furthest end so far
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")),
    )["n"]
    hits = found.groupBy("text_id").agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")).select("text_id", covered.cast("long").alias("hit words"), "items").checkpoint()
    joined = kept.join(small_side(hits), kept["text id of passages"] == hits.text_id, "left")
    return joined.select(
        *(F.col(f"`{c}`") for c in kept.columns[:-1]),
        F.coalesce("hit words", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("item_ids"),
        F.col("hit words").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that each document shares with the benchmark in windows of ten words, and the items concerned."""
    documents, benchmark = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "benchmark"))
    found = shared_passages(documents.select("doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
