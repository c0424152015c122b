"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule bounds a measure of the text: length, symbols, stop words, repeated
words and repeated lines.  All measures and rules are built-in expressions, so
the filter is one pass over the texts without shuffle or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import bind, run_hashes, up_to
from ledgerlens.sources.tables import table_path

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das den der des die ein ist mit nicht und von zu "
    "dans des du en est et la le les pour que qui une "
    "con de del el en la las los no para por que se su un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if low <= measure <= high; the measures are those of ``quality_measures``."""

    measure: str
    low: float = 0.0
    high: float = float("inf")


#: A text that breaks one of these is not looked at further.
BASE_RULES = (Rule("n_words", low=50), Rule("repeated_word_percent", high=50))

#: What else a kept text must meet.
RULES = (
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbols_per_word", high=0.5),
    Rule("stop_word_ratio", low=0.02),
    Rule("duplicate_line_ratio", high=0.5),
)

_BLANKS = " \t\n\x0b\f\r"
#: Marks that may stand next to a stop word.
_MARKS = ".,;:!?()[]\"'-\u2013\u2014\u00ab\u00bb\u201c\u201d\u2018\u2019"


def _repeated_words(words: Column, most: int = 1 << 24) -> Column:
    """Words inside three-word windows that occur twice or more.

    Windows are sorted by hash with their place in the low 24 bits, so equal
    ones are neighbours.  40 bits of hash remain; a window counts as repeated
    if it has an equal neighbour by the upper and by the lower half of its
    64-bit hash.  A text of more windows is sorted by pairs of hash and place.
    """
    place = (1 << 24) - 1

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a.bitwiseXOR(b), 24) == 0, F.lit(False))

    def repeated(windows: Column, left: int) -> Column:
        packed = F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(F.shiftright(h, left), 24).bitwiseOR(i.cast("long"))))
        return bind(packed, lambda s: F.transform(F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))), lambda x: x.bitwiseAND(place)))

    def repeated_pairs(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))))
        known = lambda found: F.coalesce(found, F.lit(False))
        return bind(pairs, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: known(x["h"] == F.get(s, i - 1)["h"]) | known(x["h"] == F.get(s, i + 1)["h"])), lambda x: x["i"])))

    both = bind(run_hashes(words, 3), lambda w: F.when(F.size(w) <= most, F.sort_array(F.array_intersect(repeated(w, 24), repeated(w, 0)))).otherwise(repeated_pairs(w)))
    return bind(both, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3))), F.lit(0).cast("long"), lambda a, x: a + x))


def quality_measures(text: Column) -> dict[str, Column]:
    """Counts over a text, by name; ``words`` of the same projection are its runs without white space."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _BLANKS, "")) > 0)
    return {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.translate(text, _BLANKS, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "line_counts": bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
        "n_repeat_words": _repeated_words(F.col("words")),
        "n_stop_words": F.size(F.filter(F.split(F.translate(F.lower(text), _BLANKS + _MARKS, " " * len(_BLANKS + _MARKS)), " "), lambda w: w.isin(*STOP_WORDS))),
    }


def passes(rules: tuple[Rule, ...]) -> Column:
    """Whether the measures of a row meet all ``rules``."""
    words = F.greatest("n_words", F.lit(1))
    ratios = {
        "n_words": F.col("n_words"),
        "repeated_word_percent": 100 * F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("line_counts.n"), F.lit(1)),
    }
    return reduce(Column.__and__, [ratios[r.measure].between(r.low, r.high) for r in rules])


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES, base_rules: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Add the measures of the whole ``text``, base_failed and kept to each row.

    Words are runs without white space.  n_dup_lines counts lines with a word
    that equal an earlier line; n_repeat_words counts words inside three-word
    windows found more than once.  A null text counts as empty and fails.
    Columns of the measures' names are replaced, others stay, and rows keep
    their number.
    """
    text = F.coalesce("text", F.lit(""))
    new = [*quality_measures(text), "n_dup_lines", "words", "base_failed", "kept"]
    old = [F.col(f"`{c}`") for c in documents.columns if c not in new]
    words = documents.select(*old, F.array_remove(F.split(F.translate(text, _BLANKS, " " * len(_BLANKS)), " "), "").alias("words"))
    measured = words.select(*old, *(c.alias(name) for name, c in quality_measures(text).items()))
    measured = measured.withColumn("n_dup_lines", (F.col("line_counts.n") - F.col("line_counts.distinct")).cast("long"))
    judged = measured.withColumns({"base_failed": ~passes(base_rules), "kept": passes(base_rules + rules)})
    return judged.drop("line_counts")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return judge_quality(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
