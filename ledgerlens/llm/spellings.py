"""Spelling variants among all words of a corpus, by a bit-sliced position index.

The index holds one bit set for each position and letter: the words with that
letter there.  A word is compared with all others at once, letter by letter:
one set follows the words that agree so far, others those with one letter
replaced or one letter more.

Two words that differ by one letter share their first or their last half.  So
words are dealt to tasks by their halves, and only those of one half are
compared.  A half that very many words share is cut into blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import small_side
from ledgerlens.llm.textarrays import small_batches
from ledgerlens.plans.workspace import shared_root

LETTERS = "A-Za-zÀ-ÿ"
#: Words that one task compares at a time, and the most of one half that it holds.
WORDS_PER_CELL = 8_000
#: Different words that a task counts before it passes them on.
WORDS_COUNTED = 200_000


def _counts(batches: Iterator[pa.RecordBatch], least_letters: int) -> Iterator[pa.RecordBatch]:
    """Partial counts of the words of ``text``."""
    word, counts = re.compile(f"[{LETTERS}]{{{least_letters},}}"), Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch.column("text").cast(pa.binary()):
            if text.is_valid:
                # bytes change the case of A-Z only
                counts.update(word.findall(text.as_py().lower().decode()))
            if len(counts) > WORDS_COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def count_words(documents: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words of Latin letters in all of ``text``, lower-cased in A-Z, and how often they occur (word, n)."""
    small_batches(documents.sparkSession)
    parts = documents.select("text").mapInArrow(lambda b: _counts(b, least_letters), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Bit sets over words of ``length`` or ``length`` + 1 letters."""

    def __init__(self, words: list[str], length: int):
        self.all = (1 << len(words)) - 1
        self.bits: dict[tuple[int, str], int] = {}
        self.longer = 0
        for i, word in enumerate(words):
            bit = 1 << i
            if len(word) > length:
                self.longer |= bit
            for place in enumerate(word):
                self.bits[place] = self.bits.get(place, 0) | bit

    def one_letter_off(self, word: str) -> Iterator[int]:
        """Places of the words that ``word``, of ``length`` letters, becomes by one letter replaced or added."""
        same, replaced, added = self.all, 0, 0
        for i, letter in enumerate(word):
            here = self.bits.get((i, letter), 0)
            added = (added | same) & self.bits.get((i + 1, letter), 0)
            still = same & here
            replaced = (replaced & here) | (same ^ still)
            same = still
            if not (same or replaced or added):
                return
        found = (replaced & ~self.longer) | ((added | same) & self.longer)
        while found:
            last = found & -found
            yield last.bit_length() - 1
            found ^= last


def _near(cell: pa.Table) -> pa.Table:
    """Number of near words and the most frequent one, for the words of a cell that have any there."""
    rows = sorted(zip(*(cell.column(c).to_pylist() for c in ("length", "side", "word", "n", "indexed")), strict=True))
    near: dict[str, tuple[int, int, str]] = {}

    def link(word: str, other: str, n: int) -> None:
        count, *best = near.get(word, (0, 1, ""))
        near[word] = (count + 1, *min(tuple(best), (-n, other)))

    for (length, side), members in groupby(rows, key=lambda r: r[:2]):
        members = [r[2:] for r in members]
        listed = [(word, n) for word, n, indexed in members if indexed]
        index, half = PositionIndex([word for word, _ in listed], length), length // 2
        for word, n, _ in members:
            if len(word) == length:
                for i in index.one_letter_off(word):
                    other, other_n = listed[i]
                    # words that share both halves meet twice, words of other halves by chance: each pair counts once
                    starts_alike = word[:half] == other[:half]
                    if starts_alike if side == "first" else not starts_alike and word[-half:] == other[-half:]:
                        link(word, other, other_n)
                        if len(other) > length:
                            link(other, word, n)
    return pa.Table.from_pylist(
        [{"word": word, "n_near": count, "near_n": -n, "near": other} for word, (count, n, other) in near.items()],
        pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())]),
    )


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n) with near ones: n_near, their number, and near and near_n, the most frequent one.

    Two words are near if they differ by exactly one inserted, deleted or
    replaced code point.  Words have two code points or more.  Ties go to the
    word that is smallest in code-point order.
    """
    letters = F.length("word")
    halves = F.array(*(
        F.struct(length.alias("length"), F.lit(side).alias("side"), part(F.col("word"), F.floor(length / 2).cast("int")).alias("half"))
        for length in (letters, letters - 1) for side, part in (("first", F.left), ("last", F.right))
    ))
    parts = words.select("word", "n", F.inline(halves)).where("length > 1")
    sizes = parts.groupBy("length", "side", "half").count().where(F.col("count") > WORDS_PER_CELL)
    crowded = small_side(sizes.select("length", "side", "half", F.ceil(F.col("count") / WORDS_PER_CELL).cast("int").alias("blocks")).checkpoint())
    # every word is listed in one block, and compared with all blocks if it is the shorter one
    parts = parts.join(crowded, ["length", "side", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    parts = parts.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    parts = parts.withColumn("indexed", F.col("block") == F.pmod(F.xxhash64("word"), "blocks")).where(F.col("indexed") | (letters == F.col("length")))
    cells = 4 * words.count() // WORDS_PER_CELL + 1
    cell = F.pmod(F.xxhash64("length", "side", "half", "block"), F.lit(cells))
    found = parts.select(cell.alias("cell"), "length", "side", "word", "n", "indexed").groupBy("cell").applyInArrow(_near, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def group_spellings(documents: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Frequent words of all texts (text: string) with the usual spelling of each rare variant.

    Returns word, n (occurrences), n_near (near words), form and form_n: the
    most frequent near word, if it is at least ``times`` as frequent, else
    null; and root, where the forms lead in the end, or the word itself.

    Null and empty texts have no words; repeated rows count each time; other
    columns are ignored; an empty table gives an empty table.
    """
    shared_root(documents.sparkSession)
    words = count_words(documents, least_letters, least_count).checkpoint()
    near = near_words(words).withColumnRenamed("word", "neighbour").checkpoint()
    listed = words.join(near, F.col("word") == F.col("neighbour"), "left")
    usual = F.col("near_n") >= times * F.col("n")
    listed = listed.select("word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n"))

    roots = listed.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    # a form is so much more frequent that chains are short; each step doubles the way that is done
    most = words.agg(F.max("n")).first()[0] or 1
    longest = 1 + math.log(max(most / least_count, 1), times)
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return listed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
