"""Probability of texts by context-tree weighting over bytes, beside a word-count baseline.

The next byte is coded as eight binary choices.  For each choice, every
context (the last 0 to DEPTH bytes) has a Krichevsky-Trofimov estimate from
the training texts, and the context tree weighs the estimates of all depths
by how well they coded the training texts.  The result is a probability for
each byte, and so a code length per byte for each text.

Counts cover all training texts and the tree keeps every context.  Its lower
levels are tables: byte runs are dealt to tasks by the last TOP bytes of their
history, and each task weighs the contexts that extend these.  The levels
above are bounded by the pairs of bytes that occur and are weighed together.  Byte
runs that only the texts to score have take part with a count of 0, which changes
no other estimate, so each run of these texts gets its probability from the tree.

The HEAD_RUNS most used byte runs go to every executor with their probability,
as do words that make up at least one part in HEAD_WORDS of all; all others
are joined.

Texts are coded as their words, lower-cased in A-Z, with one blank between
them and a line break as the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.textarrays import Words, mix, slices, small_batches, words
from ledgerlens.plans.workspace import shared_root
from ledgerlens.sources.tables import table_path

DEPTH = 5
#: Byte runs are dealt to tasks by so many bytes of history.
TOP = 3
#: Byte runs whose contexts a task weighs at a time; those with the same last TOP bytes of history stay together.
RUNS_AT_ONCE = 200_000
HEAD_RUNS = 1 << 21
HEAD_WORDS = 1 << 22
#: Distinct byte runs or words that a task gathers before it passes their counts on.
GATHERED = 2_000_000

_END, _BLANK = 10, 32
_BYTES, _WORDS = 0, 1


def coded_bytes(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte runs (DEPTH bytes of history and the next byte) of the coded texts, in order, and how many each text has.

    History before a text consists of line breaks, whatever text stands before it.
    """
    counts, size = np.diff(found.first), found.end - found.start + 1
    sums = np.concatenate([[0], np.cumsum(size)])
    length = np.maximum(sums[found.first[1:]] - sums[found.first[:-1]], 1)
    begin = np.cumsum(length + DEPTH) - length
    stream = np.full(int(length.sum()) + DEPTH * len(counts), _END, np.uint8)
    put = np.repeat(begin[found.doc] + sums[:-1] - sums[found.first[found.doc]], size) + (within := np.arange(sums[-1]) - np.repeat(sums[:-1], size))
    own = np.append(found.data, np.uint8(_BLANK))[np.minimum(np.repeat(found.start, size) + within, len(found.data))]
    own[sums[1:] - 1] = _BLANK
    own[sums[found.first[1:][counts > 0]] - 1] = _END
    own[(own >= 65) & (own <= 90)] += 32
    stream[put] = own
    runs = np.zeros(len(stream), np.uint64)
    for back in range(DEPTH + 1):
        runs[DEPTH:] |= stream[DEPTH - back : len(stream) - back].astype(np.uint64) << np.uint64(8 * back)
    coded = np.ones(len(runs), bool)
    coded[(begin[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    return runs[coded], length


def _tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often, or with what weight, they occur."""
    if weights is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
        return keys[first], np.diff([*first, len(keys)])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights


def _counted(batches: Iterator[pa.RecordBatch], kinds: tuple[int, ...], count: str = "n") -> Iterator[pa.RecordBatch]:
    """(kind, key, ``count``): how often each byte run and each word occurs."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {kind: [] for kind in kinds}

    def gathered(kind: int, least: int) -> Iterator[pa.RecordBatch]:
        if sum(len(k) for k, _ in held[kind]) > least:
            keys, n = _tally(*(np.concatenate(c) for c in zip(*held[kind], strict=True)))
            held[kind] = [(keys, n)]
            if not least or len(keys) > least // 2:
                held[kind] = []
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["kind", "key", count])

    for batch in batches:
        texts = batch.column(0)
        for begin, stop in slices(texts):
            found = words(texts.slice(begin, stop - begin))
            for kind in held:
                held[kind].append(_tally(coded_bytes(found)[0] if kind == _BYTES else found.hashes()))
            for kind in held:
                yield from gathered(kind, GATHERED)
    for kind in held:
        yield from gathered(kind, 0)


_log_gamma = np.frompyfunc(math.lgamma, 1, 1)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    half = [_log_gamma(n + 0.5).astype(float) for n in (zeros, ones)]
    return half[0] + half[1] - _log_gamma(zeros + ones + 1.0).astype(float) - math.log(math.pi)


def _choices(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight binary choices that code the last byte of each run, and the bits chosen.

    A choice is known by its context and its place (1 to 255: a one and the bits so far).
    """
    bit = np.arange(8, dtype=np.uint64)[:, None]
    place = (runs & np.uint64(255)) >> (np.uint64(8) - bit) | np.uint64(1) << bit
    return runs >> np.uint64(8) << np.uint64(8) | place, (runs >> (np.uint64(7) - bit)) & np.uint64(1) == 1


def _weigh(choices: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None, depths: range) -> tuple[list[tuple[np.ndarray, ...]], tuple[np.ndarray, ...]]:
    """Weigh distinct choices at the first of ``depths``, then those with one byte of history less, and so on.

    ``longer`` is the log probability that the contexts one byte longer give
    to the training texts; None at the full depth.  Returns (weight of the own
    estimate, own chance of a one, place in the level above) of each level,
    and choices, zeros, ones and longer for the level above the last.
    """
    levels = []
    for depth in depths:
        own = _estimate(zeros, ones)
        below = own if longer is None else np.logaddexp(own, longer) - math.log(2)
        weight = np.ones(len(own)) if longer is None else np.exp(own - math.log(2) - below)
        chance = (ones + 0.5) / (zeros + ones + 1)
        choices, up = np.unique(choices & np.uint64((1 << 8 * depth) - 1), return_inverse=True)
        levels.append((weight, chance, up))
        zeros, ones, longer = (np.bincount(up, x, len(choices)) for x in (zeros, ones, below))
    return levels, (choices, zeros, ones, longer)


def _mix(levels: list[tuple[np.ndarray, ...]], mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of a one mixed from the top to the first of ``levels``, and the weight left for longer contexts."""
    for weight, chance, up in reversed(levels):
        mixed, left = mixed[up] + left[up] * weight * chance, left[up] * (1 - weight)
    return mixed, left


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(runs, n, used) of many runs at a time, from rows sorted by ``top``; rows of one ``top`` come together."""
    held, size, most = [], 0, RUNS_AT_ONCE
    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("top", "key", "n", "used")])
        size += batch.num_rows
        if size > most:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                yield columns[1][:cut].view(np.uint64), columns[2][:cut], columns[3][:cut]
            held, size = [[c[cut:] for c in columns]], size - cut
            most = max(RUNS_AT_ONCE, 2 * size)
    if size:
        _, runs, n, used = (np.concatenate(c) for c in zip(*held, strict=True))
        yield runs.view(np.uint64), n, used


def _lower_levels(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, ...]], tuple[np.ndarray, ...]]:
    """Each run's choices (as places in the deepest level) and bits, and what ``_weigh`` returns for depths DEPTH to TOP."""
    choices, bits = _choices(runs)
    distinct, where = np.unique(choices.ravel(), return_inverse=True)
    zeros, ones = (np.bincount(where, (n * (bits == b)).ravel(), len(distinct)) for b in (False, True))
    return where.reshape(bits.shape), bits, *_weigh(distinct, zeros, ones, None, range(DEPTH, TOP - 1, -1))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the lower levels add to each choice with TOP - 1 bytes of history."""
    for runs, n, _ in _whole_contexts(batches):
        choices, *sums = _lower_levels(runs, n)[3]
        yield pa.RecordBatch.from_arrays([pa.array(choices.view(np.int64)), *(pa.array(s) for s in sums)], ["choice", "zeros", "ones", "longer"])


def _valued(batches: Iterator[pa.RecordBatch], choices: np.ndarray, mixed: np.ndarray, left: np.ndarray) -> Iterator[pa.RecordBatch]:
    """log10 probability of the last byte of each run after the bytes before it."""
    for runs, n, used in _whole_contexts(batches):
        where, bits, levels, above = _lower_levels(runs, n)
        at = np.searchsorted(choices, above[0])
        ones = _mix(levels, mixed[at], left[at])[0][where]
        value = np.log10(np.where(bits, ones, 1 - ones)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(used), pa.array(value)], ["key", "used", "value"])


def run_values(runs: DataFrame) -> DataFrame:
    """(key, used, value): log10 probability of each byte run of ``runs`` (key, n, used), by a context tree of all of them."""
    dealt = runs.select(F.shiftright("key", 8).bitwiseAND((1 << 8 * TOP) - 1).alias("top"), "key", "n", "used").repartition("top").sortWithinPartitions("top")
    sums = dealt.mapInArrow(_summed, "choice long, zeros double, ones double, longer double").groupBy("choice")
    above = sums.agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).orderBy("choice").toArrow()
    choices, *counts = (c.to_numpy() for c in above.columns)
    levels, _ = _weigh(choices.view(np.uint64), *counts, range(TOP - 1, -1, -1))
    shared = runs.sparkSession.sparkContext.broadcast((choices.view(np.uint64), *_mix(levels, np.zeros(1), np.ones(1))))
    return dealt.mapInArrow(lambda b: _valued(b, *shared.value), "key long, used long, value double")


class HeadRuns:
    """Values of the most used byte runs."""

    def __init__(self, runs: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(runs)
        self.runs, self.values = runs[order], values[order]

    @cached_property
    def places(self) -> np.ndarray:
        """A run's place in ``runs`` by its hash; of runs with equal hashes one is listed."""
        places = np.zeros(1 << max(10, (len(self.runs) * 3).bit_length()), np.int32)
        places[(mix(self.runs) & np.uint64(len(places) - 1)).astype(np.int64)] = np.arange(len(self.runs))
        return places

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each run, 0 for those not held, and where these are."""
        if not len(self.runs):
            return np.zeros(len(runs)), np.arange(len(runs))
        at = self.places[(mix(runs) & np.uint64(len(self.places) - 1)).astype(np.int64)]
        missed = np.flatnonzero(self.runs[at] != runs)
        distinct, where = np.unique(runs[missed], return_inverse=True)
        at[missed] = np.minimum(np.searchsorted(self.runs, distinct), len(self.runs) - 1)[where]
        missed = missed[self.runs[at[missed]] != runs[missed]]
        out = self.values[at]
        out[missed] = 0
        return out, missed


def _scored(batches: Iterator[pa.RecordBatch], head_runs: HeadRuns, head: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    head_words, head_counts = head
    for batch in batches:
        texts = batch.column("text to score")
        kept = batch.select([c for c in batch.schema.names if c != "text to score"])
        for begin, stop in slices(texts):
            found = words(texts.slice(begin, stop - begin))
            runs, length = coded_bytes(found)
            ends = np.cumsum(length)
            values, open_ = head_runs.find(runs)
            distinct, where = np.unique(found.hashes(), return_inverse=True)
            at = np.minimum(np.searchsorted(head_words, distinct), max(len(head_words) - 1, 0))
            known = head_words[at] == distinct if len(head_words) else np.zeros(len(distinct), bool)
            logs = np.zeros(len(distinct))
            logs[known] = np.log10(head_counts[at[known]] + 0.1)
            counts, size = np.diff(found.first), stop - begin
            rare = ~known[where]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(found.doc[rare], minlength=size))]).astype(np.int32)
            columns = [
                pa.array(counts + 1),
                pa.array(np.bincount(found.doc[~rare], minlength=size)),
                pa.array(np.bincount(found.doc, logs[where], size).astype(float)),
                pa.array(np.add.reduceat(values, ends - length)),
                pa.array(length),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(distinct[where[rare]].view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.searchsorted(open_, ends)]).astype(np.int32)), pa.array(runs[open_].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays([*kept.slice(begin, size).columns, *columns], [*kept.schema.names, "n_tokens", "n_known", "logs", "score", "n_bytes", "rare", "rare_runs"])


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score the whole ``text`` of each row by a model of the ``text`` of ``training``.

    Adds n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by smoothed token counts),
    score (log10 probability by the context tree) and bits_per_byte.  Columns
    of these names, and of the working names n_bytes, logs, rare and rare_runs, are
    replaced; others stay and rows keep their number.  A null text counts as
    empty: it has only its end.  With no training rows every byte is equally
    likely.
    """
    new = {"n_tokens": "long", "n_known": "long", "logs": "double", "score": "double", "n_bytes": "long", "rare": "array<long>", "rare_runs": "array<long>"}
    shared_root(documents.sparkSession)
    small_batches(documents.sparkSession)
    trained = training.select("text").mapInArrow(lambda b: _counted(b, (_BYTES, _WORDS)), "kind int, key long, n long").withColumn("used", F.lit(0).cast("long"))
    wanted = documents.select("text").mapInArrow(lambda b: _counted(b, (_BYTES,), "used"), "kind int, key long, used long")
    counts = trained.union(wanted.select("kind", "key", F.lit(0).cast("long").alias("n"), "used")).groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("used").alias("used")).checkpoint()
    texts = training.count()
    seen = counts.where(F.col("kind") == _WORDS).select(F.col("key").alias("word"), "n")
    total, distinct = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    frequent = seen.where(F.col("n") >= total / HEAD_WORDS).toArrow()
    words_found = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words_found)
    head = words_found[order], frequent.column("n").to_numpy()[order]

    values = run_values(counts.where(F.col("kind") == _BYTES).drop("kind")).where("used > 0").withColumn("use", F.floor(F.log2("used") * 8)).checkpoint()
    least, held = 0, 0
    for use, n in sorted(values.groupBy("use").count().collect(), reverse=True):
        held += n
        if held > HEAD_RUNS:
            least = use + 1
            break
    most_used = values.where(F.col("use") >= least).select("key", "value").toArrow()
    head_runs = HeadRuns(most_used.column("key").to_numpy().view(np.uint64), most_used.column("value").to_numpy())

    rows = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c not in {*new, "train_tokens", "base_score", "bits_per_byte", "row"}), F.col("text").alias("text to score"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    shared = documents.sparkSession.sparkContext.broadcast((head_runs, head))
    scored = rows.mapInArrow(lambda b: _scored(b, *shared.value), ", ".join([*fields, *(f"{c} {t}" for c, t in new.items())])).checkpoint()
    scored = scored.withColumn("row", F.monotonically_increasing_id())

    rare = scored.select("row", F.explode("rare").alias("word")).join(seen, "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_logs"))
    rare_runs = scored.select("row", F.explode("rare_runs").alias("key")).join(values.where(F.col("use") < least), "key")
    rare_runs = rare_runs.groupBy("row").agg(F.sum("value").alias("more_score"))
    share = math.log10(total + 0.1 * (distinct + 1))
    end = math.log10(texts + 0.1)
    scored = scored.join(rare, "row", "left").join(rare_runs, "row", "left").withColumn("score", F.col("score") + F.coalesce("more_score", F.lit(0.0)))
    return scored.select(
        *(F.col(f"`{c}`") for c in rows.columns[:-1]),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end - F.col("n_tokens") * share).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document; a tenth of them, by a checksum of doc_id, is held out from training."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(documents.select("doc_id", held_out.alias("held_out"), "text"), documents.where(~held_out))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
