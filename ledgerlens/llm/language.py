"""Language of texts by a linear-chain conditional random field over words.

Each word of a text gets a probability for each language, so text that
switches languages is labelled word by word.  A word's own evidence comes
from its letter trigrams, its affixes and the word itself (the lexicon), all
looked up in one hashed weight table.  Learned transitions say how likely the
next word keeps or changes the language.  Forward-backward sums over all
labellings of the text.

Training runs on a bounded sample of labelled texts, cut into runs of words
and shuffled into code-switched sequences, so that the transitions see
changes of language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.textarrays import Words, mix, slices, small_batches, words
from ledgerlens.sources.tables import table_path

UNDETERMINED = "und"
#: Training sample: texts for each language and the longest text taken, in bytes.
TEXTS_PER_LANGUAGE, LONGEST_SAMPLE = 200, 20_000
#: Rows of the hashed weight table.
TABLE_ROWS = 1 << 17
#: Words labelled together in a task; a longer text is labelled alone.
WORDS_AT_ONCE = 300_000
TRAINING_STEPS, LEARNING_RATE, DECAY = 40, 0.2, 1e-6


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(found: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight-table rows of the chosen words and where each word's rows begin."""
    start, size = found.start[chosen], found.end[chosen] - found.start[chosen]
    begin = np.concatenate([[0], np.cumsum(size + 2)])
    # each word between two border signs, one after the other
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], size + 2) - 1
    own = np.repeat(start, size + 2) + at
    border = (at < 0) | (at == np.repeat(size, size + 2))
    letters = found.data[np.where(border, 0, own)].astype(np.uint64)
    letters += np.uint64(32) * ((letters >= 65) & (letters <= 90))
    letters[border] = 0
    wide = np.concatenate([letters, np.zeros(3, np.uint64)])
    shift = [wide[k : len(letters) + k] << np.uint64(8 * k) for k in range(4)]
    three = shift[0] | shift[1] | shift[2]
    four = three | shift[3]
    # a word of n letters has n trigrams; its last two places take the affixes of three letters
    last, tag = begin[1:] - 1, np.uint64(1 << 40)
    codes = three
    codes[last - 1] = four[begin[:-1]] | tag
    codes[last] = four[np.maximum(last - 3, begin[:-1])] | tag << np.uint64(1)
    rows = mix(codes) % np.uint64(TABLE_ROWS - 1)
    return rows.astype(np.int64), begin[:-1]


def _lexicon_rows(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(TABLE_ROWS - 1)).astype(np.int64)


def forward_backward(evidence: np.ndarray, counts: np.ndarray, transitions: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of each label for each word, and expected label pairs if asked for.

    ``evidence`` has a row of log scores for each word, text after text;
    ``counts`` has the words of each text.  All texts advance together, one
    word at a time.
    """
    begin = np.concatenate([[0], np.cumsum(counts)])[:-1]
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    steps = np.concatenate([[0], np.cumsum(active)])
    place = np.repeat(begin[order], lengths) + np.arange(len(evidence)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    step = place - np.repeat(begin[order], lengths)
    by_step = np.empty(len(evidence), np.int64)
    by_step[steps[step] + np.repeat(np.arange(len(lengths)), lengths)] = place
    likely = np.exp(evidence - evidence.max(axis=1, keepdims=True))[by_step] + 1e-30
    change = np.exp(transitions)
    ahead, back = np.empty_like(likely), np.empty_like(likely)
    for t in range(len(active)):
        now = slice(steps[t], steps[t + 1])
        own = likely[now] if t == 0 else (ahead[steps[t - 1] : steps[t - 1] + active[t]] @ change) * likely[now]
        ahead[now] = own / own.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, -1, -1):
        now = slice(steps[t], steps[t + 1])
        back[now] = 1
        if t + 1 < len(active):
            later = slice(steps[t + 1], steps[t + 2])
            own = (back[later] * likely[later]) @ change.T
            back[steps[t] : steps[t] + active[t + 1]] = own / own.sum(axis=1, keepdims=True)
    both = ahead * back
    out = np.empty_like(both)
    out[by_step] = both / both.sum(axis=1, keepdims=True)
    if not pairs:
        return out, None
    expected = np.zeros_like(change)
    for t in range(1, len(active)):
        before, now = ahead[steps[t - 1] : steps[t - 1] + active[t]], slice(steps[t], steps[t + 1])
        joint = before[:, :, None] * change * (likely[now] * back[now])[:, None, :]
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return out, expected


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit the field to labelled texts by gradient steps on code-switched sequences."""
    languages = sorted(set(labels))
    found = words(pa.array(texts, pa.large_string()))
    label = np.array([languages.index(x) for x in labels])[found.doc]
    hashes = found.hashes()
    distinct, first, where = np.unique(hashes, return_index=True, return_inverse=True)
    rows, begin = word_features(found, first)
    lexicon, owner = _lexicon_rows(distinct), np.repeat(np.arange(len(distinct)), np.diff([*begin, len(rows)]))

    # runs of 5 to 40 words in random order, joined into sequences of about 200 words
    random = np.random.default_rng(7)
    cuts = np.unique(np.concatenate([np.cumsum(random.integers(5, 41, len(label) // 5 + 1)), found.first, [0]]))
    cuts = cuts[cuts <= len(label)]
    runs = random.permutation(len(cuts) - 1)
    order = np.concatenate([np.arange(cuts[r], cuts[r + 1]) for r in runs])
    where, label = where[order], label[order]
    counts = np.diff([*range(0, len(label), 200), len(label)])
    follows = np.ones(len(label), bool)
    follows[::200] = False
    size, truth = len(languages), np.eye(len(languages))[label]
    seen = np.zeros((size, size))
    np.add.at(seen, (label[:-1][follows[1:]], label[1:][follows[1:]]), 1)

    weights, transitions = np.zeros((TABLE_ROWS, size)), np.zeros((size, size))
    squares, transition_squares = np.full((TABLE_ROWS, size), 1e-8), np.full((size, size), 1e-8)
    for _ in range(TRAINING_STEPS):
        scores = np.add.reduceat(weights[rows], begin) + weights[lexicon]
        found_labels, expected = forward_backward(scores[where], counts, transitions, pairs=True)
        wrong = truth - found_labels
        by_word = np.stack([np.bincount(where, wrong[:, k], len(distinct)) for k in range(size)], axis=1)
        slope = np.stack([np.bincount(rows, by_word[owner, k], TABLE_ROWS) + np.bincount(lexicon, by_word[:, k], TABLE_ROWS) for k in range(size)], axis=1)
        slope = slope / len(label) - DECAY * weights
        squares += slope**2
        weights += LEARNING_RATE * slope / np.sqrt(squares)
        slope = (seen - expected) / len(label)
        transition_squares += slope**2
        transitions += LEARNING_RATE * slope / np.sqrt(transition_squares)
    return LanguageModel(languages, weights.astype(np.float32), transitions.astype(np.float32))


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model to a bounded sample of ``labelled`` (doc_id, text, lang).

    The sample holds up to ``texts_per_language`` texts of each language with
    words and up to LONGEST_SAMPLE bytes, the first by a hash of doc_id.
    Returns None if there is no such text.
    """
    usable = labelled.where("lang is not null and octet_length(text) <= {} and text rlike '\\\\p{{L}}'".format(LONGEST_SAMPLE))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= texts_per_language).select("doc_id").distinct()
    sample = sorted(usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang").collect())
    return train([r.text for r in sample], [r.lang for r in sample]) if sample else None


def _labelled(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    size = len(model.languages)
    for batch in batches:
        texts, counts, evidence, means = batch.column("text to label"), [], [], []

        def close(counts=counts, evidence=evidence, means=means) -> None:
            if counts:
                own = np.concatenate(counts)
                labels, _ = forward_backward(np.concatenate(evidence), own, model.transitions)
                doc = np.repeat(np.arange(len(own)), own)
                means.append(np.stack([np.bincount(doc, labels[:, k], len(own)) for k in range(size)], axis=1) / np.maximum(own, 1)[:, None])
                counts.clear()
                evidence.clear()

        for begin, stop in slices(texts):
            found = words(texts.slice(begin, stop - begin))
            distinct, first, where = np.unique(found.hashes(), return_index=True, return_inverse=True)
            counts.append(np.diff(found.first))
            if len(distinct):
                rows, starts = word_features(found, first)
                evidence.append((np.add.reduceat(model.weights[rows], starts) + model.weights[_lexicon_rows(distinct)])[where])
            else:
                evidence.append(np.zeros((0, size), np.float32))
            if sum(len(e) for e in evidence) > WORDS_AT_ONCE:
                close()
        close()
        mean = np.concatenate(means) if means else np.zeros((0, size))
        lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
        best = mean.argmax(axis=1)
        predicted = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
        score = np.where(lettered, np.minimum(mean.max(axis=1), 1.0), 0.0) if len(mean) else np.zeros(0)
        kept = batch.select([c for c in batch.schema.names if c not in ("text to label", "lettered")])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(predicted, pa.string()), pa.array(score, pa.float64())], [*kept.schema.names, "lang_pred", "score"])


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score (mean probability over the words) for the whole ``text`` of each row.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if ``model`` is None.  Columns named lang_pred and score are
    replaced; all others stay, and rows keep their number.  Only ``text`` is
    read.
    """
    small_batches(documents.sparkSession)
    rows = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")))
    if model is None:
        return rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields]
    rows = rows.withColumns({"text to label": F.col("text"), "lettered": F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))})
    return rows.mapInArrow(lambda b: _labelled(b, model), ", ".join([*fields, "lang_pred string", "score double"]))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of doc_id, is held out from training."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(documents.select("doc_id", "text", "lang").where(~held_out))
    return label_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
