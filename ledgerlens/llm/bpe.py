"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding merges neighbouring symbols of a word in the order of a
merge list.  Its result can be found without merging: every prefix of a word
has exactly one possible last token.  For each prefix an automaton names all
tokens that end there; the last token is the one that can follow the last
token of the prefix before it.  Following these tokens back from the end gives
the ids.

Two tokens can stand side by side if no merge joins symbols across their
border while both tokens are being built (``Vocabulary.fits``).

The tokenizer's file is a parameter: a word-level byte-pair vocabulary with
word-end symbols, lower-casing and white space dropped.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.textarrays import small_batches
from ledgerlens.sources.tables import table_path

WORD_END = "</w>"
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 600_000
#: Pairs of tokens whose compatibility a task remembers.
REMEMBERED_PAIRS = 300_000
#: Ids that a task gathers before it passes them on.
IDS_PER_BATCH = 500_000

_NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves; the others take the
    letters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Memory(dict):
    """What ``find`` gives for each word.

    When half full, the words so far become the older half, which gives way to
    the next one; words that are used again move on, so frequent ones stay.
    """

    def __init__(self, find: Callable[[bytes], object]) -> None:
        super().__init__()
        self.find = find
        self.older: dict[bytes, object] = {}

    def __missing__(self, word: bytes) -> object:
        if len(self) >= REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self.find(word)
        self[word] = found
        return found


class Vocabulary:
    """A tokenizer file's tokens and merges, with encoding and decoding of words."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.texts = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merges: dict[tuple[int, int], int] = {}
        #: For each merged token: its two parts and the rank of its merge.
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.parts[self.ids[left + right]] = *pair, rank
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # \\s of the file's pattern leaves out the separators U+001C to U+001F
        self.pieces = regex.compile(pieces.replace(r"[^\s", r"[^\p{White_Space}"))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        #: What all special tokens begin with.
        self.special_start = os.path.commonprefix([*self.special]) if self.special else "\n"
        self.letters = str.maketrans({chr(b): letter for b, letter in enumerate(byte_letters())})
        self.automaton = ahocorasick.Automaton()
        for text, token in self.ids.items():
            # a word end is one symbol with the letter before it
            symbols = text.removesuffix(WORD_END) + "\n" * text.endswith(WORD_END)
            self.automaton.add_word(symbols, (token, len(symbols)))
        self.automaton.make_automaton()
        self.fits = lru_cache(REMEMBERED_PAIRS)(self._fits)
        self.words = Memory(lambda word: array("I", self.encode_word(word)).tobytes())
        self.spelled_words = Memory(self._spelled)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of ``token``, smallest first, each with the rank of the merge that ends it."""
        chain, rank = [(token, _NEVER)], 0
        while token in self.parts:
            left, right, rank = self.parts[token]
            token = right if side else left
            chain.append((token, rank))
        return chain[::-1]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart when they stand side by side.

        The symbols at the border grow in order of merge rank.  A merge across
        the border takes place if it comes before the next one on both sides;
        of equal merges the one further left goes first.
        """
        ending, starting = self._edge(left, 1), self._edge(right, 0)
        i = k = 0
        while True:
            (a, a_ends), (b, b_ends) = ending[i], starting[k]
            across = self.merges.get((a, b), _NEVER)
            if across < a_ends and across <= b_ends and across != _NEVER:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                k += 1

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one word piece."""
        text = (piece if piece.isalpha() and piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)) + "\n"
        n = len(text)
        # last token of the prefix that ends at each letter, and its length; 0 as long as none is found
        last, size_of = [0] * n, [0] * n
        fits = self.fits
        for end, match in self.automaton.iter(text):
            if size_of[end]:
                continue
            token, size = match
            before = end - size
            if before < 0 or (size_of[before] and fits(last[before], token)):
                last[end], size_of[end] = token, size
        out, at = [], n - 1
        while at >= 0:
            out.append(last[at])
            at -= size_of[at]
        return out[::-1]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of a run of text without ASCII white space, special tokens included."""
        text, out = word.decode(), []
        for part in self.split_special.split(text) if self.special_start in text else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            # a capital sigma turns into the plain small one wherever it stands
            low = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self.pieces.findall(low):
                out += self.encode_piece(piece)
        return out

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a text."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.split())), "<u4")

    def _spelled(self, word: bytes) -> tuple[bytes, bytes]:
        """A word's ids and its decoded tokens, every one with a blank before it."""
        ids = self.encode_word(word)
        return array("I", ids).tobytes(), "".join(f" {self.texts[i]}" for i in ids).encode()

    def encode_and_decode(self, text: bytes) -> tuple[np.ndarray, bytes]:
        """Ids of a text and what they decode to."""
        words = list(map(self.spelled_words.__getitem__, text.split()))
        return np.frombuffer(b"".join([ids for ids, _ in words]), "<u4"), b"".join([spelled for _, spelled in words])[1:]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts with a blank between them, word ends included."""
        return " ".join(map(self.texts.__getitem__, ids.tolist()))


@cache
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


#: For each form of the result: its columns and how they come from a text and its ids.
FORMS = {
    "ids": {"token_ids": "array<int>"},
    "texts": {"token_ids": "array<int>", "decoded": "string"},
    "digests": {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"},
}


def _encoded(batches: Iterator[pa.RecordBatch], path: str, form: str) -> Iterator[pa.RecordBatch]:
    vocabulary = load_vocabulary(path)
    for batch in batches:
        kept, texts = batch.select([c for c in batch.schema.names if c != "text to encode"]), batch.column("text to encode").cast(pa.binary())
        start, held, out = 0, 0, []
        for row, text in enumerate(texts):
            text = text.as_py() or b""
            ids, decoded = (vocabulary.encode(text), b"") if form == "ids" else vocabulary.encode_and_decode(text)
            if form == "digests":
                out.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            else:
                out.append((ids, decoded.decode())[: len(FORMS[form])])
                held += len(ids)
            if held > IDS_PER_BATCH or row == len(texts) - 1:
                columns = list(zip(*out, strict=True))
                if form != "digests":
                    offsets = np.cumsum([0, *map(len, columns[0])]).astype(np.int32)
                    columns[0] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(columns[0]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*kept.slice(start, row + 1 - start).columns, *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)], [*kept.schema.names, *FORMS[form]])
                start, held, out = row + 1, 0, []
    # the process goes on to other work
    vocabulary.words.older, vocabulary.spelled_words.older = {}, {}


def encode_texts(documents: DataFrame, tokenizer_path: str, form: str = "ids") -> DataFrame:
    """Encode and decode the whole ``text`` of each row.

    ``form`` "ids" adds token_ids; "texts" also adds decoded (the ids' tokens
    with a blank between them).  "digests" adds n_tokens and the SHA-256 of ids (as
    little-endian unsigned 32-bit integers) and of the decoded text.  Columns
    of these names are replaced; other columns stay as they are.

    Null, empty and blank texts have no tokens.  Special tokens written out in
    a text become their ids.  Rows keep their number, repeated ones too; an
    empty table gives an empty table.  ``tokenizer_path`` must be readable on
    every executor.
    """
    small_batches(documents.sparkSession)
    new = FORMS[form]
    rows = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c not in new), F.col("text").alias("text to encode"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(lambda b: _encoded(b, tokenizer_path, form), ", ".join([*fields, *(f"{c} {t}" for c, t in new.items())]))


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level vocabulary in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text of every document."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return encode_texts(documents, word_tokenizer(), "digests").select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
