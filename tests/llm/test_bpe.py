"""Byte-pair encoding equals the tokenizers library on real and odd texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe
from ledgerlens.llm.bpe import encode_texts, encoded_documents, load_vocabulary, word_tokenizer

# Made up for the test: repeated letters, marks, scripts, special tokens, controls, white space of all kinds.
ODD_TEXTS = [
    None, "", "  \n\t ", "aaaaaaaaaaaaaaa", "Hello, WORLD!! it's we'll don'T 12345 3.14", "été ÉTÉ", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>",
    "ΣΟΦΟΣ İstanbul ﬁn ẞ", "日本語のテキスト", "x y z　w", "a\x1cb \x1f \x85 c\x00d\x07", "\U0001f600\U0001f468‍\U0001f469‍\U0001f467 ok", "mississippi " * 50, "́ ́a", "abcabcabcabc" * 40, "''s 's's ''", "١٢ ½ Ⅷ", "hahahahahahaha!!!!!!!!!!!!!!!!????!!!",
]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(word_tokenizer())
    found.no_truncation()
    found.no_padding()
    return found


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_odd_texts(library):
    vocabulary = load_vocabulary(word_tokenizer())
    for text in ODD_TEXTS:
        ids = vocabulary.encode((text or "").encode())
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert vocabulary.decode(ids) == library.decode(want, skip_special_tokens=False)
        both = vocabulary.encode_and_decode((text or "").encode())
        assert (both[0].tolist(), both[1].decode()) == (want, vocabulary.decode(ids))


def test_all_documents(spark, data_root, library):
    source = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = encoded_documents(spark, source).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:] == expected(library, texts[row.doc_id]), row.doc_id


def test_clashing_columns_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "the cat", 5, "x"), (1, "the cat", 5, "x"), (None, None, None, None)], "doc_id long, text string, token_ids int, `a b` string")
    out = encode_texts(rows, word_tokenizer(), "texts")
    assert out.columns == ["doc_id", "text", "a b", "token_ids", "decoded"]
    found = sorted(out.collect(), key=lambda r: r.doc_id or 0)
    assert found[0].token_ids == [] and found[0].decoded == ""
    assert found[1] == found[2] and found[1].decoded == "the</w> cat</w>"
    assert encode_texts(rows.limit(0), word_tokenizer()).collect() == []


def test_memory_keeps_words_in_use(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 10)
    asked = []
    memory = bpe.Memory(lambda word: asked.append(word) or word * 2)
    for i in range(100):
        assert memory["often"] == "oftenoften" and memory[f"w{i}"] == f"w{i}" * 2
        assert len(memory) + len(memory.older) <= 10
    assert asked.count("often") == 1
