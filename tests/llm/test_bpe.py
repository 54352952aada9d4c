"""Chunked encoding against encoding whole texts with the tokenizers library."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm.bpe import ChunkEncoder, encode_documents, token_digests, word_tokenizer

# Made-up texts with white space of every kind, marks, scripts, special-token strings.
PARTS = [" ", "  ", "\n", "\t", "\x0b", "\x0c", "\r\n", "\x1c", "\x85", " ", " ", "​",
         "word", "Wörter", "ΣΑΣ", "é", "́", "가", "ᄀ", "ᅡ", "don't", "it's", "12,345",
         "<|endoftext|>", "<|ENDofText|>", "Word,", "A.", "b.,", ",", ".", "<|startoftext|>", "<|end", "oftext|>", "!!", "#tag", "straße", "größe", "ÿçñ", "÷", "ø÷", "end!!", "é,&&&", "…", "x_", "'", "a'", "😀", "\x00", "İ"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    made = ["".join(pick.choices(PARTS, k=pick.randint(0, 120))) for _ in range(300)]
    shared = " ".join(pick.choices(["alpha", "beta", "gamma", "delta,", "x"], k=800))
    return [None, "", " ", *made, shared, "A" + shared, shared * 3 + made[7], "y" * 30_000]


@lru_cache
def tokenizers_own():
    return Tokenizer.from_file(word_tokenizer())


@lru_cache(None)
def whole(text):
    tokenizer = tokenizers_own()
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("chunk_bytes", [2, 16, 1024])
def test_chunks_agree_with_whole_texts(texts, chunk_bytes):
    encoder = ChunkEncoder(word_tokenizer(), chunk_bytes, 100_000, 100_000)
    for text in texts:
        ids, decoded = encoder.encode((text or "").encode())
        assert (np.frombuffer(ids, "<u4").tolist(), decoded) == whole(text)


def test_case_sensitive_tokenizer(texts):
    file = word_tokenizer().replace("word_bpe_49k", "byte_bpe_50k")
    own, encoder = Tokenizer.from_file(file), ChunkEncoder(file)
    assert ChunkEncoder(word_tokenizer()).by_words and not encoder.by_words
    for text in [*texts, "Two Words, TWO  words."]:
        ids, decoded = encoder.encode((text or "").encode())
        expected = own.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == own.decode(expected, skip_special_tokens=False)


def test_digests_of_documents(spark, texts):
    rows = [(i // 2, t, "unrelated") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(map(tuple, token_digests(encode_documents(docs, word_tokenizer())).collect()))
    expected = []
    for doc_id, text, _ in rows:
        ids, decoded = whole(text)
        expected.append((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         sha256(decoded.encode()).hexdigest()))
    assert got == sorted(expected)
    assert encode_documents(docs.limit(0), word_tokenizer()).count() == 0
    for file in (word_tokenizer(), word_tokenizer().replace("word_bpe_49k", "byte_bpe_50k")):
        both, ids = (encode_documents(docs, file, decode=decode) for decode in (True, False))
        assert ids.columns == ["doc_id", "ids"] and not ids.exceptAll(both.drop("decoded")).count()
