"""BPE encoding and decoding with reuse of shared passages.

A rolling hash over the text's bytes chooses where to cut it into chunks, so the
same passage is cut the same way wherever it stands. A task encodes each different
chunk once and reuses the token ids in every document that holds it. A cut can fall
inside a word: the fragments on both sides of a join are put together again, over as
many chunks as it takes to reach white space, and encoded anew. This tokenizer's
tokens never cross white space, so from there on the result agrees exactly with
encoding the whole text. New chunks are built from a table of their words, and only
words not seen before reach the tokenizer. All this suits tokenizers that lower-case and
split words in one certain way; any other encodes each text whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import read_table, release_memory

#: A cut falls after one of this many byte positions on average.
CHUNK_BYTES = 1024
#: Bytes, roughly, that a task's table of words and that of chunks may each hold. A full
#: table of words is put aside, and those that come up again return to the new one.
WORD_TABLE_BYTES = 36_000_000
CHUNK_TABLE_BYTES = 8_000_000
_BLANK = re.compile(rb"[ \t-\r]")
#: Punctuation that ends a word; after a letter it is a token, or several, of its own.
_CLOSING = re.compile(rb"(?:(?<=[a-z])|(?<=\xc3[\x9f-\xb6\xb8-\xbf]))([!-&(-/:-@\[-`{-~]+)"
                      rb"(?![^ \t-\r])")
#: Words of lower-case Latin letters only; the tokenizer takes each as it is to its merges.
_LETTERS = re.compile("[a-zß-öø-ÿ]+")

#: The steps before the merges for which words can be encoded apart and in fewer variants.
_WORD_STEPS = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]})


def takes_words(tokenizer) -> bool:
    """Whether a tokenizer gives a text's words the same tokens apart as together, whatever
    their case."""
    steps = (tokenizer.normalizer, tokenizer.pre_tokenizer)
    return (None not in steps and tokenizer.decoder is None
            and tuple(json.loads(s.__getstate__()) for s in steps) == _WORD_STEPS
            and all(t.content.startswith("<|") for t in tokenizer.get_added_tokens_decoder().values()))


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text in fewer variants, for which the lower-casing tokenizer gives the
    same tokens: A-Z as a-z, and closing punctuation apart. Texts that may hold a special
    token, which does tell case, stay as they are."""
    return (text if b"<|" in text else _CLOSING.sub(rb" \1", text.lower())).split()


def cut_points(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Where the hash of the eight bytes before a position is in the lowest part of its range."""
    if len(text) < 8:
        return []
    windows = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = windows * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return (np.flatnonzero(hashes < 2**64 // chunk_bytes) + 8).tolist()


class ChunkEncoder:
    """Encodes texts with one tokenizer, each different chunk and word once if it allows that.

    Results are pairs: token ids as little-endian unsigned 32-bit numbers, and their
    decoded form with a blank after every token, which stays empty without ``decode``.
    """

    def __init__(self, tokenizer_file: str, chunk_bytes: int = CHUNK_BYTES,
                 word_table_bytes: int = WORD_TABLE_BYTES,
                 chunk_table_bytes: int = CHUNK_TABLE_BYTES, decode: bool = True):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_words = takes_words(self.tokenizer)
        # How the tokenizer writes the bytes of letters beyond ASCII.
        self.byte_letters = {k: ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(k))[0][0]
                             for k in range(0xDF, 0x100)}
        self.chunk_bytes, self.decode = chunk_bytes, decode
        self.word_table_bytes, self.chunk_table_bytes = word_table_bytes, chunk_table_bytes
        self.ids: dict[bytes, bytes] = {}
        self.decoded: dict[bytes, str] = {}
        self.older: tuple[dict[bytes, bytes], dict[bytes, str]] = ({}, {})
        self.chunks: dict[bytes, tuple | None] = {}
        self.held_words = self.held_chunks = 0

    def _learn(self, word: bytes, ids: bytes, decoded: str) -> None:
        self.ids[word] = ids
        if self.decode:
            self.decoded[word] = decoded
        self.held_words += 300 + 4 * len(word)

    def _words(self, words: list[bytes]) -> tuple[bytes, str]:
        other = []
        for word in [w for w in set(words) if w not in self.ids]:
            if word in self.older[0]:
                self._learn(word, self.older[0][word], self.older[1].get(word, ""))
            elif _LETTERS.fullmatch(text := word.decode()):
                tokens = self.model.tokenize(text if text.isascii()
                                             else text.translate(self.byte_letters))
                self._learn(word, pack(f"<{len(tokens)}I", *[t.id for t in tokens]),
                            " ".join([t.value for t in tokens]) + " ")
            else:
                other.append((word, text))
        if other:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(
                [text for _, text in other], add_special_tokens=False)]
            decoded = (self.tokenizer.decode_batch(ids, skip_special_tokens=False) if self.decode
                       else [""] * len(ids))
            for (word, _), own, text in zip(other, ids, decoded):
                self._learn(word, pack(f"<{len(own)}I", *own), text + " " if own else "")
        return (b"".join(map(self.ids.__getitem__, words)),
                "".join(map(self.decoded.__getitem__, words)) if self.decode else "")

    def _chunk(self, chunk: bytes) -> tuple | None:
        """(fragment before the first blank, ids, decoded, fragment after the last blank);
        None without a blank."""
        if chunk not in self.chunks:
            first = _BLANK.search(chunk)
            if first is None:
                self.chunks[chunk] = None
            else:
                last = max(map(chunk.rfind, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
                whole, tail = chunk[first.start():last], chunk[last + 1:]
                self.chunks[chunk] = (chunk[:first.start()], *self._words(plain_words(whole)), tail)
            self.held_chunks += 400 + 4 * len(chunk)
        return self.chunks[chunk]

    def encode(self, text: bytes) -> tuple[bytes, str]:
        """Token ids and decoded text of a UTF-8 text."""
        if not self.by_words:
            whole = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return pack(f"<{len(whole)}I", *whole), (
                self.tokenizer.decode(whole, skip_special_tokens=False) if self.decode else "")
        if self.held_words > self.word_table_bytes:
            self.older = (self.ids, self.decoded)
            self.ids, self.decoded, self.held_words = {}, {}, 0
        if self.held_chunks > self.chunk_table_bytes:
            self.chunks, self.held_chunks = {}, 0
        ids, decoded, fragment, start = [], [], b"", 0
        for end in [*cut_points(text, self.chunk_bytes), len(text)]:
            chunk, start = text[start:end], end
            known = self._chunk(chunk)
            if known is None:
                fragment += chunk
                continue
            join = self._words(plain_words(fragment + known[0]))
            ids += [join[0], known[1]]
            decoded += [join[1], known[2]]
            fragment = known[3]
        join = self._words(plain_words(fragment))
        return b"".join([*ids, join[0]]), "".join([*decoded, join[1]])[:-1]


def encode_documents(docs: DataFrame, tokenizer_file: str,
                     chunk_bytes: int = CHUNK_BYTES, decode: bool = True) -> DataFrame:
    """One row (doc_id, ids, decoded) per document; without ``decode``, (doc_id, ids).

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers, ``decoded``
    the text that the tokenizer makes of them. Null and empty texts have no tokens and
    an empty decoded text. Repeated rows stay; other columns are not read. The
    tokenizer's file must be readable on every executor.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_file, chunk_bytes, decode=decode)

        def out(rows: list[tuple], batch: pa.RecordBatch, end: int) -> pa.RecordBatch:
            ids, decoded = zip(*rows)
            columns = {"doc_id": batch.column(0).slice(end - len(rows), len(rows)),
                       "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(decoded, pa.string())
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            rows, size = [], 0
            for k, text in enumerate(batch.column(1).cast(pa.binary())):
                rows.append(encoder.encode(text.as_py() or b""))
                size += len(rows[-1][0])
                if size > 4_000_000 or k == batch.num_rows - 1:
                    yield out(rows, batch, k + 1)
                    rows, size = [], 0
        del encoder
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {doc_id}, ids binary" + ", decoded string" * decode)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 digests of the ids and the decoded text."""
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def word_tokenizer() -> str:
    """The file of the lower-casing word tokenizer in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of the documents table."""
    return token_digests(encode_documents(read_table(spark, folder, "documents"),
                                          word_tokenizer()))
