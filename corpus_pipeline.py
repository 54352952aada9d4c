"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns documents with the same columns; the last returns tokens and their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import bpe, mixing, passages, simhash, toxicity
from pitwall.llm.storage import read_table, send_small_batches, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled toxic go. Ids may repeat or be null; empty texts stay."""
    send_small_batches(spark)
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"),
                                  read_table(spark, sf_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays; all texts without words are one group."""
    send_small_batches(spark)
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that also stand elsewhere are cut out; every document stays, if only as an empty text."""
    send_small_batches(spark)
    return passages.without_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are left out or repeated until the sources have their target shares of all words."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row (doc_id, ids, decoded) per document: its tokens and the text that they stand for;
    null and empty texts have neither."""
    send_small_batches(spark)
    return bpe.encode_documents(docs, bpe.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its result for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
