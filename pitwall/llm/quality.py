"""Quality rules by distribution divergence.

Every text is described by two histograms: its characters by class and its words
by which common word they are. The geometric mean over all documents of a language is
that language's reference; unlike a plain mean it ignores what only a few texts hold. A document whose histograms lie far from
the reference in Jensen-Shannon distance (tables, shouting, symbol noise, lists of
rare words) is rejected, unless it is too short for a histogram to mean anything.
Very short and very repetitive texts fail simple rules before that.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import read_table, stored

#: Texts with fewer words fail; they are also too short for the distances.
MIN_WORDS = 50
#: Texts with a larger percentage of words in repeated three-word windows fail.
MAX_REPEATED_PERCENT = 50
#: Largest Jensen-Shannon distance (0 to 1) of the character classes and of the common words.
MAX_CHARACTER_DISTANCE = 0.16
MAX_WORD_DISTANCE = 0.45
#: Added to a share before its logarithm is averaged.
SMOOTHING = 1e-3

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to in a is that for it was on are as with be at this from by not
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
de la le et les des en un du une que est pour qui dans par sur pas au avec
de la que el en y a los del se las por un para con no una su al es
""".split()
_WORD_BINS = {w.encode(): k + 1 for k, w in enumerate(dict.fromkeys(COMMON_WORDS))}
_SYMBOLS = b"#*$%&|<>"


def _character_classes() -> np.ndarray:
    """The class of each byte of UTF-8; continuation bytes are in class 0, which isn't counted."""
    classes = np.full(256, 9)
    for k, members in enumerate([range(0x80, 0xC0), range(0xC0, 0x100), b"\n", b" \t\r\x0b\x0c",
                                 range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1),
                                 b"0123456789", b".,;:'\"-", b"!?"]):
        classes[list(members)] = k
    classes[list(_SYMBOLS)] = 10
    return classes


_CLASSES = _character_classes()
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_HISTOGRAMS = ["characters", "words"]
_PROFILE = pa.struct([(name, pa.int64()) for name in _COUNTS]
                     + [(name, pa.list_(pa.float64())) for name in _HISTOGRAMS])


def text_profile(text: bytes) -> dict:
    """The counts of one UTF-8 text and its two histograms, as shares."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = 0
    if len(times) < len(windows):
        covered = np.zeros(n + 2, bool)
        starts = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
        for k in range(3):
            covered[starts + k] = True
        repeated = int(covered.sum())
    classes = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=11)[1:]
    bins = np.zeros(len(_WORD_BINS) + 1)
    for word, count in Counter(text.lower().split()).items():
        bins[_WORD_BINS.get(word.strip(b".,;:!?\"'()"), 0)] += count
    joined = np.frombuffer(b"".join(words), np.uint8)
    return {"n_words": n, "word_chars": int(((joined & 0xC0) != 0x80).sum()),
            "n_symbols": sum(text.count(c) for c in _SYMBOLS),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated,
            "characters": classes / max(1, classes.sum()), "words": bins / max(1, n)}


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS]
                          + [T.StructField(name, T.ArrayType(T.DoubleType()))
                             for name in _HISTOGRAMS]))
def profile(texts: pa.Array) -> pa.Array:
    """``text_profile`` of a text column; null counts as empty."""
    return pa.array([text_profile(t.as_py() or b"") for t in texts.cast(pa.binary())], _PROFILE)


def _jensen_shannon(p: pa.Array, q: pa.Array) -> np.ndarray:
    p, q = (x.flatten().to_numpy().reshape(len(x), -1) for x in (p, q))
    middle = np.where(p + q > 0, (p + q) / 2, 1)

    def divergence(x: np.ndarray) -> np.ndarray:
        return (x * np.log2(np.where(x > 0, x / middle, 1))).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


@F.arrow_udf(T.DoubleType())
def distance(p: pa.Array, q: pa.Array) -> pa.Array:
    """Jensen-Shannon distance, 0 to 1, between histograms of equal length."""
    return pa.array(_jensen_shannon(p, q) if len(p) else np.empty(0))


def language_references(profiles: DataFrame) -> DataFrame:
    """One row (language, usual_characters, usual_words) per language: the scaled
    geometric mean of its documents' histograms."""

    def usual(name: str, bins: int) -> Column:
        means = F.array(*(F.exp(F.avg(F.log(F.col(name)[k] + SMOOTHING))) - SMOOTHING
                          for k in range(bins)))
        means = F.transform(means, lambda x: F.greatest(x, F.lit(0.0)))
        total = F.aggregate(means, F.lit(0.0), lambda a, x: a + x)
        return F.transform(means, lambda x: x / total).alias(f"usual_{name}")

    return profiles.groupBy("language").agg(usual("characters", 10),
                                            usual("words", len(_WORD_BINS) + 1))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and the verdict for each document.

    Returns doc_id, the counts of ``text_profile``, base_failed (too short or too
    repetitive), character_distance, word_distance and kept. Words are separated by
    ASCII white space. Null and empty texts have no words and fail. Documents
    without a language form a language of their own. Languages whose documents all
    fail the simple rules have no reference; nothing is left there to compare.
    Repeated rows are judged alike; other columns are not read.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    found = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("language"),
                               profile("text").alias("profile"))
                   .select("doc_id", "language", "profile.*").withColumn("base_failed", failed),
                   "quality-profiles")
    usual = language_references(found.where("not base_failed"))
    judged = found.where("not base_failed").join(usual, "language").select(
        "doc_id", *_COUNTS, "base_failed",
        distance("characters", "usual_characters").alias("character_distance"),
        distance("words", "usual_words").alias("word_distance"))
    near = ((F.col("character_distance") <= MAX_CHARACTER_DISTANCE)
            & (F.col("word_distance") <= MAX_WORD_DISTANCE))
    return judged.withColumn("kept", near).unionByName(
        found.where("base_failed").select("doc_id", *_COUNTS, "base_failed")
        .withColumn("kept", F.lit(False)), allowMissingColumns=True)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document of the documents table."""
    return judge(read_table(spark, folder, "documents")).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "character_distance", "word_distance")
