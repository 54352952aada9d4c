"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read a clause word by word. One strengthens insults that meet a
target, one adds threats against a target, one weakens what a negation governs and one
what is reported as someone else's words. They are composed into a single machine, and
a document is scored by the weights of its matched clauses. The insults and their
weights are learned from labelled documents: whole words, and word beginnings for words
not seen before. A logistic curve over the clause weights gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import read_table, stored

#: The model is fitted on about this many labelled documents at most, chosen by hash.
FIT_DOCUMENTS = 20_000
STEM_LETTERS = 5
#: Share of toxic documents assumed for a word never seen, and how many documents that counts for.
PRIOR, PRIOR_DOCUMENTS = 0.1, 1.0
#: Words and stems below this log-odds are no insults.
LEAST_WEIGHT = 1.5

# Words of English, German, French and Spanish that give an insult its role in a clause.
CLASSES = {
    "target": "you your u he she they du dich dir ihr sie tu toi vous il elle ils tú usted ellos",
    "negation": "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    "report": "said says told quote quoted called sagte sagt nannte dit disait appelé dijo dice llamó",
    "threat": "kill hurt destroy beat shoot töten schlagen umbringen tuer frapper matar golpear",
}
_CLASS_OF = {w: c for c, words in CLASSES.items() for w in words.split()}
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")

# Each transducer: {(state, class): (next state, factor for an insult, weight added)}.
# A class it doesn't name leaves the state as it is, with factor 1.
TRANSDUCERS = (
    {(0, "target"): (1, 1, 0), (1, "insult"): (1, 1.2, 0)},
    {(0, "threat"): (1, 1, 0), (1, "target"): (0, 1, 0.3)},
    {(0, "negation"): (1, 1, 0), (1, "insult"): (0, 0.8, 0), (1, "target"): (0, 1, 0)},
    {(0, "report"): (1, 1, 0), (1, "insult"): (1, 0.8, 0)},
)


def compose(transducers: tuple[dict, ...]) -> dict:
    """One machine whose states are tuples of the parts' states; factors multiply, weights add."""
    machine = {}
    for state in product((0, 1), repeat=len(transducers)):
        for kind in ("insult", *CLASSES):
            steps = [t.get((s, kind), (s, 1, 0)) for t, s in zip(transducers, state)]
            machine[state, kind] = (tuple(s[0] for s in steps), math.prod(s[1] for s in steps),
                                    sum(s[2] for s in steps))
    return machine


MACHINE = compose(TRANSDUCERS)
START = (0,) * len(TRANSDUCERS)


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Lexicon:
    """Insults by how many toxic and clean documents held them."""

    def __init__(self, words: dict[str, tuple[int, int]], stems: dict[str, tuple[int, int]]):
        self.words, self.stems = words, stems

    @staticmethod
    def log_odds(toxic: int, clean: int) -> float:
        share = (toxic + PRIOR * PRIOR_DOCUMENTS) / (toxic + clean + PRIOR_DOCUMENTS)
        return math.log(share / (1 - share)) - math.log(PRIOR / (1 - PRIOR))

    def weight(self, word: str, own: tuple[int, int] = (0, 0)) -> float:
        """Log-odds of a word; ``own`` is what the scored document itself added to the counts."""
        toxic, clean = self.words.get(word, (0, 0))
        toxic, clean = toxic - own[0], clean - own[1]
        if toxic + clean <= 1:  # hardly known: judged by its beginning
            known = self.stems.get(word[:STEM_LETTERS], (0, 0))
            toxic, clean = known[0] - own[0], known[1] - own[1]
        if toxic < 2:
            return 0.0
        weight = self.log_odds(toxic, clean)
        return weight if weight >= LEAST_WEIGHT else 0.0


def clause_weight(words: list[str], weight_of: Callable[[str], float],
                  largest: dict[str, float] | None = None) -> float:
    """What the composed machine adds up over one clause. ``largest`` collects the most that
    each insult has counted for in a clause."""
    state, total = START, 0.0
    for word in words:
        weight = weight_of(word)
        kind = "insult" if weight else _CLASS_OF.get(word)
        if kind:
            state, factor, added = MACHINE[state, kind]
            total += weight * factor + added
            if weight and largest is not None:
                largest[word] = max(largest.get(word, 0.0), weight * factor)
    return total


def features(text: str | None, lexicon: Lexicon, own: tuple[int, int] = (0, 0)) -> list[float]:
    """The weights of matched clauses, damped: their sum, what the different insults in them
    count for at most, the number of these, and the sum for the length of the text."""
    words = words_of(text or "")
    insults = {w: x for w in set(words)
               if (w in lexicon.words or w[:STEM_LETTERS] in lexicon.stems)
               and (x := lexicon.weight(w, own))}
    weights, largest = [], {}
    if insults or not _CLASS_OF.keys().isdisjoint(words):
        clauses = map(words_of, _CLAUSE.split(text))
        weights = [x for c in clauses if (x := clause_weight(c, lambda w: insults.get(w, 0.0), largest))]
    total = sum(weights)
    return [math.log1p(total), math.log1p(sum(largest.values())), math.log1p(len(largest)),
            math.sqrt(total / (len(words) + 20))]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Coefficients, the intercept last, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        beta = beta + np.linalg.solve(curve, x.T @ (y - p) - ridge @ beta)
    return beta


def fit(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> tuple:
    """(lexicon, coefficients) from labelled documents.

    ``labels`` has doc_id and toxic (0 or 1). Null labels are left out; a document
    with several labels is toxic if one says so. Without both kinds of documents every
    text gets the same low score.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    share = documents / max(1, known.count())
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1 << 30, int(share * (1 << 30)))
    chosen = known.where(drawn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("text", "toxic"), "toxicity-sample")

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def terms(texts: pa.Array) -> pa.Array:
        """Different words, and different beginnings marked with a hyphen."""
        parts = []
        for k in range(0, len(texts), 200):  # a few texts' words at a time as Python objects
            found = (set(words_of(t or "")) for t in texts.slice(k, 200).to_pylist())
            parts.append(pa.array([[*w, *{x[:STEM_LETTERS] + "-" for x in w}] for w in found],
                                  pa.list_(pa.string())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))

    counts = (sample.select("toxic", F.explode(terms("text")).alias("term")).groupBy("term")
              .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")))
    counts = stored(counts, "toxicity-terms")
    stem = F.concat(F.substring("term", 1, STEM_LETTERS), F.lit("-"))
    likely = counts.where("toxic >= 2 and toxic >= 0.25 * clean")
    stems = likely.where("term like '%-'")
    known = counts.where("term not like '%-'").join(
        stems.select(F.col("term").alias("stem")), stem == F.col("stem"), "left_semi")
    rows = likely.unionByName(known).distinct().collect()  # bounded by the sample
    held = {r.term: (r.toxic, r.clean) for r in rows}
    lexicon = Lexicon({t: c for t, c in held.items() if t[-1] != "-"},
                      {t[:-1]: c for t, c in held.items() if t[-1] == "-"})

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def described(texts: pa.Array, toxic: pa.Array) -> pa.Array:
        return pa.array([features(t, lexicon, (y, 1 - y))
                         for t, y in zip(texts.to_pylist(), toxic.to_pylist())],
                        pa.list_(pa.float64()))

    rows = sample.select(described("text", F.col("toxic").cast("int")).alias("x"), "toxic").collect()
    y = np.array([r.toxic for r in rows], float)
    if not 0 < y.sum() < len(y):
        return lexicon, np.array([0, 0, 0, 0, -3.0])
    return lexicon, fit_logistic(np.array([r.x for r in rows]), y)


def toxicity(text: Column, model: tuple) -> Column:
    """The score of a text column, 0 to 1; null counts as an empty text."""
    lexicon, beta = model

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        x = np.array([features(t.as_py(), lexicon) for t in texts]).reshape(-1, len(beta) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30))))

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the fit: a fifth of them, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row (doc_id, held_out, score, predicted) per document. Only documents that
    aren't held out teach the model. Repeated rows stay; other columns are not read."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents that score below one half, with all their columns. The model learns
    from ``labelled``, the documents that the labels are about, or else from ``docs``."""
    model = fit(docs if labelled is None else labelled, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document of the documents table."""
    return score_documents(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "labels"))
