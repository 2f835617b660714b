"""Tell prose from junk without labelled data.

Overlapping heuristics vote on every document or abstain. Expectation-
maximisation estimates from their agreements alone how reliable each one is,
which gives every pattern of votes a probability of being good text. These
probabilities then train a linear scorer on hashed features of the text, which
also judges documents on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType

from emporium.llm.hashing import WHITE, mix, range_hashes, shingle_hashes, word_spans
from emporium.llm.sampling import chosen
from emporium.session import materialize

FEATURES = 512
#: Documents on which the linear scorer is fitted, chosen by a hash of their text.
TRAINING_DOCUMENTS = 8_000

#: Kinds of bytes: letters, capitals, digits, white space; every other ASCII character is a kind of its own.
KIND = np.zeros(256, np.int64)
KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = np.arange(5, 37)
KIND[[*range(97, 123), *range(128, 256)]] = 1
KIND[65:91] = 2
KIND[48:58] = 3
KIND[WHITE] = 4
KINDS = 37
#: The feature of every run of one to three kinds.
SLOTS = [(mix(np.arange(KINDS**n, dtype=np.uint64) + np.uint64(n << 32)) % np.uint64(FEATURES - 8)).astype(np.int64) for n in (1, 2, 3)]
SYMBOLS = ~np.isin(np.arange(256), [ord(c) for c in ".,;:'\"-?!()"]) & ((KIND > 4) | (KIND == 0))


class Traits:
    """What the heuristics and the scorer look at, computed once per text."""

    def __init__(self, text: str | None):
        lower, starts, ends = word_spans(text or "")
        words = range_hashes(lower, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        self.raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        self.size = len(self.raw)
        self.seen = np.bincount(self.raw, minlength=256)
        self.word_lengths = ends - starts
        self.said_twice = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
        runs = np.sort(shingle_hashes(words, 3))
        #: Share of three-word runs that stood in the text before.
        self.repeated_phrases = float((runs[1:] == runs[:-1]).sum() / len(runs)) if len(runs) else 0.0

    def share(self, kinds: np.ndarray | int) -> float:
        return float(self.seen[kinds].sum() / max(1, self.size))


def objects(value: float, limit: float) -> str:
    return "-" if value >= limit else "0"


def approves(count: int, total: int, low: float, high: float) -> str:
    """A share as of a text fifty characters longer, so that a short sentence isn't judged by its one full stop."""
    return "+" if low <= (count + 1) / (total + 50) <= high else "0"


#: Each heuristic objects (-), approves (+) or abstains (0).
LABELLERS: dict[str, Callable[[Traits], str]] = {
    "word said twice": lambda t: objects(t.said_twice, 0.1),
    "phrase repeated": lambda t: objects(t.repeated_phrases, 0.4),
    "symbols": lambda t: objects(t.share(SYMBOLS), 0.04),
    "symbol variety": lambda t: objects((t.seen[SYMBOLS] > 0).sum() * t.share(SYMBOLS), 0.1),
    "shouting": lambda t: objects(t.share(KIND == 2) / max(1e-9, t.share((KIND == 1) | (KIND == 2))), 0.5),
    "exclamation": lambda t: objects(t.share(ord("!")), 0.02),
    "lone characters": lambda t: objects(float((t.word_lengths == 1).mean()) if len(t.word_lengths) else 0.0, 0.3),
    "long words": lambda t: objects(float(t.word_lengths.mean()) if len(t.word_lengths) else 0.0, 15),
    "sentences": lambda t: approves(t.seen[ord(".")], t.size, 0.002, 0.05),
    "capitals": lambda t: approves(t.seen[KIND == 2].sum(), t.size, 0.003, 0.1),
}


@F.pandas_udf(StringType())
def votes(texts: pd.Series) -> pd.Series:
    """One character per labeller: +, - or 0."""
    return pd.Series(["".join(f(t) for f in LABELLERS.values()) for t in map(Traits, texts)], dtype=object)


def posteriors(patterns: pd.DataFrame, rounds: int = 100) -> pd.Series:
    """Probability of good text for each pattern of votes (columns ``votes`` and ``n``).

    Expectation-maximisation of a two-class model in which the labellers vote
    independently given the class; at the start, any objection counts as junk.
    """
    cast = np.array([[("-0+").index(v) for v in p] for p in patterns["votes"]])
    n = patterns["n"].to_numpy(float)
    one_hot = np.eye(3)[cast]
    good = np.where((cast == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        log_odds = np.log((n @ good + 1) / (n @ (1 - good) + 1))
        for share, sign in ((good, 1), (1 - good, -1)):
            seen = np.einsum("p,pjv->jv", n * share, one_hot) + 0.5
            log_odds = log_odds + sign * np.log(seen / seen.sum(axis=1, keepdims=True))[np.arange(cast.shape[1]), cast].sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return pd.Series(good, patterns["votes"])


def hashed_features(text: str | None) -> np.ndarray:
    """Frequencies of one to three neighbouring kinds of bytes and of repeated words, hashed into a fixed width."""
    t = Traits(text)
    vector = np.zeros(FEATURES, np.float32)
    kinds = KIND[t.raw]
    run = np.zeros(t.size, np.int64)
    for width, slots in enumerate(SLOTS, 1):
        run = run[: t.size - width + 1] * KINDS + kinds[width - 1 :]
        vector += np.bincount(slots[run], minlength=FEATURES) / (t.size + 50)
    vector[FEATURES - 8 : FEATURES - 6] = t.said_twice, t.repeated_phrases
    return np.sqrt(vector)


@F.pandas_udf(ArrayType(FloatType()))
def features(texts: pd.Series) -> pd.Series:
    return pd.Series([hashed_features(t) for t in texts], dtype=object)


def fit_scorer(docs: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and intercept of the linear scorer, learned from the texts of ``docs`` alone.

    All documents vote; only the counts of the vote patterns (at most 3 to the
    number of labellers) reach the driver.
    """
    patterns = docs.select(votes("text").alias("votes")).groupBy("votes").agg(F.count("*").alias("n")).toPandas()
    if not len(patterns):
        return np.zeros(FEATURES), 0.0
    good = posteriors(patterns)
    sample = docs.filter(chosen(docs, min(1.0, TRAINING_DOCUMENTS / patterns["n"].sum())))
    belief = F.create_map(*[F.lit(x) for p in good.items() for x in (p[0], float(p[1]))])[votes("text")]
    sample = materialize(sample.select(features("text").alias("f"), belief.alias("good")))
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    rows = sample.select(array_to_vector("f").alias("features"), both.alias("l")).select("features", "l.*").filter("weight > 0.0001")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(rows)
    return model.coefficients.toArray(), float(model.intercept)


def quality_score(text: Column, scorer: tuple[np.ndarray, float]) -> Column:
    """Probability from 0 to 1 that a text is prose rather than junk; an empty or NULL text gets 0."""
    weights, intercept = scorer

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(1 / (1 + np.exp(-(hashed_features(t) @ weights + intercept)))) if t and t.strip() else 0.0 for t in texts])

    return score(text)
