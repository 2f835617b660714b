"""Score text for insults with a support vector machine on a subsequence string kernel.

Two words are alike if they share runs of four characters, also with a few
characters in between, so ``idixot`` and ``i-d-i-o-t`` stay close to ``idiot``;
longer runs in common make them more alike.
The kernel matrix is approximated from landmark words (Nyström's method). As
this kernel has an explicit, if large, feature space, the trained machine folds
into one weight per feature, and scoring a word is a handful of lookups.

A document is judged by its three worst words. In text without spaces, words are
what stands between other signs, and overlapping pieces of the letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.hashing import mix
from emporium.llm.sampling import chosen
from emporium.session import stored

#: Places of the further characters of a subsequence: four with up to two in between, or five to eight in a row.
PATTERNS = [(a, b, c) for a in (1, 2, 3) for b in range(a + 1, a + 4) for c in range(b + 1, b + 4) if c <= 5]
PATTERNS += [tuple(range(1, n)) for n in (5, 6, 7, 8)]
DECAY = 0.85
FEATURE_BITS = 20
FACTORS = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
LANDMARKS = 240
#: Labelled documents of each class that are read for training, and words on which the machine is trained.
TRAINING_DOCUMENTS, TRAINING_WORDS = 3_000, 8_000
REMEMBERED_WORDS = 200_000
#: Longer words are cut into pieces of so many letters; a piece starts every STEP letters, so a word of up to 13 letters is whole in one.
LONGEST_WORD, PIECE, STEP = 50, 16, 4
SPELLED_OUT = re.compile(r"(?<!\w)(?:[^\W\d_][ .*_-]){3,}[^\W\d_](?!\w)")
NOT_LETTERS = re.compile(r"[\W\d_]+")


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    curve: list[float]


def pieces(word: str) -> list[str]:
    """``word``, or if it is longer than LONGEST_WORD, its runs of letters and overlapping pieces of all its letters."""
    if len(word) <= LONGEST_WORD:
        return [word]
    letters = NOT_LETTERS.sub("", word)
    runs = [run for run in NOT_LETTERS.split(word) if 0 < len(run) <= LONGEST_WORD]
    return runs + [letters[i : i + PIECE] for i in range(0, max(1, len(letters) - PIECE + STEP), STEP)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of the patterns: word, feature, value; each word's squared values add up to 1."""
    marked = ["^" + NOT_LETTERS.sub("", w) + "$" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    found = []
    for places in PATTERNS:
        count = max(0, len(codes) - places[-1])
        inside = np.flatnonzero(word[:count] == word[places[-1] :])
        key = codes[inside] * FACTORS[0]
        for place, factor in zip(places, FACTORS[1:]):
            key = key + codes[inside + place] * factor
        feature = (mix(key) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        found.append((word[inside], feature, np.full(len(inside), DECAY ** (places[-1] - len(places)))))
    word, feature, value = (np.concatenate(x) for x in zip(*found))
    size = np.sqrt(np.bincount(word, value**2, len(words)))
    return word, feature, value / size[word]


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """[word, landmark] similarities."""
    mark, feature, value = subsequences(landmarks)
    known, row = np.unique(feature, return_inverse=True)
    table = np.zeros((len(known) + 1, len(landmarks)))
    np.add.at(table, (row, mark), value)
    out = np.zeros((len(words), len(landmarks)))
    for i in range(0, len(words), 500):
        word, feature, value = subsequences(words[i : i + 500])
        at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
        hit = np.flatnonzero(known[at] == feature)
        np.add.at(out, i + word[hit], value[hit, None] * table[at[hit]])
    return out


def train_words(words: list[str], toxic: np.ndarray, importance: np.ndarray) -> tuple[np.ndarray, float]:
    """Feature weights and bias of a machine that tells toxic words from others.

    A squared-hinge support vector machine on the Nyström features, solved by
    Newton steps. Landmarks are the most important words of either class.
    """
    order = np.argsort(-importance, kind="stable")
    chosen = np.concatenate([order[toxic[order] == side][: LANDMARKS // 2] for side in (True, False)])
    landmarks = [words[i] for i in chosen]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    x = np.column_stack([_kernel(words, landmarks) @ whiten, np.ones(len(words))])
    y = np.where(toxic, 1.0, -1.0)
    weight = importance / np.where(toxic, importance[toxic].sum(), importance[~toxic].sum()) * len(words)
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    for _ in range(30):
        near = y * (x @ w) < 1
        a = x[near] * weight[near, None]
        step = np.linalg.solve(ridge + a.T @ x[near], a.T @ y[near])
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    mark, feature, value = subsequences(landmarks)
    return np.bincount(feature, value * (whiten @ w[:-1])[mark], 1 << FEATURE_BITS).astype(np.float32), float(w[-1])


def _word_scores(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    word, feature, value = subsequences(words)
    return np.bincount(word, value * weights[feature], len(words)) + bias


def distinct_words(text: str | None) -> set[str]:
    """The words to be scored; long ones are cut into pieces."""
    lower = (text or "").lower()
    words = {*lower.split(), *SPELLED_OUT.findall(lower)}
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = {piece for word in words for piece in pieces(word)}
    return words


def worst_words(text: Column, weights: np.ndarray, bias: float) -> Column:
    """The three highest scores of the text's distinct words, ascending, and how many words stood a chance (log).

    A text of fewer words repeats its worst one; a text without any scores as the empty word.
    """

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        empty = float(_word_scores([""], weights, bias)[0])
        known: dict[str, float] = {}
        for texts in batches:
            rows = []
            # A few texts at a time: their words take many times the room of the texts.
            for i in range(0, len(texts), 500):
                split = list(map(distinct_words, texts.iloc[i : i + 500]))
                if len(known) > REMEMBERED_WORDS:
                    known = {}
                new = list(set().union(*split).difference(known))
                for j in range(0, len(new), 5_000):
                    part = new[j : j + 5_000]
                    known.update(zip(part, _word_scores(part, weights, bias).tolist()))
                for words in split:
                    top = sorted([known[w] for w in words] or [empty])[-3:]
                    rows.append([top[-1]] * (3 - len(top)) + top + [float(np.log1p(len(words)))])
            yield pd.Series(rows)

    return score(text)


def training_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """As many labelled documents (text, toxic) as training takes, stored.

    They are chosen among the labels (doc_id, toxic), so only their texts are
    fetched, and at most about twice ``TRAINING_DOCUMENTS`` ids go to the documents.
    """
    labels = labels.select("doc_id", "toxic").dropna()
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, TRAINING_DOCUMENTS / sizes.get(1, 1)).otherwise(TRAINING_DOCUMENTS / sizes.get(0, 1))
    wanted = labels.filter(chosen(labels, share))
    return stored(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id"))


def fit_toxicity(labelled: DataFrame) -> Model | None:
    """A model from documents with ``text`` and ``toxic`` (0 or 1); None without examples of both.

    Only documents are labelled, so the words that betray the toxic ones are
    looked for first. A word counts once per document, and documents in which it
    follows the same word count as one: neither a document's own vocabulary nor
    its copies weigh much, while insults turn up in ever new places.
    """
    rows = labelled.dropna(subset=["text", "toxic"])
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return None
    share = F.when(F.col("toxic") == 1, min(1.0, TRAINING_DOCUMENTS / sizes[1])).otherwise(min(1.0, TRAINING_DOCUMENTS / sizes[0]))
    sample = rows.filter(chosen(rows, share)).select("text", "toxic")

    other = r"[^\p{L}]+"
    cut = lambda w: F.transform(F.sequence(F.lit(1), F.length(w) - PIECE + STEP, F.lit(STEP)), lambda i: F.substring(w, i, PIECE))
    long = lambda w: F.length(w) > LONGEST_WORD
    tokens = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.when(long(w), F.split(w, other)).otherwise(F.array(F.regexp_replace(w, other, ""))))
    tokens = F.flatten(F.transform(F.flatten(tokens), lambda w: F.when(long(w), cut(w)).otherwise(F.array(w))))
    after = F.zip_with(tokens, F.concat(F.array(F.lit("")), tokens), lambda word, before: F.struct(word.alias("word"), before.alias("before")))
    seen = sample.select(F.xxhash64("text").alias("document"), "toxic", F.explode(after).alias("p")).select("document", "toxic", "p.*")
    once = seen.filter("word != ''").groupBy("document", "toxic", "word").agg(F.min("before").alias("before"))
    places = once.select("toxic", "word", "before").distinct()
    counts = places.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    total = counts.agg(F.sum("bad"), F.sum("good")).first()
    documents = min(sizes[1], TRAINING_DOCUMENTS)
    odds = (F.col("bad") / total[0]) / ((F.col("good") + 0.5) / total[1])
    judged = counts.withColumn("odds", odds).withColumn("toxic", (F.col("bad") >= max(4, 0.015 * documents)) & (odds > 15)).withColumn("importance", F.log1p(F.greatest("bad", "good")))
    judged = judged.filter("toxic or bad < 4 or odds < 3")  # the others might be either
    # The most frequent words of each class, then words in an order of chance.
    mixed = Window.partitionBy("toxic").orderBy(F.desc("importance"), F.xxhash64("word"))
    words = judged.withColumn("rank", F.row_number().over(mixed)).filter(F.col("rank") <= TRAINING_WORDS).toPandas()
    if words["toxic"].nunique() < 2:
        return None
    weights, bias = train_words(words["word"].tolist(), words["toxic"].to_numpy(bool), words["importance"].to_numpy(float))

    scored = sample.select("toxic", worst_words(F.col("text"), weights, bias).alias("scores")).toPandas()
    return Model(weights, bias, _calibrate(np.array(scored["scores"].tolist()), scored["toxic"].to_numpy(float)))


def _calibrate(scores: np.ndarray, toxic: np.ndarray) -> list[float]:
    """A logistic curve from scores to probabilities (Platt's method), both classes weighing alike; the constant is last."""
    x = np.column_stack([scores, np.ones(len(scores))])
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    w, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (toxic - p)) - ridge @ w)
    return w.tolist()


def toxicity(text: Column, model: Model | None) -> Column:
    """Probability from 0 to 1 that a text is toxic; 0 without a model."""
    if model is None:
        return F.lit(0.0)
    *slopes, constant = map(F.lit, model.curve)
    total = F.aggregate(F.zip_with(worst_words(text, model.weights, model.bias), F.array(*slopes), lambda s, w: s * w), constant, lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))
