"""Identify languages with unigram models over a fixed vocabulary of word pieces.

Each language has a probability for every piece. A word can be cut into pieces
in many ways; a forward pass over the word adds up the probabilities of all of
them, so no single segmentation has to be chosen. Piece probabilities are
learned by expectation-maximisation from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from emporium.llm.sampling import chosen

#: Runs of letters; longer ones are read in parts.
WORD = re.compile(r"[^\W\d_]{1,40}")
#: Probability of a character that no piece covers, in any language.
UNKNOWN = 1e-7
#: Labelled documents of each language from which the models are learned.
TRAINING_DOCUMENTS = 600
REMEMBERED_WORDS = 400_000


def vocabulary(model_path: str) -> list[str]:
    """The lower-cased pieces of a SentencePiece model that consist of letters; ``▁`` starts a word."""
    m = SentencePieceProcessor(model_file=model_path)
    pieces = {m.id_to_piece(i).lower() for i in range(m.get_piece_size()) if not (m.is_byte(i) or m.is_control(i))}
    return sorted(p for p in pieces if p.lstrip("▁").isalpha() and p.count("▁") <= 1 or p == "▁")


class Segmenter:
    """All pieces in a set of words, and sums over all segmentations."""

    def __init__(self, pieces: list[str]):
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def find(self, words: list[str]) -> None:
        marked = ["▁" + w for w in words]
        self.ends = np.array([len(w) for w in marked])
        rows = [(w, end + 1, piece, end + 1 - size) for w, word in enumerate(marked) for end, (piece, size) in self.automaton.iter(word)]
        found = np.array(rows, np.int64).reshape(-1, 4)
        found = found[np.argsort(found[:, 1], kind="stable")]
        self.word, self.end, self.piece, self.start = found.T
        self.steps = np.searchsorted(self.end, np.arange(self.ends.max() + 2)) if len(words) else np.zeros(2, int)

    def forward(self, p: np.ndarray) -> np.ndarray:
        """[word, position, language]: probability of the word up to the position."""
        a = np.zeros((len(self.ends), len(self.steps) - 1, p.shape[1]))
        a[:, 0] = 1
        for t in range(1, a.shape[1]):
            a[:, t] = a[:, t - 1] * UNKNOWN
            s = slice(self.steps[t], self.steps[t + 1])
            np.add.at(a[:, t], self.word[s], a[self.word[s], self.start[s]] * p[self.piece[s]])
        return a

    def backward(self, p: np.ndarray) -> np.ndarray:
        """[word, position, language]: probability of the rest of the word from the position."""
        b = np.zeros((len(self.ends), len(self.steps) - 1, p.shape[1]))
        b[np.arange(len(self.ends)), self.ends] = 1
        for t in range(b.shape[1] - 1, 0, -1):
            b[:, t - 1] += b[:, t] * UNKNOWN
            s = slice(self.steps[t], self.steps[t + 1])
            np.add.at(b, (self.word[s], self.start[s]), b[self.word[s], t] * p[self.piece[s]])
        return b

    def log_probabilities(self, words: list[str], p: np.ndarray) -> np.ndarray:
        """[word, language]."""
        self.find(words)
        return np.log(self.forward(p)[np.arange(len(words)), self.ends] + 1e-300)


def learn_pieces(words: pd.DataFrame, pieces: list[str], languages: list[str], rounds: int = 4) -> np.ndarray:
    """[piece, language] probabilities from counted words (columns ``lang``, ``word``, ``n``)."""
    p = np.zeros((len(pieces), len(languages)))
    segmenter = Segmenter(pieces)
    for k, language in enumerate(languages):
        own = words[words["lang"] == language]
        n = own["n"].to_numpy(float)
        segmenter.find(own["word"].tolist())
        q = np.full((len(pieces), 1), 1 / len(pieces))
        for _ in range(rounds if len(own) else 0):
            a, b = segmenter.forward(q), segmenter.backward(q)
            whole = a[np.arange(len(own)), segmenter.ends, 0]
            used = a[segmenter.word, segmenter.start, 0] * q[segmenter.piece, 0] * b[segmenter.word, segmenter.end, 0]
            expected = np.bincount(segmenter.piece, n[segmenter.word] * used / whole[segmenter.word], len(pieces))
            q[:, 0] = (expected + 0.01) / (expected + 0.01).sum()
        p[:, k] = q[:, 0]
    return p


def fit_languages(labelled: DataFrame, model_path: str) -> tuple[list[str], list[str], np.ndarray]:
    """Pieces, languages and piece probabilities from documents with ``text`` and ``lang``.

    Rows without either are ignored. About ``TRAINING_DOCUMENTS`` documents per
    language are read, chosen by a hash of their id and text.
    """
    rows = labelled.dropna(subset=["text", "lang"])
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    pieces = vocabulary(model_path)
    if not sizes:
        return pieces, [], np.zeros((len(pieces), 0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAINING_DOCUMENTS / n))])
    sample = rows.filter(chosen(rows, share[F.col("lang")])).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = pd.DataFrame({"lang": batch["lang"], "word": [WORD.findall(t.lower()) for t in batch["text"]]}).explode("word")
            yield words.dropna().groupby(["lang", "word"]).size().reset_index(name="n")

    counted = sample.mapInPandas(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    languages = sorted(sizes)
    return pieces, languages, learn_pieces(counted.toPandas(), pieces, languages)


def language(text: Column, model: tuple[list[str], list[str], np.ndarray]) -> Column:
    """Struct of ``lang`` and ``score``, its probability among the learned languages.

    Text that is NULL or has no letter is ``und`` with score 0.
    """
    pieces, languages, p = model

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(pieces)
        known: dict[str, int] = {}
        scores = np.zeros((0, len(languages)))
        for texts in batches:
            split = [WORD.findall(t.lower()) if t else [] for t in texts]
            if len(known) > REMEMBERED_WORDS:
                known, scores = {}, scores[:0]
            new = list(set().union(*split).difference(known))
            parts = [scores]
            for i in range(0, len(new), 20_000):
                parts.append(segmenter.log_probabilities(new[i : i + 20_000], p))
            scores = np.concatenate(parts)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            rows = []
            for text, words in zip(texts, split):
                if not (languages and text and any(map(str.isalpha, text))):
                    rows.append(("und", 0.0))
                    continue
                total = scores[[known[w] for w in words]].sum(axis=0)
                odds = np.exp(total - total.max())
                rows.append((languages[int(total.argmax())], float(1 / odds.sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return identify(text)
