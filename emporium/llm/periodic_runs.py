"""Stretches of text that repeat themselves word for word, such as looping output of a model.

A run is a stretch of words that equals itself shifted by its period and that no
neighbouring word extends. Runs are found by dyadic square catching. Words are appended one
after another; whenever a block of 2**k words at a multiple of 2**k is complete, a catcher
starts to watch for the block's next copy, which for periods from 2**k up to twice that is
due within the following 2**k words. A run that repeats three times holds such a block and
its copy. From a caught copy, the words before the two are compared backwards and the
words appended after them forwards, in steps of powers of two; the squares found this way
merge into one run.

All catchers of one size work side by side on arrays, which gives what appending word by
word does. Time and memory grow with n log n for n words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

SHORTEST, REPEATS = 24, 3
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _doubled(names: np.ndarray, size: int) -> np.ndarray:
    """Names of all stretches of ``2 * size`` words from those of ``size`` words."""
    pair = names[:-size] * _LEFT + names[size:]
    pair ^= pair >> np.uint64(32)
    pair *= _RIGHT
    return pair ^ (pair >> np.uint64(29))


def _extended(names: list[np.ndarray], at: np.ndarray, period: np.ndarray, forwards: bool) -> np.ndarray:
    """Move each end of a repetition on while the next words equal those one period away."""
    at = at.copy()
    # The largest step is repeated, each smaller one can be needed once only.
    for level in range(len(names) - 1, -1, -1):
        stretch, size = names[level], 1 << level
        moving = np.arange(len(at))
        while len(moving):
            here = at[moving] if forwards else at[moving] - size
            other = here - period[moving] if forwards else here + period[moving]
            fits = (here < len(stretch)) & (here >= 0)
            moving, here, other = moving[fits], here[fits], other[fits]
            moving = moving[stretch[here] == stretch[other]]
            at[moving] += size if forwards else -size
            if level < len(names) - 1:
                break
    return at


def find_runs(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """All runs of ``shortest`` words and ``repeats`` (3 or more) periods at least, as start, length and smallest period.

    ``words`` holds a 64-bit hash per word. Sorted by start, then period.
    """
    count = len(words)
    found: dict[tuple[int, int], int] = {}
    names = [words]
    while count >= shortest and repeats << len(names) <= count:
        names.append(_doubled(names[-1], 1 << (len(names) - 1)))
    for level, stretch in enumerate(names):
        size = 1 << level
        blocks = len(stretch) // size
        if count < shortest or blocks < 2:
            break
        # Row r + 1 holds the stretches that start 1 to 2 block lengths after block r.
        rows = stretch[: blocks * size].reshape(blocks, size)
        block, offset = np.nonzero(rows[1:] == rows[:-1, :1])
        rest = np.flatnonzero(stretch[blocks * size :] == rows[-1, 0])
        start = np.concatenate([block * size, np.full(len(rest), (blocks - 1) * size)])
        period = np.concatenate([offset, rest]) + size
        if not len(start):
            continue
        left = _extended(names, start, period, forwards=False)
        right = _extended(names, start + period + size, period, forwards=True)
        enough = right - left >= np.maximum(shortest, repeats * period)
        # A multiple of the smallest period has the same ends and comes later.
        for p, a, b in sorted(set(zip(period[enough].tolist(), left[enough].tolist(), right[enough].tolist()))):
            found.setdefault((a, b), p)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def collapse(text: str) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words with only the first period of each run, joined by one space."""
    words = text.encode().split()
    runs = find_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


RESULT = StructType([
    StructField("runs", ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]))),
    StructField("collapsed", StringType()),
])


@F.pandas_udf(RESULT)
def _collapsed(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([collapse(t or "") for t in texts], columns=["runs", "collapsed"])


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, sorted) and ``collapsed`` text.

    Words are separated by ASCII white space and compared exactly. NULL and empty texts
    have no runs and collapse to ''. Columns of these names are replaced; each row is
    judged on its own, so ids may repeat or be NULL.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, _collapsed("text").alias("_found")).select(*kept, "_found.*")
