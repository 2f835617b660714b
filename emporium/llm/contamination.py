"""Find passages of benchmark items in training documents, copied, edited or paraphrased.

The rarer half of each item's pairs of neighbouring words, with all that are as rare,
serve as seeds. Rarity is counted over the items, not over the documents, so copies of an item in the corpus don't make
its seeds common, and a word of a document leads to few items however many there are.
Where a document has a seed of an item and enough of its words around it, the item is
aligned with these words by the Smith-Waterman algorithm, which tolerates changed,
added and dropped words, and the alignment's score decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.hashing import word_hashes

#: Score of an equal word, of a changed word, and of a word that one side lacks.
SAME, CHANGED, GAP = 1.0, -0.5, -0.5
#: Seeds of benchmark items sent to the tasks at a time (8 bytes each, and their owners); more go in further passes.
SEEDS_PER_PASS = 2_000_000
#: Least score of a match, unless the whole item is there: fewer words in common are met by chance.
LEAST_SCORE = 4.5
#: Item words that are looked up in a document at a time.
WORDS_AT_ONCE = 1_000_000


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of ``item`` within ``words``: (score, start, end) in ``words``.

    Row by row over the item. Within a row, gaps along ``words`` are resolved by
    a running maximum. The start is found by aligning backwards from the end.
    """

    def best(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
        slope = GAP * np.arange(len(words) + 1)
        above = np.zeros(len(words) + 1)
        score, end = 0.0, 0
        for word in item:
            row = np.maximum(above + GAP, 0)
            row[1:] = np.maximum(row[1:], above[:-1] + np.where(words == word, SAME, CHANGED))
            row = np.maximum.accumulate(row - slope) + slope
            top = int(row.argmax())
            if row[top] > score:
                score, end = float(row[top]), top
            above = row
        return score, end

    score, end = best(item, words)
    back = best(item[::-1], words[:end][::-1])[1]
    return score, end - back, end


def item_words(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The items in blocks of bounded size: item_id, words (hashes)."""

    @F.pandas_udf("array<bigint>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([word_hashes(t or "").view(np.int64) for t in texts], dtype=object)

    items = benchmark.select("item_id", hashed("text").alias("words")).filter(F.size("words") > 0)
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row.item_id, np.array(row.words, np.int64).view(np.uint64)))
        size += len(row.words)
        if size >= SEEDS_PER_PASS:
            yield pd.DataFrame(block, columns=["item_id", "words"])
            block, size = [], 0
    if block:
        yield pd.DataFrame(block, columns=["item_id", "words"])


def _seeds(spelled: np.ndarray, sizes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rare pairs of neighbouring words in the items, sorted: pair, item, position in the item.

    ``spelled`` has the items' words one after another, as numbers under ``base`` - 1.
    The word of a one-word item is paired with ``base`` - 1.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    position = np.arange(len(spelled)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    alone = sizes[owner] == 1
    first = np.flatnonzero(alone | np.append(owner[1:] == owner[:-1], False))
    pairs = spelled[first] * base + np.where(alone, base - 1, np.roll(spelled, -1))[first]
    owner, position = owner[first], position[first]
    _, which, count = np.unique(pairs, return_inverse=True, return_counts=True)
    held = count[which]
    in_item = np.bincount(owner)
    median = held[np.lexsort((held, owner))][np.cumsum(in_item) - in_item + (in_item - 1) // 2]
    rare = np.flatnonzero(held <= median[owner])
    order = rare[np.argsort(pairs[rare], kind="stable")]
    return pairs[order], owner[order], position[order]


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word): where a document holds an item.

    ``score`` is the alignment's score over that of a perfect copy, at least
    ``share``; words are counted from 0, ``end_word`` is exclusive. An item is
    reported once per document, at its best place. Items of six to eight words
    may have one or two words changed, shorter ones count only if whole. Empty items and
    documents match nothing. Rows that repeat a doc_id are searched one by one.
    """
    doc_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc_type}, item_id {item_type}, score double, first_word int, end_word int"

    def found(items: pd.DataFrame) -> DataFrame:
        passages = passage_finder(items, share)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *p) for doc_id, text in zip(batch["doc_id"], batch["text"]) for p in passages(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "end_word"])

        return docs.select("doc_id", "text").mapInPandas(search, schema)

    return reduce(DataFrame.unionByName, map(found, item_words(benchmark)), docs.sparkSession.createDataFrame([], schema))


def without_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in whose text :func:`contaminated_passages` finds no item; a NULL text holds none."""
    for items in item_words(benchmark):
        docs = docs.filter(~_holds_item(passage_finder(items, share))("text"))
    return docs


def _holds_item(passages: Callable[[str | None], Iterator[tuple]]) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        return pd.Series([any(True for _ in passages(t)) for t in texts], dtype=bool)

    return holds


def passage_finder(items: pd.DataFrame, share: float) -> Callable[[str | None], Iterator[tuple]]:
    """A function that yields (item_id, score, first_word, end_word) for every one of ``items`` that a text holds."""
    ids, words = items["item_id"].tolist(), items["words"].tolist()
    sizes = np.array([len(w) for w in words])
    vocabulary, spelled = np.unique(np.concatenate(words), return_inverse=True)
    begins, base = np.cumsum(sizes) - sizes, len(vocabulary) + 1
    pairs, owner, position = _seeds(spelled, sizes, base)
    has_single = bool((sizes == 1).any())
    distinct, begin, count = np.unique(np.append(pairs, base * base), return_index=True, return_counts=True)  # the last is never met

    def shared_words(number: np.ndarray, known: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How many words of each ``item`` stand from ``low`` to ``high`` in a document with these word numbers."""
        stride = len(number) + 1
        places = np.flatnonzero(known)
        places = np.append(np.sort(number[places] * stride + places), np.iinfo(np.int64).max)
        shared = np.zeros(len(item), np.int64)
        for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(np.cumsum(sizes[item]) // WORDS_AT_ONCE)) + 1):
            size = sizes[item[part]]
            first = np.cumsum(size) - size
            word = spelled[np.repeat(begins[item[part]] - first, size) + np.arange(size.sum())] * stride
            following = places[np.searchsorted(places, word + np.repeat(low[part], size))]
            shared[part] = np.add.reduceat(following < word + np.repeat(high[part], size), first, dtype=np.int64)
        return shared

    def passages(text: str | None) -> Iterator[tuple]:
        own = word_hashes(text or "")
        number = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
        known = vocabulary[number] == own
        at = np.flatnonzero(known[1:] & known[:-1])
        found = number[at] * base + number[at + 1]
        if has_single:
            at = np.append(at, np.flatnonzero(known))
            found = np.append(found, number[known] * base + base - 1)
        which = np.minimum(np.searchsorted(distinct, found), len(distinct) - 1)
        same = distinct[which] == found
        at, which = at[same], which[same]
        if not len(at):
            return
        low, hits = begin[which], count[which]
        seed = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        starts = np.repeat(at, hits) - position[seed]  # where the item would begin
        order = np.lexsort((starts, owner[seed]))
        starts, owners = starts[order], owner[seed][order]
        lengths = sizes[owners]
        first = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (starts[1:] - starts[:-1] > lengths[1:] // 2)))
        last = np.append(first[1:], len(starts)) - 1
        owners, lengths = owners[first], lengths[first]
        low_end = np.maximum(0, starts[first] - lengths // 2)
        high_end = np.minimum(len(own), starts[last] + lengths + lengths // 2 + 1)
        enough = shared_words(number, known, owners, low_end, high_end) >= share * lengths  # with fewer, no alignment reaches the share
        best: dict[int, tuple] = {}
        for o, size, low, high in zip(*(x[enough].tolist() for x in (owners, lengths, low_end, high_end))):
            score, start, end = align(words[o], own[low:high])
            if score >= min(size, max(share * size, LEAST_SCORE)) and score / size > best.get(o, (0,))[0]:
                best[o] = (score / size, low + start, low + end)
        for o, place in best.items():
            yield ids[o], *place

    return passages
