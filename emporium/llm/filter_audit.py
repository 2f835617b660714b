"""How text filters interact: what each removes, repeats and costs in every order of application.

Five filters are judged on every document. Four look at the text alone; the fifth drops a
text that a smaller doc_id already has. For that one, texts go into radix tries, which
store shared beginnings once and hold the smallest id at the end of each text. Every task
first merges the copies it reads. The remaining texts are range-partitioned by a prefix,
which is made longer where many texts begin alike, so that a common opening doesn't fill
one partition, and are merged in the tries of their range.

A document's five failures are a mask of five bits. Documents are counted per mask, and
all orders of the filters are then worked out from the few masks, not from documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial
from operator import add
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from emporium.session import stored

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PCT = 65
MAX_CAPITALS_PCT = 5
SYMBOLS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COPY = 1 << FILTERS.index("E")

#: First length of the range key, and how much longer it gets where over this share of all texts begin alike.
PREFIX, LONGER, COMMON = 16, 4, 0.005
#: A task's trie is emptied when it holds this many characters.
TRIE_CHARS = 16_000_000


class TextTrie:
    """Texts with the smallest id of each; an edge holds all characters up to the next fork."""

    def __init__(self) -> None:
        self.root: list = [None, {}]
        self.chars = 0

    def add(self, text: str, number: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node[1].get(text[at])
            if edge is None:
                leaf = [number, {}]
                node[1][text[at]] = (text[at:], leaf)
                self.chars += len(text) - at
                return
            label, below = edge
            if not text.startswith(label, at):
                shared = self._shared(label, text, at)
                fork = [None, {label[shared]: (label[shared:], below)}]
                node[1][text[at]] = (label[:shared], fork)
                label, below = label[:shared], fork
            node, at = below, at + len(label)
        node[0] = number if node[0] is None else min(node[0], number)

    @staticmethod
    def _shared(label: str, text: str, at: int) -> int:
        """Length of the common beginning of ``label`` and ``text[at:]``, which differ."""
        low, high = 1, min(len(label), len(text) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if text.startswith(label[:middle], at):
                low = middle
            else:
                high = middle - 1
        return low

    def ends(self, start: Any, extend: Callable[[Any, str], Any]) -> Iterator[tuple[Any, int]]:
        """Every text once, with its smallest id; ``extend`` adds an edge to what a text is reported as."""
        waiting = [(start, self.root)]
        while waiting:
            before, (number, edges) = waiting.pop()
            if number is not None:
                yield before, number
            waiting.extend((extend(before, label), below) for label, below in edges.values())


def _merged_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies that one task reads, merged; a full trie is handed on and a new one begun."""
    trie = TextTrie()
    for batch in batches:
        for text, number in zip(batch["text"], batch["doc_id"]):
            trie.add(text, number)
            if trie.chars > TRIE_CHARS:
                yield pd.DataFrame(trie.ends("", add), columns=["text", "doc_id"])
                trie = TextTrie()
    yield pd.DataFrame(trie.ends("", add), columns=["text", "doc_id"])


def _first_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trie = TextTrie()
    for batch in batches:
        for text, number in zip(batch["text"], batch["doc_id"]):
            trie.add(text, number)
    found = trie.ends(0, lambda crc, label: zlib.crc32(label.encode(), crc))
    yield pd.DataFrame(found, columns=["crc", "first_id"])


def prefix_length(texts: DataFrame) -> Column:
    """How much of a text its range key takes: more where many texts begin alike. Equal texts get equal lengths.

    Common beginnings are known by hash. There are at most 1 / COMMON of each length, so
    they may reach the Spark driver, however many texts there are.
    """
    enough = max(1, texts.count() * COMMON)
    sizes, length, alike = F.lit(PREFIX), PREFIX, texts.select("text")
    while True:
        beginning = F.xxhash64(F.substring("text", 1, length))
        counted = alike.filter(F.length("text") > length).groupBy(beginning.alias("h")).agg(F.count(F.lit(1)).alias("n"))
        common = [r.h for r in counted.filter(F.col("n") > enough).collect()]
        if not common:
            return sizes
        alike = alike.filter(beginning.isin(common))
        # Whoever begins alike for longer did so for less, so the longest length that holds decides.
        sizes = F.greatest(sizes, F.when(beginning.isin(common), F.lit(length * LONGER)))
        length *= LONGER


def first_copies(docs: DataFrame) -> DataFrame:
    """Per distinct text of ``docs`` (doc_id, text) its smallest id ``first_id`` and the text's ``crc``.

    A NULL text is empty. Rows without an id neither are copies nor have any.
    """
    schema = StructType([StructField("text", StringType()), StructField("doc_id", docs.schema["doc_id"].dataType)])
    named = docs.filter(F.col("doc_id").isNotNull()).select(F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    merged = stored(named.mapInPandas(_merged_texts, schema))
    found = StructType([StructField("crc", LongType()), StructField("first_id", docs.schema["doc_id"].dataType)])
    key = F.substring(F.col("text"), F.lit(1), prefix_length(merged))
    return merged.repartitionByRange(key).mapInPandas(_first_ids, found)


@F.pandas_udf(IntegerType())
def _text_failures(texts: pd.Series) -> pd.Series:
    """Bit i is set if filter i fails, for the four filters that look at the text alone."""
    def failures(text: str) -> int:
        raw = text.encode()
        words = raw.split()
        capitals = len(raw) - len(raw.translate(None, CAPITALS))
        return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PCT * len(words)) << 1
                | (100 * capitals > MAX_CAPITALS_PCT * len(text)) << 2 | (SYMBOLS.search(text) is not None) << 3)

    return pd.Series([failures(t or "") for t in texts], dtype="int32")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) without its text, and a bit mask ``failed`` in the order of FILTERS.

    Equal texts under one repeated id are not copies of each other.
    """
    others = [c for c in docs.columns if c not in ("text", "failed")]
    judged = docs.select(*others, _text_failures("text").alias("_text"), F.crc32(F.coalesce("text", F.lit(""))).alias("_crc"))
    first = first_copies(docs)
    joined = judged.join(first, (F.col("doc_id") == F.col("first_id")) & (F.col("_crc") == F.col("crc")), "left")
    copy = F.when(F.col("doc_id").isNotNull() & F.col("first_id").isNull(), COPY).otherwise(0)
    return joined.select(*others, F.col("_text").bitwiseOR(copy).alias("failed"))


def _steps() -> Column:
    """Every step of every order: the order, the step, its filter's bit and the bits of earlier filters."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            values = {"filter_order": "".join(order), "step": step, "bit": bit, "before": before}
            rows.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
            before |= bit
    return F.array(*rows)


def filter_orders(failed: DataFrame) -> DataFrame:
    """What each step of each order of the filters does, per ``part``.

    ``failed`` has ``part``, the mask ``failed`` and the flags ``good`` and ``toxic``,
    which may be NULL. All counts are documents; ``shapley`` is what the step's filter
    removes, added up over all orders. A part without documents has no rows.
    """
    masks = failed.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # A document that fails k filters is removed first by each of them in 1/k of all orders.
    shares = (F.col("n") * factorial(len(FILTERS)) / F.greatest(F.bit_count("failed"), F.lit(1))).cast("long")
    steps = masks.select("*", shares.alias("share"), F.explode(_steps()).alias("s")).select("*", "s.*")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, value: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        total(fails, "share").alias("shapley"),
    )
