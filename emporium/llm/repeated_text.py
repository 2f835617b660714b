"""Remove every passage of 100 bytes or more that also stands earlier in the corpus.

The full suffix array of a large corpus is out of reach, and most of it would
be thrown away: nearly all of a corpus never repeats. So strings are first
narrowed down by anchors. Each string of 100 bytes has an anchor, the 32 bytes
in it with the smallest hash; equal strings have equal anchors. The strings that
share an anchor in a document form one stretch of text.

* An anchor that occurs once in the corpus rules out all its strings.
* Stretches that are equal as a whole repeat the earliest one.
* Stretches around one anchor that differ are suffix-sorted, and the repeated
  strings in them are read off the merged transforms (see ``suffixes``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.hashing import range_hashes, window_hashes
from emporium.llm.suffixes import repeats
from emporium.session import job_folder

LENGTH, ANCHOR_BYTES = 100, 32
HALF = np.uint64(32)
#: Text that is suffix-sorted at a time.
BATCH_BYTES = 150_000
#: Anchors with more differing stretches are not gathered in one task; their strings are compared by hash.
GATHERED_STRETCHES = 5_000
STRETCH = ("start", "stop", "anchor", "stretch")


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def stretches(raw: np.ndarray) -> dict[str, np.ndarray]:
    """One entry per anchor: ``start`` and ``stop`` of its stretch, and hashes of the anchor and the stretch."""
    if len(raw) < LENGTH:
        return dict.fromkeys(STRETCH, np.zeros(0, np.int64))
    hashes = window_hashes(raw, ANCHOR_BYTES)
    # Half of each hash, and its place: the smallest of these numbers names the leftmost smallest hash.
    least = hashes >> HALF << HALF | np.arange(len(hashes), dtype=np.uint64)
    reach, wanted = 1, LENGTH - ANCHOR_BYTES + 1
    while reach < wanted:  # the smallest of the next 2, 4, 8 ... numbers
        step = min(reach, wanted - reach)
        least = np.minimum(least[step:], least[:-step])
        reach += step
    where = (least & np.uint64(2**32 - 1)).astype(np.int64)
    start = np.flatnonzero(np.append(True, where[1:] != where[:-1]))
    stop = np.append(start[1:], len(where)) - 1 + LENGTH
    whole = range_hashes(raw, start, stop)
    return dict(zip(STRETCH, (start, stop, hashes[where[start]].view(np.int64), whole.view(np.int64))))


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` from a table in the shared folder; its columns take half the room of a checkpoint."""
    path = job_folder(rows.sparkSession, "repeated_text")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _all_stretches(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(text_bytes(text)) for text in batch["text"]]
            columns = {name: np.concatenate([f[name] for f in found]) for name in STRETCH}
            yield pd.DataFrame(columns | {"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f["start"]) for f in found])})

    return docs.mapInPandas(find, "start int, stop int, anchor bigint, stretch bigint, doc_id bigint")


def _strings_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(anchor, doc_id, start, value): the bytes of each wanted stretch."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw = text_bytes(text).tobytes()
                rows += [(s["anchor"], doc_id, s["start"], raw[s["start"] : s["stop"]]) for s in spans]
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "value"])

    spans = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("spans"))
    return docs.join(spans, "doc_id").mapInPandas(cut, "anchor bigint, doc_id bigint, start int, value binary")


def _sorted_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated strings among stretches that come anchor by anchor, in order of doc_id and start."""

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        text, offset = repeats(rows["value"].tolist(), LENGTH)
        order = np.lexsort((offset, text))
        text, offset = text[order], offset[order]
        new = np.append(True, (text[1:] != text[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(text)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(text))[: len(first)] - 1
        start = rows["start"].to_numpy()[text[first]]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[text[first]], "start": start + offset[first], "stop": start + offset[last] + LENGTH})

    kept = pd.DataFrame()
    for batch in batches:
        kept = pd.concat([kept, batch], ignore_index=True)
        while kept["value"].map(len).sum() > BATCH_BYTES:
            enough = int(np.searchsorted(kept["value"].map(len).cumsum(), BATCH_BYTES))
            borders = np.flatnonzero(kept["anchor"].to_numpy()[1:] != kept["anchor"].to_numpy()[:-1]) + 1
            border = borders[np.searchsorted(borders, enough)] if (borders >= enough).any() else 0
            if not border:
                break
            yield resolve(kept[:border])
            kept = kept[border:].reset_index(drop=True)
    if len(kept):
        yield resolve(kept)


def _by_hash(strings: DataFrame) -> DataFrame:
    """Repeated strings among stretches of very common anchors, one row per string."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["value"].map(len).to_numpy() - LENGTH + 1
            raw = np.frombuffer(b"".join(batch["value"]), np.uint8)
            before = np.cumsum(sizes + LENGTH - 1) - (sizes + LENGTH - 1)
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            start = np.repeat(before, sizes) + offset
            one, two = range_hashes(raw, start, start + LENGTH), range_hashes(raw, start, start + LENGTH - 1)
            at = np.repeat(batch["start"].to_numpy(), sizes) + offset
            yield pd.DataFrame({"one": one.view(np.int64), "two": two.view(np.int64), "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes), "start": at})

    found = strings.mapInPandas(windows, "one bigint, two bigint, doc_id bigint, start int")
    place = F.struct("doc_id", "start")
    earliest = found.groupBy("one", "two").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).filter("n > 1")
    again = found.join(earliest, ["one", "two"]).filter(place != F.col("earliest"))
    return again.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop): byte ranges covered by strings that start earlier; ranges may overlap."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    every = _all_stretches(docs)
    shared = every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
    shared = shared.filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ"))
    repeated = _written(every.join(shared, "anchor"))

    place = F.struct("doc_id", "start", "stop")
    first = _written(repeated.groupBy("anchor", "stretch").agg(F.min(place).alias("first"), F.first("differ").alias("differ"), F.count("*").alias("n")))
    copies = repeated.join(first.filter("n > 1").select("anchor", "stretch", "first"), ["anchor", "stretch"])
    copies = copies.filter(place != F.col("first")).select("doc_id", "start", "stop")

    differing = first.filter("differ").select("anchor", "first.*")
    sizes = differing.groupBy("anchor").agg((F.count("*") > GATHERED_STRETCHES).alias("common"))
    strings = _strings_of(docs, differing)
    common = strings.join(sizes.filter("common").select("anchor"), "anchor", "left_semi")
    others = strings.join(sizes.filter("not common").select("anchor"), "anchor", "left_semi")
    ranged = others.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    found = ranged.mapInPandas(_sorted_out, "doc_id bigint, start int, stop int")
    return copies.unionByName(found).unionByName(_by_hash(common))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` (array of start, stop; bytes, maximal) and ``kept`` (the remaining bytes).

    Order is by doc_id, which is expected to be unique; rows without one stay
    whole. NULL text counts as empty. Columns of these names are replaced.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
    joined = docs.join(spans, "doc_id", "left")

    @F.pandas_udf("n_bytes bigint, removed array<struct<start:int,stop:int>>, kept binary")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            raw = text_bytes(text)
            depth = np.zeros(len(raw) + 1, np.int64)
            if found is not None and len(found):
                np.add.at(depth, [s["start"] for s in found], 1)
                np.add.at(depth, [s["stop"] for s in found], -1)
            gone = np.cumsum(depth) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)))
            rows.append((len(raw), [{"start": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2])], raw[~gone[:-1]].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])

    cleaned = joined.withColumn("_cleaned", remove("text", "_spans"))
    return cleaned.withColumns({c: F.col(f"_cleaned.{c}") for c in ("n_bytes", "removed", "kept")}).drop("_cleaned", "_spans")
