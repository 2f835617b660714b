"""Groups of near-duplicate documents, by word shingles and tensored MinHash banding.

A document gets 16 collections of 3 minhashes. The keys of the lookup tables
are all 120 pairs of collections, so 48 minhashes do the work of 720. Two
documents of similarity 0.8 agree in no pair with a probability of 0.0002.

Documents that share a key are candidates, and every link is confirmed on the
full shingle sets. At first every set is compared with one other, the most typical
that it shares a key with, which already joins most copies of a text. Then a key's
bucket only matters if it has members of several groups. They are compared with the
bucket's most typical member, then with more leaders in each round, until the bucket
is one group. A pair is passed over if its sets hold too few shingles known from other
groups to reach the similarity: a copy edited so much that it stays apart is mostly
recognised by the words that only it has. A bucket of ten thousand copies thus costs
some ten thousand comparisons, and every pair that shares a key is decided.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from emporium.llm.hashing import mix, shingle_hashes, word_hashes
from emporium.session import stored

COLLECTIONS, IN_EACH = 16, 3
#: Members of a bucket that all others are compared with: one at first, then so many times more in each round.
LEADERS = 32
#: Bits of the table that passes over texts before they are shuffled, whatever their number: 16 MB, in blocks of 4 KB.
BITS, BLOCK = 2**27, 2**15
#: Place and field of what a pair of documents is made of, and its column.
PAIR = [(0, "id", "a"), (0, "component", "of_a"), (1, "id", "b"), (1, "component", "of_b")]
#: Odd multipliers: each orders the (already mixed) shingle hashes in another way.
FACTORS = mix(np.arange(1, COLLECTIONS * IN_EACH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words; letters A-Z count as small."""
    return np.unique(shingle_hashes(word_hashes(text or ""), width))


def _collection_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per collection: a hash of its minhashes."""
    product = np.empty_like(shingles)
    least = np.array([np.multiply(shingles, f, out=product).min() for f in FACTORS]).reshape(COLLECTIONS, IN_EACH)
    key = np.arange(COLLECTIONS, dtype=np.uint64)
    for column in least.T:
        key = mix(key ^ column)
    return key.view(np.int64)


SIGNATURE = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("set_key", ArrayType(LongType())),
        StructField("keys", ArrayType(LongType())),
    ]
)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, keys); documents with equal shingle sets have equal set_keys."""

    @F.arrow_udf(SIGNATURE)
    def signature(texts: pa.Array) -> pa.Array:
        sizes, wholes, keys = [], [], []
        for text in texts:  # one at a time: a batch of Python strings takes several times its Arrow bytes
            s = shingle_set(text.as_py(), width)
            sizes.append(len(s))
            wholes.append([int(mix(s).sum().view(np.int64)), int(mix(s ^ FACTORS[0]).sum().view(np.int64))] if len(s) else None)
            keys.append(_collection_keys(s) if len(s) else None)
        numbers = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(wholes, numbers), pa.array(keys, numbers)], SIGNATURE.names)

    return docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*")


def shared_keys(sets: DataFrame) -> DataFrame:
    """``sets`` (id, n_shingles, component, keys) with only the collection keys that also stand in another component.

    ``met`` counts how often these keys occur: among edited copies of one text
    it is highest for the text itself. Two sets only share a table key where two
    of their collections agree, so sets with fewer than two such keys are left out.
    """
    single = sets.select("id", "n_shingles", "component", F.explode("keys").alias("key"))
    ends = [F.min("component").alias("low"), F.max("component").alias("high")]
    met = single.groupBy("key").agg(F.count("*").alias("n"), *ends).filter("low < high")
    held = single.join(met.select("key", "n"), "key").groupBy("id", "n_shingles", "component")
    return held.agg(F.sort_array(F.collect_list("key")).alias("keys"), F.sum("n").alias("met")).filter(F.size("keys") > 1)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``.

    A table of bits, one for every hash of an id, first passes over nearly all
    other rows where they stand, so their texts aren't shuffled. With over a
    hundred million ids it lets more and more rows through; the join decides.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    block, place = F.floor(slot / BLOCK).alias("_block"), slot % BLOCK
    set_bits = ids.select(block, place.alias("_place")).distinct().repartition("_block")
    bits = F.broadcast(set_bits.groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = docs.withColumn("_block", block).join(bits, "_block").filter(F.getbit(byte, (place % 8).cast("int")) == 1)
    # Spark would move a semi join below the one with the bits, and shuffle every text.
    return likely.select(docs.columns).join(ids.distinct(), "doc_id")


def hub_pairs(held: DataFrame) -> DataFrame:
    """(a, b): every set with the most typical set that it shares a table key with.

    A collection key names its most typical set. Two keys of a set that name the
    same one are a pair of collections that both have, hence a table key.
    """
    single = held.select("id", "met", F.explode("keys").alias("key"))
    hubs = single.groupBy("key").agg(F.max(F.struct("met", "id")).alias("hub"))
    named = single.join(hubs, "key").groupBy("id", "hub").agg(F.count("*").alias("n")).filter("n > 1 AND id != hub.id")
    return named.groupBy("id").agg(F.max("hub").alias("hub")).select(F.col("id").alias("a"), F.col("hub.id").alias("b"))


def shared_buckets(held: DataFrame) -> DataFrame:
    """(bucket, id, n_shingles, met, component) for every table key with sets of several components."""
    size = F.size("keys")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), size - 1),
            lambda i: F.transform(F.slice("keys", i + 1, size), lambda other: F.xxhash64(F.element_at("keys", i), other)),
        )
    )
    rows = stored(held.select("id", "n_shingles", "met", "component", F.explode(pairs).alias("bucket")))
    # Near-identical sets meet in most of their keys; of buckets with the same members, one is enough.
    digests = [F.sum(F.xxhash64("id", F.lit(i)).cast("decimal(20)")).alias(f"digest_{i}") for i in (0, 1)]
    ends = [F.min("component").alias("low"), F.max("component").alias("high")]
    full = rows.groupBy("bucket").agg(F.count("*").alias("n"), *ends, *digests).filter("low < high")
    full = full.groupBy("n", "digest_0", "digest_1").agg(F.min("bucket").alias("bucket"))
    return rows.join(full.select("bucket"), "bucket", "left_semi")


def confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` of their union in common."""
    one = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    two = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(one, "a").join(two, "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select(pairs.columns)


def with_shared(rows: DataFrame, shingles: DataFrame) -> DataFrame:
    """``rows`` with ``shared``: how many of the set's shingles also stand in sets of other components.

    A later link joins two components, so its common shingles are among these.
    Sets without any are left out.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = rows.select("id", "component").distinct().join(shingles, "id").repartition(tasks, "id")  # a small table grows here
    held = sets.select("id", "component", F.explode("shingles").alias("shingle"))
    spread = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    shared = held.join(spread, "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("shared"))
    return rows.drop("shared").join(shared, "id")


def merged_components(links: DataFrame) -> DataFrame:
    """(component, low): for every end of the links (a, b), the smallest id it is connected to.

    Every round, an id takes the least label among its own, its neighbours' and
    that of the id its label names, which shortens long chains.
    """
    ends = links.select(F.col("a").alias("component"), F.col("b").alias("other"))
    edges = stored(ends.unionByName(links.select(F.col("b").alias("component"), F.col("a").alias("other"))))
    labels = stored(edges.groupBy("component").agg(F.min("other").alias("low")).withColumn("low", F.least("component", "low")))
    while True:
        known = labels.select(F.col("component").alias("other"), F.col("low").alias("seen"))
        seen = edges.join(known, "other").groupBy("component").agg(F.min("seen").alias("seen"))
        lower = labels.join(seen, "component").select("component", F.col("low").alias("old"), F.least("low", "seen").alias("other"))
        hopped = lower.join(known, "other").select("component", F.least("other", "seen").alias("low"), "old")
        turned = stored(hopped.select("component", "low", (F.col("low") < F.col("old")).alias("changed")))
        labels = turned.select("component", "low")
        if turned.filter("changed").isEmpty():
            return labels


def mixed_buckets(rows: DataFrame) -> DataFrame:
    """The rows of buckets with members of several components, with the size of the ``smallest`` member."""
    buckets = rows.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("n_shingles").alias("smallest")
    )
    return rows.drop("smallest").join(buckets.filter("low < high").select("bucket", "smallest"), "bucket")


def renamed(members: DataFrame, merges: DataFrame) -> DataFrame:
    """``members`` with every ``component`` replaced by the one it was merged into."""
    return members.join(merges, "component", "left").withColumn("component", F.coalesce("low", "component")).drop("low")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when 100 * |intersection| >= percent * |union| of their
    shingle sets; ``component_id`` is the smallest doc_id reachable by links.
    Documents without words (NULL, empty or blank text) are linked with nothing.
    ``doc_id`` is expected to be unique; rows that repeat one appear as often.
    """
    signed = stored(signatures(docs, width))
    filled = signed.filter("n_shingles > 0")
    sets = filled.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    sets = stored(sets.filter(F.col("id").isNotNull()).withColumn("component", F.col("id")))
    held = stored(shared_keys(sets))

    @F.arrow_udf(ArrayType(LongType()))
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), width).view(np.int64) for t in texts], pa.list_(pa.int64()))

    texts = rows_of(docs.select("doc_id", "text"), held.select(F.col("id").alias("doc_id")))
    shingles = stored(texts.select(F.col("doc_id").alias("id"), full_set("text").alias("shingles")))

    named = sets.select("set_key", "component")
    links = stored(confirmed(hub_pairs(held), shingles, percent))
    if not links.isEmpty():
        merges = stored(merged_components(links))
        held, named = renamed(held, merges), renamed(named, merges)
    # What is left to find lies between components; few sets have enough shingles in common with other ones.
    able = stored(with_shared(stored(held), shingles).filter(100 * F.col("shared") >= percent * F.col("n_shingles")))
    rows = stored(shared_buckets(stored(shared_keys(able))).join(able.select("id", "shared"), "id"))

    for turn in count():
        if rows.isEmpty():
            break
        part = F.pmod(F.xxhash64("id"), F.lit(LEADERS**turn))
        leaders = rows.groupBy("bucket", part.alias("part")).agg(F.max(F.struct("met", "id", "n_shingles", "shared", "component")).alias("leader"))
        leaders = stored(leaders.select("bucket", "leader"))
        within_reach = (100 + percent) * F.least("shared", "leader.shared") >= percent * (F.col("n_shingles") + F.col("leader.n_shingles"))
        apart = (F.col("component") != F.col("leader.component")) & within_reach
        ends = F.array_sort(F.array(F.struct("id", "component"), F.struct("leader.id", "leader.component")))
        pairs = rows.join(leaders, "bucket").filter(apart).select(ends.alias("ends")).distinct()
        pairs = pairs.select(*(F.col("ends")[i][f].alias(n) for i, f, n in PAIR))
        found = confirmed(pairs, shingles, percent)
        links = stored(found.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct())
        # Leaders have met their whole bucket; buckets that are one group are done.
        tested = leaders.select("bucket", F.col("leader.id").alias("id"))
        rest = rows.join(tested, ["bucket", "id"], "left_anti")
        if not links.isEmpty():
            merges = merged_components(links)
            rest, named = renamed(rest, merges), renamed(named, merges)
        rest = mixed_buckets(stored(rest.select("bucket", "id", "n_shingles", "met", "component")))
        # The smallest member is the one that asks for the fewest common shingles.
        able = (100 + percent) * F.col("shared") >= percent * (F.col("n_shingles") + F.col("smallest"))
        rows = stored(mixed_buckets(stored(with_shared(stored(rest), shingles).filter(able))))

    named = named.select("set_key", F.col("component").alias("id"))
    grouped = signed.join(named, "set_key", "left")
    component = F.coalesce("id", "doc_id")
    kept = component.eqNullSafe(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))
