"""Iterative graph operators on a bipartite graph of members and groups.

Products bought in the same order are linked through that order, so the
graph is kept as (group, member) edges: an order with n products adds n
edges, never n² pairs. Each iteration is a few joins and aggregations (a hot
order or product is combined map-side), and its result is checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor costs one
iteration, not the whole computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium import session


def _persisted(df: DataFrame) -> DataFrame:
    return session.stored(df)


def connected_components(edges: DataFrame, group: str, member: str) -> DataFrame:
    """Per member: the smallest member id of its connected component.

    Two members are connected when they share a group, transitively. Labels
    start as the member's own id and only decrease: each round a group takes
    the least label of its members, each member the least label of its
    groups, then follows its label's own label (pointer jumping), which
    shortens long chains. Stops when no label changes.
    """
    e = edges.select(F.col(group).alias("g"), F.col(member).alias("m")).filter(
        F.col("g").isNotNull() & F.col("m").isNotNull()).distinct()
    e = _persisted(e)
    labels = _persisted(e.select("m").distinct().withColumn("label", F.col("m")))
    while True:
        group_label = e.join(labels, "m").groupBy("g").agg(F.min("label").alias("gl"))
        spread = e.join(group_label, "g").groupBy("m").agg(F.min("gl").alias("nl"))
        merged = labels.join(spread, "m").select("m", F.least("label", "nl").alias("label"))
        hop = merged.select(F.col("m").alias("target"), F.col("label").alias("hop"))
        jumped = merged.join(hop, merged["label"] == hop["target"], "left").select(
            "m", F.least("label", F.coalesce("hop", "label")).alias("label"))
        jumped = _persisted(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "m").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select(F.col("m").alias(member), F.col("label").alias("component_id"))


def bipartite_rank(
    edges: DataFrame, group: str, member: str, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """PageRank of members under a walk member → one of its groups → one of its members.

    Ranks sum to 1. Iterates until the total absolute change of ranks falls
    below ``tolerance``. A group with one member leads back to it, so such groups
    are only counted, and a member that has no others keeps its first rank. Each
    round thus works on the groups with several members alone.
    """
    e = edges.select(F.col(group).alias("g"), F.col(member).alias("m")).dropna()
    ends = e.groupBy("g").agg(F.min("m").alias("low"), F.max("m").alias("high"))
    alone = ends.filter("low = high").groupBy(F.col("low").alias("m")).agg(F.count(F.lit(1)).alias("alone"))
    shared = _persisted(e.join(ends.filter("low < high").select("g"), "g", "left_semi").distinct())
    met = shared.groupBy("m").agg(F.count(F.lit(1)).alias("met"))
    degree = F.coalesce("alone", F.lit(0)) + F.coalesce("met", F.lit(0))
    members = _persisted(alone.join(met, "m", "full").select(
        "m", degree.alias("dm"), (F.coalesce("alone", F.lit(0)) / degree).alias("back"), F.col("met").isNotNull().alias("linked")))
    n = members.count()
    if not n:
        return members.select(F.col("m").alias(member), F.lit(0.0).alias("rank"))
    linked = members.filter("linked")
    deg_g = shared.groupBy("g").agg(F.count(F.lit(1)).alias("dg"))
    links = _persisted(shared.join(linked.select("m", "dm"), "m").join(deg_g, "g"))
    ranks = linked.select("m", "back", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    while True:
        to_groups = links.join(ranks, "m").groupBy("g").agg(F.sum(F.col("rank") / F.col("dm")).alias("gr"))
        visits = links.join(to_groups, "g").groupBy("m").agg(F.sum(F.col("gr") / F.col("dg")).alias("s"))
        rank = F.lit(base) + F.lit(damping) * (F.col("s") + F.col("rank") * F.col("back"))
        turned = _persisted(visits.join(ranks, "m").select("m", "back", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")))
        delta = turned.agg(F.sum("change")).first()[0]
        ranks = turned.drop("change")
        if delta is None or delta < tolerance:
            found = members.select("m").join(ranks, "m", "left")
            return found.select(F.col("m").alias(member), F.coalesce("rank", F.lit(1.0 / n)).alias("rank"))
