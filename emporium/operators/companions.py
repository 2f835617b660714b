"""The values that most often stand in the same groups, such as products in orders.

Small groups are counted by their pairs, which costs a row at most ``large`` pairs.
A large group would cost its square. Members of large groups are therefore sorted
into classes, a class holding all members of exactly the same large groups. Two
classes share a fixed number of large groups, which is counted once per pair of
classes; one giant order makes one class. Only the first few members of a class can
be among anyone's best companions through large groups alone, so nothing is lost.
Where large groups overlap so much that classes become small, the work approaches
that of counting every pair, which the exact answer then needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _first(df: DataFrame, by: str, k: int, *order: str) -> DataFrame:
    """The first ``k`` rows per value of ``by``. Spark cuts to ``k`` before it shuffles, so no value is too hot."""
    columns = [F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in order]
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*columns)))
    return ranked.filter(F.col("rank") <= k)


def top_companions(rows: DataFrame, group: str, value: str, k: int, large: int = 200) -> DataFrame:
    """Per value its ``k`` best companions: ``value``, ``rank``, ``companion`` and the groups ``shared``.

    Repeated rows count once and rows with a NULL in either column are ignored. Ties
    go to the smaller companion. A value that is alone in all its groups gives no row.
    """
    members = rows.select(F.col(group).alias("g"), F.col(value).alias("v")).dropna().distinct()
    sizes = members.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    big = members.join(sizes.filter(F.col("size") > large), "g", "left_semi")
    small = members.join(sizes.filter(F.col("size").between(2, large)), "g", "left_semi")

    lists = small.groupBy("g").agg(F.collect_list("v").alias("all")).select("all", F.explode("all").alias("a"))
    later = lists.select("a", F.explode(F.filter("all", lambda v: v > F.col("a"))).alias("b"))
    counted = later.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("w")),
                                  F.struct(F.col("b").alias("v"), F.col("a").alias("w"))))
    pairs = counted.select("shared", both_ways.alias("p")).select("p.v", "p.w", "shared")

    # A class is known by the number of its large groups and two sums of their hashes.
    hashes = [F.sum(h.cast("decimal(28,0)")) for h in (F.xxhash64("g"), F.xxhash64(F.lit(1), "g"))]
    classes = big.groupBy("v").agg(F.to_json(F.struct(F.count(F.lit(1)), *hashes)).alias("class"))
    placed = big.join(classes, "v").select("g", "class").distinct()
    met = placed.join(placed.withColumnRenamed("class", "other"), "g").groupBy("class", "other").agg(
        F.count(F.lit(1)).alias("met"))

    # One more than k, because a value may find itself among the first.
    heads = _first(classes, "class", k + 1, "v").select(F.col("class").alias("other"), F.col("v").alias("w"))
    offers = _first(met.join(heads, "other"), "class", k + 1, "-met", "w").select("class", "w", "met")
    through_large = classes.join(offers, "class").filter(F.col("v") != F.col("w")).select(
        "v", "w", F.col("met").alias("shared"))

    others = classes.select(F.col("v").alias("w"), F.col("class").alias("other"))
    total = F.col("shared") + F.coalesce("met", F.lit(0))
    through_small = (pairs.join(classes, "v", "left").join(others, "w", "left")
                     .join(met, ["class", "other"], "left").select("v", "w", total.alias("shared")))
    best = through_small.unionByName(through_large).groupBy("v", "w").agg(F.max("shared").alias("shared"))
    return _first(best, "v", k, "-shared", "w").select(
        F.col("v").alias(value), "rank", F.col("w").alias("companion"), "shared")
