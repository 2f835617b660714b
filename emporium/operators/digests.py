"""Order-independent digests: do two tables hold the same rows, group by group?

A row is written out as JSON, which names every field and keeps NULL apart from
empty text, and hashed twice with 64 bits. A group's digest is its row count and
the exact sums of both hashes, so it doesn't depend on the order of rows, counts
repeated rows each time and combines map-side: only one small row per group and
task is shuffled, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def group_digests(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows and digest of every group; columns are compared by name, not by place."""
    text = F.to_json(F.struct(*sorted(df.columns)), _TIMES)
    hashed = df.select(*keys, F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(1), text).alias("_b"))
    return hashed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.struct(*[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("_a", "_b")]).alias("digest"),
    )


def compare_groups(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of either table: ``old_rows``, ``new_rows`` (0 where it is absent) and ``differs``.

    NULL keys form a group like any other. A table without rows has no groups.
    """
    a = group_digests(old, keys).select(*[F.col(k).alias(f"_old_{k}") for k in keys],
                                        F.col("rows").alias("_old_rows"), F.col("digest").alias("_old_digest"))
    b = group_digests(new, keys)
    same_key: Column = F.lit(True)
    for k in keys:
        same_key = same_key & a[f"_old_{k}"].eqNullSafe(b[k])
    joined = a.join(b, same_key, "full_outer")
    return joined.select(
        *[F.when(F.col("rows").isNull(), F.col(f"_old_{k}")).otherwise(F.col(k)).alias(k) for k in keys],
        F.coalesce("_old_rows", F.lit(0)).cast("bigint").alias("old_rows"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("new_rows"),
        (~(F.col("_old_rows").eqNullSafe(F.col("rows")) & F.col("_old_digest").eqNullSafe(F.col("digest")))).alias("differs"),
    )
