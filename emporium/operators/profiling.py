"""Profiling operators: shape, NULL profile, repeated rows, orphan keys.

Each profiles a table in one aggregation pass (or, for repeats, one
aggregation followed by a second over the already-reduced groups), so
profiling several tables is one Spark job of independent branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import exact


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: (table_name, rows)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows"
    )


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: (table_name, n_rows, n_cols, columns)."""
    cols = F.array(*[F.lit(c) for c in df.columns]) if df.columns else F.array().cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_cols"), cols.alias("columns"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column holding NULLs: counts and percentage (2 decimals).

    NaN, empty strings and blank text are values, not NULLs. An empty table
    gives no rows.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_c{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', _c{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("_n", f"stack({len(cols)}, {pairs}) AS (column_name, nulls)")
    return long.filter(F.col("nulls") > 0).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_n").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_cols"),
        "nulls",
        exact.pct("nulls", "_n", 2).alias("null_pct"),
    )


def repeat_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and first-column keys occurring in two or more rows.

    Rows are told apart by 128 bits of hash over every column (NULL equals
    NULL, NaN equals NaN), so only keys and hashes are shuffled, not long texts.
    The groups are then regrouped on the first column. Both steps combine
    map-side, so a group of copies holding a third of the table stays cheap.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    # The hash passes over NULLs; where they stand is hashed too.
    nulls = [c.isNull() for c in cols]
    hashes = [F.xxhash64(F.lit(seed), *cols, *nulls).alias(f"_h{seed}") for seed in (0, 1)]
    groups = df.groupBy(cols[0].alias("_k"), *hashes).agg(F.count(F.lit(1)).alias("_n"))
    per_key = groups.groupBy("_k").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_rows") >= 2)).alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows", "repeated_keys")


def orphan_count(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Child rows with a non-NULL key, and those whose key has no parent row.

    The child is first reduced to one row per key (combined map-side, so a
    hot key costs nothing extra), then left-joined with the parent's
    distinct keys; exact text equality decides a match.
    """
    keys = child.filter(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    parents = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    parents = parents.withColumn("_hit", F.lit(True))
    joined = keys.join(parents, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "orphans")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
