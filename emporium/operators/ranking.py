"""Positions in sorted order without moving a whole group into one task.

A global window (``Window.orderBy`` with no partition) or Spark's exact
``percentile`` aggregate gathers a whole group in one task. Instead the
distinct values are range-partitioned (a hot group's values spread over many
tasks by value), each task computes running counts of its own slice, and the
per-task totals, one row per (task, group), give every slice its offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from emporium.session import materialize


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _slices(default: int, n: int | None) -> int:
    return max(1, n or default)


def value_positions(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    slices: int | None = None,
) -> DataFrame:
    """Per (groups, value): ``_n`` rows and ``_before``, rows of the group with a smaller value.

    NULL values are left out. Rows with equal values share one output row.
    """
    groups = list(groups)
    spark = df.sparkSession
    # The reduced counts are read twice (range sample, running counts); writing them once avoids recomputing the input plan.
    counts = materialize(df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("_n")))
    parts = _slices(int(spark.conf.get("spark.sql.shuffle.partitions")), slices)
    ordered = (
        counts.repartitionByRange(parts, *[F.col(g).asc_nulls_last() for g in groups], F.col(value))
        .sortWithinPartitions(*[F.col(g).asc_nulls_last() for g in groups], F.col(value))
        .withColumn("_slice", F.spark_partition_id())
    )
    out_schema = StructType(ordered.schema.fields + [StructField("_local", LongType(), False)])
    keys = list(groups)

    def running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by group, so a group may continue into the next
        # batch: carry each group's total forward and add it as an offset.
        carry = pd.DataFrame({**{k: pd.Series(dtype=object) for k in keys}, "_carry": pd.Series(dtype="int64")})
        for pdf in batches:
            if pdf.empty:
                continue
            n = pdf["_n"].astype("int64")
            if keys:
                # Object dtype with None for NULL, whatever dtype a batch was given.
                kdf = pdf[keys].astype(object).where(pdf[keys].notna(), None).assign(_n=n)
                before = kdf.groupby(keys, dropna=False, sort=False)["_n"].cumsum().astype("int64") - n
                offset = kdf[keys].merge(carry, on=keys, how="left")["_carry"].fillna(0).astype("int64")
                totals = kdf.groupby(keys, dropna=False, sort=False)["_n"].sum().rename("_add").reset_index()
                totals[keys] = totals[keys].astype(object).where(totals[keys].notna(), None)
                carry = totals.merge(carry, on=keys, how="outer")
                carry["_carry"] = carry["_carry"].fillna(0).astype("int64") + carry["_add"].fillna(0).astype("int64")
                carry = carry.drop(columns="_add")
            else:
                before = n.cumsum() - n
                offset = pd.Series(int(carry["_carry"].sum()) if len(carry) else 0, index=pdf.index)
                carry = pd.DataFrame({"_carry": [int(offset.iloc[0]) + int(n.sum())]})
            yield pdf.assign(_local=(before.to_numpy() + offset.to_numpy()).astype("int64"))

    # Range bounds are sampled anew whenever the plan runs, so the slices are
    # written once and both branches of the join below read that table.
    local = materialize(ordered.mapInPandas(running, out_schema))
    totals = local.groupBy("_slice", *groups).agg(F.sum("_n").alias("_total"))
    w = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(w), F.lit(0)))
    o = offsets.alias("o")
    joined = local.alias("l").join(
        o, _null_safe(local, offsets, ["_slice", *groups]) if groups else (local["_slice"] == offsets["_slice"]),
        "inner")
    return joined.select(
        *[F.col(f"l.{g}").alias(g) for g in groups], F.col(f"l.{value}").alias(value),
        F.col("l._n").alias("_n"), (F.col("o._offset") + F.col("l._local")).alias("_before"),
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    slices: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation, per group.

    The q-quantile of sorted values v[0..n-1] is v[i] + f * (v[i+1] - v[i])
    with i + f = q * (n - 1). Returns the groups, ``orders`` (n) and one
    double column per entry of ``quantiles``. Each group needs only the two
    values around each target position, found by position range.
    """
    groups = list(groups)
    if not groups:
        df = df.withColumn("_all", F.lit(0))
    keys = groups or ["_all"]
    pos = value_positions(df, keys, value, slices)
    sizes = pos.groupBy(*keys).agg(F.sum("_n").alias("n"))
    wanted = []
    for name, q in quantiles.items():
        exact_pos = F.lit(float(q)) * (F.col("n") - 1)
        lo = F.floor(exact_pos).cast("bigint")
        wanted.append(F.struct(F.lit(name).alias("q"), lo.alias("lo"), (exact_pos - lo).alias("f")))
    base = sizes.select(*keys, "n", F.explode(F.array(*wanted)).alias("t")).select(
        *keys, "n", "t.q", "t.f", F.col("t.lo").alias("at"))
    targets = base.unionByName(base.withColumn("at", F.col("at") + 1))
    p, t = pos.alias("p"), targets.alias("t")
    cond = _null_safe(pos, targets, keys)
    cond = cond & (F.col("t.at") >= F.col("p._before")) & (F.col("t.at") < F.col("p._before") + F.col("p._n"))
    hits = p.join(t, cond, "inner").select(
        *[F.col(f"t.{g}").alias(g) for g in keys], "t.n", "t.q", "t.f", "t.at",
        F.col(f"p.{value}").cast("double").alias("v"))
    per_q = hits.groupBy(*keys, "n", "q", "f").agg(
        F.min_by("v", "at").alias("v_lo"), F.max_by("v", "at").alias("v_hi"))
    per_q = per_q.withColumn(
        "val", F.when(F.col("f") == 0, F.col("v_lo"))
        .otherwise(F.col("v_lo") + F.col("f") * (F.col("v_hi") - F.col("v_lo"))))
    result = per_q.groupBy(*keys, "n").pivot("q", list(quantiles)).agg(F.first("val"))
    return result.withColumnRenamed("n", "orders").select(*groups, "orders", *list(quantiles))
