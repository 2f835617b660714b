"""Approximate and sampling operators with bounded memory per task.

* :func:`heavy_hitters` keeps a Misra-Gries summary: each task counts its own
  slice in at most ``capacity`` counters, and summaries are merged by summing. Estimates never exceed the true count and fall
  short by at most ``N / (capacity + 1)``, however the rows are split.
* :func:`bernoulli_sample` keeps each row independently with the fraction of
  its stratum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, capacity: int = 1000) -> DataFrame:
    """Per key: an under-estimate of its row count (``estimate``), error at most N/(capacity+1).

    Only keys among a task's ``capacity`` largest counters leave the task, so
    the shuffle carries at most ``capacity`` rows per task.
    """
    def reduced(counts: Counter) -> Counter:
        # What the largest dropped counter holds is taken from all, so each unit
        # that a key loses is matched by one of ``capacity`` other keys.
        top = counts.most_common(capacity + 1)
        excess = top[capacity][1] if len(top) > capacity else 0
        return Counter({k: n - excess for k, n in top if n > excess})

    schema = f"{key} string, estimate long"

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for pdf in batches:
            counts.update(pdf[key].value_counts(dropna=True).to_dict())
            if len(counts) > 4 * capacity:
                counts = reduced(counts)
        top = reduced(counts).items()
        yield pd.DataFrame({key: [k for k, _ in top], "estimate": [int(v) for _, v in top]},
                           columns=[key, "estimate"])

    keys = df.select(F.col(key).cast("string").alias(key)).filter(F.col(key).isNotNull())
    return keys.mapInPandas(summarise, schema).groupBy(key).agg(
        F.sum("estimate").cast("bigint").alias("estimate"))


def bernoulli_sample(
    df: DataFrame,
    fraction: float,
    stratum: str | None = None,
    fractions: Mapping[str, float] | None = None,
    seed: int = 17,
) -> DataFrame:
    """Keep each stored row independently with its stratum's probability.

    ``fractions`` overrides ``fraction`` for listed strata. Draws come from
    Spark's seeded per-partition generator, so a retried task redraws the
    same rows.
    """
    p = F.lit(float(fraction))
    if stratum is not None and fractions:
        table = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(table[F.col(stratum)], p)
    return df.filter(F.rand(seed) < p)
