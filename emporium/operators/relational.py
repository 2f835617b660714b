"""Grouping and picking operators that stay safe when one key is very hot.

Picking "the best row per key" is done with an aggregate over a struct
(``min``/``max`` of a struct compares field by field), not with a window:
an aggregate is combined map-side before the shuffle, so a key holding a
third of all rows still moves only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """One row per key: the payload of the row that sorts first by ``order``.

    ``order`` is a list of struct fields compared left to right, the smallest
    winning (or the largest with ``largest=True``). NULL sorts below every
    value inside a struct, so callers add an ``isNull()``/``isNotNull()`` flag
    field in front of a nullable field to place NULLs where they want them.
    Rows equal on every ``order`` field are told apart by the payload itself,
    so the result never depends on row order.
    """
    fields = [f.alias(f"_o{i}") for i, f in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    pick = F.max if largest else F.min
    best = pick(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{p}").alias(p) for p in payload]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column (``{column: value}``), keeping column order."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep and rename the columns of ``mapping`` (``{output: input}``), in its order."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])


def sort_desc(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by ``measure`` descending, NULLs last, ties by ``key`` ascending."""
    return top_k(df, measure, key, None)


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct value of ``cols``; NULL is a group of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, measure: str, key: str, k: int | None) -> DataFrame:
    """Sort by ``measure`` descending, ties by ``key`` ascending, NULLs last.

    With ``k`` the result is cut to the first ``k`` rows (Spark plans this as
    a per-partition top-k followed by a single merge of ``k`` rows each).
    """
    ordered = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    return ordered.limit(k) if k is not None else ordered


def sorted_set(c: Column | str) -> Column:
    """Distinct non-NULL values of a group, sorted ascending."""
    return F.array_sort(F.collect_set(_col(c)))
