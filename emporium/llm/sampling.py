"""Bounded samples of training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chosen(docs: DataFrame, share: Column | float) -> Column:
    """True for about ``share`` of the rows, always for the same ones, however small the share is.

    The choice is by doc_id, where there is one, and text: copies of one text are
    chosen one by one, so they don't enter or leave the sample together.
    """
    place = F.pmod(F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns]), F.lit(2**53)) / F.lit(float(2**53))
    return place < share
