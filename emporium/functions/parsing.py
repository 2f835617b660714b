"""Parsing text fields of the raw extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source time format: 'yyyy-MM-dd HH:mm:ss', nothing before or after.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text into a ``timestamp_ntz``; else NULL.

    Only text of exactly that shape naming a real date and time parses;
    '2022-02-30 ...', '...T...', fractions, other layouts and blanks give NULL.
    One pattern test checks the shape, then the fields are cut at fixed
    positions. The wall-clock value is kept as written: building it from its
    parts involves no session time zone, so no daylight-saving gap can shift it.
    """
    s = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    second = part(18, 2)
    return F.when(
        s.rlike(TIME_PATTERN) & (second < 60),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), second),
    )


def is_unparsed_time(c: Column | str) -> Column:
    """True when a non-NULL time text does not parse."""
    s = _col(c)
    return s.isNotNull() & parse_time(s).isNull()


def clean_code(c: Column | str) -> Column:
    """Trim surrounding spaces and lower-case a status or payment-type code."""
    return F.lower(F.trim(_col(c)))


def title_city(c: Column | str) -> Column:
    """Trim, then upper-case the first letter of each space-separated word.

    The rest of each word is lower-cased; accents stay.
    """
    return F.initcap(F.trim(_col(c)))


def finite_double(c: Column | str) -> Column:
    """The value as a double, with NaN and infinities turned into NULL."""
    v = _col(c).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)


def valid_price(c: Column | str) -> Column:
    """A price kept only if it is a finite number above 0; otherwise NULL."""
    v = finite_double(c)
    return F.when(v > 0, v)


def clamp_negative(c: Column | str) -> Column:
    """Negative becomes 0, NaN becomes NULL and NULL stays NULL."""
    v = finite_double(c)
    return F.when(v < 0, F.lit(0.0)).otherwise(v)


def valid_score(c: Column | str, lo: int = 1, hi: int = 5) -> Column:
    """A review score kept only within ``lo..hi``; otherwise NULL."""
    v = _col(c).try_cast("double")
    return F.when(v.between(lo, hi), F.floor(v).cast("int"))
