"""Exact money sums and half-away-from-zero rounding.

Sums of doubles depend on the order rows arrive in. Money is therefore taken
to 6 decimals as a DECIMAL, summed exactly and rounded as a decimal (Spark
rounds decimals half away from zero), then returned as DOUBLE. Means and
percentages are rounded from an integer numerator and denominator, so the
result never depends on floating-point error either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A finite double taken to 6 decimals as an exact decimal."""
    return _col(c).cast(MONEY)


def round_money(c: Column | str, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c), digits).cast("double")


def money_sum(c: Column | str, digits: int = 2) -> Column:
    """Exact sum of money values, rounded; NULL when all are NULL."""
    return round_money(F.sum(money(c)), digits)


def ratio(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits``; NULL if den is 0.

    ``num`` and ``den`` must be integral. The rounding is done in integer
    arithmetic: ``sign(s) * ((2|s|·10^d + n) div 2n) / 10^d``.
    """
    s = _col(num).cast("decimal(38,0)")
    n = _col(den).cast("decimal(38,0)")
    scale = 10 ** digits
    q = F.call_function("div", F.abs(s) * (2 * scale) + n, n * 2)
    return F.when(n != 0, (F.signum(s) * q / scale).cast("double"))


def pct(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """Percentage ``100 * part / whole``, rounded; NULL when whole is 0."""
    return ratio(_col(part) * 100, whole, digits)


def money_mean(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Mean of money values from their exact 6-decimal sum and their count."""
    micros = (_col(total) * 1_000_000).cast("decimal(38,0)")
    return ratio(micros, _col(count).cast("decimal(38,0)") * 1_000_000, digits)
