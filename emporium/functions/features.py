"""Derived order, review and product features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.exact import money

# Order and product thresholds used by the reports.
HIGH_REVENUE = 500
MEDIUM_REVENUE = 100
LIGHT_MAX_G = 500
MEDIUM_MAX_G = 5000
PAYMENT_TOLERANCE = 1.00
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivery_days(status: Column | str, delivered: Column | str, purchased: Column | str) -> Column:
    """Calendar days from purchase to delivery for delivered orders; may be negative."""
    return F.when(
        _col(status) == "delivered",
        F.datediff(F.to_date(_col(delivered)), F.to_date(_col(purchased))),
    ).cast("int")


def is_late(status: Column | str, delivered: Column | str, estimated: Column | str) -> Column:
    """Delivered strictly after the estimate (full timestamps); never NULL."""
    return F.coalesce(
        (_col(status) == "delivered") & (_col(delivered) > _col(estimated)), F.lit(False)
    )


def has_comment(message: Column | str) -> Column:
    """True if the message holds anything but spaces (a lone tab counts)."""
    return F.coalesce(F.length(F.trim(_col(message))) > 0, F.lit(False))


def sentiment(score: Column | str) -> Column:
    s = _col(score)
    return (
        F.when(s >= 4, "positive")
        .when(s == 3, "neutral")
        .when(s <= 2, "negative")
        .otherwise("unknown")
    )


def weight_tier(grams: Column | str) -> Column:
    g = _col(grams)
    return F.when(g <= LIGHT_MAX_G, "light").when(g <= MEDIUM_MAX_G, "medium").otherwise("heavy")


def revenue_tier(order_total: Column | str) -> Column:
    t = _col(order_total)
    return F.when(t >= HIGH_REVENUE, "high").when(t >= MEDIUM_REVENUE, "medium").otherwise("low")


def payment_gap(paid: Column | str, total: Column | str) -> Column:
    """``paid - total`` exactly, rounded half away from zero to 2 decimals."""
    return F.round(money(paid) - money(total), 2)


def payment_match(paid: Column | str, total: Column | str) -> Column:
    """Whether payments reconcile with item totals within 1.00; NULL if either is NULL."""
    return F.abs(payment_gap(paid, total)) <= F.lit(PAYMENT_TOLERANCE).cast("decimal(4,2)")


def great_circle_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Haversine distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
