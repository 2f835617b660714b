"""Nearest site on a sphere, found by branch and bound over nested cells.

Places become points of the unit sphere in space, where straight-line distance
grows with great-circle distance and neither poles nor the date line are special.
Space is cut into cubes, each into 512 smaller ones, and so on. A cube with sites
is described by the tight box around them: no site in it is nearer than the box,
and at least one is no farther than the box's farthest corner. Per level, a place
keeps only the boxes that may still hold its nearest site. A handful of boxes
survives each level, so the work grows with the number of places, not with
places times sites, and the answer is exact.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.features import great_circle_km

#: Cube edges are 1/2**level of the earth's radius: 800 km, 100 km, 12 km, 1.6 km, 200 m.
LEVELS = (3, 6, 9, 12, 15)
#: The level whose single cube holds the whole sphere.
WHOLE = -2
AXES = ("x", "y", "z")
#: More than the rounding error of a squared distance; 0.6 m at most.
SLACK = 1e-14


def _on_sphere(df: DataFrame) -> DataFrame:
    lat, lng = F.radians("lat"), F.radians("lng")
    return df.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube that holds a point; each axis takes 20 bits."""
    steps = [F.floor((F.col(a) + 1) * 2.0**level).cast("bigint") for a in AXES]
    return F.shiftleft(steps[0], 40) + F.shiftleft(steps[1], 20) + steps[2]


def _survivors(pairs: DataFrame) -> DataFrame:
    """Drop the boxes that can't hold the nearest site of their place."""
    def gap(axis: str) -> Column:
        p, low, high = F.col(axis), F.col(f"low_{axis}"), F.col(f"high_{axis}")
        return F.pow(F.greatest(low - p, p - high, F.lit(0.0)), 2)

    def reach(axis: str) -> Column:
        p = F.col(axis)
        return F.pow(F.greatest(F.abs(p - F.col(f"low_{axis}")), F.abs(p - F.col(f"high_{axis}"))), 2)

    bound = F.min(reduce(add, map(reach, AXES))).over(Window.partitionBy("place"))
    return pairs.withColumn("bound", bound).filter(reduce(add, map(gap, AXES)) <= F.col("bound") + SLACK)


def nearest_site(places: DataFrame, sites: DataFrame) -> DataFrame:
    """For each place the nearest site and its distance in km.

    ``places`` has ``place`` (unique), ``lat`` and ``lng``; ``sites`` has ``site``,
    ``lat`` and ``lng``. Equal distances go to the smallest site. Rows without
    coordinates are ignored; without any site the result is empty.
    """
    located = ["lat", "lng"]
    sites = _on_sphere(sites.dropna(subset=located).groupBy(*located).agg(F.min("site").alias("site")))
    pairs = _on_sphere(places.dropna(subset=located).select("place", *located))
    pairs = pairs.withColumn("cube", _cube(WHOLE))
    for above, level in zip((WHOLE, *LEVELS), LEVELS):
        boxes = sites.groupBy(_cube(above).alias("cube"), _cube(level).alias("child")).agg(
            *[F.min(a).alias(f"low_{a}") for a in AXES], *[F.max(a).alias(f"high_{a}") for a in AXES])
        if above == WHOLE:
            # At most the few hundred cubes of 800 km that touch the sphere.
            boxes = F.broadcast(boxes)
        pairs = _survivors(pairs.join(boxes, "cube")).select("place", *located, *AXES, F.col("child").alias("cube"))
    ends = sites.select(_cube(LEVELS[-1]).alias("cube"), "site", F.col("lat").alias("site_lat"), F.col("lng").alias("site_lng"))
    km = great_circle_km("lat", "lng", "site_lat", "site_lng")
    best = pairs.join(ends, "cube").groupBy("place").agg(F.min(F.struct(km.alias("km"), "site")).alias("best"))
    return best.select("place", "best.site", "best.km")
