import random
from collections import Counter, defaultdict
from itertools import permutations
from math import asin, cos, radians, sin, sqrt

import pytest

from emporium.operators.companions import top_companions
from emporium.operators.nearest import nearest_site
from emporium.plans import marketplace
from emporium.plans.expected_sql import expected_sql
from tests.oracle import compare

JOBS = ("bought_together_products", "nearest_seller_per_zip", "daily_order_backlog", "complaint_words")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_expected_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    compare(getattr(marketplace, f"{name}_job")(spark, data), data, expected_sql(name))


def _brute_companions(rows, k):
    groups = defaultdict(set)
    for g, v in rows:
        if g is not None and v is not None:
            groups[g].add(v)
    shared = Counter(pair for members in groups.values() for pair in permutations(members, 2))
    found = set()
    for v in {a for a, _ in shared}:
        ranked = sorted((-n, b) for (a, b), n in shared.items() if a == v)[:k]
        found |= {(v, i + 1, b, -n) for i, (n, b) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("large", [2, 5, 1000])
def test_companions_equal_brute_force_whatever_counts_as_large(spark, large):
    rng = random.Random(large)
    rows = [(f"g{g}", f"v{rng.randrange(25):02}") for g in range(30) for _ in range(rng.choice([1, 2, 3, 12]))]
    # One giant group, a repeated row and missing keys.
    rows += [("all", f"v{i:02}") for i in range(40)] + rows[:3] + [(None, "v01"), ("g1", None)]
    found = top_companions(spark.createDataFrame(rows, "g string, v string"), "g", "v", 3, large=large)
    assert {tuple(r) for r in found.collect()} == _brute_companions(rows, 3)


def _km(a, b):
    p, q = radians(a[0]), radians(b[0])
    h = sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * asin(min(1.0, sqrt(h)))


def test_nearest_site_equals_brute_force_all_over_the_globe(spark):
    rng = random.Random(4)
    sites = [(f"s{i:03}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    sites += [(f"t{i:03}", -23.5 + rng.gauss(0, 0.02), -46.6 + rng.gauss(0, 0.02)) for i in range(150)]
    # Two sites at one place, one at a pole, one without coordinates.
    sites += [("a", *sites[7][1:]), ("pole", 90.0, 12.0), ("nowhere", None, 3.0)]
    places = [(f"p{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(300)]
    places += [("same", *sites[7][1:]), ("east", 10.0, 179.99), ("west", 10.0, -180.0), ("lost", 1.0, None)]
    schema = "{} string, lat double, lng double"
    found = nearest_site(spark.createDataFrame(places, schema.format("place")), spark.createDataFrame(sites, schema.format("site")))
    known = [s for s in sites if None not in s]
    expected = {p[0]: min((_km(p[1:], s[1:]), s[0]) for s in known) for p in places if None not in p}
    got = {r.place: (r.km, r.site) for r in found.collect()}
    assert got.keys() == expected.keys()
    assert all(got[p][1] == site and abs(got[p][0] - km) < 1e-6 for p, (km, site) in expected.items())


def test_no_sites_give_no_neighbours(spark):
    places = spark.createDataFrame([("p", 1.0, 2.0)], "place string, lat double, lng double")
    none = spark.createDataFrame([], "site string, lat double, lng double")
    assert nearest_site(places, none).count() == 0
