import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from emporium import session
from emporium.operators import graph
from emporium.plans import graphs


def _edges(folder):
    t = pq.read_table(os.path.join(folder, "order_items.parquet"), columns=["order_id", "product_id"]).to_pylist()
    return {(r["order_id"], r["product_id"]) for r in t if r["order_id"] is not None and r["product_id"] is not None}


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for o, p in sorted(edges):
        find(p)
        if o in first:
            a, b = find(first[o]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[o] = p
    comps = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in comps.values() for p in ms}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graphs.copurchase_product_components_job(spark, folder).collect()}
    assert got == _union_find(_edges(folder))


def test_components_of_a_long_chain(spark):
    # Made-up orders linking p00-p01, p01-p02, ... so labels must travel far.
    rows = [(f"o{i}", f"p{i:02d}") for i in range(30)] + [(f"o{i}", f"p{i + 1:02d}") for i in range(30)]
    rows += [("solo", "z9")]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r.product_id: (r.component_id, r.component_size) for r in graphs.copurchase_product_components(df).collect()}
    assert got["p30"] == ("p00", 31) and got["z9"] == ("z9", 1)


def test_rank_matches_power_iteration(spark, sf0001):
    edges = sorted(_edges(sf0001))
    ranked = graphs.copurchase_product_rank(
        spark.createDataFrame(edges, "order_id string, product_id string"), tolerance=1e-10).collect()
    got = {row.product_id: row.score for row in ranked}
    for row in ranked:
        assert row.rank == 1 + sum(1 for x in ranked if x.score > row.score)
    products = sorted({p for _, p in edges})
    orders = sorted({o for o, _ in edges})
    pi, oi = {p: i for i, p in enumerate(products)}, {o: i for i, o in enumerate(orders)}
    a = np.zeros((len(orders), len(products)))
    for o, p in edges:
        a[oi[o], pi[p]] = 1.0
    # Product -> order (uniform over the product's orders), then order -> product.
    to_product = a / a.sum(axis=1, keepdims=True)
    step = (a / a.sum(axis=0)).T @ to_product
    n = len(products)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        r = 0.15 / n + 0.85 * (r @ step)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p, i in pi.items():
        assert got[p] == pytest.approx(r[i], abs=1e-8)


def test_regions_are_nearest_centres(spark, sf001):
    rows = graphs.zip_region_clusters_job(spark, sf001).collect()
    centres = {(r.region, r.region_lat, r.region_lng) for r in rows}
    assert len({c[0] for c in centres}) == len(centres) == 5
    zips = [r.geolocation_zip_code_prefix for r in rows]
    assert len(zips) == len(set(zips))

    def dist(lat, lng, c):
        x = lng * np.cos(np.radians(lat))
        cx = c[2] * np.cos(np.radians(c[1]))
        return (x - cx) ** 2 + (lat - c[1]) ** 2

    for r in rows:
        best = min(centres, key=lambda c: dist(r.geo_lat, r.geo_lng, c))
        assert dist(r.geo_lat, r.geo_lng, best) >= dist(r.geo_lat, r.geo_lng, next(c for c in centres if c[0] == r.region)) - 1e-6


def test_region_centres_are_member_means(spark, sf001):
    rows = graphs.zip_region_clusters_job(spark, sf001).collect()
    members = {}
    for r in rows:
        members.setdefault((r.region, r.region_lat, r.region_lng), []).append(
            (r.geo_lng * np.cos(np.radians(r.geo_lat)), r.geo_lat))
    for (region, lat, lng), pts in members.items():
        xs, ys = zip(*pts)
        assert np.mean(ys) == pytest.approx(lat, abs=1e-3)
        assert np.mean(xs) == pytest.approx(lng * np.cos(np.radians(lat)), abs=1e-3)


def test_rounds_of_the_rank_leave_out_groups_with_one_member(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(graph, "_persisted", lambda df: kept.append(session.stored(df)) or kept[-1])
    edges = [(f"single {i}", "abcx"[i % 4]) for i in range(200)] + [("pair", "a"), ("pair", "b"), ("three", "b"), ("three", "c"), ("three", "a")]
    frame = spark.createDataFrame(edges + edges[:50] + [(None, "a"), ("none", None)], "g string, m string")
    found = {r.m: r.rank for r in graph.bipartite_rank(frame, "g", "m", tolerance=1e-12).collect()}
    assert max(df.count() for df in kept) == 5

    groups = {g: {m for h, m in edges if h == g} for g, _ in edges}
    rank = dict.fromkeys("abcx", 0.25)
    for _ in range(300):
        new = dict.fromkeys(rank, 0.15 / 4)
        for members in groups.values():
            flow = sum(rank[m] / sum(m in other for other in groups.values()) for m in members)
            for m in members:
                new[m] += 0.85 * flow / len(members)
        rank = new
    assert found == pytest.approx(rank, abs=1e-9)
