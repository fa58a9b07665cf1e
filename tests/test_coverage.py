"""Pickup places against a greedy choice over all pairs of zips."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from orderlake.plans import coverage
from orderlake.tables import RawTables


def kilometres(a, b):
    (lat, lng), (other_lat, other_lng) = [[math.radians(x) for x in p] for p in (a, b)]
    chord = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lng - lng) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


@pytest.mark.parametrize(("sites", "radius"), [(8, 25.0), (500, 400.0)])
def test_plan_equals_greedy_choice_over_all_pairs(spark, sf_small, sites, radius):
    t = RawTables(spark, sf_small)
    points = coverage.build_zip_centroids(t.geolocation).select("zip_code_prefix", "lat", "lng")
    where = {r.zip_code_prefix: (r.lat, r.lng) for r in points.collect()}
    left = {r.zip_code_prefix: r.n_orders for r in coverage.orders_per_zip(t, points).collect()}
    total, want = sum(left.values()), []
    near = {site: [z for z in left if kilometres(where[site], where[z]) <= radius] for site in where}
    while len(want) < sites:
        n, site = max((sum(left.get(z, 0) for z in near[site]), -site) for site in where)
        if not n:
            break
        left = {z: count for z, count in left.items() if z not in near[-site]}
        want.append((len(want) + 1, -site, n, pytest.approx(1 - sum(left.values()) / total)))
    got = coverage.pickup_site_plan(spark, sf_small, sites, radius).collect()
    assert [(r.rank, r.zip_code_prefix, r.n_new_orders, r.covered_share) for r in got] == want


def test_grid_finds_pairs_at_the_edge_of_reach(spark):
    points = spark.range(400).select("id", (F.rand(1) * 39 - 34).alias("lat"), (F.rand(2) * 41 - 75).alias("lng"))
    rows = [(r.id, (r.lat, r.lng)) for r in points.collect()]
    for radius in (50.0, 900.0, 9000.0):
        got = coverage.pairs_in_reach(points, points, radius).select("site_id", "id").collect()
        want = {(a, b) for a, x in rows for b, y in rows if kilometres(x, y) <= radius}
        assert len(got) == len(want) and set(map(tuple, got)) == want
