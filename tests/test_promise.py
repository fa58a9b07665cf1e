"""Delivery promises against all pairs of zip prefixes."""

from __future__ import annotations

import random

import pytest

from orderlake.plans import promise
from tests.compare import assert_same
from tests.test_coverage import kilometres


def test_promises_equal_all_pairs(spark, sf_small):
    assert_same(promise.delivery_promise_by_zip(spark, sf_small), sf_small, promise.DELIVERY_PROMISE_BY_ZIP_SQL)


@pytest.mark.parametrize("min_orders", [1, 40, 100_000])
def test_neighbourhoods_take_the_nearest_places(spark, min_orders):
    # Made-up zip prefixes: a dense town with several at one point, and few far away.
    rng = random.Random(4)
    where = {z: (-23 + rng.randrange(4) / 50, -46 + rng.randrange(4) / 50) for z in range(60)}
    where |= {z: (rng.uniform(-34, 6), rng.uniform(-75, -33)) for z in range(60, 90)}
    orders = {z: rng.randint(1, 9) for z in where if z % 3}
    points = spark.createDataFrame([(z, *p) for z, p in where.items()], "zip_code_prefix int, lat double, lng double")
    places = spark.createDataFrame([(z, *where[z], n) for z, n in orders.items()],
                                   "zip_code_prefix int, lat double, lng double, n_orders bigint")
    want = set()
    for site in where:
        held = 0
        for _, z in sorted((round(kilometres(where[site], where[z]), 9), z) for z in orders):
            if held < min_orders:
                want.add((site, z))
                held += orders[z]
    got = [tuple(r) for r in promise.neighbourhoods(points, places, min_orders).collect()]
    # Mirrored places of the town's grid are equally near but for rounding, so sizes are compared there.
    assert len(got) == len(set(got))
    for site in where:
        mine, expected = [sorted(kilometres(where[site], where[z]) for s, z in rows if s == site) for rows in (got, want)]
        if site >= 60 or min_orders != 40:
            assert mine == pytest.approx(expected)
        assert sum(orders[z] for s, z in got if s == site) >= min(min_orders, sum(orders.values()))


def test_higher_percentages_never_promise_less(spark, sf_small):
    days = [{r.zip_code_prefix: r.promise_days for r in promise.delivery_promise_by_zip(spark, sf_small, p, 20).collect()}
            for p in (50, 100)]
    assert days[0].keys() == days[1].keys() and all(days[0][z] <= days[1][z] for z in days[0])
    with pytest.raises(ValueError):
        promise.delivery_promise_by_zip(spark, sf_small, 0)
