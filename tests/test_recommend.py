"""Recommendations find held-out purchases better than the most popular products do."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from orderlake.plans import recommend

SCHEMA = "customer_unique_id string, product_id string, bought timestamp_ntz"


def made_up_purchases(tastes):
    """Persons who mostly buy what others of their taste buy; the last product of each is held out."""
    rng, known, held_out = random.Random(3), [], {}
    for person in range(600):
        group = person % tastes
        products = {f"p{group}-{int(rng.triangular(0, 30, 0))}" for _ in range(rng.randrange(3, 8))} | {
            f"p{rng.randrange(tastes)}-{rng.randrange(30)}"}
        products = rng.sample(sorted(products), len(products))
        held_out[f"u{person}"] = products.pop()
        known += [(f"u{person}", p, dt.datetime(2020, 1, 1 + i)) for i, p in enumerate(products)]
    return known, held_out


def test_beats_most_popular_on_held_out_purchases(spark):
    known, held_out = made_up_purchases(tastes=6)
    rows = recommend.recommend(spark.createDataFrame(known, SCHEMA)).collect()
    owned, popular = Counter((u, p) for u, p, _ in known), [p for p, _ in Counter(p for _, p, _ in known).most_common()]
    assert not [r for r in rows if (r.customer_unique_id, r.product_id) in owned]
    assert Counter(r.customer_unique_id for r in rows) == {u: 5 for u in held_out}
    hits = sum(held_out[r.customer_unique_id] == r.product_id for r in rows)
    general = sum(held_out[u] in [p for p in popular if (u, p) not in owned][:5] for u in held_out)
    assert hits > 1.5 * general, (hits, general)


def test_without_any_taste_the_most_popular_products_come_first(spark):
    known = [(f"u{i}", f"p{p}", None) for i in range(40) for p in range(4) if i % (p + 1) == 0]
    rows = recommend.recommend(spark.createDataFrame(known, SCHEMA), n_best=1, weight=1e6).collect()
    assert {r.product_id for r in rows if r.customer_unique_id == "u1"} == {"p1"}
    assert recommend.recommend(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_rows_per_purchase_are_shuffled_by_person(spark):
    """Popular products are added after the rows are dealt by person, so no later step shuffles them."""
    known, _ = made_up_purchases(tastes=6)
    result = recommend.recommend(spark.createDataFrame(known, SCHEMA), weight=10.0)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "hashpartitioning(customer_unique_id" in plan
    assert "Exchange" not in plan[:plan.index("BroadcastHashJoin")], plan
