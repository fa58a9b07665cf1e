"""Hard negatives against scores of all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from orderlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, tile string"


def made_up_vectors():
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in centres[i % 6]], rng.choice([i % 6] * 5 + [1])) for i in range(900)]
    rows += [(900 + i, rows[3][1], i % 3) for i in range(30)]  # ties
    rows += [(940, None, 1), (941, [1.0, None], 1), (942, [float("nan")], 1), (943, [float("inf")], 1), (None, [1.0], 1),
             (944, [1.0] * 12, None), (950, [0.0] * 12, 1), (1000, [], 2), (945, [2.0, 1.0], 1), (946, [40.0] * 12, 2)]
    return [(*r, "clash", "clash") for r in rows]


def brute_force(rows):
    usable = {}
    for i, vector, label, *_ in rows:
        if i is not None and label is not None and vector is not None and \
                all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    out = set()
    for a, (label, vector) in usable.items():
        if a % 50:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, other)), i, own == label)
                        for i, (own, other) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(s, i) for s, i, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near[:3], 1)}
    return out


def test_negatives_equal_brute_force(spark):
    table = spark.createDataFrame(made_up_vectors(), SCHEMA)
    exact = [tuple(r) for r in table.collect()]  # components as floats
    want = brute_force(exact)
    assert len(want) > 200
    for least, blocks in ((12, 16_384), (2, 7)):
        before = hard_negatives.LEAST_SHARDS, hard_negatives.BLOCK_ANCHORS
        hard_negatives.LEAST_SHARDS, hard_negatives.BLOCK_ANCHORS = least, blocks
        try:
            got = [tuple(r) for r in hard_negatives.mine_negatives(table.union(table), F.col("vec_id") % 50 == 0).collect()]
        finally:
            hard_negatives.LEAST_SHARDS, hard_negatives.BLOCK_ANCHORS = before
        assert len(got) == len(set(got)) and set(got) == want


def test_coordinates_drop_far_vectors():
    import numpy as np

    rng = np.random.default_rng(1)
    units = rng.normal(size=(500, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    order = np.argsort(units, axis=0)
    near = hard_negatives._feasible(units[0], 0.95, order, np.take_along_axis(units, order, axis=0))
    assert set(np.flatnonzero(units @ units[0] >= 0.95)) <= set(near) and len(near) < 50


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(empty, F.lit(True)).count() == 0
