"""MinHash signatures and product similarity groups."""

from __future__ import annotations

import os

from orderlake.operators.minhash import agreement, signatures


def test_signature_agreement_estimates_jaccard(spark):
    # Made-up sets: b shares 30 of 40 members with a (Jaccard 30/50 = 0.6), c is disjoint.
    rows = [("a", f"u{i}") for i in range(40)] + [("b", f"u{i}") for i in range(10, 50)] + \
        [("c", f"v{i}") for i in range(40)]
    sig = signatures(spark.createDataFrame(rows, "k string, m string"), "k", "m", 200)
    by_key = {r["k"]: r["signature"] for r in sig.collect()}
    pairs = [(a, b, by_key[a], by_key[b]) for a in by_key for b in by_key if a < b]
    df = spark.createDataFrame(pairs, "a string, b string, x array<bigint>, y array<bigint>")
    got = {(r["a"], r["b"]): r["j"] for r in df.select("a", "b", agreement("x", "y").alias("j")).collect()}
    assert abs(got[("a", "b")] - 0.6) < 0.15
    assert got[("a", "c")] < 0.05 and got[("b", "c")] < 0.05
    assert {r["k"]: r["n_members"] for r in sig.collect()} == {"a": 40, "b": 40, "c": 40}
