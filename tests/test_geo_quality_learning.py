"""Reports without a SQL statement: brute force, round trips and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.functions.text import fold_text
from orderlake.plans import geo, quality
from orderlake.tables import RawTables
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_city_name_canonical_brute_force(spark, root):
    rows = duck(root).sql("""
        SELECT customer_zip_code_prefix, customer_city FROM customers
        WHERE customer_zip_code_prefix IS NOT NULL AND customer_city IS NOT NULL
        UNION ALL
        SELECT geolocation_zip_code_prefix, geolocation_city FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL""").fetchall()
    folded, raw = defaultdict(Counter), defaultdict(set)
    for z, city in rows:
        folded[z][fold_text(city)] += 1
        raw[z].add(city)
    want = {}
    for z, counts in folded.items():
        best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want[z] = (best, len(raw[z]), sum(counts.values()))
    got = {r["zip_code_prefix"]: (r["city"], r["n_variants"], r["n_rows"])
           for r in geo.city_name_canonical(spark, root).collect()}
    assert got == want


def test_quarantine_tables_cover_every_input_row(spark, root, workdir):
    t = RawTables(spark, root)
    out = os.path.join(workdir, "q")
    summary = {r["status"]: r["n_rows"] for r in quality.quarantine_bad_rows(spark, root, out).collect()}
    valid = spark.read.parquet(f"{out}/valid_lines")
    rejected = spark.read.parquet(f"{out}/quarantined_lines")
    assert valid.count() + rejected.count() == t.items.count()
    assert valid.count() == summary["valid"]
    assert valid.count() == valid.distinct().count()
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) <= set(summary)
    # Valid plus quarantined rows are the input rows, as a multiset.
    back = valid.unionByName(rejected.drop("reason"))
    assert back.exceptAll(t.items).count() == 0 and t.items.exceptAll(back).count() == 0
