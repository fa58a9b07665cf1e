"""Change exports of orders, and exports with broken lines."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from orderlake.plans import checked_landing, layers, order_changes, star
from orderlake.sources.csv import write_csv
from orderlake.sources.parquet import current_version, read_table, write_table
from orderlake.tables import EXPORT_SCHEMAS, ITEMS, ORDERS_TEXT_SCHEMA

# Made-up orders: purchase, then approval, carrier and delivery in later months.
STATES = [("created", 0), ("approved", 1), ("shipped", 2), ("delivered", 3)]


def _version(number, status, n_times):
    bought = f"2020-{1 + number % 3:02}-05 10:00:00"
    times = [f"2020-0{4 + k}-01 00:00:00" if k < n_times else None for k in range(3)]
    return (f"o{number}", f"c{number}", status, bought, *times, "2020-12-01 00:00:00")


@pytest.fixture()
def exports(spark, workdir):
    """Per cut-off: path and rows.  Order 5 has no line; order 1 comes twice in each export."""
    found = {}
    for month, (status, n_times) in enumerate(STATES, 4):
        rows = [_version(n, status, n_times) for n in range(6) if n_times <= n]
        path = os.path.join(workdir, f"export-{month}")
        write_csv(spark.createDataFrame(rows + rows[1:2], ORDERS_TEXT_SCHEMA), path)
        found[dt.datetime(2020, month, 1)] = path, rows
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_late_and_repeated_exports_give_the_latest_orders(spark, workdir, exports, seed):
    root = os.path.join(workdir, "lake")
    lines = [(f"o{n}", k, "p", "s", None, float(n), 1.0) for n in range(5) for k in range(2)] + [("o9", 1, "p", "s", None, 1.0, 1.0)]
    lines = spark.createDataFrame(lines, EXPORT_SCHEMAS[ITEMS])
    write_table(lines, root, layers.SILVER, ITEMS)
    cut_offs = sorted(exports)
    random.Random(seed).shuffle(cut_offs)
    taken = {}
    for some in (cut_offs[:1], cut_offs[:3], cut_offs[1:]):
        assert order_changes.merge_order_changes(spark, root, {c: exports[c][0] for c in some}) == len(set(some) - set(taken))
        taken |= {c: exports[c][1] for c in some}
        latest, count = {}, Counter()
        for cut_off, rows in sorted(taken.items()):
            latest |= {row[0]: (row, cut_off.date()) for row in rows}
            count.update(row[0] for row in rows)
        got = order_changes.current_orders(spark, root)
        assert sorted(map(tuple, got.collect())) == sorted((*row, count[row[0]], day) for row, day in latest.values())
        fact = star.build_ft_orders(got, lines)
        assert Counter(read_table(spark, root, layers.GOLD, "ft_orders").select(fact.columns).collect()) == Counter(fact.collect())


def test_a_merge_leaves_other_months_alone(spark, workdir, exports):
    root = os.path.join(workdir, "lake")
    write_table(spark.createDataFrame([], EXPORT_SCHEMAS[ITEMS]), root, layers.SILVER, ITEMS)
    first, *_, last = sorted(exports)
    order_changes.merge_order_changes(spark, root, {first: exports[first][0]})
    before = set(current_version(spark, root).tables["silver/current_orders"])
    path = os.path.join(workdir, "march")
    write_csv(spark.createDataFrame([_version(2, "shipped", 2)], ORDERS_TEXT_SCHEMA), path)
    order_changes.merge_order_changes(spark, root, {last: path})
    after = set(current_version(spark, root).tables["silver/current_orders"])
    assert {part[-7:] for part in before - after} == {part[-7:] for part in after - before} == {"2020-03"}
    assert read_table(spark, root, layers.GOLD, "ft_orders").count() == 0


def test_broken_lines_are_set_aside(spark, workdir):
    # Made-up lines, some of them damaged on purpose.
    header = ",".join(ORDERS_TEXT_SCHEMA.names)
    lines = {
        'o1,c1,"sent, late",2020-02-29 10:00:00,,,,': None,
        "o2,c1,created,,,,,": None,
        "o3,c1,created,2021-02-29 10:00:00,,,,": "bad_time",
        "o4,c1,created,2021-02-28T10:00:00,,,,": "bad_time",
        "o5,c1,created,2021-02-28 24:00:00,,,,": "bad_time",
        "o6,c1,created,2020-01-01 00:00:00,,,": "field_count",
        "o7,c1,created,unknown,,,,,x": "field_count",
        "o8": "field_count",
        "o9,c1,created,2021-03-28 02:30:00,,,,": None,
    }
    path, root = os.path.join(workdir, "orders.csv"), os.path.join(workdir, "lake")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\ufeff" + "\n".join([header, *lines, "", "o2,c1,created,,,,,"]))
    for _ in range(2):
        checked_landing.land_checked(spark, path, root, at=dt.datetime(2023, 1, 1))
    sound = read_table(spark, root, "bronze", "shop_orders")
    assert sound.columns == [*ORDERS_TEXT_SCHEMA.names, "Ingestion_timestamp"]
    assert sorted(r.order_id for r in sound.collect()) == ["o1", "o2", "o2", "o9"]
    assert sound.where("order_id = 'o1'").first().order_status == "sent, late"
    broken = read_table(spark, root, "quarantine", "shop_orders").collect()
    assert {r.line: r.reason for r in broken} == {line: reason for line, reason in lines.items() if reason}
    assert all(r.order_id == r.line[:2] for r in broken)
