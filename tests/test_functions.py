"""Column functions: time parsing, calendar parts, JSON records, joins, text folding."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.records import json_records
from orderlake.functions.text import fold_column, fold_text
from orderlake.functions.timestamps import date_parts, normalize_timestamp, parse_ntz
from orderlake.operators.joins import order_lines


def test_zone_free_parse_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-15 00:30:00",)], "t string")
        got = normalize_timestamp(df, "t").first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2017, 10, 15, 0, 30, 0)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_time_is_an_error(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("oops",), (None,)], "t string")
        with pytest.raises(Exception):
            df.select(parse_ntz("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_pattern_and_typed_input(spark):
    df = spark.createDataFrame([("31/12/2018",)], "t string")
    assert normalize_timestamp(df, "t", "dd/MM/yyyy").first()["t"] == dt.datetime(2018, 12, 31)
    typed = spark.createDataFrame([(dt.datetime(2018, 12, 31, 10, 56, 33),)], "t timestamp_ntz")
    assert normalize_timestamp(typed, "t", "yyyy-MM-dd").first()["t"] == dt.datetime(2018, 12, 31, 10, 56, 33)


def test_date_parts_null_in_null_out(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 2, 29, 1),), (None,)], "ts timestamp_ntz")
    rows = date_parts(df, "ts", "p").orderBy(F.col("ts").asc_nulls_last()).collect()
    assert (rows[0]["p_year"], rows[0]["p_month"], rows[0]["p_day"]) == (2016, 2, 29)
    assert (rows[1]["p_year"], rows[1]["p_month"], rows[1]["p_day"]) == (None, None, None)


def test_json_records_keep_nulls_and_nan(spark):
    df = spark.createDataFrame([(float("nan"), None, "x")], "price double, ts timestamp_ntz, s string")
    rec = json.loads(json_records(df, ["price", "ts", "s"]).first()["record"])
    assert rec == {"price": None, "ts": None, "s": "x"}


def test_order_lines_suffixes_shared_columns(spark):
    items = spark.createDataFrame([("o1", "item note")], "order_id string, note string")
    orders = spark.createDataFrame([("o1", "order note"), (None, "x")], "order_id string, note string")
    out = order_lines(items, orders)
    assert out.columns == ["order_id", "note_x", "note_y"]
    assert [tuple(r) for r in out.collect()] == [("o1", "item note", "order note")]


def test_fold_text_laws():
    assert fold_text("  São  Paulo ") == "sao paulo"
    assert fold_text(unicodedata.normalize("NFD", "NITERÓI")) == "niteroi"
    assert fold_text(None) is None


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet="aãáeéÉoóôÔ çÇ", max_size=12))
def test_fold_ignores_case_accents_and_blanks(s):
    base = fold_text(s)
    assert fold_text(" " + s.upper() + "  ") == fold_text(" " + s + "  ") == base
    assert fold_text(unicodedata.normalize("NFD", s)) == base


def test_fold_column_matches_python(spark):
    values = ["  Brasília ", "BRASILIA", unicodedata.normalize("NFD", "brasília"), None]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r["f"] for r in df.select(fold_column("c").alias("f")).collect()]
    assert got == [fold_text(v) for v in values]
