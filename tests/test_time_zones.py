"""Zone-free times keep their value in a session zone with daylight saving."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.functions.records import json_records
from orderlake.functions.timestamps import parse_ntz, seconds_between


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_in_the_skipped_hour(new_york):
    df = new_york.createDataFrame([("2021-03-14 02:30:00", "2021-03-14 04:30:00")], "a string, b string") \
        .select(parse_ntz("a").alias("a"), parse_ntz("b").alias("b"))
    assert df.select(seconds_between("a", "b"), seconds_between("b", "a")).first()[:] == (7200, -7200)
    assert json_records(df, ["a"]).select(F.get_json_object("record", "$.a")).first()[0] == "2021-03-14 02:30:00"
