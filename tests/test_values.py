"""Values that are easy to get wrong: date texts, elapsed days, links, and rules without hours."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from catalog_pulse.functions.dates import floor_days_between, iso_timestamp
from catalog_pulse.functions.text import first_json_member


def test_a_date_followed_by_a_line_break_is_not_a_date(spark):
    rows = spark.createDataFrame([("2026-01-01",), ("2026-01-01\n",)], "text string")
    assert [row[0] for row in rows.select(iso_timestamp("text")).collect()] == [dt.datetime(2026, 1, 1), None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_days_do_not_depend_on_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame(
            [("2026-03-08T02:30:00", "2026-03-22T02:45:00"), ("2026-03-08T12:00:00", "2026-03-08T00:00:00")], "a string, b string"
        ).select(*(F.col(c).cast("timestamp_ntz").alias(c) for c in "ab"))
        assert [row[0] for row in rows.select(floor_days_between("a", "b")).collect()] == [14, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_only_a_single_well_formed_object_gives_a_link(spark):
    texts = ['{"url":"x"}', '{"url":"x"} junk', "{'url':'x'}", '{"url":"x"},{"url":"y"}', "{}", "plain", None]
    rows = spark.createDataFrame([(text,) for text in texts], "url1 string")
    assert [row[0] for row in rows.select(first_json_member("url1")).collect()] == ["x"] + ["NA"] * 6
