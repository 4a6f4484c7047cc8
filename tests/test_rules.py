"""Boundary cases of the freshness and release rules, and the date and link helpers."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from catalog_pulse.functions.dates import lenient_date, strict_timestamp
from catalog_pulse.functions.text import first_json_member
from catalog_pulse.operators import freshness as fr
from catalog_pulse.operators.assets import curate_assets, filter_asset_types, viewed_parents
from catalog_pulse.operators import releases as rl
from catalog_pulse.operators.reports import report_citywide
from catalog_pulse.sources.readers import read_policy
from catalog_pulse.sources.schemas import INVENTORY, TRACKER
from tests.support import data_dir

AS_OF = dt.date(2026, 7, 1)

CURATED = StructType(
    [
        StructField("uid", StringType()),
        StructField("agency", StringType()),
        StructField("name", StringType()),
        StructField("url", StringType()),
        StructField("type", StringType()),
        StructField("date_made_public", DateType()),
        StructField("last_updated", DateType()),
        StructField("row_count", LongType()),
        StructField("update_automation", StringType()),
        StructField("update_updatefrequency", StringType()),
    ]
)


def _asset(uid, label, last_updated, automation="No"):
    return (uid, "A", uid, None, "dataset", None, last_updated, 1, automation, label)


@pytest.fixture(scope="module")
def policy(spark):
    return read_policy(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("rules", [fr.PROD, fr.DEV], ids=["prod", "dev"])
def test_every_cadence_is_fresh_on_its_last_day_and_stale_the_next(spark, policy, rules):
    rows = policy.where(F.col("policy") == rules.policy).collect()
    accepted = [r.label for r in rows if r.rule == "accept"]
    hours = {r.label: r.hours for r in rows if r.rule == "threshold"}
    assets, expected = [], {}
    for label in accepted:
        allowed = hours.get(label.strip(" "), rules.default_hours)
        last_fresh = math.ceil(allowed / 24) - 1
        for tag, age, verdict in (("fresh", last_fresh, "Yes"), ("stale", last_fresh + 1, "No")):
            uid = f"{label}|{tag}"
            assets.append(_asset(uid, label, AS_OF - dt.timedelta(days=age)))
            expected[uid] = verdict
    scored = fr.scored_freshness(fr.score_assets(spark.createDataFrame(assets, CURATED), policy, rules, AS_OF))
    got = {r.uid: r.fresh for r in scored.collect()}
    assert got == expected


def test_prod_quirks_daily_weekly_and_trailing_space_labels(spark, policy):
    assets = [
        _asset("daily-1", "Daily", AS_OF - dt.timedelta(days=1)),
        _asset("daily-2", "Daily", AS_OF - dt.timedelta(days=2)),
        _asset("weekly-7", "Weekly", AS_OF - dt.timedelta(days=7)),
        _asset("future", "Weekly", AS_OF + dt.timedelta(days=3)),
        _asset("biannual-space", "Biannually ", dt.date(2000, 1, 1)),
        _asset("biannual", "Biannually", dt.date(2026, 6, 1)),
        _asset("tab", "Weekly\t", dt.date(2026, 6, 30)),
        _asset("missing", "Monthly", None),
    ]
    scored = fr.score_assets(spark.createDataFrame(assets, CURATED), policy, fr.PROD, AS_OF)
    got = {r.uid: (r.measurable, r.fresh, r.threshold_hours) for r in scored.collect()}
    assert got["daily-1"] == (True, "Yes", 25)
    assert got["daily-2"][1] == "No"
    assert got["weekly-7"][1] == "No"
    assert got["future"][1] == "Yes"
    assert got["biannual-space"] == (True, "Yes", 1_200_000)
    assert got["biannual"] == (False, None, None)
    assert got["tab"] == (False, None, None)
    assert got["missing"][1] == "Yes"


def test_dev_trusts_automation_and_treats_missing_days_as_stale(spark, policy):
    assets = [
        _asset("auto-old", "Daily", dt.date(2001, 1, 1), automation="Yes"),
        _asset("auto-lower", "Daily", dt.date(2001, 1, 1), automation="yes"),
        _asset("missing", "Monthly", None),
        _asset("missing-auto", "Monthly", None, automation="Yes"),
        _asset("biannual-space", "Biannually ", AS_OF - dt.timedelta(days=182)),
    ]
    scored = fr.score_assets(spark.createDataFrame(assets, CURATED), policy, fr.DEV, AS_OF)
    got = {r.uid: (r.fresh, r.threshold_hours) for r in scored.collect()}
    assert got["auto-old"][0] == "Yes"
    assert got["auto-lower"][0] == "No"
    assert got["missing"][0] == "No"
    assert got["missing-auto"][0] == "Yes"
    assert got["biannual-space"] == ("No", 4368)


def _tracker(spark, rows):
    full = [(u, "A", d, None, s, None, p, r, url) for u, d, s, p, r, url in rows]
    return spark.createDataFrame(full, TRACKER)


def test_release_lag_floors_elapsed_days(spark):
    df = spark.createDataFrame(
        [
            ("a", "2024-03-01T18:00:00", "2024-03-15T06:00:00"),
            ("b", "2024-03-01T18:00:00", "2024-03-01T06:00:00"),
            ("c", "2024-03-01T00:00:00", "2024-03-15T00:00:00"),
            ("d", "2024-03-01T00:00:00", None),
        ],
        "u_id string, latest_plan_date string, release_date string",
    ).select("u_id", rl.latest_plan().alias("latest_plan"), rl.actual_release().alias("release"))
    got = {r.u_id: (r.lag_days, r.on_time, r.on_time_label) for r in rl.with_release_lag(df).collect()}
    assert got == {
        "a": (13, True, "Yes"),
        "b": (-1, True, "Yes"),
        "c": (14, False, "No"),
        "d": (None, False, "No"),
    }


def test_trailing_window_edges(spark):
    plans = ["2025-07-02T00:00:00.000", "2025-07-01T00:00:00.000", "2026-07-01T00:00:00.000",
             "2026-07-01T09:00:00.000", "2026-07-02", None]
    df = spark.createDataFrame([(p,) for p in plans], "latest_plan_date string")
    kept = [r.latest_plan_date for r in df.where(rl.in_trailing_window(rl.latest_plan(), AS_OF)).collect()]
    assert sorted(kept) == ["2025-07-02T00:00:00.000", "2026-07-01T00:00:00.000"]


def test_dedup_keeps_earliest_release_and_all_null_ids_under_any_partitioning(spark):
    rows = [
        ("x", "late", "Released", "2024-01-01T00:00:00.000", "2024-05-01T00:00:00.000", None),
        ("x", "early-b", "Released", "2024-01-01T00:00:00.000", "2024-02-01T00:00:00.000", None),
        ("x", "early-a", "Released", "2024-01-01T00:00:00.000", "2024-02-01T00:00:00.000", None),
        ("x", "none", "Released", "2024-01-01T00:00:00.000", None, None),
        ("y", "only-null-release", "Scheduled for release", "2024-01-01T00:00:00.000", None, None),
        (None, "n1", "Scheduled for release", "2024-01-01T00:00:00.000", None, None),
        (None, "n1", "Scheduled for release", "2024-01-01T00:00:00.000", None, None),
    ]
    tracker = _tracker(spark, rows)
    for parts in (1, 3, 8):
        got = sorted((r.u_id or "", r.dataset) for r in rl.dedup_raw_tracker(tracker.repartition(parts)).collect())
        assert got == [("", "n1"), ("", "n1"), ("x", "early-a"), ("y", "only-null-release")]


def test_strict_dates_fail_on_junk_and_read_blank_as_null(spark):
    ok = spark.createDataFrame([("",), (None,), ("2024-01-02",)], "d string")
    got = [r.t for r in ok.select(strict_timestamp("d", "d").alias("t")).collect()]
    assert got == [None, None, dt.datetime(2024, 1, 2)]
    bad = spark.createDataFrame([("TBD",)], "d string")
    with pytest.raises(PySparkException, match="unparseable"):
        bad.select(strict_timestamp("d", "d")).collect()


def test_lenient_dates(spark):
    cases = {
        "2019-08-09": dt.date(2019, 8, 9),
        "2019-08-09T23:10:00.000": dt.date(2019, 8, 9),
        "8/9/2019": dt.date(2019, 8, 9),
        "August 9, 2019": dt.date(2019, 8, 9),
        "Aug 9, 2019": dt.date(2019, 8, 9),
        "8/9/19": None,
        "August 9, 2-019": None,
        "TBD": None,
        "N/A": None,
        "": None,
        "0219-01-01": None,
        "2300-01-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", lenient_date("s").alias("d")).collect()}
    assert got == {**cases, None: None}


def test_first_json_member(spark):
    cases = {
        '{"description":"d","url":"u"}': "d",
        '{"url":"https://example.org/t6"}': "https://example.org/t6",
        "{}": "NA",
        "pending": "NA",
        "[1, 2]": "NA",
        '{"url": ': "NA",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "j string")
    got = {r.j: r.u for r in df.select("j", first_json_member("j").alias("u")).collect()}
    assert got == {**cases, None: "NA"}


def test_empty_inputs_give_zero_counts_and_null_ratios(spark, policy):
    inventory = spark.createDataFrame([], INVENTORY)
    tracker = spark.createDataFrame([], TRACKER)
    curated = curate_assets(inventory)
    scored = fr.score_assets(curated, policy, fr.PROD, AS_OF)
    releases = rl.score_releases(tracker, inventory, viewed_parents(filter_asset_types(inventory)), AS_OF)
    row = report_citywide(scored, releases).collect()[0]
    assert tuple(row) == ("Citywide", 0, 0, None, None, 0)


def test_stale_assets_count_days_past_the_last_fresh_day(spark, policy):
    assets = [
        _asset("daily-2", "Daily", AS_OF - dt.timedelta(days=2)),
        _asset("weekly-7", "Weekly", AS_OF - dt.timedelta(days=7)),
        _asset("weekly-10", "Weekly", AS_OF - dt.timedelta(days=10)),
        _asset("weekly-6", "Weekly", AS_OF - dt.timedelta(days=6)),
    ]
    scored = fr.scored_freshness(fr.score_assets(spark.createDataFrame(assets, CURATED), policy, fr.PROD, AS_OF))
    got = {r.uid: r.days_late for r in fr.stale_assets(scored).collect()}
    assert got == {"daily-2": 1, "weekly-7": 1, "weekly-10": 4}


def test_release_rules_set_grace_and_window(spark):
    # Invented releases: lag 10 days, one plan 20 days before the as-of day, one 100 days before.
    inventory = spark.createDataFrame([], INVENTORY)
    tracker = _tracker(
        spark,
        [
            (None, "recent", "Released", "2026-06-11T00:00:00.000", "2026-06-21T00:00:00.000", None),
            (None, "older", "Scheduled for release", "2026-03-23T00:00:00.000", None, None),
        ],
    )
    no_uids = spark.createDataFrame([], "uid string")
    standard = {r.dataset: r.on_time for r in rl.score_releases(tracker, inventory, no_uids, AS_OF).collect()}
    assert standard == {"older": False}
    strict = rl.ReleaseRules(statuses=("Released", "Scheduled for release"), grace_days=7, window_days=30)
    scheduled_only = rl.score_releases(tracker, inventory, no_uids, AS_OF, strict).collect()
    assert [r.dataset for r in scheduled_only] == []
    loose = rl.ReleaseRules(grace_days=14, window_days=365)
    released = rl.deduped_tracker(tracker, loose).collect()
    assert {r.dataset: r.lag_days for r in released} == {"recent": 10, "older": None}
    tight = rl.deduped_tracker(tracker, rl.ReleaseRules(grace_days=7)).collect()
    assert {r.dataset: r.on_time for r in tight} == {"recent": False, "older": False}
