"""A hand-worked catalog: every row is invented for the tests and exercises one rule.

The as-of day is 2024-06-30 and the two inputs describe themselves as the
assets ``inv`` (inventory) and ``trk`` (tracker).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from catalog_pulse.operators import freshness as fr
from catalog_pulse.plans.run import CatalogRun
from catalog_pulse.sources.readers import read_policy
from catalog_pulse.sources.schemas import INVENTORY, TRACKER
from tests.support import data_dir

AS_OF = dt.date(2024, 6, 30)
SOURCES = (("inv", "2. Published Asset Inventory"), ("trk", "3. Open Plan Tracker"))


def _ts(day: str | None) -> str | None:
    return None if day is None else f"{day}T00:00:00.000"


# uid, agency, type, frequency, automation, last updated, made public, row_count, derived, parent
ASSETS = [
    ("inv", "Tech", "dataset", "Daily", "Yes", "2024-06-29T23:10:00.000", "August 9, 2-019", 100, False, None),
    ("trk", "Tech", "dataset", "Daily", "Yes", "2024-06-28T23:59:00.000", "8/9/2019", 50, False, None),
    ("p1", "Parks", "dataset", "Weekly", "No", "2024-06-23T12:00:00.000", "2020-01-15", 1000, False, None),
    ("p2", "Parks", "filter", "Weekly", "No", "2024-06-30T00:00:00.000", None, 10, True, "p1"),
    ("p3", "Parks", "map", "Weekly", "No", "2024-06-30T00:00:00.000", None, 20, False, "p1"),
    ("p4", "Parks", "filter", "Weekly", "No", "2024-06-30T00:00:00.000", None, 30, True, "p2"),
    ("h1", "Parks", "href", "As needed", "No", "2024-01-01T00:00:00.000", None, 40, False, None),
    ("p5", "Parks", "map", "Monthly", "No", None, "TBD", None, True, "h1"),
    ("f1", "Fire", "dataset", "Biannually ", "No", "2020-01-01T00:00:00.000", None, 5, False, None),
    ("f2", "Fire", "dataset", "Biannually", "No", "2024-06-01T00:00:00.000", None, 7, False, None),
    ("n1", None, "dataset", "Historical data", "No", "2015-01-01T00:00:00.000", None, None, False, None),
    ("n2", "", "dataset", "As needed", "No", "2024-01-01T00:00:00.000", None, None, False, None),
]

# dataset, u_id, agency, status, plan day, release day
RELEASES = [
    ("t1", "p1", "Parks Dept", "Released", "2024-03-01", "2024-03-14"),
    ("t2", "p1", "Parks Dept", "Released", "2024-04-01", "2024-04-02"),
    ("t3", "f1", "Fire Dept", "Released", "2024-03-01", "2024-03-15"),
    ("t4", "f2", "Fire Dept", "Released", "2022-01-01", "2022-01-01"),
    ("t5", "f2", "Fire Dept", "Released", "2024-05-01", "2024-05-01"),
    ("t6", None, "Water", "Scheduled for release", "2024-06-30", None),
    ("t7", None, "Water", "Scheduled for release", "2023-07-02", None),
    ("t8", None, "Water", "Scheduled for release", "2023-07-01", None),
    ("t9", None, "Water", "Scheduled for release", "2024-07-01", None),
    ("t10", "n2", "Health", "Released", "2024-02-01", "2024-01-20"),
    ("t11", "h1", "Parks Dept", "Scheduled for release", "2024-05-01", None),
    ("t12", "p2", "Parks Dept", "Released", "2024-05-01", "2024-05-01"),
    ("t13", "p5", None, "Under Review", "2024-05-01", None),
    ("t14", "inv", "Tech", "Removed from the plan", "2024-05-01", None),
    ("t15", "trk", "Tech", "Scheduled for release", "2024-06-01", None),
]

LINKS = {"t6": '{"url":"https://example.org/t6"}', "t7": "pending"}


def inventory(spark: SparkSession) -> DataFrame:
    rows = [
        (uid, agency, uid, f"https://example.org/{uid}", public, auto, freq, updated, kind, count, derived, parent)
        for uid, agency, kind, freq, auto, updated, public, count, derived, parent in ASSETS
    ]
    return spark.createDataFrame(rows, INVENTORY)


def tracker(spark: SparkSession) -> DataFrame:
    rows = [
        (u_id, agency, name, f"about {name}", status, _ts(plan), _ts(plan), _ts(release), LINKS.get(name))
        for name, u_id, agency, status, plan, release in RELEASES
    ]
    return spark.createDataFrame(rows, TRACKER)


def run(spark: SparkSession, rules: fr.FreshnessRules = fr.PROD) -> CatalogRun:
    return CatalogRun(
        spark=spark,
        inventory=inventory(spark),
        tracker=tracker(spark),
        policy_table=read_policy(spark, data_dir("sf0.001")),
        as_of=AS_OF,
        rules=rules,
        sources=SOURCES,
    )
