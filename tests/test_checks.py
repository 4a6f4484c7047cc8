"""The data checks report every fault they are meant to find, and nothing else."""

import pytest

from catalog_pulse.operators.checks import inventory_key_violations, report_invariants, tracker_date_violations

REPORT = "agency string, number_of_datasets long, number_of_rows long, overdue_releases long, "
REPORT += "pct_updated_on_time double, pct_released_on_time double"


def test_null_and_repeated_keys_are_reported(spark):
    inventory = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "uid string")
    assert set(map(tuple, inventory_key_violations(inventory).collect())) == {("b", 2), (None, 1)}


def test_bad_dates_of_scored_rows_are_reported(spark):
    # dates made up for the test
    tracker = spark.createDataFrame(
        [
            ("Released", "2026-01-05", "TBD"),
            ("Released", "2026-02-30", "TBD"),
            ("Scheduled for release", "2026-01-05T10:00:00.000", ""),
            ("Released", "2026-01-05\n", None),
            ("Removed from the plan", "soon", "later"),
        ],
        "release_status string, latest_plan_date string, release_date string",
    )
    assert set(map(tuple, tracker_date_violations(tracker).collect())) == {
        ("release_date", "TBD", 2),
        ("latest_plan_date", "2026-02-30", 1),
        ("latest_plan_date", "2026-01-05\n", 1),
    }


def _verdicts(spark, citywide=(None, 3, 30, 1, 0.5, 1.0), agencies=None, details=4, late=1, curated=3, unmatched=1):
    agencies = agencies or [("A", 2, 10, 1, 0.5, None), ("B", 1, 20, 0, None, 1.0)]
    found = report_invariants(
        citywide=spark.createDataFrame([citywide], REPORT),
        agency=spark.createDataFrame(agencies, REPORT),
        datasets=spark.range(details),
        not_released=spark.range(late),
        curated_rows=spark.range(curated),
        unmatched_rows=spark.range(unmatched),
    )
    return {row["check"] for row in found.collect() if not row["passed"]}


@pytest.mark.parametrize(
    ("fault", "failed"),
    [
        ({}, set()),
        ({"citywide": (None, 4, 30, 1, 0.5, 1.0)}, {"agency_datasets_sum"}),
        ({"citywide": (None, 3, 31, 1, 0.5, 1.0)}, {"agency_rows_sum"}),
        ({"details": 5}, {"datasets_rows"}),
        ({"late": 0}, {"not_released_count"}),
        ({"citywide": (None, 3, 30, 1, 1.5, 1.0)}, {"ratios_in_range"}),
        ({"agencies": [("A", 2, 10, 1, 0.5, None), ("A", 1, 20, 0, None, 1.0)]}, {"agency_unique"}),
    ],
)
def test_each_broken_report_fails_its_own_check(spark, fault, failed):
    assert _verdicts(spark, **fault) == failed
