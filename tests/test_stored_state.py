"""Jobs that continue from what an earlier run stored, and counts over chains, on rows made up for the tests."""

import datetime as dt
import os

import pytest

from catalog_pulse.operators.delays import delay_survival
from catalog_pulse.operators.history import row_count_breaks, score_change_drivers
from catalog_pulse.plans import history
from catalog_pulse.sources.feed import follow_tracker
from catalog_pulse.sources.schemas import TRACKER
from tests.support import data_dir


def _release(u_id, name, release, status="Released", plan="2026-01-01"):
    return (u_id, "Parks", name, None, status, None, plan, release, None)


def test_feed_gives_the_same_tracker_in_any_order_and_after_a_stop(spark, scratch_dir):
    exports = [
        [_release("a", "late", "2026-03-01"), _release(None, "no id", None), _release("b", "kept", None)],
        [_release("a", "early", "2026-02-01"), _release(None, "no id", None), _release("c", "bad", "TBD")],
        [_release("b", "dated", "2026-05-01"), _release("d", "gone", None, status="Removed from the plan")],
    ]
    expected = [("None", "no id"), ("None", "no id"), ("a", "early"), ("b", "dated")]
    for order in ([0, 1, 2], [2, 1, 0]):
        source, feed = f"{scratch_dir}/in{order[0]}", f"{scratch_dir}/feed{order[0]}"
        for n in order:
            spark.createDataFrame(exports[n], TRACKER).write.mode("append").parquet(source)
            current = follow_tracker(spark, source, feed)
        assert sorted((str(r.u_id), r.dataset) for r in current.collect()) == expected
        assert [r.dataset for r in spark.read.parquet(f"{feed}/set_aside").collect()] == ["bad"]
        # a batch whose end was not noted is taken in again
        last = max(os.listdir(f"{feed}/progress/commits"), key=lambda f: int(f) if f.isdigit() else -1)
        for name in (last, f".{last}.crc"):
            os.remove(f"{feed}/progress/commits/{name}")
        again = follow_tracker(spark, source, feed)
        assert sorted((str(r.u_id), r.dataset) for r in again.collect()) == expected


def test_row_counts_at_exactly_half_and_twice_are_no_break(spark):
    counts = [("a", 10), ("a", 5), ("a", 10), ("a", 4), ("a", None), ("a", 21), ("a", 0), ("a", 0), ("a", 1), ("b", 7)]
    rows = [(uid, dt.date(2026, 1, i + 1), n) for i, (uid, n) in enumerate(counts)]
    found = row_count_breaks(spark.createDataFrame(rows, "uid string, snapshot_date date, row_count long")).collect()
    got = sorted((r.snapshot_date.day, r.rows_before, r.rows_after, r.restored_on and r.restored_on.day) for r in found)
    assert got == [(4, 10, 4, None), (6, 4, 21, None), (7, 21, 0, None), (9, 0, 1, None)]


def test_waiting_releases_count_as_at_risk(spark):
    day = dt.date(2026, 7, 1)
    rows = [
        ("A", "Released", "2026-06-01", dt.date(2026, 6, 3), 2),
        ("A", "Released", "2026-06-01", dt.date(2026, 5, 1), -31),
        ("A", "Scheduled for release", "2026-06-30", None, None),
        ("A", "Scheduled for release", "2026-01-01", None, None),
        ("A", "Released", "2026-06-01", None, None),
        (None, "Released", "2026-06-01", dt.date(2026, 6, 3), 2),
        ("B", "Under Review", "2026-06-01", None, None),
    ]
    schema = "agency string, release_status string, latest_plan_date string, release_date date, lag_days long"
    found = delay_survival(spark.createDataFrame(rows, schema), day).collect()
    assert sorted(map(tuple, found)) == [("A", 0, 4, 1, 0.75), ("A", 2, 2, 1, 0.375)]


def test_rate_and_size_effects_add_up_to_the_change(spark):
    trend = history.freshness_trend(spark, data_dir("odd"))
    totals = {}
    for r in trend.collect():
        fresh, all_ = totals.get(r.snapshot_date, (0, 0))
        totals[r.snapshot_date] = (fresh + r.fresh_count, all_ + r.measurable)
    days = sorted(totals)
    moved = dict.fromkeys(days[1:], 0.0)
    for r in score_change_drivers(trend).collect():
        moved[r.snapshot_date] += r.rate_effect + r.size_effect
    for before, after in zip(days, days[1:], strict=False):
        change = totals[after][0] / totals[after][1] - totals[before][0] / totals[before][1]
        assert moved[after] == pytest.approx(change)
