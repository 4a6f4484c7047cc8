"""Hot keys give the same results as a brute-force computation.

The rows are invented for the test: one parent asset has a third of all assets
as derived views, and one tracker id carries a third of all tracker rows. With
broadcasts off and tiny skew thresholds, Spark takes the shuffled, skew-split
paths.
"""

import datetime as dt
import random

import pytest

from catalog_pulse.operators import releases as rl
from catalog_pulse.operators.assets import drop_derived_assets, filter_asset_types
from catalog_pulse.sources.schemas import INVENTORY, TRACKER

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_session(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _inventory_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = [("hot", "A", "hot", None, None, None, "Daily", None, "dataset", 1, False, None)]
    for i in range(n):
        uid = f"u{i}"
        kind = rnd.choice(["dataset", "filter", "map", "href", None])
        if i % 3 == 0:
            parent, derived = "hot", rnd.random() < 0.9
        elif i % 3 == 1:
            parent, derived = f"u{rnd.randrange(n)}", rnd.choice([True, False, None])
        else:
            parent, derived = None, False
        rows.append((uid, "A", uid, None, None, None, "Daily", None, kind, i, derived, parent))
    return rows


def _brute_force_kept(rows):
    typed = [r for r in rows if r[8] in ("dataset", "filter", "map")]
    uids = {r[0] for r in typed}
    named = {r[11] for r in typed if r[10] is True and r[11] is not None}
    viewed = uids & named
    return sorted(r[0] for r in typed if r[11] is None or r[11] not in viewed)


def test_hot_parent_drop_matches_brute_force(skew_session):
    rows = _inventory_rows()
    df = skew_session.createDataFrame(rows, INVENTORY).repartition(8)
    kept = drop_derived_assets(filter_asset_types(df))
    got = sorted(r.uid for r in kept.collect())
    assert got == _brute_force_kept(rows)
    final_plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in final_plan, "the hot parent's partition should be split"


def _tracker_rows(n=3000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u_id = "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"t{i % 97}")
        released_on = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randrange(60))
        release = None if rnd.random() < 0.2 else f"{released_on}T00:00:00.000"
        plan = f"{dt.date(2024, 12, 1) + dt.timedelta(days=rnd.randrange(30))}T00:00:00.000"
        agency, dataset = f"agency {rnd.randrange(3)}", f"d{rnd.randrange(50)}"
        rows.append((u_id, agency, dataset, None, "Released", None, plan, release, None))
    return rows


def _nulls_last(value):
    return (value is None, value if value is not None else "")


def test_hot_tracker_id_dedup_matches_brute_force(skew_session):
    rows = _tracker_rows()
    df = skew_session.createDataFrame(rows, TRACKER).repartition(8)
    got = sorted(tuple(r) for r in rl.dedup_raw_tracker(df).collect() if r.u_id is not None)
    order = [7, 6, 2, 1, 3, 4, 5, 6, 7, 8]  # release, plan, dataset, then the other columns
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        key = tuple(_nulls_last(r[i]) for i in order)
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    assert got == sorted(r for _, r in best.values())
    nulls = [r for r in rl.dedup_raw_tracker(df).collect() if r.u_id is None]
    assert len(nulls) == sum(1 for r in rows if r[0] is None)
