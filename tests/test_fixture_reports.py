"""The five reports on the hand-worked catalog of :mod:`tests.fixture`."""

import datetime as dt

import pytest

from catalog_pulse.operators import freshness as fr
from catalog_pulse.operators.reports import tracker_only_agencies
from catalog_pulse.plans.reports import check_report_invariants
from tests import fixture
from tests.support import data_dir


@pytest.fixture(scope="module")
def prod(spark):
    return fixture.run(spark, fr.PROD)


@pytest.fixture(scope="module")
def dev(spark):
    return fixture.run(spark, fr.DEV)


def test_curated_assets_drop_derived_copies_and_uncounted_types(prod):
    uids = sorted(r.uid for r in prod.curated.collect())
    assert uids == sorted(["inv", "trk", "p1", "p5", "f1", "f2", "n1", "n2"])


def test_releases_in_scope(prod):
    names = sorted(r.dataset for r in prod.scored_releases.collect())
    assert names == sorted(["t1", "t3", "t6", "t7", "t10", "t11", "t13", "t15"])


def test_citywide_prod(prod):
    row = prod.report_citywide().collect()[0].asDict()
    assert row == {
        "scope": "Citywide",
        "number_of_rows": 1162,
        "number_of_datasets": 8,
        "pct_updated_on_time": pytest.approx(0.6),
        "pct_released_on_time": pytest.approx(0.25),
        "overdue_releases": 4,
    }


def test_citywide_dev_changes_only_freshness(dev):
    row = dev.report_citywide().collect()[0]
    assert row.pct_updated_on_time == pytest.approx(0.4)
    assert (row.number_of_rows, row.number_of_datasets, row.overdue_releases) == (1162, 8, 4)
    assert row.pct_released_on_time == pytest.approx(0.25)


def test_agency_scorecard(prod):
    got = {r.agency: tuple(r)[1:] for r in prod.report_agency().collect()}
    assert got == {
        "Tech": (2, 150, 0.5, 0.0, 1),
        "Parks": (2, 1000, 0.5, 1.0, 0),
        "Fire": (2, 12, 1.0, 0.0, 0),
        "Not filled out": (2, 0, None, None, 0),
        "": (0, 0, None, 1.0, 0),
        "Water": (0, 0, None, 0.0, 2),
        "Parks Dept": (0, 0, None, 0.0, 1),
    }


def test_dataset_detail_labels(prod, dev):
    prod_rows = {r.dataset_name: r for r in prod.report_datasets().collect()}
    dev_rows = {r.dataset_name: r for r in dev.report_datasets().collect()}
    expected = {
        # name: agency, frequency, updated (prod), updated (dev), released
        "inv": ("Tech", "Daily", "Yes", "Yes", "Not in Open Plan Tracker"),
        "trk": ("Tech", "Daily", "Not yet released", "Not yet released", "No"),
        "p1": ("Parks", "Weekly", "No", "No", "Yes"),
        "p5": ("Parks", "Monthly", "Yes", "No", "No"),
        "f1": ("Fire", "Biannually", "Yes", "No", "No"),
        "f2": ("Fire", "Biannually", "Not determined", "Not determined", "Not in Open Plan Tracker"),
        "n1": ("Not filled out", "Historical data", "No regular updates", "Not determined", "Not in Open Plan Tracker"),
        "n2": ("Not filled out", "As needed", "No regular updates", "No regular updates", "Yes"),
        "t6": ("Water", None, "Not yet released", "Not yet released", "No"),
        "t7": ("Water", None, "Not yet released", "Not yet released", "No"),
        "t11": ("Parks Dept", "As needed", "Not yet released", "Not yet released", "No"),
    }
    assert set(prod_rows) == set(expected)
    for name, (agency, freq, updated, updated_dev, released) in expected.items():
        row = prod_rows[name]
        assert (row.agency, row.update_frequency, row.updated_on_time, row.released_on_time) == (
            agency,
            freq,
            updated,
            released,
        ), name
        assert dev_rows[name].updated_on_time == updated_dev, name
    made_public = {n: r.date_made_public for n, r in prod_rows.items()}
    assert made_public["inv"] == made_public["trk"] == dt.date(2019, 8, 9)
    assert made_public["p1"] == dt.date(2020, 1, 15)
    assert all(made_public[n] is None for n in ("p5", "f1", "f2", "n1", "n2", "t6", "t7", "t11"))
    assert prod_rows["t6"].url == "https://example.org/t6"
    assert prod_rows["t7"].url == prod_rows["t11"].url == "NA"
    assert prod_rows["t11"].asset_type == "href"
    assert prod_rows["t6"].asset_type is None and prod_rows["t7"].asset_type is None


def test_not_released(prod):
    names = sorted(r.dataset_name for r in prod.report_not_released().collect())
    assert names == sorted(["trk", "t6", "t7", "t11"])


def test_source_dates(prod):
    got = {r.source: r.updated_on for r in prod.report_source_dates().collect()}
    assert got == {
        "1. Dashboard": "2024-06-30",
        "2. Published Asset Inventory": "2024-06-29",
        "3. Open Plan Tracker": "2024-06-28",
    }


def test_reports_do_not_depend_on_partitioning(spark, prod):
    shuffled = fixture.run(spark)
    shuffled.inventory = shuffled.inventory.repartition(7)
    shuffled.tracker = shuffled.tracker.repartition(5, "agency")
    for name in ("citywide", "agency", "datasets", "datasets_not_released", "dates"):
        want = sorted(map(tuple, prod.reports()[name].collect()), key=repr)
        got = sorted(map(tuple, shuffled.reports()[name].collect()), key=repr)
        assert want == got, name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_invariants_hold_on_the_tables(spark, folder):
    verdicts = {r.check: r.passed for r in check_report_invariants(spark, data_dir(folder)).collect()}
    assert verdicts == {
        "agency_datasets_sum": True,
        "agency_rows_sum": True,
        "datasets_rows": True,
        "not_released_count": True,
        "ratios_in_range": True,
        "agency_unique": True,
    }


def test_tracker_only_agencies(prod):
    rows = tracker_only_agencies(prod.scored_assets, prod.releases).collect()
    got = {r.agency: (r.releases, r.overdue_releases) for r in rows}
    assert got == {"Water": (2, 2), "Parks Dept": (1, 1), "": (1, 0)}
