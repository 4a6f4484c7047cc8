"""Snapshots, lineage and name matching on small invented catalogs."""

import datetime as dt
import os

import pytest
from catalog_pulse.operators.agency_names import match_agency_names
from catalog_pulse.operators.releases import title_key
from catalog_pulse.plans import history, publishing
from catalog_pulse.sources.readers import read_archive, read_inventory, read_policy
from tests.support import data_dir


def _copy_of_inputs(spark, folder, edit=lambda inventory: inventory):
    src = data_dir("sf0.001")
    edit(read_inventory(spark, src)).write.parquet(f"{folder}/asset_inventory.parquet")
    read_archive(spark, src).write.parquet(f"{folder}/inventory_archive.parquet")
    read_policy(spark, src).write.parquet(f"{folder}/cadence_policy.parquet")
    return folder


def test_archive_gains_days_and_replaces_only_the_day_stored_again(spark, scratch_dir):
    folder, out = _copy_of_inputs(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out"

    def store(day):
        return {r.snapshot_date: r.assets for r in history.archive_inventory(spark, folder, out, day).collect()}

    first = store("2026-07-01")
    second = store("2026-07-02")
    assert second == {**first, dt.date(2026, 7, 2): first[dt.date(2026, 7, 1)]}
    read_inventory(spark, data_dir("sf0.001")).limit(7).write.mode("overwrite").parquet(
        f"{folder}/asset_inventory.parquet"
    )
    assert store("2026-07-02") == {**first, dt.date(2026, 7, 2): 7}


def test_repeated_asset_id_stops_archiving_and_publishing_before_any_write(spark, scratch_dir):
    folder = _copy_of_inputs(spark, f"{scratch_dir}/in", lambda inventory: inventory.union(inventory.limit(1)))
    spark.read.parquet(f"{data_dir('sf0.001')}/release_plan.parquet").write.parquet(f"{folder}/release_plan.parquet")
    out = f"{scratch_dir}/out"
    for job in (history.archive_inventory, publishing.refresh_reports_prod, publishing.refresh_reports_all):
        spark.conf.set("catalog_pulse.publish_root", out)
        try:
            with pytest.raises(ValueError, match="unique"):
                job(spark, folder)
        finally:
            spark.conf.unset("catalog_pulse.publish_root")
    assert not os.path.exists(out)


def test_agency_names_match_by_words_or_not_at_all(spark):
    assets = ["Department of Parks", "Department of Parks", "department of parks", "Fire Department", "Not filled out"]
    releases = ["Dept. of Parks", "PARKS Department", "Fire", "Water Department", "of the", "Not filled", "Fire Department"]
    matches = match_agency_names(
        spark.createDataFrame([(a,) for a in assets], "agency string"),
        spark.createDataFrame([(a,) for a in [*releases, None]], "agency string"),
    )
    assert {r.tracker_agency: (r.inventory_agency, r.similarity) for r in matches.collect()} == {
        "Dept. of Parks": ("Department of Parks", 1.0),
        "PARKS Department": ("Department of Parks", 1.0),
        "Fire": (None, None),
        "Water Department": (None, None),
        "of the": (None, None),
        "Not filled": (None, None),
    }


def test_titles_compare_without_case_and_white_space(spark):
    titles = [("  Noise \t\n Map ",), ("noise map",), ("noise-map",), ("  ",), (None,)]
    rows = spark.createDataFrame(titles, "t string").select(title_key("t")).collect()
    assert [r[0] for r in rows] == ["noise map", "noise map", "noise-map", None, None]
