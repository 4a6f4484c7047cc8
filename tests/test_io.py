"""Readers, typed loads and publishing round-trip the values exactly."""

import os

import pytest
from pyspark.sql import functions as F

from catalog_pulse.__main__ import main
from catalog_pulse.plans import publishing
from catalog_pulse.plans.run import CatalogRun
from catalog_pulse.sources.readers import read_export
from catalog_pulse.sources.schemas import INVENTORY, POLICY, TRACKER
from catalog_pulse.sources.writers import write_table
from tests.support import data_dir

# Values invented for the test: blanks, trailing spaces, quotes, commas and line breaks.
TRICKY = [
    ("a-1", "Parks", "Name, with comma", "u", "June 2, 2014", "Yes", "Biannually ", None, "dataset", 5, True, None),
    ("a-2", "", 'Quote "inside"', "u", "", None, "  Weekly", "2026-01-01T00:00:00.000", "map", None, None, "a-1"),
    ("a-3", None, "Line\nbreak", None, None, "No", "", None, None, 0, False, ""),
]


@pytest.mark.parametrize(("fmt", "options"), [("parquet", {}), ("json", {}), ("csv", {"multiLine": "true"})])
def test_export_round_trip_keeps_blanks_nulls_and_spaces(spark, scratch_dir, fmt, options):
    df = spark.createDataFrame(TRICKY, INVENTORY)
    path = os.path.join(scratch_dir, f"inventory.{fmt}")
    write_table(df, path, fmt)
    back = read_export(spark, path, INVENTORY, fmt, **options)
    assert sorted(map(tuple, back.collect())) == sorted(TRICKY)


def test_csv_is_split_by_lines_unless_texts_span_them(spark, scratch_dir):
    one_line = [row for row in TRICKY if "\n" not in row[2]]
    path = os.path.join(scratch_dir, "split.csv")
    write_table(spark.createDataFrame(one_line * 500, INVENTORY).coalesce(1), path, "csv")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        split = read_export(spark, path, INVENTORY, "csv")
        assert split.rdd.getNumPartitions() > 1
        assert sorted(set(map(tuple, split.collect()))) == sorted(one_line) and split.count() == 1000
        assert read_export(spark, path, INVENTORY, "csv", multiLine="true").rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    broken = os.path.join(scratch_dir, "broken.csv")
    write_table(spark.createDataFrame(TRICKY, INVENTORY), broken, "csv")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_export(spark, broken, INVENTORY, "csv").collect()


def test_reader_drops_extra_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "wide")
    spark.createDataFrame(TRICKY, INVENTORY).selectExpr("*", "1 AS extra").write.parquet(path)
    assert read_export(spark, path, INVENTORY).columns == INVENTORY.fieldNames()


def _input_folder(spark, scratch_dir, inventory_rows=None, tracker_edit=None):
    folder = os.path.join(scratch_dir, "inputs")
    src = data_dir("sf0.001")
    os.makedirs(folder)
    read_export(spark, f"{src}/cadence_policy.parquet", POLICY).write.parquet(f"{folder}/cadence_policy.parquet")
    inventory = read_export(spark, f"{src}/asset_inventory.parquet", INVENTORY)
    if inventory_rows is not None:
        inventory = inventory.unionByName(spark.createDataFrame(inventory_rows, INVENTORY))
    inventory.write.parquet(f"{folder}/asset_inventory.parquet")
    tracker = read_export(spark, f"{src}/release_plan.parquet", TRACKER)
    if tracker_edit is not None:
        tracker = tracker_edit(tracker)
    tracker.write.parquet(f"{folder}/release_plan.parquet")
    return folder


def test_load_inventory_rejects_repeated_keys(spark, scratch_dir):
    folder = _input_folder(spark, scratch_dir, inventory_rows=[TRICKY[0], TRICKY[0]])
    with pytest.raises(ValueError, match="a-1"):
        publishing.load_inventory(spark, folder, target=os.path.join(scratch_dir, "out"))


def test_load_tracker_keeps_rows_and_link_text(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    src = data_dir("sf0.001")
    loaded = publishing.load_tracker(spark, src, target=out)
    raw = read_export(spark, f"{src}/release_plan.parquet", TRACKER)
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_refresh_publishes_exact_headers_and_replaces_copies(spark, scratch_dir):
    out = os.path.join(scratch_dir, "published")
    def refresh() -> dict:
        rows = publishing.refresh_reports(spark, data_dir("sf0.001"), "prod", out).collect()
        return {r.report: r.row_count for r in rows}

    first = refresh()
    again = refresh()
    assert first == again
    assert first["citywide"] == 1 and 1 <= first["dates"] <= 3
    agency = spark.read.parquet(f"{out}/prod/agency")
    assert agency.columns == list(publishing.AGENCY_HEADERS.values())
    datasets = spark.read.parquet(f"{out}/prod/datasets")
    assert datasets.columns == list(publishing.DATASET_HEADERS.values())
    assert "Planned releases released on  time within last 12mo?" in datasets.columns
    texts = {r[0] for r in agency.select(publishing.PCT_UPDATED).collect()}
    assert "No automated datasets" in texts
    assert all(t == "No automated datasets" or len(t.split(".")[1]) == 6 for t in texts)
    citywide = spark.read.parquet(f"{out}/prod/citywide")
    assert dict(citywide.dtypes)[publishing.PCT_UPDATED] == "double"
    overdue = citywide.collect()[0][publishing.OVERDUE]
    assert spark.read.parquet(f"{out}/prod/datasets_not_released").count() == overdue


def test_refresh_stops_before_writing_on_bad_strict_dates(spark, scratch_dir):
    def corrupt(tracker):
        # An unparseable plan date, made up for the test, on a scored row.
        return tracker.withColumn(
            "latest_plan_date",
            F.when(F.col("release_status") == "Released", F.lit("TBD")).otherwise(F.col("latest_plan_date")),
        )

    folder = _input_folder(spark, scratch_dir, tracker_edit=corrupt)
    out = os.path.join(scratch_dir, "published")
    stored_root = spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/catalog_pulse"
    before = set(os.listdir(stored_root)) if os.path.isdir(stored_root) else set()
    # The error surfaces from the JVM, wrapped in a Py4J or PySpark exception.
    with pytest.raises(Exception, match="unparseable latest_plan_date: 'TBD'"):
        publishing.refresh_reports(spark, folder, "dev", out)
    assert not os.path.exists(f"{out}/test")
    after = set(os.listdir(stored_root)) if os.path.isdir(stored_root) else set()
    assert after <= before, "a failed run must free what it stored"


def test_rerun_after_a_stop_rewrites_all_five_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "published")
    first = sorted(map(tuple, publishing.refresh_reports(spark, data_dir("sf0.001"), "dev", out).collect()))
    # Simulate a run stopped part-way: one table gone, another left with a half-written attempt.
    agency = f"{out}/test/agency"
    for name in os.listdir(agency):
        os.remove(os.path.join(agency, name))
    os.rmdir(agency)
    os.makedirs(f"{out}/test/datasets/_temporary/0")
    again = sorted(map(tuple, publishing.refresh_reports(spark, data_dir("sf0.001"), "dev", out).collect()))
    assert again == first
    assert sorted(os.listdir(f"{out}/test")) == ["agency", "citywide", "datasets", "datasets_not_released", "dates"]
    assert not os.path.exists(f"{out}/test/datasets/_temporary")


def test_combined_refresh_equals_the_two_separate_ones(spark, scratch_dir):
    together = os.path.join(scratch_dir, "together")
    apart = os.path.join(scratch_dir, "apart")
    got = sorted(map(tuple, publishing.refresh_reports_all(spark, data_dir("sf0.001"), together).collect()))
    want = []
    for policy, target in (("prod", "prod"), ("dev", "test")):
        rows = publishing.refresh_reports(spark, data_dir("sf0.001"), policy, apart).collect()
        want += [(target, r.report, r.row_count) for r in rows]
    assert got == sorted(want)
    for target in ("prod", "test"):
        for table in ("citywide", "agency", "datasets", "datasets_not_released", "dates"):
            a = sorted(map(repr, spark.read.parquet(f"{together}/{target}/{table}").collect()))
            b = sorted(map(repr, spark.read.parquet(f"{apart}/{target}/{table}").collect()))
            assert a == b, (target, table)


def test_command_line_refresh_and_csv_load(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cli")
    assert main(["refresh", "--data", data_dir("sf0.001"), "--target", out, "--policy", "dev"]) == 0
    assert sorted(os.listdir(f"{out}/test")) == ["agency", "citywide", "datasets", "datasets_not_released", "dates"]
    exports = os.path.join(scratch_dir, "exports")
    for name, schema in (("asset_inventory", INVENTORY), ("release_plan", TRACKER)):
        table = read_export(spark, f"{data_dir('sf0.001')}/{name}.parquet", schema)
        write_table(table, f"{exports}/{name}.csv", "csv")
    assert main(["load", "--data", exports, "--format", "csv", "--target", out]) == 0
    loaded = spark.read.parquet(f"{out}/tables/asset_inventory")
    original = read_export(spark, f"{data_dir('sf0.001')}/asset_inventory.parquet", INVENTORY)
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, original.collect()))


def test_bucketed_inventory_table_gives_the_same_reports(spark, capsys):
    src = data_dir("sf0.001")
    publishing.load_inventory(spark, src, table="pulse_inventory", buckets=8)
    publishing.load_tracker(spark, src, table="pulse_tracker")
    read_export(spark, f"{src}/cadence_policy.parquet", POLICY).write.mode("overwrite").saveAsTable("pulse_policy")
    try:
        from_tables = CatalogRun.from_tables(spark, "pulse_inventory", "pulse_tracker", "pulse_policy")
        from_folder = CatalogRun.from_folder(spark, src)
        for name in ("citywide", "agency", "datasets", "datasets_not_released", "dates"):
            a = sorted(map(repr, from_tables.reports()[name].collect()))
            b = sorted(map(repr, from_folder.reports()[name].collect()))
            assert a == b, name
        previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            capsys.readouterr()
            CatalogRun.from_tables(spark, "pulse_inventory", "pulse_tracker", "pulse_policy").releases.explain()
            plan = capsys.readouterr().out
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        assert "Bucketed: true" in plan or "SelectedBucketsCount" in plan
    finally:
        for table in ("pulse_inventory", "pulse_tracker", "pulse_policy"):
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_stored_frames_cut_lineage_and_are_freed(spark, capsys):
    folder = spark.sparkContext.getCheckpointDir()
    root = folder.removeprefix("file:") + "/catalog_pulse"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    run = CatalogRun.from_folder(spark, data_dir("sf0.001"), reuse=True)
    run.store()
    capsys.readouterr()
    run.releases.explain()
    plan = capsys.readouterr().out
    # the stored releases read only their own copy, not the tracker or the inventory
    assert "release_plan.parquet" not in plan and "asset_inventory.parquet" not in plan
    assert "FileScan parquet" in plan and "Join" not in plan and "Window" not in plan
    stored = set(os.listdir(root)) - before
    assert len(stored) == 2
    run.release()
    assert not set(os.listdir(root)) & stored


def test_row_counts_come_from_the_write(spark, scratch_dir):
    reports = {"citywide": spark.range(1), "datasets": spark.range(935), "dates": spark.range(5).where("id > 9")}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(publishing, "published_forms", dict)
        counts = publishing.publish(spark, reports, scratch_dir, "csv")
        publishing.publish(spark, dict.fromkeys(reports, spark.range(2)), scratch_dir, "csv")
    assert dict(map(tuple, counts.collect())) == {"citywide": 1, "datasets": 935, "dates": 0}


def test_detail_reports_can_go_to_the_test_tables(spark, scratch_dir):
    publishing.publish_dataset_detail(spark, data_dir("sf0.001"), scratch_dir, env="test")
    assert os.listdir(scratch_dir) == ["test"]
    with pytest.raises(ValueError, match="unknown env"):
        publishing.publish_reports(spark, data_dir("sf0.001"), scratch_dir, env="staging")


def _undated(spark, status, plan, release):
    # A tracker row without an asset id and with a release day made up for the test.
    row = (None, "Parks", "t", "d", status, None, plan, release, None)
    return lambda tracker: tracker.unionByName(spark.createDataFrame([row], TRACKER))


@pytest.mark.parametrize("status", ["Released", "Scheduled for release", "Under Review"])
@pytest.mark.parametrize("plan", ["2026-06-01", "2020-01-01", None])
def test_unreadable_release_day_stops_scoring_whatever_status_and_plan(spark, status, plan):
    tracker = _undated(spark, status, plan, "TBD")(read_export(spark, f"{data_dir('odd')}/release_plan.parquet", TRACKER))
    run = CatalogRun.from_folder(spark, data_dir("odd"))
    run.tracker = tracker
    with pytest.raises(Exception, match="unparseable release_date: 'TBD'"):
        run.scored_releases.collect()


def _published(spark, folder):
    return {name: sorted(map(repr, spark.read.parquet(f"{folder}/{name}").collect())) for name in os.listdir(folder)}


@pytest.mark.parametrize("refresh", [publishing.refresh_reports, publishing.refresh_reports_all])
def test_unreadable_release_day_keeps_the_published_tables(spark, scratch_dir, refresh):
    out = os.path.join(scratch_dir, "published")
    publishing.refresh_reports(spark, data_dir("sf0.001"), target=out)
    before = _published(spark, f"{out}/prod")
    folder = _input_folder(spark, scratch_dir, tracker_edit=_undated(spark, "Released", "2020-01-01", "TBD"))
    with pytest.raises(Exception, match="unparseable release_date: 'TBD'"):
        refresh(spark, folder, target=out)
    assert _published(spark, f"{out}/prod") == before


def test_failed_write_or_check_keeps_the_published_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "tables")
    dates = {"dates": spark.createDataFrame([("old", "2026-01-01")], "source string, updated_on string")}
    publishing.publish(spark, dates, out)
    before = _published(spark, out)
    new = {"dates": spark.createDataFrame([("new", "2026-01-02")], "source string, updated_on string")}
    broken = {"dates": new["dates"].withColumn("source", F.raise_error(F.lit("lost")).cast("string"))}
    with pytest.raises(Exception, match="lost"):
        publishing.publish(spark, broken, out)
    assert _published(spark, out) == before

    def refuse(names, folder):
        raise ValueError(f"refused {list(names)}")

    with pytest.raises(ValueError, match="refused"):
        publishing.publish(spark, new, out, check=refuse)
    assert _published(spark, out) == before
    publishing.publish(spark, new, out)
    assert "new" in _published(spark, out)["dates"][0]
    assert _published(spark, f"{out}-standby") == before


def test_command_line_asks_for_a_target(spark, capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--data", data_dir("sf0.001")])
    assert "--target" in capsys.readouterr().err
