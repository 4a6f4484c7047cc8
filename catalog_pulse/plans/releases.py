"""Jobs over the release tracker: parsing, de-duplication, scoping and compliance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_pulse.config import resolve_as_of
from catalog_pulse.functions.text import first_json_member
from catalog_pulse.operators import releases as rl
from catalog_pulse.operators.agency_names import match_agency_names
from catalog_pulse.operators.assets import curate_assets
from catalog_pulse.operators.checks import tracker_date_violations
from catalog_pulse.operators.delays import catalog_on_release_day, delay_survival
from catalog_pulse.operators.history import snapshot_calendar
from catalog_pulse.operators.profiling import value_profile
from catalog_pulse.plans.history import table_of
from catalog_pulse.plans.run import CatalogRun
from catalog_pulse.sources.feed import follow_tracker
from catalog_pulse.sources.readers import read_archive, read_inventory, read_tracker


def filter_release_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker rows released, scheduled or under review; removed plans drop out."""
    return rl.filter_release_status(read_tracker(spark, data_dir))


def parse_tracker_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed latest-plan and release timestamps of the kept tracker rows."""
    kept = rl.filter_release_status(read_tracker(spark, data_dir))
    return kept.select(
        "u_id", "release_status", rl.latest_plan().alias("latest_plan"), rl.actual_release().alias("release")
    )


def release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored days from latest plan to release and the 14-day on-time flag."""
    kept = rl.filter_release_status(read_tracker(spark, data_dir)).select(
        "u_id", rl.latest_plan().alias("latest_plan"), rl.actual_release().alias("release")
    )
    return rl.with_release_lag(kept)


def extract_release_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release link from the JSON link field, or 'NA'."""
    return read_tracker(spark, data_dir).select("u_id", "url1", first_json_member("url1").alias("url"))


def dedup_earliest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw tracker row per asset id (earliest release); rows without an id all kept."""
    return rl.dedup_raw_tracker(read_tracker(spark, data_dir))


def filter_trailing_window(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Raw tracker rows planned within the 12 months up to the as-of day."""
    day = resolve_as_of(spark, as_of)
    return read_tracker(spark, data_dir).where(rl.in_trailing_window(rl.latest_plan(), day))


def enrich_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker rows with the matched inventory asset's id, type and raw agency."""
    tracker = read_tracker(spark, data_dir)
    enriched = rl.enrich_tracker(tracker, read_inventory(spark, data_dir))
    return enriched.select(*tracker.columns, "uid", "type", "inventory_agency")


def reconcile_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agency each tracker row is credited to."""
    enriched = rl.enrich_tracker(read_tracker(spark, data_dir), read_inventory(spark, data_dir))
    return enriched.select(
        "u_id", "release_status", F.col("agency").alias("tracker_agency"), rl.reconciled_agency().alias("agency")
    )


def scope_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tracker rows about a curated asset, or still scheduled."""
    tracker = read_tracker(spark, data_dir)
    curated = curate_assets(read_inventory(spark, data_dir))
    return rl.mark_counted(tracker, curated.select("uid")).where(rl.in_scope()).select(*tracker.columns)


def deduped_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tracker rows, parsed and scored, one per asset id."""
    return rl.deduped_tracker(read_tracker(spark, data_dir))


def scored_releases(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """In-window releases matched to the inventory, in scope, with reconciled agency."""
    return CatalogRun.from_folder(spark, data_dir, as_of=as_of).scored_releases


def unmatched_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window releases without a curated asset (null ids kept)."""
    run = CatalogRun.from_folder(spark, data_dir)
    return run.releases.where(~F.col("counted")).select(*rl.SCORED_RELEASE_COLUMNS)


def overdue_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, in-window releases still scheduled."""
    return compliance_by_agency(spark, data_dir).where(F.col("overdue_releases") > 0).select(
        "agency", "overdue_releases"
    )


def compliance_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, planned releases, on-time ones, their share and the overdue count."""
    return rl.compliance(CatalogRun.from_folder(spark, data_dir).releases)


def total_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-wide share of planned releases on time and the overdue count."""
    return rl.compliance(CatalogRun.from_folder(spark, data_dir).releases, by=())


def check_tracker_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts of scored tracker rows that would stop a strict run."""
    return tracker_date_violations(read_tracker(spark, data_dir))


def profile_release_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of release status over the raw tracker, null last."""
    return value_profile(read_tracker(spark, data_dir), "release_status")


def release_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, in-window releases early, within the grace period, late and never released."""
    return rl.lag_profile(CatalogRun.from_folder(spark, data_dir).releases)


def plan_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, how often releases were postponed, and on-time shares against the latest and the first plan."""
    return rl.plan_slippage(CatalogRun.from_folder(spark, data_dir).releases)


def agency_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed inventory spelling for each agency name that only the tracker uses."""
    run = CatalogRun.from_folder(spark, data_dir)
    return match_agency_names(run.curated, run.releases)


def match_unlinked_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases without a curated asset, with the published assets of the same title and agency."""
    run = CatalogRun.from_folder(spark, data_dir)
    names = match_agency_names(run.curated, run.releases)
    return rl.match_published(run.releases.where(~F.col("counted")), run.curated, names)


def release_delay_survival(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per agency and delay, the share of planned datasets still unreleased after it."""
    run = CatalogRun.from_folder(spark, data_dir, as_of=as_of)
    return delay_survival(run.scored_releases, run.as_of)


def release_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each released asset as the catalog showed it on its release day, and whether that fits the reported day."""
    archive = read_archive(spark, data_dir)
    return catalog_on_release_day(deduped_tracker(spark, data_dir), archive, snapshot_calendar(archive))


def tracker_feed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Take in tracker exports that are new since the last run; return the current tracker, one row per asset id.

    Exports are the files and folders of ``data_dir`` named ``release_plan*.parquet``.
    """
    folder = table_of(spark, data_dir, "tracker_feed", target)
    return follow_tracker(spark, f"{data_dir.rstrip('/')}/release_plan*.parquet", folder)
