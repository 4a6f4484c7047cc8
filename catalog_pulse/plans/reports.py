"""Jobs building the health reports and their intermediate detail tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from catalog_pulse.operators import freshness as fr
from catalog_pulse.operators import releases as rl
from catalog_pulse.operators import reports as rp
from catalog_pulse.operators.assets import quantity
from catalog_pulse.plans.run import CatalogRun


def _run(spark: SparkSession, data_dir: str, rules: fr.FreshnessRules = fr.PROD, as_of=None) -> CatalogRun:
    return CatalogRun.from_folder(spark, data_dir, rules=rules, as_of=as_of)


def report_citywide(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One-row catalog summary under the prod rules."""
    return _run(spark, data_dir, fr.PROD, as_of).report_citywide()


def report_citywide_dev(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One-row catalog summary under the test rules."""
    return _run(spark, data_dir, fr.DEV, as_of).report_citywide()


def report_agency(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Agency scorecard under the prod rules."""
    return _run(spark, data_dir, fr.PROD, as_of).report_agency()


def report_agency_dev(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Agency scorecard under the test rules."""
    return _run(spark, data_dir, fr.DEV, as_of).report_agency()


def report_datasets(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per-dataset detail under the prod rules."""
    return _run(spark, data_dir, fr.PROD, as_of).report_datasets()


def report_datasets_dev(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per-dataset detail under the test rules."""
    return _run(spark, data_dir, fr.DEV, as_of).report_datasets()


def report_not_released(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Releases still scheduled although their planned day has arrived."""
    return _run(spark, data_dir, fr.PROD, as_of).report_not_released()


def report_source_dates(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Last update of each input, from its own inventory row, plus the run date."""
    return _run(spark, data_dir, fr.PROD, as_of).report_source_dates()


def join_agency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, freshness and compliance per agency side by side, no defaults."""
    run = _run(spark, data_dir)
    joined = rp.join_agency_metrics(
        quantity(run.curated),
        fr.freshness_rate(run.scored_freshness),
        rl.compliance(run.releases),
    )
    return joined.select("agency", *rp.AGENCY_METRICS)


def agency_scorecard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agency scorecard with ratios as six-place text or placeholder texts."""
    return rp.agency_scorecard_text(_run(spark, data_dir).report_agency())


def asset_release_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated asset with its freshness score and its in-window release."""
    run = _run(spark, data_dir)
    detail = rp.asset_release_detail(run.scored_assets, run.releases)
    return detail.drop("inventory_automation", "inventory_frequency")


def backfill_update_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automation and cadence of each detail row, backfilled from the raw inventory."""
    run = _run(spark, data_dir)
    return rp.detail_rows(run.scored_assets, run.releases).select(
        "uid", "dataset_name", "automation", "update_frequency"
    )


def freshness_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published freshness label of each detail row."""
    return _run(spark, data_dir).report_datasets().select("dataset_name", "release_status", "updated_on_time")


def release_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published on-time label of each detail row."""
    return _run(spark, data_dir).report_datasets().select("dataset_name", "released_on_time")


def tracker_only_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency spellings credited with in-window releases but found on no curated asset."""
    run = _run(spark, data_dir)
    return rp.tracker_only_agencies(run.scored_assets, run.releases)


def check_report_invariants(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Cross-checks of the built prod reports: totals, counts, ratio ranges, unique agencies.

    The shared frames are stored once for the six reports the checks read, and
    freed again once the six verdicts are computed.
    """
    run = CatalogRun.from_folder(spark, data_dir, rules=fr.PROD, as_of=as_of, reuse=True)
    try:
        run.store()
        verdicts = run.invariants().collect()
    finally:
        run.release()
    return spark.createDataFrame(verdicts, "check string, passed boolean")
