"""Assembly of the five health reports from the scored inputs.

Inputs are three frames, each built once per run:

* ``scored_assets`` - every curated asset with its freshness columns
  (:func:`catalog_pulse.operators.freshness.score_assets`);
* ``releases`` - the in-window, in-scope releases
  (:func:`catalog_pulse.operators.releases.score_releases`);
* ``irregular`` - the policy's "no regular updates" labels.

The catalog-wide and per-agency figures are aggregated from the asset and
release rows themselves, never from the labelled detail report. Per-agency
metrics from the two sources are combined with one union and one grouped
aggregate rather than outer joins, so each agency's rows meet in a single
shuffle with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_pulse.config import RUN_DATE_LABEL, SCHEDULED, SOURCE_LABELS
from catalog_pulse.functions.dates import day_text
from catalog_pulse.functions.text import decimal_text
from catalog_pulse.operators.assets import publication_date
from catalog_pulse.operators.releases import never_matching_when_null
from catalog_pulse.operators.sizing import broadcast_if_small

# Published texts: placeholders for missing agency ratios, then the labels of the detail report.
NO_MEASURABLE = "No automated datasets"
NO_RELEASES = "No datasets in the tracker"
NOT_YET_RELEASED = "Not yet released"
NO_REGULAR_UPDATES = "No regular updates"
NOT_DETERMINED = "Not determined"
NOT_IN_TRACKER = "Not in Open Plan Tracker"

# Columns of the side-by-side agency metrics, in output order.
AGENCY_METRICS = (
    "number_of_datasets",
    "number_of_rows",
    "measurable",
    "fresh_count",
    "pct_updated_on_time",
    "planned",
    "on_time_count",
    "pct_released_on_time",
    "overdue_releases",
)


def join_agency_metrics(*per_agency: DataFrame) -> DataFrame:
    """Per-agency tables side by side, one row per agency found in any of them.

    Each input has at most one row per ``agency``; where an agency is missing
    from an input, that input's columns are null. Built as a union and one
    grouped aggregate, equal to chained full outer joins on ``agency``.
    """
    combined = per_agency[0]
    for part in per_agency[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    metrics = [c for c in combined.columns if c != "agency"]
    return combined.groupBy("agency").agg(*[F.max(c).alias(c) for c in metrics])


def _asset_facts(scored_assets: DataFrame) -> DataFrame:
    """Narrow per-asset facts shared by the catalog-wide and agency figures."""
    return scored_assets.select(
        "agency",
        F.lit(1).alias("is_dataset"),
        "row_count",
        F.col("measurable").cast("int").alias("is_measurable"),
        (F.col("fresh") == F.lit("Yes")).cast("int").alias("is_fresh"),
        F.lit(None).cast("int").alias("is_release"),
        F.lit(None).cast("int").alias("is_on_time"),
        F.lit(None).cast("int").alias("is_overdue"),
    )


def _release_facts(releases: DataFrame) -> DataFrame:
    return releases.select(
        "agency",
        F.lit(None).cast("int").alias("is_dataset"),
        F.lit(None).cast("long").alias("row_count"),
        F.lit(None).cast("int").alias("is_measurable"),
        F.lit(None).cast("int").alias("is_fresh"),
        F.lit(1).alias("is_release"),
        F.col("on_time").cast("int").alias("is_on_time"),
        (F.col("release_status") == F.lit(SCHEDULED)).cast("int").alias("is_overdue"),
    )


def _metric_aggs() -> list:
    zero = F.lit(0)
    measurable = F.coalesce(F.sum("is_measurable"), zero)
    planned = F.coalesce(F.sum("is_release"), zero)
    return [
        F.coalesce(F.sum("is_dataset"), zero).cast("long").alias("number_of_datasets"),
        F.coalesce(F.sum("row_count"), zero).cast("long").alias("number_of_rows"),
        F.try_divide(F.coalesce(F.sum("is_fresh"), zero), measurable).cast("double").alias("pct_updated_on_time"),
        F.try_divide(F.coalesce(F.sum("is_on_time"), zero), planned).cast("double").alias("pct_released_on_time"),
        F.coalesce(F.sum("is_overdue"), zero).cast("long").alias("overdue_releases"),
    ]


def report_citywide(scored_assets: DataFrame, releases: DataFrame) -> DataFrame:
    """One-row catalog summary; releases without an agency count here."""
    facts = _asset_facts(scored_assets).unionByName(_release_facts(releases))
    return facts.agg(*_metric_aggs()).select(
        F.lit("Citywide").alias("scope"),
        "number_of_rows",
        "number_of_datasets",
        "pct_updated_on_time",
        "pct_released_on_time",
        "overdue_releases",
    )


def report_agency(scored_assets: DataFrame, releases: DataFrame) -> DataFrame:
    """Agency scorecard: one row per agency of the assets or of agency-bearing releases."""
    facts = _asset_facts(scored_assets).unionByName(
        _release_facts(releases.where(F.col("agency").isNotNull()))
    )
    return facts.groupBy("agency").agg(*_metric_aggs())


def agency_scorecard_text(agency_report: DataFrame) -> DataFrame:
    """The scorecard in published form: ratios as six-place text or an explanatory placeholder."""
    return agency_report.select(
        "agency",
        "number_of_datasets",
        "number_of_rows",
        F.coalesce(decimal_text("pct_updated_on_time"), F.lit(NO_MEASURABLE)).alias("updated_on_time"),
        F.coalesce(decimal_text("pct_released_on_time"), F.lit(NO_RELEASES)).alias("released_on_time"),
        "overdue_releases",
    )


def asset_release_detail(scored_assets: DataFrame, releases: DataFrame) -> DataFrame:
    """Each curated asset with its freshness score and its in-window release, if any.

    ``releases`` holds at most one row per asset id, so the left join keeps one
    row per asset. Only releases of curated assets take part.
    """
    matched = releases.where(F.col("counted")).select(
        F.col("uid").alias("_release_uid"),
        "dataset_description",
        "latest_plan_date",
        "release_status",
        "release_date",
        "on_time_label",
        "on_time",
    )
    measurable = F.col("measurable")
    return scored_assets.join(matched, F.col("uid") == F.col("_release_uid"), "left").select(
        "uid",
        "agency",
        "name",
        "url",
        "type",
        "date_made_public",
        "last_updated",
        "row_count",
        F.when(measurable, F.col("update_automation")).alias("update_automation"),
        "cadence",
        "fresh",
        "dataset_description",
        "latest_plan_date",
        "release_status",
        "release_date",
        "on_time_label",
        "on_time",
        # Raw inventory values of the same asset, for the backfill.
        F.col("update_automation").alias("inventory_automation"),
        F.col("update_updatefrequency").alias("inventory_frequency"),
    )


def unmatched_releases(releases: DataFrame) -> DataFrame:
    """Releases without a curated asset (null ids included), appended to the detail report."""
    return releases.where(~F.col("counted"))


def detail_rows(scored_assets: DataFrame, releases: DataFrame) -> DataFrame:
    """Detail rows before labelling: curated assets with their releases, and unmatched releases.

    One full outer join on the asset id gives both, so releases are scored
    once. A release without a curated asset gets a key of its own that no
    asset has. ``automation`` and ``update_frequency`` fall back to the raw
    inventory values of the same uid.
    """
    own_key = F.xxhash64("dataset", "dataset_description", "latest_plan_date").cast("string")
    released = releases.select(
        never_matching_when_null(F.when(F.col("counted"), F.col("uid")), own_key).alias("_release_key"),
        "*",
    )
    assets, released = scored_assets.alias("asset"), released.alias("release")
    listed = F.col("asset.uid").isNotNull()
    return assets.join(released, F.col("asset.uid") == F.col("_release_key"), "full").select(
        F.when(listed, F.col("asset.uid")).otherwise(F.col("release.uid")).alias("uid"),
        F.when(listed, F.col("asset.agency")).otherwise(F.col("release.agency")).alias("agency"),
        F.when(listed, F.col("asset.name")).otherwise(F.col("release.dataset")).alias("dataset_name"),
        F.when(listed, F.col("asset.url")).otherwise(F.col("release.url")).alias("url"),
        F.when(listed, F.col("asset.type")).otherwise(F.col("release.type")).alias("asset_type"),
        "asset.date_made_public",
        F.col("asset.last_updated").alias("last_updated_on"),
        F.coalesce("asset.update_automation", F.when(~listed, F.col("release.inventory_automation"))).alias("automation"),
        F.coalesce(
            "asset.cadence",
            F.when(listed, F.col("asset.update_updatefrequency")).otherwise(F.col("release.inventory_frequency")),
        ).alias("update_frequency"),
        "asset.fresh",
        "release.latest_plan_date",
        "release.release_date",
        "release.on_time_label",
        "asset.row_count",
        "release.release_status",
        F.col("release.dataset_description").alias("description"),
    )


def label_detail_rows(details: DataFrame, irregular: DataFrame) -> DataFrame:
    """Add the published ``updated_on_time`` and ``released_on_time`` labels.

    ``updated_on_time``, first match wins: still scheduled, an irregular
    cadence, the freshness verdict, else not determined. ``irregular`` is the
    small table of irregular labels (column ``label``).
    """
    irregular_flags = broadcast_if_small(
        irregular.select(F.col("label").alias("_irregular_label"), F.lit(True).alias("_irregular")).distinct(),
        source=irregular,
    )
    marked = details.join(
        irregular_flags, F.col("update_frequency") == F.col("_irregular_label"), "left"
    )
    updated = (
        F.when(F.col("release_status") == F.lit(SCHEDULED), F.lit(NOT_YET_RELEASED))
        .when(F.col("_irregular"), F.lit(NO_REGULAR_UPDATES))
        .when(F.col("fresh").isin("Yes", "No"), F.col("fresh"))
        .otherwise(F.lit(NOT_DETERMINED))
    )
    return (
        marked.withColumn("updated_on_time", updated)
        .withColumn("released_on_time", F.coalesce("on_time_label", F.lit(NOT_IN_TRACKER)))
        .drop("_irregular_label", "_irregular")
    )


DATASET_COLUMNS = (
    "agency",
    "dataset_name",
    "url",
    "asset_type",
    "date_made_public",
    "last_updated_on",
    "automation",
    "update_frequency",
    "updated_on_time",
    "latest_plan_date",
    "release_date",
    "released_on_time",
    "row_count",
    "release_status",
    "description",
)


def report_datasets(scored_assets: DataFrame, releases: DataFrame, irregular: DataFrame) -> DataFrame:
    """Detail row for every curated asset and every in-window release without one."""
    labelled = label_detail_rows(detail_rows(scored_assets, releases), irregular)
    return labelled.select(*DATASET_COLUMNS)


def report_not_released(datasets: DataFrame) -> DataFrame:
    """Detail rows still scheduled although their planned day has arrived."""
    return datasets.where(F.col("release_status") == F.lit(SCHEDULED)).select(
        "agency", "dataset_name", "description", "latest_plan_date"
    )


def report_source_dates(
    spark: SparkSession,
    inventory: DataFrame,
    as_of: dt.date,
    sources: Sequence[tuple[str, str]] = SOURCE_LABELS,
) -> DataFrame:
    """When each input was last updated, read from its own inventory row, plus the run date.

    A source whose asset id is absent from the inventory gives no row.
    """
    ids = [uid for uid, _ in sources]
    label = F.lit(None).cast("string")
    for uid, text in sources:
        label = F.when(F.col("uid") == F.lit(uid), F.lit(text)).otherwise(label)
    # An id filter, pushed into the scan, so only the two rows are read.
    found = inventory.where(F.col("uid").isin(*ids)).select(
        label.alias("source"),
        day_text(publication_date("last_data_updated_date")).alias("updated_on"),
    )
    run = spark.range(1).select(
        F.lit(RUN_DATE_LABEL).alias("source"), F.lit(as_of.isoformat()).alias("updated_on")
    )
    return run.unionByName(found)


def tracker_only_agencies(scored_assets: DataFrame, releases: DataFrame) -> DataFrame:
    """Agency spellings credited with releases but absent from the curated assets.

    Such spellings (``Dept. of ...``, ``... Office``) get scorecard rows of
    their own with no datasets; the list lets someone review them before names
    are merged. ``releases`` and ``overdue_releases`` count their in-window
    releases. Both sides are distinct agency lists, so the anti join is small.
    """
    asset_agencies = scored_assets.select("agency").distinct()
    credited = (
        releases.where(F.col("agency").isNotNull())
        .groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("releases"),
            F.count_if(F.col("release_status") == F.lit(SCHEDULED)).alias("overdue_releases"),
        )
    )
    return credited.join(asset_agencies, "agency", "left_anti")
