"""Jobs over the asset inventory: curation steps and quantity metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from catalog_pulse.config import MISSING_AGENCY, resolve_as_of
from catalog_pulse.functions.text import default_agency as agency_or_default
from catalog_pulse.operators import assets as ops
from catalog_pulse.operators.checks import inventory_key_violations
from catalog_pulse.operators.lineage import asset_lineage as follow_parents
from catalog_pulse.operators.lineage import count_dependents
from catalog_pulse.operators.profiling import distinct_values, value_profile
from catalog_pulse.plans.run import CatalogRun
from catalog_pulse.sources.readers import read_inventory


def filter_asset_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows of the counted types (dataset, filter, map), unchanged."""
    return ops.filter_asset_types(read_inventory(spark, data_dir))


def drop_derived_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted-type assets minus every asset whose parent has a derived view among them."""
    return ops.drop_derived_assets(ops.filter_asset_types(read_inventory(spark, data_dir)))


def repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication-date text with the known bad value replaced, per asset."""
    return read_inventory(spark, data_dir).select(
        "uid", ops.repaired_publication_text().alias("update_datemadepublic")
    )


def parse_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication day of each asset from its free-text date; unreadable text is null."""
    return read_inventory(spark, data_dir).select(
        "uid", ops.publication_date().alias("date_made_public")
    )


def parse_last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day of each asset's last data update, read strictly."""
    return read_inventory(spark, data_dir).select("uid", ops.last_updated_day().alias("last_updated"))


def default_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishing agency per asset, missing ones as 'Not filled out'."""
    return read_inventory(spark, data_dir).select(
        "uid", agency_or_default("datasetinformation_agency", MISSING_AGENCY).alias("agency")
    )


def curated_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted assets with cleaned agency and parsed dates."""
    return ops.curate_assets(read_inventory(spark, data_dir))


def quantity_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted datasets and their total rows per agency."""
    return ops.quantity(ops.curate_assets(read_inventory(spark, data_dir)))


def total_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog-wide counted datasets and their total rows."""
    return ops.quantity(ops.curate_assets(read_inventory(spark, data_dir)), by=())


def asset_age(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Whole days from each asset's last update day to the as-of day."""
    return ops.asset_age(read_inventory(spark, data_dir), resolve_as_of(spark, as_of))


def check_inventory_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory ids that are null or repeated, with their row counts (empty when clean)."""
    return inventory_key_violations(read_inventory(spark, data_dir))


def profile_asset_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of asset type over the whole inventory, null last."""
    return value_profile(read_inventory(spark, data_dir), "type")


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the raw declared cadence over the counted assets, null last."""
    return value_profile(ops.curate_assets(read_inventory(spark, data_dir)), "update_updatefrequency")


def distinct_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct raw cadence labels among counted assets."""
    return distinct_values(ops.curate_assets(read_inventory(spark, data_dir)), "update_updatefrequency")


def asset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original asset behind every derived one, over any number of steps."""
    return follow_parents(read_inventory(spark, data_dir))


def stale_impact(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """How many assets build on each stale one (prod rules), directly and over any number of steps."""
    run = CatalogRun.from_folder(spark, data_dir, as_of=as_of)
    stale = run.scored_freshness.where("fresh = 'No'").select("uid", "agency", "name", "age_days")
    return stale.join(count_dependents(run.inventory), "uid", "left").fillna(0, ["direct_dependents", "dependents"])
