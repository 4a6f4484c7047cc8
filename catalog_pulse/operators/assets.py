"""Asset curation and quantity metrics.

An asset counts when its type is one of the counted types and it is not a
copy of another counted asset: every asset whose parent also has a derived
view among the counted assets is dropped, whatever its own ``derived_view``.
Parents are found before any removal and only one hop is examined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_pulse.config import COUNTED_TYPES, DATE_REPAIRS, MISSING_AGENCY
from catalog_pulse.functions.dates import days_between, lenient_date, strict_timestamp
from catalog_pulse.functions.text import default_agency, repair_values

# Columns of a curated asset, in report order.
CURATED_COLUMNS = (
    "uid",
    "agency",
    "name",
    "url",
    "type",
    "date_made_public",
    "last_updated",
    "row_count",
    "update_automation",
    "update_updatefrequency",
)


def filter_asset_types(inventory: DataFrame, types: Sequence[str] = COUNTED_TYPES) -> DataFrame:
    """Rows whose ``type`` is exactly one of ``types``; a null type drops."""
    return inventory.where(F.col("type").isin(*types))


def viewed_parents(assets: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Uids of ``assets`` that some row of ``assets`` with a derived view names as parent.

    With ``within``, parent and view must also agree in those columns, for
    example the day of a snapshot; they are returned beside ``uid``.

    The parents named by derived views are de-duplicated (a map-side
    aggregate) before the semi join, so a parent with very many views costs
    one row per task in the shuffle.
    """
    named = (
        assets.where(F.col("derived_view") & F.col("parent_uid").isNotNull())
        .select(*within, F.col("parent_uid").alias("uid"))
        .distinct()
    )
    return assets.select(*within, "uid").join(named, [*within, "uid"], "left_semi")


def drop_derived_assets(
    assets: DataFrame, viewed: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Drop every asset whose parent is an asset of ``assets`` that has a derived view.

    ``viewed`` is :func:`viewed_parents` of ``assets`` when already built, for the same ``within``.
    Assets without a parent bypass the anti join, so the null key never forms
    one oversized partition.
    """
    viewed = viewed_parents(assets, within) if viewed is None else viewed
    has_parent = F.col("parent_uid").isNotNull()
    kept_children = assets.where(has_parent).join(
        viewed.withColumnRenamed("uid", "parent_uid"), [*within, "parent_uid"], "left_anti"
    )
    return assets.where(~has_parent).unionByName(kept_children.select(*assets.columns))


def repaired_publication_text(
    c: str = "update_datemadepublic", repairs: Mapping[str, str] = DATE_REPAIRS
):
    """The publication-date text with the known bad values replaced."""
    return repair_values(c, repairs)


def publication_date(
    c: str = "update_datemadepublic", repairs: Mapping[str, str] = DATE_REPAIRS
):
    """Lenient calendar day of the publication-date text, after the repairs."""
    return lenient_date(repaired_publication_text(c, repairs))


def last_updated_day(c: str = "last_data_updated_date"):
    """Calendar day of the last data update, read strictly (bad text fails the job)."""
    return strict_timestamp(c, c).cast("date")


def clean_assets(assets: DataFrame, repairs: Mapping[str, str] = DATE_REPAIRS) -> DataFrame:
    """Cleaned agency and parsed dates, in :data:`CURATED_COLUMNS` order."""
    return assets.select(
        "uid",
        default_agency("datasetinformation_agency", MISSING_AGENCY).alias("agency"),
        "name",
        "url",
        "type",
        publication_date("update_datemadepublic", repairs).alias("date_made_public"),
        last_updated_day().alias("last_updated"),
        "row_count",
        "update_automation",
        "update_updatefrequency",
    )


def curate_assets(
    inventory: DataFrame,
    types: Sequence[str] = COUNTED_TYPES,
    repairs: Mapping[str, str] = DATE_REPAIRS,
) -> DataFrame:
    """Counted assets: counted types minus derived copies, cleaned. One row per asset."""
    return clean_assets(drop_derived_assets(filter_asset_types(inventory, types)), repairs)


def asset_age(inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """Whole days from each asset's last update day to ``as_of``."""
    return inventory.select("uid", days_between(last_updated_day(), as_of).alias("age_days"))


def quantity(assets: DataFrame, by: Sequence[str] = ("agency",)) -> DataFrame:
    """Counted datasets and their total rows per group; an all-null sum is 0.

    With ``by`` empty the result is the one catalog-wide row.
    """
    aggs = [
        F.count(F.lit(1)).alias("number_of_datasets"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("number_of_rows"),
    ]
    if by:
        return assets.groupBy(*by).agg(*aggs)
    return assets.agg(*aggs)
