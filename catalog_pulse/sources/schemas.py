"""Declared schemas of the inputs.

Reading with a declared schema keeps types stable across exports and lets a
CSV or JSON export be read without a costly inference pass.
"""

from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

# Published asset inventory: one row per asset, keyed by ``uid``.
INVENTORY = StructType(
    [
        StructField("uid", StringType()),
        StructField("datasetinformation_agency", StringType()),
        StructField("name", StringType()),
        StructField("url", StringType()),
        StructField("update_datemadepublic", StringType()),
        StructField("update_automation", StringType()),
        StructField("update_updatefrequency", StringType()),
        StructField("last_data_updated_date", StringType()),
        StructField("type", StringType()),
        StructField("row_count", LongType()),
        StructField("derived_view", BooleanType()),
        StructField("parent_uid", StringType()),
    ]
)

# Release tracker: one row per planned release as entered; ``url1`` is JSON text.
TRACKER = StructType(
    [
        StructField("u_id", StringType()),
        StructField("agency", StringType()),
        StructField("dataset", StringType()),
        StructField("dataset_description", StringType()),
        StructField("release_status", StringType()),
        StructField("original_plan_date", StringType()),
        StructField("latest_plan_date", StringType()),
        StructField("release_date", StringType()),
        StructField("url1", StringType()),
    ]
)

# Freshness rules: ``accept``, ``threshold`` and ``irregular`` label rows per policy.
POLICY = StructType(
    [
        StructField("policy", StringType()),
        StructField("rule", StringType()),
        StructField("label", StringType()),
        StructField("hours", LongType()),
    ]
)

# Earlier states of the inventory: one row per asset and stored day.
ARCHIVE = StructType(
    [
        StructField("snapshot_date", DateType()),
        *[f for f in INVENTORY.fields if f.name not in ("url", "update_datemadepublic")],
    ]
)

# Table name in an input folder -> declared schema.
TABLES = {
    "asset_inventory": INVENTORY,
    "release_plan": TRACKER,
    "cadence_policy": POLICY,
    "inventory_archive": ARCHIVE,
}
