"""Readers for the input tables and for raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalog_pulse.sources.schemas import ARCHIVE, INVENTORY, POLICY, TABLES, TRACKER

# Reader options per export format. CSV keeps spaces and marks null as \N so
# that '' stays distinct from null; pass ``nullValue=""`` for exports that write
# null as an empty field. Large CSV files are split among tasks at line ends;
# pass ``multiLine="true"`` when texts contain line breaks, which makes each file
# one task. Without it such a file stops the run.
EXPORT_OPTIONS = {
    "parquet": {},
    "json": {"multiLine": "false"},
    "csv": {
        "header": "true",
        "nullValue": "\\N",
        "multiLine": "false",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
}


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read an export in ``fmt`` (parquet, json or csv) with a declared schema.

    Columns outside the schema are dropped; the result has exactly the schema's
    columns in its order.
    """
    if fmt not in EXPORT_OPTIONS:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {sorted(EXPORT_OPTIONS)}")
    opts = {**EXPORT_OPTIONS[fmt], **options}
    df = spark.read.format(fmt).schema(schema).options(**opts).load(path)
    return df.select(*schema.fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet input table ``name`` from ``data_dir`` with its declared schema."""
    return read_export(spark, f"{data_dir.rstrip('/')}/{name}.parquet", TABLES[name])


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset inventory of ``data_dir``."""
    return read_export(spark, f"{data_dir.rstrip('/')}/asset_inventory.parquet", INVENTORY)


def read_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release tracker of ``data_dir``."""
    return read_export(spark, f"{data_dir.rstrip('/')}/release_plan.parquet", TRACKER)


def read_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The freshness rules of ``data_dir``."""
    return read_export(spark, f"{data_dir.rstrip('/')}/cadence_policy.parquet", POLICY)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored earlier states of the inventory of ``data_dir``."""
    return read_export(spark, f"{data_dir.rstrip('/')}/inventory_archive.parquet", ARCHIVE)
