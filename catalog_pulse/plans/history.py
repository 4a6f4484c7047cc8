"""Jobs over the stored snapshots of the inventory."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_pulse.config import resolve_as_of
from catalog_pulse.operators import history as hs
from catalog_pulse.operators.assets import curate_assets
from catalog_pulse.operators.checks import require_unique_assets
from catalog_pulse.operators.freshness import stale_from, update_scores
from catalog_pulse.sources.readers import read_archive, read_inventory, read_policy
from catalog_pulse.sources.schemas import ARCHIVE
from catalog_pulse.sources.writers import path_exists, publish_root, replace_partitions


def table_of(spark: SparkSession, data_dir: str, name: str, target: str | None = None) -> str:
    """Folder of a table that jobs keep from run to run; each ``data_dir`` has its own below the publish root."""
    catalog = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{publish_root(spark, target)}/tables/{name}/{catalog}"


def archive_inventory(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Store the inventory as the snapshot of the as-of day; return assets and rows per stored day.

    The stored archive is partitioned by day. The first run copies the earlier
    snapshots of ``data_dir`` into it, a later one only those still missing;
    the as-of day is replaced as a whole and no other stored day is touched, so
    a run can be repeated at any time. Each ``data_dir`` has its own archive
    below the publish root. Fails before anything is written when a ``uid`` is
    null or repeated.
    """
    day = resolve_as_of(spark, as_of)
    inventory = read_inventory(spark, data_dir)
    require_unique_assets(inventory)
    today = inventory.withColumn("snapshot_date", F.lit(day)).select(*ARCHIVE.fieldNames())

    stored = table_of(spark, data_dir, "inventory_archive", target)
    kept_days = [day]
    if path_exists(spark, stored):
        days = spark.read.schema(ARCHIVE).parquet(stored).select("snapshot_date").distinct()
        kept_days += [row["snapshot_date"] for row in days.collect()]
    missing = read_archive(spark, data_dir).where(~F.col("snapshot_date").isin(kept_days))
    replace_partitions(missing.unionByName(today), stored, "snapshot_date")

    summary = (
        spark.read.schema(ARCHIVE)
        .parquet(stored)
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("assets"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("number_of_rows"),
        )
    )
    # one row per stored day; fixed values, which later runs do not change
    return spark.createDataFrame(summary.collect(), "snapshot_date date, assets long, number_of_rows long")


def freshness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of assets updated on time per agency and stored day, with its change (prod rules)."""
    return hs.freshness_trend(hs.score_snapshots(read_archive(spark, data_dir), read_policy(spark, data_dir)))


def stale_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each asset fell behind its cadence and when it recovered (prod rules)."""
    archive = read_archive(spark, data_dir)
    scored = hs.score_snapshots(archive, read_policy(spark, data_dir))
    return hs.stale_spells(scored, hs.snapshot_calendar(archive)).select(
        "uid", "stale_from", "last_stale", "snapshots", "recovered_on", "ongoing", "agency"
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets added, removed or redescribed between successive snapshots."""
    archive = read_archive(spark, data_dir)
    return hs.catalog_changes(archive, hs.snapshot_calendar(archive))


def score_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which agencies moved the catalog-wide fresh share between stored days, by their rate and by their size."""
    return hs.score_change_drivers(freshness_trend(spark, data_dir))


def row_count_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days on which an asset's row count collapsed or jumped, and when it was back."""
    return hs.row_count_breaks(read_archive(spark, data_dir))


def observed_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each asset is really updated, beside the cadence it declares."""
    return hs.observed_cadence(read_archive(spark, data_dir), read_policy(spark, data_dir))


def next_stale_day(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: dt.date | str | None = None,
    since: dt.date | str | None = None,
) -> DataFrame:
    """Bring freshness verdicts up to date and say when each fresh asset will fall behind (prod rules).

    Starts from the scores that an earlier run stored for the day ``since``, or
    else from the latest archived snapshot, judged as of its own day. The new
    scores are stored under ``as_of`` for the next run.
    """
    day = resolve_as_of(spark, as_of)
    policy = read_policy(spark, data_dir)
    scores = table_of(spark, data_dir, "freshness_scores", target)
    if since:
        stored = spark.read.parquet(scores).where(F.col("as_of") == F.lit(str(since)).cast("date"))
    else:
        judged = hs.score_snapshots(hs.latest_snapshot(read_archive(spark, data_dir)), policy)
        lapses = F.when(F.col("fresh") == "Yes", stale_from(F.col("last_updated"), F.col("threshold_hours")))
        stored = judged.withColumn("next_stale_day", lapses)
    updated = update_scores(stored, curate_assets(read_inventory(spark, data_dir)), policy, day)
    replace_partitions(updated.withColumn("as_of", F.lit(day)), scores, "as_of")
    columns = ("uid", "agency", "cadence", "fresh", "next_stale_day", "reason")
    return spark.read.schema(updated.schema).parquet(f"{scores}/as_of={day}").select(*columns)
