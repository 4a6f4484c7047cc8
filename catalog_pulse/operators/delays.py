"""How long planned datasets wait for their release, and what the catalog showed when they came out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_pulse.config import RELEASED
from catalog_pulse.functions.dates import days_between


def delay_survival(releases: DataFrame, as_of: dt.date) -> DataFrame:
    """Per agency, the share of planned datasets still unreleased after each delay (Kaplan-Meier estimate).

    A release on or before ``as_of`` has the days since its plan as delay, at
    least 0. All others still wait, with the days from plan to ``as_of``; they
    lower no share but count as at risk until then. Releases without an agency
    are left out, as are those marked released without a day. The estimate is
    a running product over the distinct delays of an agency, after the
    releases have been counted per delay.
    """
    out = F.coalesce(F.col("release_date") <= F.lit(as_of), F.lit(False))
    waited = days_between(F.col("latest_plan_date").cast("date"), as_of)
    known = (F.col("release_status") != RELEASED) | F.col("release_date").isNotNull()
    per_delay = (
        releases.where(F.col("agency").isNotNull() & known)
        .select("agency", F.when(out, F.greatest("lag_days", F.lit(0))).otherwise(waited).alias("delay_days"), out.alias("out"))
        .groupBy("agency", "delay_days")
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if("out").alias("released"))
    )
    shorter_first = Window.partitionBy("agency").orderBy("delay_days")
    longer_first = Window.partitionBy("agency").orderBy(F.desc("delay_days"))
    return (
        per_delay.withColumn("at_risk", F.sum("ended").over(longer_first))
        .where(F.col("released") > 0)
        .select(
            "agency",
            "delay_days",
            "at_risk",
            "released",
            F.product(1 - F.col("released") / F.col("at_risk")).over(shorter_first).alias("share_waiting"),
        )
    )


def catalog_on_release_day(deduped: DataFrame, archive: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each released asset as the latest snapshot up to its release day shows it.

    ``deduped`` has one row per asset id, so each id meets its snapshots once,
    in the partition where they are then reduced to one row. ``finding`` says
    whether the catalog agrees with the reported day: ``listed before`` it,
    ``listed late`` when a snapshot after the release still lacks the asset,
    ``not in archive``, or ``plausible``. ``calendar`` lists the stored days.
    """
    released = deduped.where(F.col("u_id").isNotNull() & F.col("release").isNotNull()).select(
        "u_id", F.col("release").cast("date").alias("release_date")
    )
    snapshots = archive.select(
        "uid",
        F.struct(
            "snapshot_date",
            F.col("datasetinformation_agency").alias("agency"),
            "type",
            F.col("update_updatefrequency").alias("cadence"),
        ).alias("state"),
    )
    day = F.col("state.snapshot_date")
    shown = (
        released.join(snapshots, F.col("u_id") == F.col("uid"), "left")
        .groupBy("u_id", "release_date")
        .agg(F.max(F.when(day <= F.col("release_date"), F.col("state"))).alias("state"), F.min(day).alias("first_listed"))
    )
    missed = calendar.select(F.col("next_date").alias("first_listed"), F.col("snapshot_date").alias("day_before"))
    finding = (
        F.when(F.col("first_listed").isNull(), "not in archive")
        .when(F.col("first_listed") < F.col("release_date"), "listed before")
        .when(F.col("day_before") > F.col("release_date"), "listed late")
        .otherwise("plausible")
    )
    return shown.join(missed, "first_listed", "left").select(
        "u_id",
        "release_date",
        *[F.col("state")[c].alias(c) for c in ("snapshot_date", "agency", "type", "cadence")],
        "first_listed",
        finding.alias("finding"),
    )
