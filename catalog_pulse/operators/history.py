"""What changed between stored snapshots of the inventory.

The archive holds one row per asset and stored day (``snapshot_date``). Days
are unevenly spaced; "next" and "previous" always mean stored days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_pulse.config import MISSING_AGENCY
from catalog_pulse.functions.text import default_agency
from catalog_pulse.operators.assets import drop_derived_assets, filter_asset_types, last_updated_day
from catalog_pulse.operators.freshness import PROD, FreshnessRules, freshness_rate, score_assets, with_thresholds

# Columns that describe an asset; row count and last update change with every load and tell nothing.
DESCRIPTIVE_COLUMNS = (
    "datasetinformation_agency",
    "name",
    "update_automation",
    "update_updatefrequency",
    "type",
    "derived_view",
    "parent_uid",
)


def score_snapshots(archive: DataFrame, policy_table: DataFrame, rules: FreshnessRules = PROD) -> DataFrame:
    """The freshness verdict of every measurable asset on every stored day.

    Each snapshot is curated alone, as the inventory of its day, and judged as
    of that day.
    """
    counted = drop_derived_assets(filter_asset_types(archive), within=("snapshot_date",)).select(
        "snapshot_date",
        "uid",
        default_agency("datasetinformation_agency", MISSING_AGENCY).alias("agency"),
        last_updated_day().alias("last_updated"),
        "update_automation",
        "update_updatefrequency",
    )
    scored = score_assets(counted, policy_table, rules, F.col("snapshot_date"))
    return scored.where(F.col("measurable")).select(
        "snapshot_date", "uid", "agency", "cadence", "last_updated", "threshold_hours", "fresh"
    )


def latest_snapshot(archive: DataFrame) -> DataFrame:
    """The rows of the last stored day."""
    return archive.where(F.col("snapshot_date") == archive.agg(F.max("snapshot_date")).scalar())


def freshness_trend(scored: DataFrame) -> DataFrame:
    """Per stored day and agency, the share of fresh assets and its change since the agency's previous day."""
    earlier = Window.partitionBy("agency").orderBy("snapshot_date")
    share = F.col("pct_updated_on_time")
    return freshness_rate(scored, by=("snapshot_date", "agency")).withColumns(
        {
            "previous_date": F.lag("snapshot_date").over(earlier),
            "change": share - F.lag(share).over(earlier),
        }
    )


def snapshot_calendar(archive: DataFrame) -> DataFrame:
    """The stored days in order: ``snapshot_date``, its ``position`` and the ``next_date`` (null on the last).

    One row per day, so it is always small enough to broadcast.
    """
    days = archive.agg(F.array_sort(F.collect_set("snapshot_date")).alias("days"))
    listed = days.select("days", F.posexplode("days").alias("position", "snapshot_date"))
    return F.broadcast(
        listed.select("snapshot_date", "position", F.get("days", F.col("position") + 1).alias("next_date"))
    )


def stale_spells(scored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Longest runs of successive stored days on which an asset is stale.

    A day on which the asset is fresh, missing or not measurable ends a spell.
    ``recovered_on`` is the day after the spell when the asset is fresh there;
    ``ongoing`` marks spells that reach the last stored day.
    """
    by_day = Window.partitionBy("uid").orderBy("position")
    stale = F.col("fresh") == "No"
    recovers = (F.lead("fresh").over(by_day) == "Yes") & (F.lead("position").over(by_day) == F.col("position") + 1)
    # within a run of successive stale days, position and count of stale days grow together
    spell = F.col("position") - F.count_if(stale).over(by_day)
    return (
        scored.join(calendar, "snapshot_date")
        .withColumns({"recovered_on": F.when(recovers, F.col("next_date")), "spell": spell})
        .where(stale)
        .groupBy("uid", "spell")
        .agg(
            F.min("snapshot_date").alias("stale_from"),
            F.max("snapshot_date").alias("last_stale"),
            F.count(F.lit(1)).alias("snapshots"),
            F.max("recovered_on").alias("recovered_on"),
            F.bool_or(F.col("next_date").isNull()).alias("ongoing"),
            F.max_by("agency", "snapshot_date").alias("agency"),
        )
        .drop("spell")
    )


def catalog_changes(archive: DataFrame, calendar: DataFrame) -> DataFrame:
    """Assets added, removed or redescribed from one stored day to the next, one row per difference.

    ``change`` is ``added``, ``removed`` or the name of a column whose value
    differs. Each asset's days are compared in order, so the archive is
    shuffled once and not joined with itself.
    """
    by_day = Window.partitionBy("uid").orderBy("position")
    position = F.col("position")
    was_there = F.coalesce(F.lag("position").over(by_day) == position - 1, F.lit(False))
    stays = F.coalesce(F.lead("position").over(by_day) == position + 1, F.lit(False))
    described = F.struct(*DESCRIPTIVE_COLUMNS)
    days = archive.select("snapshot_date", "uid", described.alias("now")).join(calendar, "snapshot_date").withColumns(
        {"before": F.lag("now").over(by_day), "was_there": was_there, "stays": stays}
    )

    def change(when: Column, day: str, name: str, old: Column, new: Column) -> Column:
        return F.when(
            when,
            F.struct(
                F.col(day).alias("snapshot_date"),
                F.lit(name).alias("change"),
                old.cast("string").alias("old_value"),
                new.cast("string").alias("new_value"),
            ),
        )

    nothing = F.lit(None)
    changes = [
        change(~F.col("was_there") & (position > 0), "snapshot_date", "added", nothing, nothing),
        change(~F.col("stays") & F.col("next_date").isNotNull(), "next_date", "removed", nothing, nothing),
    ]
    for name in DESCRIPTIVE_COLUMNS:
        old, new = F.col("before")[name], F.col("now")[name]
        changes.append(change(F.col("was_there") & ~old.eqNullSafe(new), "snapshot_date", name, old, new))
    return (
        days.select("uid", F.explode(F.array_compact(F.array(*changes))).alias("c"))
        .select("c.snapshot_date", "uid", "c.change", "c.old_value", "c.new_value")
    )


def score_change_drivers(trend: DataFrame) -> DataFrame:
    """What each agency added to the change of the catalog-wide fresh share between successive days of ``trend``.

    ``rate_effect`` comes from its own share, ``size_effect`` from its weight
    in the catalog; over the agencies of a day both add up to the change. Every
    row counts once as its day's state and once as the state before the next
    day, so the trend is not joined with itself.
    """
    city = F.sum("fresh_count") / F.sum("measurable")
    days = (
        trend.groupBy("snapshot_date")
        .agg(F.sum("measurable").alias("assets"), city.alias("share"))
        .agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "assets", "share"))).alias("days"))
        .select("days", F.posexplode("days").alias("position", "today"))
        .select(
            F.col("today.snapshot_date"),
            "today.assets",
            "today.share",
            F.when(F.col("position") > 0, F.get("days", F.col("position") - 1)).alias("before"),
            F.get("days", F.col("position") + 1)["snapshot_date"].alias("next_date"),
        )
    )
    state = F.struct((F.col("measurable") / F.col("assets")).alias("size"), F.col("pct_updated_on_time").alias("rate"))
    states = trend.join(F.broadcast(days.select("snapshot_date", "assets", "next_date")), "snapshot_date").select(
        "agency",
        F.explode(
            F.array(
                F.struct(F.col("snapshot_date").alias("day"), state.alias("now"), F.lit(None).alias("then")),
                F.struct(F.col("next_date").alias("day"), F.lit(None).alias("now"), state.alias("then")),
            )
        ).alias("s"),
    )
    now, then = F.col("now"), F.col("then")
    size, size_before = F.coalesce(now["size"], F.lit(0.0)), F.coalesce(then["size"], F.lit(0.0))
    rate, rate_before = F.coalesce(now["rate"], then["rate"]), F.coalesce(then["rate"], now["rate"])
    pairs = states.groupBy(F.col("s.day").alias("snapshot_date"), "agency").agg(
        F.max("s.now").alias("now"), F.max("s.then").alias("then")
    )
    earlier = days.where(F.col("before").isNotNull()).select("snapshot_date", "share", "before")
    return pairs.join(F.broadcast(earlier), "snapshot_date").select(
        "snapshot_date",
        "agency",
        F.col("before.snapshot_date").alias("previous_date"),
        ((rate - rate_before) * (size + size_before) / 2).alias("rate_effect"),
        ((size - size_before) * (rate + rate_before - F.col("share") - F.col("before.share")) / 2).alias("size_effect"),
    )


def row_count_breaks(archive: DataFrame, factor: int = 2) -> DataFrame:
    """Stored days on which an asset's row count falls below a ``factor``-th of, or exceeds ``factor`` times, the last one.

    ``restored_on`` is the first later day back within those bounds of the
    count before the break; it tells one bad load from a lasting loss. An
    asset's days are gathered into one array, as long as the archive has days.
    """
    days = (
        archive.where(F.col("row_count").isNotNull())
        .groupBy("uid")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("snapshot_date", F.col("row_count").cast("decimal(20,0)").alias("count")))
            ).alias("days")
        )
    )

    def near(old: Column, new: Column) -> Column:
        return (new * factor >= old) & (new <= old * factor)

    compared = days.select("uid", "days", F.posexplode("days").alias("position", "now")).withColumn(
        "before", F.when(F.col("position") > 0, F.get("days", F.col("position") - 1))
    )
    old = F.col("before")["count"]
    later = F.expr("slice(days, position + 2, size(days))")
    return compared.where(~near(old, F.col("now.count"))).select(
        "uid",
        "now.snapshot_date",
        F.col("before.snapshot_date").alias("previous_date"),
        old.cast("long").alias("rows_before"),
        F.col("now.count").cast("long").alias("rows_after"),
        F.get(F.filter(later, lambda day: near(old, day["count"])), F.lit(0))["snapshot_date"].alias("restored_on"),
    )


def observed_cadence(archive: DataFrame, policy_table: DataFrame, rules: FreshnessRules = PROD) -> DataFrame:
    """How often each asset was seen to be updated, beside the cadence it declares.

    ``longest_pause_days`` is the oldest an update ever was on a stored day, and
    ``fitting_hours`` the tightest threshold of the rules that the asset would
    always have met. Updates between two stored days go unseen. Days before
    the first known update, or with an update still to come, are passed over.
    """
    updated = last_updated_day()
    seen = (
        archive.select("uid", "snapshot_date", "update_updatefrequency", updated.alias("updated"))
        .where(F.col("updated") <= F.col("snapshot_date"))
        .groupBy("uid")
        .agg(
            F.max_by("update_updatefrequency", "snapshot_date").alias("update_updatefrequency"),
            F.count(F.lit(1)).alias("snapshots"),
            F.size(F.collect_set("updated")).cast("long").alias("updates_seen"),
            F.datediff(F.max("updated"), F.min("updated")).alias("span"),
            F.max(F.datediff("snapshot_date", "updated")).cast("long").alias("longest_pause_days"),
        )
    )
    thresholds = policy_table.where((F.col("policy") == rules.policy) & (F.col("rule") == "threshold"))
    hours = thresholds.agg(F.array_sort(F.collect_set("hours"))).scalar()
    fitting = F.get(F.filter("allowed", lambda h: h > F.col("longest_pause_days") * 24), F.lit(0))
    return with_thresholds(seen, policy_table, rules).withColumn("allowed", hours).select(
        "uid",
        F.col("update_updatefrequency").alias("declared"),
        F.col("threshold_hours").alias("declared_hours"),
        "snapshots",
        "updates_seen",
        F.try_divide("span", F.col("updates_seen") - 1).cast("double").alias("mean_interval_days"),
        "longest_pause_days",
        fitting.alias("fitting_hours"),
    )
