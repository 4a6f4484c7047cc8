"""Release scoring: were the releases planned for the last 12 months on time?

The order of the steps matters and is kept: status filter, then one row per
asset id (the earliest release), then the 12-month window. An old release can
therefore hide a recent plan row of the same asset.

Skew: the tracker holds many rows without an asset id. Those rows are split
off before every step keyed by the id (the de-duplication window and the
inventory join) and rejoined afterwards, so the null key never piles up in one
task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_pulse.config import COUNTED_TYPES, GRACE_DAYS, KEPT_STATUSES, RELEASED, SCHEDULED, WINDOW_DAYS
from catalog_pulse.functions.dates import day_text, floor_days_between, iso_timestamp, midnight, strict_timestamp
from catalog_pulse.functions.text import first_json_member, yes_no

@dataclass(frozen=True)
class ReleaseRules:
    """How releases are scored.

    ``statuses`` are the tracker statuses kept for scoring; a release is on
    time when it lands fewer than ``grace_days`` days after its latest plan;
    plans count when they fall in the ``window_days`` days up to the as-of day.
    """

    statuses: tuple[str, ...] = KEPT_STATUSES
    grace_days: int = GRACE_DAYS
    window_days: int = WINDOW_DAYS


STANDARD_RELEASES = ReleaseRules()

TRACKER_COLUMNS = (
    "u_id",
    "agency",
    "dataset",
    "dataset_description",
    "release_status",
    "original_plan_date",
    "latest_plan_date",
    "release_date",
    "url1",
)


def filter_release_status(tracker: DataFrame, statuses: Sequence[str] = KEPT_STATUSES) -> DataFrame:
    """Rows whose ``release_status`` is exactly one of ``statuses``."""
    return tracker.where(F.col("release_status").isin(*statuses))


def latest_plan(c: str = "latest_plan_date") -> Column:
    """Strictly parsed latest planned release."""
    return strict_timestamp(c, c)


def actual_release(c: str = "release_date") -> Column:
    """Strictly parsed actual release."""
    return strict_timestamp(c, c)


def with_release_lag(tracker: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Add ``lag_days`` (floored days from latest plan to release), ``on_time`` and its label.

    Expects the parsed ``latest_plan`` and ``release`` columns. A missing lag is
    late; the status is not consulted.
    """
    lag = floor_days_between("latest_plan", "release")
    on_time = F.coalesce(lag < F.lit(grace_days), F.lit(False))
    return tracker.withColumns({"lag_days": lag, "on_time": on_time, "on_time_label": yes_no(on_time)})


def earliest_per_key(
    keyed: DataFrame,
    release: Column,
    tie_breakers: Sequence[Column],
    key: str = "u_id",
) -> DataFrame:
    """Keep, per ``key``, the row with the earliest ``release`` (nulls last).

    ``keyed`` must hold non-null keys only. ``tie_breakers`` order rows with
    equal releases, ascending with nulls last; when they cover every column the
    winner does not depend on partitioning. The top-1 filter lets Spark trim
    each key to one row per task before the shuffle, so a hot key stays cheap.
    """
    order = [F.asc_nulls_last(c) for c in (release, *tie_breakers)]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return keyed.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def earliest_release_per_asset(
    tracker: DataFrame,
    release: Column,
    tie_breakers: Sequence[Column],
    key: str = "u_id",
) -> DataFrame:
    """One row per non-null ``key`` (:func:`earliest_per_key`); rows with a null key all kept.

    The null-key rows bypass the window, so they never gather in one task.
    """
    keyed = earliest_per_key(tracker.where(F.col(key).isNotNull()), release, tie_breakers, key)
    return keyed.unionByName(tracker.where(F.col(key).isNull()))


def dedup_raw_tracker(tracker: DataFrame) -> DataFrame:
    """One raw tracker row per asset id, the earliest release; null ids all kept."""
    others = [F.col(c) for c in TRACKER_COLUMNS if c not in ("u_id", "dataset")]
    return earliest_release_per_asset(
        tracker,
        actual_release(),
        [latest_plan(), F.col("dataset"), *others],
    )


def in_trailing_window(plan: Column, as_of: dt.date, window_days: int = WINDOW_DAYS) -> Column:
    """``as_of - window_days < plan <= as_of``, with ``as_of`` at midnight; null is out."""
    start = as_of - dt.timedelta(days=window_days)
    return (plan > midnight(start)) & (plan <= midnight(as_of))


DEDUPED_COLUMNS = (
    "u_id",
    "agency",
    "dataset",
    "dataset_description",
    "release_status",
    "latest_plan",
    "release",
    "lag_days",
    "on_time",
    "on_time_label",
    "url",
)


def parsed_tracker_rows(tracker: DataFrame, rules: ReleaseRules = STANDARD_RELEASES) -> DataFrame:
    """Kept statuses with parsed dates, before de-duplication."""
    return filter_release_status(tracker, rules.statuses).withColumns(
        {"latest_plan": latest_plan(), "release": actual_release()}
    )


def with_release_facts(tracker: DataFrame, rules: ReleaseRules = STANDARD_RELEASES) -> DataFrame:
    """Add the lag, the on-time flag and the link; meant for the rows that stay, since parsing links is slow."""
    return with_release_lag(tracker, rules.grace_days).withColumn("url", first_json_member("url1"))


def _release_tie_breakers() -> list[Column]:
    others = [F.col(c) for c in TRACKER_COLUMNS if c not in ("u_id", "dataset")]
    return [F.col("latest_plan"), F.col("dataset"), *others]


def deduped_tracker(tracker: DataFrame, rules: ReleaseRules = STANDARD_RELEASES) -> DataFrame:
    """Kept statuses, parsed dates, lag, on-time flag and link; one row per asset id."""
    parsed = parsed_tracker_rows(tracker, rules)
    deduped = earliest_release_per_asset(parsed, F.col("release"), _release_tie_breakers())
    return with_release_facts(deduped, rules).select(*DEDUPED_COLUMNS)


def inventory_match_columns() -> list[Column]:
    """Inventory columns a tracker row picks up from its matched asset."""
    return [
        F.col("uid"),
        F.col("type"),
        F.col("datasetinformation_agency").alias("inventory_agency"),
        F.col("update_automation").alias("inventory_automation"),
        F.col("update_updatefrequency").alias("inventory_frequency"),
    ]


def never_matching_when_null(key: Column, fallback: Column) -> Column:
    """``key``, or for a null key a distinct text no real id equals.

    Used as a join key it spreads the null keys over all tasks (by
    ``fallback``) instead of hashing them into one, and still matches nothing.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), fallback))


def enrich_tracker(tracker: DataFrame, inventory: DataFrame, key: str = "u_id") -> DataFrame:
    """Attach the matched inventory asset's id, type, raw agency, automation and cadence.

    A left join on ``key = uid``; a null key never matches. Rows without a key
    skip the join and get null inventory columns. When the tracker side is
    small and the inventory large, Spark's runtime bloom-filter join prunes
    the inventory scan by the tracker's ids before the shuffle.
    """
    matched = inventory.select(*inventory_match_columns())
    keyed = tracker.where(F.col(key).isNotNull()).join(
        matched, F.col(key) == F.col("uid"), "left"
    )
    nulls = {f.name: F.lit(None).cast(f.dataType) for f in matched.schema.fields}
    unkeyed = tracker.where(F.col(key).isNull()).withColumns(nulls)
    return keyed.unionByName(unkeyed)


def reconciled_agency(
    status: str = "release_status", inventory_agency: str = "inventory_agency", tracker_agency: str = "agency"
) -> Column:
    """Inventory spelling for released matched assets, else the tracker's own agency."""
    return F.when(
        (F.col(status) == F.lit(RELEASED)) & F.col(inventory_agency).isNotNull(), F.col(inventory_agency)
    ).otherwise(F.col(tracker_agency))


def mark_counted(tracker: DataFrame, curated_uids: DataFrame, key: str = "u_id") -> DataFrame:
    """Add ``counted``: the row's ``key`` is the uid of a curated asset."""
    flags = curated_uids.select(F.col("uid").alias("_counted_uid"), F.lit(True).alias("counted"))
    keyed = (
        tracker.where(F.col(key).isNotNull())
        .join(flags, F.col(key) == F.col("_counted_uid"), "left")
        .drop("_counted_uid")
    )
    unkeyed = tracker.where(F.col(key).isNull()).withColumn("counted", F.lit(None).cast("boolean"))
    return keyed.unionByName(unkeyed).withColumn(
        "counted", F.coalesce(F.col("counted"), F.lit(False))
    )


def in_scope(counted: str = "counted", status: str = "release_status") -> Column:
    """A row about a counted asset, or one still scheduled whatever its id."""
    return F.col(counted) | (F.col(status) == F.lit(SCHEDULED))


def score_releases(
    tracker: DataFrame,
    inventory: DataFrame,
    viewed_parents: DataFrame,
    as_of: dt.date,
    rules: ReleaseRules = STANDARD_RELEASES,
    types: Sequence[str] = COUNTED_TYPES,
) -> DataFrame:
    """In-window, in-scope releases with reconciled agency, lag and on-time flags.

    ``viewed_parents`` holds the uids of counted-type assets that have a
    derived view (:func:`catalog_pulse.operators.assets.viewed_parents`).
    A release is about a curated asset exactly when its matched inventory row
    has a counted type and a parent outside that set, so ``counted`` needs
    only that small set, not the curated table. Besides the published columns
    the result keeps ``counted`` and the matched asset's raw automation and
    cadence, which the detail report needs for rows without a curated asset,
    and the first promised date with the exact release time, to measure
    postponements.

    The tracker is split once on the asset id: rows with an id go through the
    de-duplication window and the joins on the id; rows without one skip them
    and are appended, so the null id never gathers in one task.
    """
    parsed = parsed_tracker_rows(tracker, rules)
    in_window = in_trailing_window(F.col("latest_plan"), as_of, rules.window_days)
    has_id = F.col("u_id").isNotNull()
    matched = inventory.select(*inventory_match_columns(), F.col("parent_uid").alias("_parent"))
    viewed = viewed_parents.select(F.col("uid").alias("_viewed"), F.lit(True).alias("_parent_viewed"))
    parent_key = never_matching_when_null(F.col("_parent"), F.col("u_id"))
    keyed = (
        earliest_per_key(parsed.where(has_id), F.col("release"), _release_tie_breakers())
        .where(in_window)
        .join(matched, F.col("u_id") == F.col("uid"), "left")
        .join(viewed, parent_key == F.col("_viewed"), "left")
        .withColumn(
            "counted",
            F.col("uid").isNotNull() & F.col("type").isin(*types) & F.col("_parent_viewed").isNull(),
        )
        .withColumn("counted", F.coalesce(F.col("counted"), F.lit(False)))
        .where(in_scope())
        .drop("_parent", "_viewed", "_parent_viewed")
    )
    missing = {f.name: F.lit(None).cast(f.dataType) for f in inventory.select(*inventory_match_columns()).schema.fields}
    # A bad release date must stop the run on every row, also outside the window or the scope. One expression holds
    # all three conditions, because Spark may reorder separate ones and drop a row before its date is parsed.
    release_parsed = F.coalesce(F.year("release") > 0, F.lit(True))
    unkeyed = (
        parsed.where(~has_id)
        .where(F.when(release_parsed, in_window & (F.col("release_status") == SCHEDULED)))
        .withColumns({**missing, "counted": F.lit(False)})
    )
    releases = keyed.unionByName(unkeyed)
    return with_release_facts(releases, rules).select(
        "uid",
        reconciled_agency().alias("agency"),
        "dataset",
        "dataset_description",
        "type",
        day_text("latest_plan").alias("latest_plan_date"),
        "release_status",
        F.col("release").cast("date").alias("release_date"),
        "lag_days",
        "on_time",
        "on_time_label",
        "url",
        "counted",
        "inventory_automation",
        "inventory_frequency",
        "original_plan_date",
        F.col("release").alias("released_at"),
    )


SCORED_RELEASE_COLUMNS = (
    "uid",
    "agency",
    "dataset",
    "dataset_description",
    "type",
    "latest_plan_date",
    "release_status",
    "release_date",
    "lag_days",
    "on_time",
    "on_time_label",
    "url",
)


def compliance(releases: DataFrame, by: tuple[str, ...] = ("agency",)) -> DataFrame:
    """Planned releases, on-time ones, their share and the overdue count.

    Per group, null groups dropped; with ``by=()`` one catalog-wide row in
    which every release counts.
    """
    aggs = [
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.col("on_time")).alias("on_time_count"),
        F.count_if(F.col("release_status") == F.lit(SCHEDULED)).alias("overdue_releases"),
    ]
    if by:
        grouped = releases.where(F.col(by[0]).isNotNull()) if len(by) == 1 else releases
        out = grouped.groupBy(*by).agg(*aggs)
    else:
        out = releases.agg(*aggs)
    return out.select(
        *by,
        "planned",
        "on_time_count",
        F.try_divide(F.col("on_time_count"), F.col("planned")).cast("double").alias("pct_released_on_time"),
        "overdue_releases",
    )


def lag_profile(releases: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per agency (nulls dropped), releases early, within grace, late and never released.

    ``early``: released before the latest plan day (``lag_days < 0``);
    ``within_grace``: ``0 <= lag_days < grace_days``; ``late``: ``lag_days >=
    grace_days``; ``no_release``: no release date, counted late in the on-time
    share. The four add up to ``planned``.
    """
    lag = F.col("lag_days")
    return (
        releases.where(F.col("agency").isNotNull())
        .groupBy("agency")
        .agg(
            F.count(F.lit(1)).alias("planned"),
            F.count_if(lag < 0).alias("early"),
            F.count_if((lag >= 0) & (lag < grace_days)).alias("within_grace"),
            F.count_if(lag >= grace_days).alias("late"),
            F.count_if(lag.isNull()).alias("no_release"),
        )
    )


def plan_slippage(releases: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per agency, releases postponed since they were first promised, and on-time shares against both plans.

    Only releases with an agency and a readable first plan count (``dated``).
    ``pct_on_time_latest`` is the published share, measured from the latest
    plan; ``pct_on_time_original`` measures the same releases from the first.
    """
    original = iso_timestamp("original_plan_date")
    days_postponed = F.datediff(F.col("latest_plan_date").cast("date"), F.col("original").cast("date"))
    kept_promise = floor_days_between("original", "released_at") < grace_days
    dated = (
        releases.withColumn("original", original)
        .where(F.col("original").isNotNull() & F.col("agency").isNotNull())
        .withColumn("days_postponed", days_postponed)
    )
    return dated.groupBy("agency").agg(
        F.count(F.lit(1)).alias("dated"),
        F.count_if(F.col("days_postponed") > 0).alias("postponed"),
        F.avg(F.when(F.col("days_postponed") > 0, F.col("days_postponed"))).alias("mean_days_postponed"),
        (F.count_if("on_time") / F.count(F.lit(1))).alias("pct_on_time_latest"),
        (F.count_if(kept_promise) / F.count(F.lit(1))).alias("pct_on_time_original"),
    )


def title_key(title: Column | str) -> Column:
    """A title without regard to case and white space; null when it is null or blank."""
    title = F.col(title) if isinstance(title, str) else title
    key = F.lower(F.trim(F.regexp_replace(title, r"[\s\x0B\x85\p{Z}]+", " ")))
    return F.when(key != "", key)


def match_published(unmatched: DataFrame, assets: DataFrame, agency_names: DataFrame) -> DataFrame:
    """Published assets that carry the title and agency of a release without an asset.

    ``agency_names`` maps tracker spellings to inventory spellings
    (:func:`catalog_pulse.operators.agency_names.match_agency_names`).
    ``candidates`` counts the assets found; ``matched_uid`` names the asset
    when there is only one. Assets are counted per title first, so the join
    keeps one row per release.
    """
    published = (
        assets.select("uid", F.col("agency").alias("_agency"), title_key("name").alias("_title"))
        .where(F.col("_title").isNotNull())
        .groupBy("_agency", "_title")
        .agg(F.count(F.lit(1)).alias("_assets"), F.min("uid").alias("_uid"))
    )
    renamed = agency_names.where(F.col("inventory_agency").isNotNull()).select("tracker_agency", "inventory_agency")
    credited = F.coalesce("inventory_agency", "agency")
    return (
        unmatched.join(renamed, F.col("agency") == F.col("tracker_agency"), "left")
        .join(published, (title_key("dataset") == F.col("_title")) & (credited == F.col("_agency")), "left")
        .select(
            "uid",
            "agency",
            "dataset",
            "latest_plan_date",
            F.coalesce("_assets", F.lit(0)).cast("long").alias("candidates"),
            F.when(F.col("_assets") == 1, F.col("_uid")).alias("matched_uid"),
        )
    )
