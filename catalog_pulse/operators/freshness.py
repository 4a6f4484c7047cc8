"""Freshness scoring: was each measurable asset updated within its cadence?

The rules live in a table (``policy``, ``rule``, ``label``, ``hours``):

* ``accept`` rows list the raw cadence labels that can be measured; the raw
  value must match exactly, spaces and case included;
* ``threshold`` rows give the allowed age in hours of a cadence after its
  leading and trailing spaces are removed; a cadence without a row gets
  :data:`~catalog_pulse.config.DEFAULT_THRESHOLD_HOURS`;
* ``irregular`` rows list labels that mean "no regular updates".

The accepted list and the thresholds are matched separately, on purpose: a
label accepted with a trailing space but given a threshold under a different
spelling falls back to the default, and a corrected rules table fixes that
without a code change.

What the table cannot say lives in :class:`FreshnessRules`: whether automated
assets always count as fresh and how an unknown last-update day counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.config import DEFAULT_THRESHOLD_HOURS
from catalog_pulse.functions.dates import days_between
from catalog_pulse.operators.sizing import broadcast_if_small


@dataclass(frozen=True)
class FreshnessRules:
    """How one named policy of the rules table scores freshness.

    ``policy`` selects the rows of the rules table. With ``automation_exempt``
    an asset whose ``update_automation`` is exactly ``'Yes'`` is fresh.
    ``missing_is_fresh`` decides an asset without a last-update day.
    """

    policy: str
    automation_exempt: bool
    missing_is_fresh: bool
    default_hours: int = DEFAULT_THRESHOLD_HOURS


# Production rules: automation plays no part and an unknown update day is fresh.
PROD = FreshnessRules(policy="prod", automation_exempt=False, missing_is_fresh=True)

# Test rules: automated assets are always fresh; an unknown update day is stale.
DEV = FreshnessRules(policy="dev", automation_exempt=True, missing_is_fresh=False)

RULES = {"prod": PROD, "dev": DEV}


def policy_labels(policy_table: DataFrame, policy: str, rule: str) -> DataFrame:
    """Distinct ``label`` values of one rule of one policy, broadcast when small."""
    labels = (
        policy_table.where((F.col("policy") == policy) & (F.col("rule") == rule))
        .select("label")
        .distinct()
    )
    return broadcast_if_small(labels, source=policy_table)


def policy_thresholds(policy_table: DataFrame, policy: str) -> DataFrame:
    """``label`` -> ``hours`` of one policy's threshold rows, one row per label, broadcast when small."""
    thresholds = (
        policy_table.where((F.col("policy") == policy) & (F.col("rule") == "threshold"))
        .groupBy("label")
        .agg(F.min("hours").alias("hours"))
    )
    return broadcast_if_small(thresholds, source=policy_table)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (tabs and other blanks are kept)."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def mark_measurable(
    assets: DataFrame, policy_table: DataFrame, rules: FreshnessRules, label_col: str = "update_updatefrequency"
) -> DataFrame:
    """Add ``measurable``: the raw label is one of the policy's accepted labels.

    The accepted labels are a handful of rows and are broadcast after a size
    check (:func:`~catalog_pulse.operators.sizing.broadcast_if_small`).
    """
    accepted = policy_labels(policy_table, rules.policy, "accept").select(
        F.col("label").alias("_accepted"), F.lit(True).alias("measurable")
    )
    return (
        assets.join(accepted, F.col(label_col) == F.col("_accepted"), "left")
        .drop("_accepted")
        .withColumn("measurable", F.coalesce(F.col("measurable"), F.lit(False)))
    )


def fresh_flag(age_days: Column, threshold_hours: Column, automation: Column, rules: FreshnessRules) -> Column:
    """``'Yes'`` / ``'No'`` verdict of one asset under ``rules``."""
    on_time = F.coalesce(age_days * F.lit(24) < threshold_hours, F.lit(rules.missing_is_fresh))
    if rules.automation_exempt:
        on_time = on_time | (automation == F.lit("Yes"))
    return F.when(on_time, F.lit("Yes")).otherwise(F.lit("No"))


def with_thresholds(assets: DataFrame, policy_table: DataFrame, rules: FreshnessRules) -> DataFrame:
    """Add ``measurable``, ``cadence`` (trimmed label) and its ``threshold_hours``; the last two null if not measurable."""
    thresholds = policy_thresholds(policy_table, rules.policy).select(
        F.col("label").alias("_threshold_label"), F.col("hours").alias("_hours")
    )
    marked = mark_measurable(assets, policy_table, rules)
    trimmed = F.when(F.col("measurable"), trim_spaces("update_updatefrequency"))
    # the default stands in for a missing row, not for a row without hours
    hours = F.when(F.col("_threshold_label").isNull(), F.lit(rules.default_hours)).otherwise(F.col("_hours"))
    return (
        marked.withColumn("cadence", trimmed)
        .join(thresholds, F.col("cadence") == F.col("_threshold_label"), "left")
        .withColumn("threshold_hours", F.when(F.col("measurable"), hours.cast("long")))
        .drop("_threshold_label", "_hours")
    )


def score_assets(
    assets: DataFrame,
    policy_table: DataFrame,
    rules: FreshnessRules,
    as_of: dt.date | Column,
) -> DataFrame:
    """Every curated asset with its freshness columns.

    ``as_of`` is one day, or a column when each row has its own.

    Adds ``measurable``, ``cadence`` (trimmed label), ``threshold_hours``,
    ``age_days`` and ``fresh``; the last four are null for assets that are not
    measurable. Keeping all assets lets one pass feed the quantity, freshness
    and detail reports without a join back on ``uid``.
    """
    measurable = F.col("measurable")
    age = F.when(measurable, days_between("last_updated", as_of))
    fresh = F.when(measurable, fresh_flag(age, F.col("threshold_hours"), F.col("update_automation"), rules))
    return with_thresholds(assets, policy_table, rules).withColumns({"age_days": age, "fresh": fresh})


def scored_freshness(scored_assets: DataFrame) -> DataFrame:
    """The measurable assets of :func:`score_assets` with their verdicts."""
    return scored_assets.where(F.col("measurable")).select(
        "uid",
        "agency",
        "name",
        "update_automation",
        "cadence",
        "last_updated",
        "age_days",
        "threshold_hours",
        "fresh",
    )


def freshness_rate(scored: DataFrame, by: tuple[str, ...] = ("agency",)) -> DataFrame:
    """Measurable assets, fresh ones and their share, per group (or overall with ``by=()``)."""
    aggs = [
        F.count(F.lit(1)).alias("measurable"),
        F.count_if(F.col("fresh") == F.lit("Yes")).alias("fresh_count"),
    ]
    out = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return out.withColumn(
        "pct_updated_on_time", F.try_divide(F.col("fresh_count"), F.col("measurable")).cast("double")
    )


def stale_assets(scored: DataFrame) -> DataFrame:
    """Assets judged stale, with how many days they are past their last fresh day.

    ``days_late`` is ``age_days`` minus the largest age still fresh under the
    cadence (``ceil(threshold_hours / 24) - 1``); it is null when the last
    update day is unknown (stale only under rules that treat that as stale).
    """
    last_fresh_age = F.ceil(F.col("threshold_hours") / F.lit(24)).cast("long") - F.lit(1)
    return scored.where(F.col("fresh") == F.lit("No")).select(
        "uid",
        "agency",
        "name",
        "cadence",
        "last_updated",
        "age_days",
        "threshold_hours",
        (F.col("age_days") - last_fresh_age).alias("days_late"),
    )


def stale_from(last_updated: Column, threshold_hours: Column) -> Column:
    """The first day on which an asset is stale unless it is updated; null when that day never comes."""
    return F.date_add(last_updated, F.ceil(threshold_hours / F.lit(24)).cast("int"))


def update_scores(
    stored: DataFrame,
    assets: DataFrame,
    policy_table: DataFrame,
    as_of: dt.date,
    rules: FreshnessRules = PROD,
) -> DataFrame:
    """Bring stored verdicts up to date; equal to scoring every asset anew.

    ``stored`` has ``uid``, ``cadence``, ``last_updated``, ``fresh`` and
    ``next_stale_day`` of an earlier day under the same rules. An asset whose
    cadence and last update are unchanged keeps its verdict until its stored
    ``next_stale_day``; only the others are judged. ``reason`` tells which it
    was: ``new``, ``changed``, ``lapsed`` or ``kept``. Only rules that ignore
    the automation flag can be carried over.
    """
    if rules.automation_exempt:
        raise ValueError("verdicts that depend on the automation flag can't be carried over")
    before = stored.select("uid", F.struct("cadence", "last_updated", "fresh", "next_stale_day").alias("_before"))
    old = F.col("_before")
    changed = ~old["cadence"].eqNullSafe(F.col("cadence")) | ~old["last_updated"].eqNullSafe(F.col("last_updated"))
    lapsed = (old["fresh"] == "Yes") & (old["next_stale_day"] <= F.lit(as_of))
    reason = F.when(old.isNull(), "new").when(changed, "changed").when(lapsed, "lapsed").otherwise("kept")
    judged = fresh_flag(days_between("last_updated", as_of), F.col("threshold_hours"), F.lit(None), rules)
    fresh = F.when(F.col("reason") == "kept", old["fresh"]).when(F.col("reason") == "lapsed", "No").otherwise(judged)
    next_day = F.when(F.col("reason") == "kept", old["next_stale_day"]).when(
        F.col("fresh") == "Yes", stale_from(F.col("last_updated"), F.col("threshold_hours"))
    )
    return (
        with_thresholds(assets, policy_table, rules)
        .where("measurable")
        .join(before, "uid", "left")
        .withColumn("reason", reason)
        .withColumn("fresh", fresh)
        .select("uid", "agency", "cadence", "last_updated", "fresh", next_day.alias("next_stale_day"), "reason")
    )


def scorecard_cube(scored_assets: DataFrame) -> DataFrame:
    """Assets, rows and freshness by agency, type and cadence, with all subtotals.

    A column that a subtotal does not group by is null and its ``all_`` flag
    true. Shares are divided last, from counts that add up. The assets are
    counted per full combination first, so the subtotals shuffle combinations
    and not assets.
    """
    keys = {"agency": "all_agencies", "type": "all_types", "cadence": "all_cadences"}
    sums = ("number_of_datasets", "number_of_rows", "measurable", "fresh_count")
    cells = (
        scored_assets.withColumn("cadence", F.coalesce("cadence", "update_updatefrequency"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("number_of_datasets"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("number_of_rows"),
            F.count_if("measurable").alias("measurable"),
            F.count_if(F.col("fresh") == "Yes").alias("fresh_count"),
        )
    )
    flags = [(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()]
    return (
        cells.cube(*keys)
        .agg(*flags, *[F.sum(c).alias(c) for c in sums])
        .where(F.col("number_of_datasets") > 0)
        .withColumn("pct_updated_on_time", F.try_divide("fresh_count", "measurable"))
    )
