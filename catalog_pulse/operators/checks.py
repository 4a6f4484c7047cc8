"""Data checks run before the reports are trusted or published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_pulse.config import KEPT_STATUSES
from catalog_pulse.functions.dates import ISO_DATE_PATTERN
from catalog_pulse.operators.releases import filter_release_status

# Tracker dates that release scoring parses strictly.
STRICT_DATES = ("latest_plan_date", "release_date")


def inventory_key_violations(inventory: DataFrame, key: str = "uid") -> DataFrame:
    """Key values that are null or carried by more than one row, with ``copies``.

    Empty when the inventory keeps one row per asset, which every report relies on.
    """
    return (
        inventory.groupBy(F.col(key).alias("uid"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("uid").isNull() | (F.col("copies") > 1))
    )


def require_unique_assets(inventory: DataFrame) -> None:
    """Raise when an asset id is null or repeated, naming a few of them."""
    violations = inventory_key_violations(inventory).limit(5).collect()
    if violations:
        shown = ", ".join(f"{r['uid']!r} x{r['copies']}" for r in violations)
        raise ValueError(f"inventory key uid must be non-null and unique; found {shown}")


def is_bad_date(value: Column, pattern: str = ISO_DATE_PATTERN) -> Column:
    """Whether a strict parse rejects the text: neither null nor '' nor an ISO text that names a real day."""
    parsed = value.rlike(pattern) & value.try_cast("timestamp_ntz").isNotNull()
    return F.coalesce((value != F.lit("")) & ~parsed, F.lit(False))


def bad_date_texts(
    df: DataFrame, columns: Sequence[str], pattern: str = ISO_DATE_PATTERN
) -> DataFrame:
    """Per column and text, rows whose date text a strict parse rejects (:func:`is_bad_date`)."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    )
    cells = df.select(stacked.alias("cell")).select("cell.column", "cell.value")
    bad = is_bad_date(F.col("value"), pattern)
    return cells.where(bad).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def tracker_date_violations(tracker: DataFrame, statuses: Sequence[str] = KEPT_STATUSES) -> DataFrame:
    """Date texts of the scored tracker rows that would stop a strict run."""
    return bad_date_texts(filter_release_status(tracker, statuses), STRICT_DATES)


def report_invariants(
    citywide: DataFrame,
    agency: DataFrame,
    datasets: DataFrame,
    not_released: DataFrame,
    curated_rows: DataFrame,
    unmatched_rows: DataFrame,
) -> DataFrame:
    """One row per cross-check of the built reports: ``check`` and ``passed``.

    ``curated_rows`` and ``unmatched_rows`` hold a row for each asset and for
    each release without one that the detail report must list.

    Every input is reduced to a few tagged numbers and all of them meet in a
    single global aggregate, so the checks cost one small shuffle.
    """
    ratio_cols = ["pct_updated_on_time", "pct_released_on_time"]

    def out_of_range() -> F.Column:
        bad = F.lit(False)
        for c in ratio_cols:
            bad = bad | F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
        return bad.cast("long")

    def facts(df: DataFrame, tag: str, **values: F.Column) -> DataFrame:
        cols = {
            "datasets": F.lit(None).cast("long"),
            "rows": F.lit(None).cast("long"),
            "overdue": F.lit(None).cast("long"),
            "n": F.lit(1).cast("long"),
            "bad_ratio": F.lit(0).cast("long"),
        }
        cols.update(values)
        return df.select(F.lit(tag).alias("tag"), *[v.alias(k) for k, v in cols.items()])

    all_facts = (
        facts(
            citywide,
            "citywide",
            datasets=F.col("number_of_datasets"),
            rows=F.col("number_of_rows"),
            overdue=F.col("overdue_releases"),
            bad_ratio=out_of_range(),
        )
        .unionByName(
            facts(
                agency,
                "agency",
                datasets=F.col("number_of_datasets"),
                rows=F.col("number_of_rows"),
                bad_ratio=out_of_range(),
            )
        )
        .unionByName(facts(datasets, "datasets"))
        .unionByName(facts(not_released, "not_released"))
        .unionByName(facts(curated_rows, "curated"))
        .unionByName(facts(unmatched_rows, "unmatched"))
    )

    def total(tag: str, col: str = "n") -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("tag") == tag, F.col(col))), F.lit(0))

    checks = all_facts.agg(
        (total("agency", "datasets") == total("citywide", "datasets")).alias("agency_datasets_sum"),
        (total("agency", "rows") == total("citywide", "rows")).alias("agency_rows_sum"),
        (total("datasets") == total("curated") + total("unmatched")).alias("datasets_rows"),
        (total("not_released") == total("citywide", "overdue")).alias("not_released_count"),
        (F.sum("bad_ratio") == 0).alias("ratios_in_range"),
    )
    unique_agencies = agency.groupBy("agency").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("max_copies")
    )
    names = ["agency_datasets_sum", "agency_rows_sum", "datasets_rows", "not_released_count", "ratios_in_range"]
    stacked = checks.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("passed")) for n in names])).alias("c")
    ).select("c.check", "c.passed")
    unique = unique_agencies.select(
        F.lit("agency_unique").alias("check"), (F.col("max_copies") <= 1).alias("passed")
    )
    return stacked.unionByName(unique)
