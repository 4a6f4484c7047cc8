"""Jobs that load exports into typed tables and publish the five reports.

Published tables keep fixed names (``citywide``, ``agency``, ``datasets``,
``datasets_not_released``, ``dates``) and the exact headers the dashboard
reads, in a ``prod`` or ``test`` folder under the publish root
(:func:`catalog_pulse.sources.writers.publish_root`). Each write replaces the
earlier copy, so rerunning a stopped refresh rewrites all five tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_pulse.operators import freshness as fr
from catalog_pulse.operators.checks import require_unique_assets
from catalog_pulse.operators.reports import NO_MEASURABLE, NO_RELEASES, report_not_released
from catalog_pulse.functions.text import decimal_text
from catalog_pulse.plans.run import CatalogRun, store_frames
from catalog_pulse.sources.readers import read_export
from catalog_pulse.sources.schemas import INVENTORY, TRACKER
from catalog_pulse.sources.writers import (
    path_exists,
    publish_root,
    remove_if_empty,
    swap_table,
    write_bucketed_table,
    write_table,
)

# Target folder names of the two rule sets.
TARGETS = {"prod": "prod", "dev": "test"}

# Published column headers, exactly as the dashboard reads them.
PCT_UPDATED = "Percent of datasets updated on time"
PCT_RELEASED = "Percent of planned releases released on time within last 12 months"
OVERDUE = "Number of overdue for release datasets"

CITYWIDE_HEADERS = {
    "scope": "Scope",
    "number_of_rows": "Number of rows",
    "number_of_datasets": "Number of datasets",
    "pct_updated_on_time": PCT_UPDATED,
    "pct_released_on_time": PCT_RELEASED,
    "overdue_releases": OVERDUE,
}

AGENCY_HEADERS = {
    "agency": "Agency",
    "number_of_datasets": "Number of datasets",
    "number_of_rows": "Number of rows",
    "pct_updated_on_time": PCT_UPDATED,
    "pct_released_on_time": PCT_RELEASED,
    "overdue_releases": OVERDUE,
}

# Headers of the detail report; note the two spaces before "time".
DATASET_HEADERS = {
    "agency": "Agency",
    "dataset_name": "Dataset name",
    "url": "URL",
    "asset_type": "Asset type",
    "date_made_public": "Date made public",
    "last_updated_on": "Last updated on",
    "automation": "Automation",
    "update_frequency": "Update frequency",
    "updated_on_time": "Updated on time",
    "latest_plan_date": "Latest Open Data Plan release date",
    "release_date": "Open Data Plan release date",
    "released_on_time": "Planned releases released on  time within last 12mo?",
    "row_count": "Number of rows",
    "release_status": "Open Data Plan release status",
    "description": "Description",
}

NOT_RELEASED_HEADERS = {
    "agency": "Agency",
    "dataset_name": "Dataset name",
    "description": "Description",
    "latest_plan_date": "Latest Open Data Plan release date",
}

DATES_HEADERS = {"source": "Source", "updated_on": "Updated on"}

HEADERS = {
    "citywide": CITYWIDE_HEADERS,
    "agency": AGENCY_HEADERS,
    "datasets": DATASET_HEADERS,
    "datasets_not_released": NOT_RELEASED_HEADERS,
    "dates": DATES_HEADERS,
}


def _with_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(h) for c, h in headers.items()])


def published_forms(reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The reports under their published headers.

    Agency ratios become six-place text, or a placeholder when missing;
    catalog-wide ratios stay numbers.
    """
    def agency_text(agency: DataFrame) -> DataFrame:
        return agency.select(
            "agency",
            "number_of_datasets",
            "number_of_rows",
            F.coalesce(decimal_text("pct_updated_on_time"), F.lit(NO_MEASURABLE)).alias("pct_updated_on_time"),
            F.coalesce(decimal_text("pct_released_on_time"), F.lit(NO_RELEASES)).alias("pct_released_on_time"),
            "overdue_releases",
        )

    texts = {"agency": agency_text}
    return {name: _with_headers(texts.get(name, lambda df: df)(df), HEADERS[name]) for name, df in reports.items()}


def _written_report(spark: SparkSession, path: str, headers: Mapping[str, str]) -> DataFrame:
    """A published table under the report's own column names, ratios as numbers."""
    def value(column: str, header: str) -> Column:
        return F.col(header).try_cast("double") if column.startswith("pct_") else F.col(header)

    return spark.read.parquet(path).select(*[value(c, h).alias(c) for c, h in headers.items()])


def require_consistent(run: CatalogRun, names: Iterable[str], folder: str) -> None:
    """Raise when the reports ``names``, written to ``folder``, contradict each other, the other reports or the inputs."""
    written = {name: _written_report(run.spark, f"{folder}/{name}", HEADERS[name]) for name in names}
    verdicts = run.invariants({**run.reports(), **written}).collect()
    failed = sorted(row["check"] for row in verdicts if not row["passed"])
    if failed:
        raise ValueError(f"reports not published, failed checks: {', '.join(failed)}")


def publish(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    target_dir: str,
    fmt: str = "parquet",
    check: Callable[[Iterable[str], str], None] | None = None,
) -> DataFrame:
    """Write the reports in published form to ``target_dir``; return rows written per table.

    All tables are first written next to the target, in ``<target_dir>-standby``.
    They take the place of the published ones only when every write has
    succeeded and ``check``, called with their names and that folder, has not raised; until then readers see
    the old tables. The replaced tables stay in the standby folder until the
    next run writes there, so the last publication can be restored.

    The tables are independent Spark jobs and are submitted together, so the
    small ones do not wait for the detail report. The counts are fixed values
    that a later refresh does not change.
    """
    target_dir = target_dir.rstrip("/")
    standby = f"{target_dir}-standby"
    is_new = not path_exists(spark, standby)
    forms = published_forms(reports)
    with ThreadPoolExecutor(max_workers=len(forms)) as pool:
        pending = {name: pool.submit(write_table, df, f"{standby}/{name}", fmt) for name, df in forms.items()}
    counts = [(name, done.result()) for name, done in pending.items()]
    if check:
        check(forms, standby)
    for name in forms:
        swap_table(spark, f"{standby}/{name}", f"{target_dir}/{name}")
    if is_new:
        remove_if_empty(spark, standby)
    return spark.createDataFrame(counts, "report string, row_count long")


def _tables_of(spark: SparkSession, target: str | None, env: str) -> str:
    """Folder of the prod or the test tables below the publish root."""
    if env not in TARGETS.values():
        raise ValueError(f"unknown env {env!r}; use one of {sorted(TARGETS.values())}")
    return f"{publish_root(spark, target)}/{env}"


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    policy: str = "prod",
    target: str | None = None,
    as_of: dt.date | str | None = None,
    env: str | None = None,
) -> DataFrame:
    """Read the inputs, build the five reports under one policy and replace the published copies.

    ``env`` names the set of tables to replace, ``prod`` or ``test``; by
    default the one that belongs to the policy.

    The scored assets and the scored releases are stored once before any
    table is written. Bad strict dates and null or repeated asset ids stop the
    run at that point, and reports that contradict each other before a single
    one is replaced (:func:`publish`).
    """
    target_dir = _tables_of(spark, target, env or TARGETS[policy])
    run = CatalogRun.from_folder(spark, data_dir, rules=fr.RULES[policy], as_of=as_of, reuse=True)
    try:
        run.store()
        return publish(spark, run.reports(), target_dir, check=partial(require_consistent, run))
    finally:
        run.release()


def refresh_reports_all(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Refresh the prod and the test tables in one run, scoring the releases once.

    Only freshness depends on the rules, so both rule sets share one stored
    copy of the scored releases; each stores its own scored assets. Returns
    ``target`` (``prod`` or ``test``), ``report`` and ``row_count`` per table.
    """
    prod = CatalogRun.from_folder(spark, data_dir, rules=fr.PROD, as_of=as_of, reuse=True)
    dev = prod.with_rules(fr.DEV)
    root = publish_root(spark, target)
    try:
        store_frames([(prod, "scored_assets"), (prod, "releases"), (dev, "scored_assets")])
        dev.use_releases_of(prod)
        targets = {TARGETS["prod"]: prod, TARGETS["dev"]: dev}
        with ThreadPoolExecutor(max_workers=len(targets)) as pool:
            pending = {
                name: pool.submit(
                    publish, spark, run.reports(), f"{root}/{name}", check=partial(require_consistent, run)
                )
                for name, run in targets.items()
            }
        counts = [
            done.result().select(F.lit(name).alias("target"), "report", "row_count") for name, done in pending.items()
        ]
        return counts[0].unionByName(counts[1])
    finally:
        dev.release()
        prod.release()


def refresh_reports_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly run under the prod rules, replacing the prod tables."""
    return refresh_reports(spark, data_dir, "prod")


def refresh_reports_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly run under the test rules, replacing the test tables."""
    return refresh_reports(spark, data_dir, "dev")


def publish_reports(spark: SparkSession, data_dir: str, target: str | None = None, env: str = "prod") -> DataFrame:
    """Build the five reports under the prod rules and write them in published form to the prod or test tables."""
    return refresh_reports(spark, data_dir, "prod", target, env=env)


def publish_dataset_detail(
    spark: SparkSession, data_dir: str, target: str | None = None, env: str = "prod"
) -> DataFrame:
    """Write the detail and not-released reports under their published headers to the prod or test tables."""
    target_dir = _tables_of(spark, target, env)
    run = CatalogRun.from_folder(spark, data_dir, reuse=True)
    try:
        run.store()
        datasets = run.report_datasets()
        reports = {"datasets": datasets, "datasets_not_released": report_not_released(datasets)}
        return publish(spark, reports, target_dir, check=partial(require_consistent, run))
    finally:
        run.release()


def load_inventory(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    path: str | None = None,
    table: str | None = None,
    buckets: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read an inventory export with the declared schema, check its key and store it typed.

    Fails when any ``uid`` is null or repeated, before anything is written.
    With ``table`` the inventory is saved as that catalog table instead, and
    with ``buckets`` also bucketed by ``uid``, so the reports' joins on
    ``uid`` leave it in place. ``multi_line`` reads texts that contain line
    breaks, one task per file. Returns the stored table.
    """
    source = path or f"{data_dir.rstrip('/')}/asset_inventory.{fmt}"
    inventory = read_export(spark, source, INVENTORY, fmt, multiLine=str(multi_line).lower())
    require_unique_assets(inventory)
    if table:
        if buckets:
            write_bucketed_table(inventory, table, "uid", buckets)
        else:
            inventory.write.mode("overwrite").format("parquet").saveAsTable(table)
        return spark.table(table)
    out = f"{publish_root(spark, target)}/tables/asset_inventory"
    write_table(inventory, out)
    return spark.read.schema(INVENTORY).parquet(out)


def load_tracker(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    path: str | None = None,
    table: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a tracker export with the declared schema (link field as JSON text) and store it typed.

    With ``table`` the tracker is saved as that catalog table instead.
    """
    source = path or f"{data_dir.rstrip('/')}/release_plan.{fmt}"
    tracker = read_export(spark, source, TRACKER, fmt, multiLine=str(multi_line).lower())
    if table:
        tracker.write.mode("overwrite").format("parquet").saveAsTable(table)
        return spark.table(table)
    out = f"{publish_root(spark, target)}/tables/release_plan"
    write_table(tracker, out)
    return spark.read.schema(TRACKER).parquet(out)
