"""The frames every report is built from, assembled once per run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from catalog_pulse.config import SOURCE_LABELS, resolve_as_of
from catalog_pulse.operators import freshness as fr
from catalog_pulse.operators import releases as rl
from catalog_pulse.operators import reports as rp
from catalog_pulse.operators.assets import (
    clean_assets,
    drop_derived_assets,
    filter_asset_types,
)
from catalog_pulse.operators.assets import viewed_parents as find_viewed_parents
from catalog_pulse.operators.checks import report_invariants, require_unique_assets
from catalog_pulse.sources.readers import read_inventory, read_policy, read_tracker
from catalog_pulse.sources.schemas import INVENTORY, POLICY, TRACKER
from catalog_pulse.sources.writers import discard, materialize


@dataclass
class CatalogRun:
    """Inputs, rules and as-of day of one run, with its shared intermediate frames.

    ``reuse=True`` stores the scored assets and the scored releases once
    (:func:`catalog_pulse.sources.writers.materialize`), for jobs that build
    several reports from them; :meth:`release` frees them again.
    """

    spark: SparkSession
    inventory: DataFrame
    tracker: DataFrame
    policy_table: DataFrame
    as_of: dt.date
    rules: fr.FreshnessRules = fr.PROD
    reuse: bool = False
    sources: tuple[tuple[str, str], ...] = SOURCE_LABELS
    release_rules: rl.ReleaseRules = rl.STANDARD_RELEASES
    _stored: list = field(default_factory=list, repr=False)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        rules: fr.FreshnessRules = fr.PROD,
        as_of: dt.date | str | None = None,
        reuse: bool = False,
    ) -> CatalogRun:
        """Read the three input tables of ``data_dir`` with their declared schemas."""
        return cls(
            spark=spark,
            inventory=read_inventory(spark, data_dir),
            tracker=read_tracker(spark, data_dir),
            policy_table=read_policy(spark, data_dir),
            as_of=resolve_as_of(spark, as_of),
            rules=rules,
            reuse=reuse,
        )

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        inventory: str,
        tracker: str,
        policy: str,
        rules: fr.FreshnessRules = fr.PROD,
        as_of: dt.date | str | None = None,
        reuse: bool = False,
    ) -> CatalogRun:
        """Read the three inputs from catalog tables, for example an inventory bucketed by ``uid``."""
        return cls(
            spark=spark,
            inventory=spark.table(inventory).select(*INVENTORY.fieldNames()),
            tracker=spark.table(tracker).select(*TRACKER.fieldNames()),
            policy_table=spark.table(policy).select(*POLICY.fieldNames()),
            as_of=resolve_as_of(spark, as_of),
            rules=rules,
            reuse=reuse,
        )

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.reuse:
            return df
        stored = materialize(df)
        self._stored.append(stored)
        return stored

    def with_rules(self, rules: fr.FreshnessRules) -> CatalogRun:
        """The same inputs and day under other freshness rules."""
        return CatalogRun(
            self.spark,
            self.inventory,
            self.tracker,
            self.policy_table,
            self.as_of,
            rules,
            self.reuse,
            self.sources,
            self.release_rules,
        )

    def use_releases_of(self, other: CatalogRun) -> None:
        """Take ``other``'s releases frame (stored or not) instead of scoring them again.

        Release scoring does not depend on the freshness rules, so two rule
        sets over the same inputs can share it; ``other`` keeps ownership.
        """
        self.__dict__["releases"] = other.releases

    @cached_property
    def typed(self) -> DataFrame:
        """Inventory rows of the counted types."""
        return filter_asset_types(self.inventory)

    @cached_property
    def viewed_parents(self) -> DataFrame:
        """Uids of counted-type assets that some counted-type derived view names as parent."""
        return find_viewed_parents(self.typed)

    @cached_property
    def curated(self) -> DataFrame:
        """Counted assets (:func:`catalog_pulse.operators.assets.curate_assets`)."""
        return clean_assets(drop_derived_assets(self.typed, self.viewed_parents))

    @cached_property
    def scored_assets(self) -> DataFrame:
        """Every curated asset with its freshness columns under ``rules``."""
        return self._keep(fr.score_assets(self.curated, self.policy_table, self.rules, self.as_of))

    @cached_property
    def scored_freshness(self) -> DataFrame:
        """The measurable assets with their verdicts."""
        return fr.scored_freshness(self.scored_assets)

    @cached_property
    def releases(self) -> DataFrame:
        """In-window, in-scope releases with the extra columns of the detail report."""
        return self._keep(
            rl.score_releases(self.tracker, self.inventory, self.viewed_parents, self.as_of, self.release_rules)
        )

    @cached_property
    def scored_releases(self) -> DataFrame:
        """The releases in their published columns."""
        return self.releases.select(*rl.SCORED_RELEASE_COLUMNS)

    @cached_property
    def irregular(self) -> DataFrame:
        """The policy's "no regular updates" labels."""
        return fr.policy_labels(self.policy_table, self.rules.policy, "irregular")

    def report_citywide(self) -> DataFrame:
        return rp.report_citywide(self.scored_assets, self.releases)

    def report_agency(self) -> DataFrame:
        return rp.report_agency(self.scored_assets, self.releases)

    def report_datasets(self) -> DataFrame:
        return rp.report_datasets(self.scored_assets, self.releases, self.irregular)

    def report_not_released(self) -> DataFrame:
        return rp.report_not_released(self.report_datasets())

    def report_source_dates(self) -> DataFrame:
        return rp.report_source_dates(self.spark, self.inventory, self.as_of, self.sources)

    def reports(self) -> dict[str, DataFrame]:
        """The five reports under their published table names."""
        datasets = self.report_datasets()
        return {
            "citywide": self.report_citywide(),
            "agency": self.report_agency(),
            "datasets": datasets,
            "datasets_not_released": rp.report_not_released(datasets),
            "dates": self.report_source_dates(),
        }

    def invariants(self, reports: Mapping[str, DataFrame] | None = None) -> DataFrame:
        """Cross-checks of the built reports: totals, counts, ratio ranges, unique agencies.

        ``reports`` are the five reports where they are already written; otherwise they are built here.
        """
        reports = reports or self.reports()
        return report_invariants(
            citywide=reports["citywide"],
            agency=reports["agency"],
            datasets=reports["datasets"],
            not_released=reports["datasets_not_released"],
            curated_rows=self.curated,
            unmatched_rows=rp.unmatched_releases(self.releases),
        )

    def store(self) -> None:
        """Build and store the shared frames now (needs ``reuse=True``).

        The scored assets and the releases do not depend on each other, so
        both are built as concurrent Spark jobs. Strict date parsing runs here,
        so bad input stops the run before any report is written, as do null or
        repeated asset ids.
        """
        store_frames([(self, "scored_assets"), (self, "releases")])

    def release(self) -> None:
        """Drop the stored intermediate frames."""
        for df in self._stored:
            discard(df)
        self._stored.clear()


def store_frames(frames: list[tuple[CatalogRun, str]]) -> None:
    """Build and store the named shared frames of runs built with ``reuse=True``, all at once.

    Each frame is its own Spark job and all are submitted together, since
    none depends on another, together with a check that every asset id is
    unique. Any failure is raised after all have ended.
    """
    if not all(run.reuse for run, _ in frames):
        raise ValueError("storing needs runs built with reuse=True")

    def build(run: CatalogRun, name: str) -> None:
        df = getattr(run, name)
        if df.storageLevel.useMemory or df.storageLevel.useDisk:
            df.count()

    inventories = {id(run.inventory): run.inventory for run, _ in frames}
    with ThreadPoolExecutor(max_workers=len(frames) + len(inventories)) as pool:
        pending = [pool.submit(require_unique_assets, inventory) for inventory in inventories.values()]
        pending += [pool.submit(build, run, name) for run, name in frames]
    for done in pending:
        done.result()
