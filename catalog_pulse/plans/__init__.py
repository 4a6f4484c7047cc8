"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding ``asset_inventory``,
``release_plan`` and ``cadence_policy`` (Parquet), and returns the DataFrame
of one report or intermediate table. Jobs that publish also write tables.
The shared intermediate frames are built by :class:`CatalogRun`.
"""

from catalog_pulse.plans.run import CatalogRun

__all__ = ["CatalogRun"]
