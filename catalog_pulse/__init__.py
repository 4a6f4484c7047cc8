"""Catalog health reports on Spark.

Given an inventory of published data assets, a tracker of planned releases and a
table of freshness rules, the package computes how much data each publisher
offers (quantity), whether each dataset is updated as often as its declared
cadence promises (freshness), and whether planned releases arrive on time
(compliance). Results are written as five report tables: a catalog-wide summary,
a per-agency scorecard, a per-dataset detail, the overdue releases and the
dates of the inputs.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
scans and fuses the steps into whole-stage generated code.

Layout:

* :mod:`catalog_pulse.functions` - ``Column -> Column`` helpers (date parsing,
  defaults, JSON link extraction, label texts).
* :mod:`catalog_pulse.operators` - the reusable ``DataFrame`` operators
  (asset curation, freshness scoring, release scoring, profiles, checks).
* :mod:`catalog_pulse.sources` - declared schemas, readers and writers.
* :mod:`catalog_pulse.plans` - runnable jobs over a folder of input tables,
  one per report or intermediate table.
"""

__version__ = "0.1.0"
