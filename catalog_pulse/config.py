"""Run-wide settings: the as-of day, the counted asset types and status values.

The reports judge freshness and release windows against one explicit as-of day,
so a rerun with the same inputs reproduces the same tables even across
midnight. A job takes the day from its argument, else from the Spark setting
``catalog_pulse.as_of`` (``yyyy-MM-dd``), else :data:`DEFAULT_AS_OF`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Reporting day used when neither the caller nor the session names one.
DEFAULT_AS_OF = dt.date(2026, 7, 1)

AS_OF_SETTING = "catalog_pulse.as_of"
PUBLISH_ROOT_SETTING = "catalog_pulse.publish_root"

# Asset types that count as datasets in every metric.
COUNTED_TYPES = ("dataset", "filter", "map")

# Tracker statuses that stay in release scoring; removed plans drop out.
RELEASED = "Released"
SCHEDULED = "Scheduled for release"
UNDER_REVIEW = "Under Review"
KEPT_STATUSES = (RELEASED, SCHEDULED, UNDER_REVIEW)

# Release grace period and look-back window, in days.
GRACE_DAYS = 14
WINDOW_DAYS = 365

# Allowed age, in hours, of a measurable cadence without a threshold row
# (50,000 days, in effect "always fresh").
DEFAULT_THRESHOLD_HOURS = 1_200_000

# Category given to assets without a publishing agency.
MISSING_AGENCY = "Not filled out"

# The one known bad publication-date text and its repair.
DATE_REPAIRS = {"August 9, 2-019": "August 9, 2019"}

# Asset ids of the two inputs inside the inventory, and their report labels.
SOURCE_LABELS = (
    ("a1o0-inv1", "2. Published Asset Inventory"),
    ("t1o0-trk1", "3. Open Plan Tracker"),
)
RUN_DATE_LABEL = "1. Dashboard"


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """Return the as-of day: the argument, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return as_of
