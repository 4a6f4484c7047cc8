"""Date parsing for exported text columns.

Exports carry dates as text. Two readings are used:

* strict (:func:`strict_timestamp`): an ISO day or ISO timestamp without zone;
  null and ``''`` read as null and any other text stops the job, so a feed
  that changes format cannot silently skew the figures;
* lenient (:func:`lenient_date`): the free-text publication date, tried
  against a list of formats; anything unreadable becomes null.

Everything stays zone-less (``TIMESTAMP_NTZ`` / ``DATE``), so results never
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``yyyy-MM-dd``, optionally followed by ``Thh:mm:ss`` and a fraction.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

# Free-text publication date formats tried after ISO, in order, each with the
# text shape it can read. The shape is checked first, so the formatter only
# sees text it may accept; a failed parse costs far more than a regex test.
LENIENT_FORMATS = (
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
    ("MMMM d, yyyy", r"^[A-Za-z]{4,} [0-9]{1,2}, [0-9]{4}\z"),
    ("MMM d, yyyy", r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}\z"),
)

# Calendar years a parsed publication date may fall in; others read as null.
YEAR_RANGE = (1678, 2261)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(c: Column | str) -> Column:
    """ISO day or timestamp text as ``TIMESTAMP_NTZ``; null for anything else."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def strict_timestamp(c: Column | str, what: str) -> Column:
    """ISO text as ``TIMESTAMP_NTZ``; null or ``''`` give null, other bad text fails the job.

    ``what`` names the column in the error message.
    """
    c = _col(c)
    parsed = iso_timestamp(c)
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("timestamp_ntz"))
        .when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), c, F.lit("'"))),
        )
        .otherwise(parsed)
    )


def lenient_date(
    c: Column | str,
    formats: Sequence[tuple[str, str]] = LENIENT_FORMATS,
    years: tuple[int, int] = YEAR_RANGE,
) -> Column:
    """Calendar day of a free-text date: ISO first, then each format; null when none fits.

    ``formats`` pairs a Spark date pattern with the regular expression of the
    text it reads. Two-digit years do not fit ``yyyy`` and read as null, as do
    days outside ``years``.
    """
    c = _col(c)
    day = F.coalesce(
        iso_timestamp(c).cast("date"),
        *[F.when(c.rlike(shape), F.try_to_date(c, fmt)) for fmt, shape in formats],
    )
    return F.when(F.year(day).between(*years), day)


def midnight(day: dt.date) -> Column:
    """Literal ``TIMESTAMP_NTZ`` at the start of ``day``."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def days_between(start: Column | str, end: dt.date | Column) -> Column:
    """Whole calendar days from the day ``start`` to ``end`` (negative when later)."""
    end = end if isinstance(end, Column) else F.lit(end.isoformat()).cast("date")
    return F.datediff(end, _col(start)).cast("long")


def _time_of_day(c: Column) -> Column:
    """The text after the day; unlike a formatter, a cast of a zone-less timestamp ignores the session's zone."""
    return F.substring(c.cast("timestamp_ntz").cast("string"), 12, 15)


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from ``start`` to ``end``, fractions counted, rounded down.

    13.5 days give 13 and minus 12 hours give -1; null when either side is null.
    Works on the calendar day and the time of day, so no time zone plays a part.
    """
    start, end = _col(start), _col(end)
    earlier_in_day = _time_of_day(end) < _time_of_day(start)
    return (F.datediff(end, start) - earlier_in_day.cast("int")).cast("long")


def day_text(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date or timestamp; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")
