"""``Column -> Column`` helpers built only from Spark's built-in expressions."""

from catalog_pulse.functions.dates import (
    ISO_DATE_PATTERN,
    day_text,
    days_between,
    floor_days_between,
    iso_timestamp,
    lenient_date,
    midnight,
    strict_timestamp,
)
from catalog_pulse.functions.text import (
    decimal_text,
    default_agency,
    first_json_member,
    repair_values,
    yes_no,
)

__all__ = [
    "ISO_DATE_PATTERN",
    "day_text",
    "days_between",
    "decimal_text",
    "default_agency",
    "first_json_member",
    "floor_days_between",
    "iso_timestamp",
    "lenient_date",
    "midnight",
    "repair_values",
    "strict_timestamp",
    "yes_no",
]
