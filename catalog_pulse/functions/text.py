"""Text clean-up and label helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_values(c: Column | str, repairs: Mapping[str, str]) -> Column:
    """Replace exact known-bad values; every other value, null included, is kept."""
    c = _col(c)
    out = c
    for bad, good in repairs.items():
        out = F.when(c == F.lit(bad), F.lit(good)).otherwise(out)
    return out


def default_agency(c: Column | str, placeholder: str) -> Column:
    """Null and ``''`` become ``placeholder``; blanks, case and spaces are kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(placeholder)).otherwise(c)


def first_json_member(c: Column | str, missing: str = "NA") -> Column:
    """Value of the first member, in text order, of a JSON object text.

    Plain text, ``{}``, arrays, malformed text and null give ``missing``. The
    object is read as a map, which keeps the members in the order written.
    """
    # inside an array, text after the object makes the whole malformed instead of being ignored
    listed = F.concat(F.lit("["), _col(c), F.lit("]"))
    objects = F.from_json(listed, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    members = F.try_element_at(objects, F.lit(1))
    return F.when(
        (F.size(objects) == 1) & (F.size(members) > 0), F.try_element_at(F.map_values(members), F.lit(1))
    ).otherwise(F.lit(missing))


def yes_no(flag: Column | str) -> Column:
    """``'Yes'`` when the flag is true, else ``'No'`` (null included)."""
    return F.when(_col(flag), F.lit("Yes")).otherwise(F.lit("No"))


def decimal_text(ratio: Column | str, places: int = 6) -> Column:
    """A ratio in 0..1 as fixed-point text with ``places`` decimals (0.5 -> '0.500000')."""
    return _col(ratio).cast(f"decimal({places + 1},{places})").cast("string")
