"""Column-level helpers: lenient casts, UTC calendar parts and JSON list reading."""

from reelhouse.functions.casts import (
    lenient_cast,
    lenient_double,
    lenient_integer,
    strip_spaces,
    utc_date,
    utc_timestamp,
    utc_year,
)
from reelhouse.functions.lists import element_ids, element_names, non_empty, parse_list

__all__ = [
    "element_ids",
    "element_names",
    "lenient_cast",
    "lenient_double",
    "lenient_integer",
    "non_empty",
    "parse_list",
    "strip_spaces",
    "utc_date",
    "utc_timestamp",
    "utc_year",
]
