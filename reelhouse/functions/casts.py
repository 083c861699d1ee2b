"""Lenient, ANSI-safe casts from catalogue text, and UTC calendar helpers.

Under ANSI mode a plain ``cast`` of bad text throws, which would fail a whole job
on one dirty cell.  These column expressions never throw: unreadable text gives
NULL and the row stays.  They are all JVM built-ins, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DECIMAL_OR_NAN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan))$"
_DATE_AND_TIME = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]*)?)?)?)?)?$"
_SURROUNDING_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _SURROUNDING_SPACE, "")


def lenient_integer(c: Column | str, type_name: str = "int") -> Column:
    """Text to an integer type, truncating a plain decimal fraction.

    ``" 42 "`` gives 42, ``"12.7"`` 12, ``"-12.7"`` -12 and ``".5"`` 0.  Exponent
    forms, out-of-range values and any other text give NULL.
    """
    text = strip_spaces(c)
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(text.rlike(_PLAIN_DECIMAL), whole.try_cast(type_name))


def lenient_double(c: Column | str) -> Column:
    """Text to double: decimals, exponents and ``NaN`` are read; other text gives NULL."""
    return F.when(strip_spaces(c).rlike(_DECIMAL_OR_NAN), _col(c).try_cast("double"))


def utc_timestamp(c: Column | str) -> Column:
    """Text to a timestamp read as UTC wall-clock time, whatever the session zone.

    Accepts ``yyyy``, ``yyyy-M`` and ``yyyy-M-d`` (one- or two-digit parts), with an
    optional time of day.  Impossible dates such as ``2015-02-30`` give NULL, and so does
    any other text, times with a zone or an offset included.
    """
    local = F.when(strip_spaces(c).rlike(_DATE_AND_TIME), _col(c).try_cast("timestamp_ntz"))
    return F.make_timestamp(
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        F.hour(local),
        F.minute(local),
        F.date_part(F.lit("SECOND"), local),
        F.lit("UTC"),
    )


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_year(c: Column | str) -> Column:
    """The UTC calendar year of a timestamp as int; NULL stays NULL."""
    return F.year(utc_date(c))


def lenient_cast(c: Column | str, type_name: str) -> Column:
    """Dispatch a lenient cast by target type name."""
    if type_name in ("int", "bigint", "smallint", "tinyint"):
        return lenient_integer(c, type_name)
    if type_name == "double":
        return lenient_double(c)
    if type_name == "timestamp":
        return utc_timestamp(c)
    raise ValueError(f"no lenient cast to {type_name}")
