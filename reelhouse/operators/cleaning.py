"""Typing and filtering of catalogue rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import TYPED_CASTS
from reelhouse.functions.casts import lenient_cast, utc_year


def cast_columns(df: DataFrame, casts: Mapping[str, str] = TYPED_CASTS) -> DataFrame:
    """Cast the numeric and date columns in place, leniently (bad text becomes NULL).

    One projection; column order and all other columns are unchanged.
    """
    return df.withColumns({name: lenient_cast(F.col(name), t) for name, t in casts.items()})


def add_release_year(df: DataFrame, date_col: str = "release_date", out: str = "release_year") -> DataFrame:
    """Append the UTC calendar year of the release date as int (NULL stays NULL)."""
    return df.withColumn(out, utc_year(date_col))


def trailing_cutoff(now: datetime, years: int) -> datetime:
    """``now`` minus 365 days per year (leap days ignored), as an aware UTC instant."""
    if now.tzinfo is None:
        raise ValueError("now must be timezone-aware")
    return (now - timedelta(days=365 * years)).astimezone(timezone.utc)


def filter_after(df: DataFrame, instant: datetime, date_col: str = "release_date") -> DataFrame:
    """Rows released strictly after ``instant``; NULL dates go, future dates stay."""
    return df.where(F.col(date_col) > F.lit(instant))


def filter_trailing_years(df: DataFrame, now: datetime, years: int, date_col: str = "release_date") -> DataFrame:
    """Rows released within the trailing ``years`` before ``now`` (no upper bound)."""
    return filter_after(df, trailing_cutoff(now, years), date_col)


def filter_valid_financials(df: DataFrame, need_revenue: bool = True) -> DataFrame:
    """Rows with a positive budget and, by default, a known revenue (zero revenue stays)."""
    out = df.where(F.col("budget") > 0)
    return out.where(F.col("revenue").isNotNull()) if need_revenue else out
