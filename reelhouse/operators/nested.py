"""Parsing and flattening the catalogue's four JSON list columns.

Flattening is a generator (``explode``) over a parsed array: it runs inside the
scan's stage and never shuffles.  A film's wide rows are the cross product of its
four lists, so reports avoid building them: :func:`surviving_films` keeps the
nested form (one row per film) and each report explodes only the list it reads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.catalogue import COUNTRIES, LIST_SPECS, ListSpec
from reelhouse.functions.casts import utc_year
from reelhouse.functions.lists import non_empty, parse_list


def _is_parsed(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.ArrayType)


def parse_lists(df: DataFrame, specs: Iterable[ListSpec] = LIST_SPECS) -> DataFrame:
    """Replace each list column's JSON text by its parsed array, in place."""
    return df.withColumns(
        {s.column: parse_list(s) for s in specs if not _is_parsed(df, s.column)}
    )


def flatten_list(df: DataFrame, spec: ListSpec, outer: bool = False) -> DataFrame:
    """One row per list element: drop the list column, append its id and name columns.

    The other columns repeat unchanged and keep their order; duplicate elements
    give duplicate rows.  An empty, NULL or unreadable list gives no row, unless
    ``outer`` is set, in which case it gives one row whose id and name are NULL.
    """
    arr = F.col(spec.column) if _is_parsed(df, spec.column) else parse_list(spec)
    explode = F.explode_outer if outer else F.explode
    keep = [c for c in df.columns if c != spec.column]
    element = "__element"
    return df.select(*keep, explode(arr).alias(element)).select(
        *keep,
        F.col(element).getField(spec.id_key).alias(spec.id_out),
        F.col(element).getField("name").alias(spec.name_out),
    )


def flatten_genres(df: DataFrame) -> DataFrame:
    return flatten_list(df, LIST_SPECS[0])


def flatten_keywords(df: DataFrame) -> DataFrame:
    return flatten_list(df, LIST_SPECS[1])


def flatten_companies(df: DataFrame) -> DataFrame:
    return flatten_list(df, LIST_SPECS[2])


def flatten_countries(df: DataFrame) -> DataFrame:
    return flatten_list(df, COUNTRIES)


def flatten_all(df: DataFrame, outer: bool = False) -> DataFrame:
    """Chain the four flattens: one row per genre x keyword x company x country.

    All four lists are parsed once per input row before any explode, so no JSON
    is parsed again on the multiplied rows.
    """
    df = parse_lists(df)
    for spec in LIST_SPECS:
        df = flatten_list(df, spec, outer=outer)
    return df


def wide_table(df: DataFrame, outer: bool = False) -> DataFrame:
    """The wide film table: :func:`flatten_all` plus the UTC ``release_year``."""
    return flatten_all(df, outer=outer).withColumn("release_year", utc_year("release_date"))


def surviving_films(df: DataFrame) -> DataFrame:
    """Typed rows with parsed lists, kept only when all four lists have an element.

    These are exactly the rows that produce wide rows, so a report over them that
    explodes a single list gives the same answer as the same report over the wide
    table, at a fraction of the rows.
    """
    parsed = parse_lists(df)
    keep = F.lit(True)
    for spec in LIST_SPECS:
        keep = keep & non_empty(spec.column)
    return parsed.where(keep)


def wide_weight(exclude: ListSpec) -> F.Column:
    """How many wide rows each element of ``exclude``'s list stands for: the product
    of the other three list lengths."""
    w = F.lit(1).cast("bigint")
    for spec in LIST_SPECS:
        if spec is not exclude:
            w = w * F.size(spec.column)
    return w
