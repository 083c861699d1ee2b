"""Profiles of the catalogue: its columns, its list cells and the films that reports leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import LIST_SPECS
from reelhouse.functions.lists import non_empty, parse_list


def list_cell_profile(typed: DataFrame) -> DataFrame:
    """Per list column: rows, NULL cells, empty lists, unreadable cells, elements read and
    elements with a NULL id or name.  One scan, one aggregate."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for spec in LIST_SPECS:
        c = F.col(spec.column)
        arr = parse_list(spec)
        bad = F.filter(arr, lambda e: e.isNull() | e.getField(spec.id_key).isNull() | e.getField("name").isNull())
        aggs += [
            F.count_if(c.isNull()).alias(f"{spec.column}__null"),
            F.count_if(arr.isNotNull() & (F.size(arr) == 0)).alias(f"{spec.column}__empty"),
            F.count_if(c.isNotNull() & arr.isNull()).alias(f"{spec.column}__bad"),
            F.coalesce(F.sum(F.size(F.coalesce(arr, F.array()))), F.lit(0)).cast("bigint").alias(f"{spec.column}__elements"),
            F.coalesce(F.sum(F.size(F.coalesce(bad, F.array()))), F.lit(0)).cast("bigint").alias(f"{spec.column}__nullf"),
        ]
    totals = typed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s.column).alias("list_column"),
                F.col("row_count"),
                F.col(f"{s.column}__null").alias("null_cells"),
                F.col(f"{s.column}__empty").alias("empty_lists"),
                F.col(f"{s.column}__bad").alias("unparseable"),
                F.col(f"{s.column}__elements").alias("elements"),
                F.col(f"{s.column}__nullf").alias("null_field_elements"),
            )
            for s in LIST_SPECS
        ]
    )
    return totals.select(F.inline(rows))


def column_profile(table: DataFrame) -> DataFrame:
    """One row per text column: rows, nulls, blanks, exact distinct values, lengths and the most frequent value.

    Every cell becomes a (column, value) row, and equal ones are counted before the columns' totals are formed: no
    task holds a column's values, and a value on most rows reaches the shuffle once per task.
    """
    cells = table.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in table.columns))))
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known, size = F.col("value").isNotNull(), F.length("value")
    first = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value")))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.trim("value") == "", F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(size).alias("min_length"),
        F.max(size).alias("max_length"),
        first["value"].alias("top_value"),
        F.coalesce(-first["n"], F.lit(0)).alias("top_count"),
    )


def coverage_gaps(typed: DataFrame) -> DataFrame:
    """(id, row_count, empty_lists) of films none of whose rows has an element in all four lists.

    These films are missing from the wide table and the reports.  ``empty_lists`` names the lists that are empty or
    unreadable on any of a film's rows.
    """
    names = sorted(spec.column for spec in LIST_SPECS)
    empty = {spec.column: ~non_empty(parse_list(spec)) for spec in LIST_SPECS}
    rows = typed.where("id IS NOT NULL").select("id", *(empty[c].alias(c) for c in names))
    films = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        *(F.bool_or(c).alias(c) for c in names),
        F.bool_and(F.greatest(*names)).alias("left_out"),
    )
    return films.where("left_out").select("id", "row_count", F.array_compact(F.array(*(F.when(F.col(c), F.lit(c)) for c in names))).alias("empty_lists"))
