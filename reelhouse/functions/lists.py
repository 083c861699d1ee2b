"""Reading the catalogue's JSON list cells.

A list cell is parsed with ``from_json`` against a fixed element schema.  The rule
the whole library relies on (and the tests pin):

* keys match by exact name in any order; extra keys are ignored;
* single-quoted JSON is accepted, a bare object is a one-element list;
* a missing or wrongly cased key, or an id that is not a JSON integer, gives a
  NULL field while the element stays; ``[null]`` is one element with NULL fields;
* a NULL cell, truncated or non-JSON text gives a NULL array (no element), and
  ``[]`` gives an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.catalogue import ListSpec


def parse_list(spec: ListSpec, c: Column | str | None = None) -> Column:
    """The parsed ``array<struct<id, name>>`` of a list column."""
    source = F.col(spec.column) if c is None else (F.col(c) if isinstance(c, str) else c)
    return F.from_json(source, spec.array_ddl)


def element_names(arr: Column | str) -> Column:
    """Distinct non-null element names of a parsed list, in first-seen order.

    A NULL array gives an empty array, so a film without the list simply
    contributes no element.
    """
    a = F.col(arr) if isinstance(arr, str) else arr
    names = F.filter(F.transform(a, lambda e: e.getField("name")), lambda n: n.isNotNull())
    return F.coalesce(F.array_distinct(names), F.array().cast("array<string>"))


def element_ids(arr: Column | str, id_key: str = "id", id_type: str = "int") -> Column:
    """Distinct non-null element ids of a parsed list; empty when the list is NULL."""
    a = F.col(arr) if isinstance(arr, str) else arr
    ids = F.filter(F.transform(a, lambda e: e.getField(id_key)), lambda n: n.isNotNull())
    return F.coalesce(F.array_distinct(ids), F.array().cast(f"array<{id_type}>"))


def non_empty(arr: Column | str) -> Column:
    """True when a parsed list has at least one element (NULL and ``[]`` are false)."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.coalesce(F.size(a) > 0, F.lit(False))
