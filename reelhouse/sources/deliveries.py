"""Catalogue deliveries: CSV files held as text, one row per delivered file.

A delivered file is comma separated with ``"`` as quote and escape (doubled
quotes), LF line ends and quoted cells that may hold commas and newlines.  The
first record is a header whose names mean nothing: cells bind by position.

Splitting a file's text into records is the one step Spark's built-ins cannot
express on a text column (``from_csv`` reads a single record), so Python's ``csv``
module does only that, in tasks.  Records leave the parser in batches as it
reads on, so a file of any length needs room for its text and one batch.  Everything
after it (padding, NULL for empty cells) is built-in column work.  A file is one row, so
files spread over tasks like any other rows.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.catalogue import RAW_COLUMNS

_WIDTH = len(RAW_COLUMNS)

# Ship this module's record splitter by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _records(text: str | None) -> Iterator[list[str]]:
    """The records of a CSV text one at a time, without its header and blank lines."""
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(text or "", newline=""), delimiter=",", quotechar='"', doublequote=True)
    return islice(filter(None, reader), 1, None)


def _parse(batches: Iterator[pa.RecordBatch], at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows (other columns, record_no, cells) from rows whose last column is a file's text."""
    for batch in batches:
        *others, texts = batch.columns
        for row in range(batch.num_rows):
            found, number = _records(texts[row].as_py()), 1
            while cells := list(islice(found, at_once)):
                same = pa.array([row] * len(cells))
                numbers = pa.array(range(number, number + len(cells)), pa.int32())
                columns = [*(other.take(same) for other in others), numbers, pa.array(cells, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "record_no", "cells"])
                number += len(cells)


_COUNTS = ("records", "short_records", "long_records", "null_ids")


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS]))
def count_csv_records(content: pd.Series) -> pd.DataFrame:
    """For each CSV text its records, those with too few and too many cells, and those without an id."""
    rows, place = [], RAW_COLUMNS.index("id")
    for text in content:
        counts = [0, 0, 0, 0]
        for cells in _records(text):
            counts[0] += 1
            counts[1] += len(cells) < _WIDTH
            counts[2] += len(cells) > _WIDTH
            counts[3] += len(cells) <= place or cells[place] == ""
        rows.append(counts)
    return pd.DataFrame(rows, columns=_COUNTS, dtype="int64")


def _cell(cells: Column, i: int) -> Column:
    value = F.get(cells, i)
    return F.when(value != F.lit(""), value)


def delivery_records(deliveries: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per record of every delivered file, header skipped.

    Keeps the delivery's other columns (such as ``file_name`` and ``delivered_at``)
    and adds ``record_no`` (1-based position after the header), ``cell_count``
    and the 20 catalogue columns as strings: short records padded with NULL,
    extra cells dropped, empty cells NULL, other text verbatim.
    """
    keep = [c for c in deliveries.columns if c != content_col]
    texts = deliveries.select(*keep, content_col)
    added = [T.StructField("record_no", T.IntegerType()), T.StructField("cells", T.ArrayType(T.StringType()))]
    exploded = texts.mapInArrow(_parse, T.StructType([*texts.schema.fields[:-1], *added]))
    return exploded.select(
        *keep,
        F.col("record_no"),
        F.size("cells").alias("cell_count"),
        *[_cell(F.col("cells"), i).alias(name) for i, name in enumerate(RAW_COLUMNS)],
    )


def raw_rows(records: DataFrame) -> DataFrame:
    """Just the 20 raw catalogue columns of parsed records."""
    return records.select(*RAW_COLUMNS)


def record_counts(deliveries: DataFrame) -> DataFrame:
    """Per delivered file: records, short and long records, records without an id.

    Only counts leave the parser, so the job is a single narrow stage: no shuffle, no join.
    """
    return deliveries.select("file_name", "delivered_at", count_csv_records("content").alias("n")).select("file_name", "delivered_at", "n.*")
