"""Raw catalogue records: exact duplicates, conflicting versions and cast failures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import RAW_COLUMNS, TYPED_CASTS
from reelhouse.functions.casts import lenient_cast, lenient_integer


def distinct_records(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """One row per distinct combination of all cells (NULL equals NULL), with ``copies``."""
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).select(*columns, "copies")


def conflicting_records(raw: DataFrame, columns=RAW_COLUMNS, id_col: str = "id") -> DataFrame:
    """Film ids carried by rows whose cells differ, with the columns that disagree.

    The id is the id cell read as a lenient int; rows without one are ignored.
    Cells are shuffled as 64-bit hashes and versions told apart by a SHA-256 of the whole
    row, so long texts stay where they are read.  Exact copies collapse before the shuffle
    (one row per id and content); a column disagrees when its hashes are not all equal,
    NULL counting as a value.
    """
    numbered = dict(enumerate(sorted(columns)))
    versions = (
        raw.select(
            lenient_integer(id_col, "int").alias("id"),
            F.sha2(F.to_json(F.struct(*columns)), 256).alias("content"),
            *[F.xxhash64(F.col(c).isNull(), c).alias(f"cell_{n}") for n, c in numbered.items()],
        )
        .where(F.col("id").isNotNull())
        .groupBy("id", "content")
        .agg(F.count(F.lit(1)).alias("copies"), *[F.min(f"cell_{n}").alias(f"cell_{n}") for n in numbered])
    )
    differs = [F.when(F.min(f"cell_{n}") != F.max(f"cell_{n}"), F.lit(c)) for n, c in numbered.items()]
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("versions"),
            F.array_compact(F.array(*differs)).alias("differing_columns"),
        )
        .where(F.col("versions") >= 2)
    )


def cast_failure_counts(raw: DataFrame, casts: Mapping[str, str] = TYPED_CASTS) -> DataFrame:
    """Per cast column: rows, present texts, texts the lenient cast turns NULL, NaN results."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    names = sorted(casts)
    for c in names:
        value = lenient_cast(F.col(c), casts[c])
        aggs += [
            F.count(c).alias(f"{c}__non_null"),
            F.count_if(F.col(c).isNotNull() & value.isNull()).alias(f"{c}__failed"),
            (F.count_if(F.isnan(value)) if casts[c] == "double" else F.lit(0).cast("bigint")).alias(f"{c}__nan"),
        ]
    totals = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("checked_column"),
                F.col("row_count"),
                F.col(f"{c}__non_null").alias("non_null"),
                F.col(f"{c}__failed").alias("failed"),
                F.col(f"{c}__nan").alias("nan"),
            )
            for c in names
        ]
    )
    return totals.select(F.inline(rows))
