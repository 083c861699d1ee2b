"""Layer pipelines: bronze landing, typed silver behind the quality gate, nested and wide silver.

Layers meet only at storage paths.  A layer is published only after the quality
rules pass on the rows about to be written, and each layer has its own path, so
a failed run leaves the previously published layer untouched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.catalogue import RAW_COLUMNS, TYPED_CASTS
from reelhouse.operators.cleaning import cast_columns
from reelhouse.operators.nested import parse_lists, wide_table
from reelhouse.operators.quality import enforce, rule_table, split_clean
from reelhouse.sources.deliveries import delivery_records
from reelhouse.sources.layers import check_file_count, write_layer


def land_deliveries(spark: SparkSession, deliveries: DataFrame, bronze_path: str, expected_files: int | None = None) -> DataFrame:
    """Write every delivered file's records as 20 raw strings to the bronze folder.

    Overwrites the folder, then checks it holds the expected number of data files
    (at least one by default) and raises if not.  Returns the check row.
    """
    raw = delivery_records(deliveries.select("content")).select(*RAW_COLUMNS)
    write_layer(raw, bronze_path)
    check = check_file_count(spark, bronze_path, expected_files)
    row = check.first()
    if not row["success"]:
        raise AssertionError(f"bronze folder holds {row['data_files']} data files")
    return check


def typed_rows(raw: DataFrame, casts: Mapping[str, str] = TYPED_CASTS) -> DataFrame:
    """Raw catalogue rows typed leniently (one row per input row, columns in input order)."""
    return cast_columns(raw, casts)


def nested_rows(typed: DataFrame) -> DataFrame:
    """Typed rows with the four list columns parsed into arrays (NULL when unreadable)."""
    return parse_lists(typed)


def publish_gated(
    spark: SparkSession, typed: DataFrame, layer_path: str, rules_path: str, build=None, fail: bool = True
) -> list:
    """Run the quality gate on ``typed``; if every rule passes, write ``build(typed)`` to ``layer_path``.

    The rule table is always written to ``rules_path`` first, and its rows are returned.  If a rule fails, nothing is
    written to ``layer_path``, and with ``fail`` :class:`~reelhouse.operators.quality.QualityGateError` is raised.
    """
    write_layer(rule_table(typed).coalesce(1), rules_path)
    rules = spark.read.parquet(rules_path)
    rows = enforce(rules) if fail else [row.asDict() for row in rules.collect()]
    if all(row["success"] for row in rows):
        write_layer(typed if build is None else build(typed), layer_path)
    return rows


def publish_clean_split(typed: DataFrame, clean_path: str, quarantine_path: str, staging_path: str) -> None:
    """Write rows passing every rule to ``clean_path`` and the others, with reasons, to quarantine.

    Rules are evaluated once into a staging table; both outputs are read from it,
    so no row is lost or doubled between them.  The clean layer comes last: once it is
    complete, the quarantine is, too, and a run stopped between them starts the step again.
    """
    clean, quarantine = split_clean(typed)
    flagged = quarantine.unionByName(clean.withColumn("failed_rules", F.array().cast("array<string>")))
    write_layer(flagged, staging_path)
    staged = typed.sparkSession.read.parquet(staging_path)
    write_layer(staged.where(F.size("failed_rules") > 0), quarantine_path)
    write_layer(staged.where(F.size("failed_rules") == 0).select(*typed.columns), clean_path)


def wide_layer(typed: DataFrame) -> DataFrame:
    """The wide table written by the silver pipeline."""
    return wide_table(typed)
