"""Parquet layers: overwrite writes, reads, file manifests and the file-count check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.catalogue import RAW_SCHEMA


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the layer at ``path`` with ``df`` as Snappy Parquet (a rerun never appends)."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_catalogue_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read catalogue CSV files (one or many) into the 20 raw string columns.

    Header names are ignored and cells bind by position; quoted cells may hold
    commas, doubled quotes and newlines.  Multi-line CSV cannot be split inside a
    file, so parallelism comes from the number of files.
    """
    opts = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "sep": ",", **options}
    return spark.read.schema(RAW_SCHEMA).options(**opts).csv(path)


def file_manifest(spark: SparkSession, path: str, suffix: str = ".parquet") -> DataFrame:
    """One row per data file under ``path``: its full path and size in bytes.

    Uses the ``binaryFile`` source with only path and length selected, so file
    contents are never read; markers, checksums and hidden files are skipped by
    Spark's file listing.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", F.col("length").cast("bigint").alias("length"))
    )


def check_file_count(
    spark: SparkSession, path: str, expected: int | None = None, suffix: str = ".snappy.parquet"
) -> DataFrame:
    """One row: data_files (files ending in ``suffix``) and success.

    With no expectation, success means at least one data file was written.
    """
    files = file_manifest(spark, path, suffix).agg(F.count(F.lit(1)).alias("data_files"))
    ok = F.col("data_files") >= 1 if expected is None else F.col("data_files") == expected
    return files.select("data_files", ok.alias("success"))
