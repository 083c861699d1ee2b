"""Reading the catalogue's stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The catalogue tables this library reads.
FILM_RECORDS = "film_records"  # raw (bronze) rows: 20 strings per delivered record
FILM_TYPED = "film_typed"  # typed (silver) rows with JSON list text
CSV_DELIVERIES = "csv_deliveries"  # one row per delivered CSV file


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a DataFrame; its schema comes from the Parquet footers."""
    return spark.read.parquet(table_path(tables_dir, name))
