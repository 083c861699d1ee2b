"""The end-to-end catalogue refresh: ingest, type, gate, flatten and report.

Steps run in order and each writes its own folder under the run's work folder.
A step whose folder already holds a committed output (``_SUCCESS``) is skipped,
so rerunning after a stop resumes at the first unfinished step.

The gate either fails the run (``on_violation="fail"``: nothing downstream is
published) or publishes the rows that pass
every rule and quarantines the rest with their reasons (``"quarantine"``).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelhouse.catalogue import RAW_COLUMNS
from reelhouse.operators.nested import wide_table
from reelhouse.operators.quality import enforce, rule_table
from reelhouse.plans import gold
from reelhouse.plans.layers import publish_clean_split, typed_rows
from reelhouse.sources.deliveries import delivery_records
from reelhouse.sources.layers import check_file_count, write_layer

STEP_SCHEMA = "step string, status string, path string"


def _committed(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def refresh_catalogue(
    spark: SparkSession,
    deliveries: DataFrame,
    work_dir: str,
    now: datetime = gold.AS_OF,
    on_violation: str = "quarantine",
) -> DataFrame:
    """Run every step not yet committed under ``work_dir``; return the step log."""
    log: list[tuple[str, str, str]] = []

    def step(name: str, path: str, build: Callable[[], None]) -> None:
        if _committed(spark, path):
            log.append((name, "skipped", path))
            return
        build()
        log.append((name, "done", path))

    bronze, rules, typed_path = f"{work_dir}/bronze", f"{work_dir}/rules", f"{work_dir}/typed"
    step("ingest", bronze, lambda: write_layer(delivery_records(deliveries.select("content")).select(*RAW_COLUMNS), bronze))
    if not check_file_count(spark, bronze).first()["success"]:
        raise AssertionError("bronze folder holds no data file")

    typed = typed_rows(spark.read.parquet(bronze))
    step("quality_rules", rules, lambda: write_layer(rule_table(typed).coalesce(1), rules))
    if on_violation == "fail":
        enforce(spark.read.parquet(rules))
        step("typed", typed_path, lambda: write_layer(typed, typed_path))
    else:
        step("typed", typed_path, lambda: publish_clean_split(
            typed, typed_path, f"{work_dir}/quarantine", f"{work_dir}/staging"))

    published = spark.read.parquet(typed_path)
    wide = f"{work_dir}/wide"
    step("wide", wide, lambda: write_layer(wide_table(published), wide))

    reports = {
        "genre_popularity": lambda df: gold.genre_popularity(df, now, 10),
        "budget_by_year": gold.budget_by_year,
        "genre_profit_by_year": lambda df: gold.genre_profit_by_year(df, now, 20),
        "movies_by_company": gold.movies_by_company,
        "top_movie_by_country": gold.top_movie_by_country,
        "movies_by_year": gold.movies_by_year,
    }
    for name, report in reports.items():
        path = f"{work_dir}/gold/{name}"
        step(name, path, lambda report=report, path=path: write_layer(report(published), path))
    return spark.createDataFrame(log, STEP_SCHEMA)
