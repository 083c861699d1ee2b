"""Structured Streaming jobs over arriving catalogue data.

Each job reads a folder of Parquet files as a file stream (new files are new
input), applies the same DataFrame operators as the batch jobs and keeps its
progress and state in a checkpoint under the shared folder, so a stopped job
restarts where it left off without losing or repeating input.

Outputs follow two patterns:

* **reports** (one row per year, day or company) use complete output mode; every
  micro-batch writes the whole report as a new version folder ``v=<batch>``, and
  readers take the newest finished version.  Rewriting a version after a retry
  is idempotent.
* **per-key state** (one row per film id) uses update output mode; every
  micro-batch writes only the keys it changed to ``batch_id=<batch>`` of a change
  log, and readers keep the newest change per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.catalogue import COMPANIES, RAW_COLUMNS
from reelhouse.functions.casts import utc_date, utc_year
from reelhouse.operators.cleaning import cast_columns
from reelhouse.operators.nested import flatten_list, surviving_films
from reelhouse.operators.quality import rule_counts_per_id, rule_totals
from reelhouse.plans.deliveries import CURRENT_COLUMNS, keyed_records
from reelhouse.sources.deliveries import count_csv_records, delivery_records


def table_stream(spark: SparkSession, table_file: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a stored table's Parquet files: those in its folder, or the one file that it is."""
    reader = spark.readStream.schema(spark.read.parquet(table_file).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_file)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(table_file)
    return reader.option("pathGlobFilter", os.path.basename(table_file)).parquet(os.path.dirname(table_file) or ".")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has processed everything."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


# --- reading outputs ----------------------------------------------------------------------


def _child_dirs(spark: SparkSession, root: str) -> list[str]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    done = []
    for status in fs.listStatus(jvm_path):
        if status.isDirectory() and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(status.getPath().getName())
    return done


def read_latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished version of a versioned report folder."""
    versions = [int(n.split("=", 1)[1]) for n in _child_dirs(spark, root) if n.startswith("v=")]
    if not versions:
        raise FileNotFoundError(f"no finished report version under {root}")
    return spark.read.parquet(f"{root}/v={max(versions)}")


def read_latest_state(spark: SparkSession, log_root: str, key: str) -> DataFrame:
    """Per key, the row from the newest batch of a change log."""
    log = spark.read.parquet(log_root)
    cols = [c for c in log.columns if c not in (key, "batch_id")]
    newest = log.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("s"))
    return newest.select(key, *[F.col(f"s.{c}").alias(c) for c in cols])


def _write_version(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/v={batch_id}")

    return write


def _write_changes(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def _start(df: DataFrame, mode: str, sink, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --- jobs ---------------------------------------------------------------------------------


def bronze_stream(deliveries: DataFrame, bronze_path: str, checkpoint: str) -> StreamingQuery:
    """Append each arriving file's records, with ``file_name``, to a bronze Parquet table.

    The file sink commits each micro-batch in its own log, so a file is landed
    exactly once across restarts.
    """
    records = delivery_records(deliveries.select("file_name", "content")).select(*RAW_COLUMNS, "file_name")
    return (
        records.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def movies_by_year_stream(typed: DataFrame, report_root: str, checkpoint: str) -> StreamingQuery:
    """Distinct (id, release_year) pairs of surviving rows, counted per year."""
    pairs = surviving_films(typed).select("id", utc_year("release_date").alias("release_year"))
    report = pairs.dropDuplicates(["id", "release_year"]).groupBy("release_year").agg(F.count(F.lit(1)).alias("count"))
    return _start(report, "complete", _write_version(report_root), checkpoint)


def company_counts_stream(deliveries: DataFrame, report_root: str, checkpoint: str) -> StreamingQuery:
    """Distinct films per company name over typed records of arriving files."""
    typed = cast_columns(delivery_records(deliveries.select("content")).select(*RAW_COLUMNS))
    pairs = flatten_list(surviving_films(typed).select("id", COMPANIES.column), COMPANIES).select(
        "id", "production_company_name"
    )
    report = (
        pairs.dropDuplicates(["id", "production_company_name"])
        .groupBy("production_company_name")
        .agg(F.count(F.lit(1)).alias("count_movies"))
    )
    return _start(report, "complete", _write_version(report_root), checkpoint)


def deliveries_per_day_stream(deliveries: DataFrame, report_root: str, checkpoint: str) -> StreamingQuery:
    """Files and records per UTC delivery day; late files still count in their own day."""
    per_file = deliveries.select(
        utc_date("delivered_at").alias("delivery_day"), count_csv_records("content")["records"].alias("records")
    )
    report = per_file.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").cast("bigint").alias("records")
    )
    return _start(report, "complete", _write_version(report_root), checkpoint)


def latest_film_state_stream(
    deliveries: DataFrame, log_root: str, set_aside_path: str, checkpoint: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep, per film id, the record from the latest delivered file (state in the checkpoint).

    Returns two queries: the upsert (changed ids to a change log) and the set-aside
    stream of records whose id does not read as a film id.
    """
    keyed = keyed_records(deliveries)
    cells = [c for c in RAW_COLUMNS if c != "id"]
    payload = F.struct(*[F.col(c) for c in cells], "file_name", "delivered_at", "record_no")
    order = F.struct("delivered_at", "file_name", "record_no")
    state = (
        keyed.where(F.col("__fid").isNotNull())
        .groupBy(F.col("__fid").alias("id"))
        .agg(F.max_by(payload, order).alias("w"))
        .select("id", *[F.col(f"w.{c}").alias(c) for c in (*cells, "file_name", "delivered_at")])
    )
    upsert = _start(state, "update", _write_changes(log_root), f"{checkpoint}/upsert")
    aside = (
        keyed.where(F.col("__fid").isNull()).drop("__fid")
        .writeStream.format("parquet")
        .option("path", set_aside_path)
        .option("checkpointLocation", f"{checkpoint}/set_aside")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return upsert, aside


def quality_counts_stream(deliveries: DataFrame, log_root: str, checkpoint: str) -> StreamingQuery:
    """Per-id rule counts over typed records of arriving files, as a change log."""
    typed = cast_columns(delivery_records(deliveries.select("content")).select(*RAW_COLUMNS))
    return _start(rule_counts_per_id(typed), "update", _write_changes(log_root), checkpoint)


def quality_report(spark: SparkSession, log_root: str) -> DataFrame:
    """The four-row rule table from the newest per-id counts."""
    return rule_totals(read_latest_state(spark, log_root, "id"))


def current_catalogue(spark: SparkSession, log_root: str) -> DataFrame:
    """The maintained current catalogue in its published column order."""
    return read_latest_state(spark, log_root, "id").select(*CURRENT_COLUMNS)
