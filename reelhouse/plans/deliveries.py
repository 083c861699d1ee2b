"""Delivery-level jobs: late files and the merged current catalogue.

Lateness needs, for every file, the earliest delivery among files with a higher
sequence number: a suffix minimum over sequence order.  It is computed in two
levels so no task sees every file: a minimum per block of sequence numbers (a
small table), then the suffix within one block plus the suffix over later
blocks.

The current catalogue keeps, per film id, the record from the latest delivered
file (later record within a file).  ``max_by`` over a (delivered_at, file_name,
record_no) key is an aggregate with a map-side partial step, so merging is
associative: merging a file twice or in another order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.catalogue import RAW_COLUMNS
from reelhouse.functions.casts import lenient_integer
from reelhouse.session import stored
from reelhouse.sources.deliveries import delivery_records
from reelhouse.sources.versions import VersionedTables

SEQ_BLOCK = 10_000

# Columns of the current catalogue: the film id, the other 19 raw cells, then provenance.
CURRENT_COLUMNS = ("id", *[c for c in RAW_COLUMNS if c != "id"], "file_name", "delivered_at")


def sequence_number(file_name: str = "file_name"):
    """The sender's sequence number: the digits after the second underscore of the name."""
    return F.regexp_extract(F.col(file_name), r"^[^_]*_[^_]*_([0-9]+)", 1).cast("bigint")


def late_deliveries(deliveries: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Files that arrived after a file with a higher sequence number, and by how much."""
    files = deliveries.select("file_name", "delivered_at", sequence_number().alias("seq")).withColumn(
        "blk", F.floor(F.col("seq") / block)
    )
    per_seq = files.groupBy("blk", "seq").agg(F.min("delivered_at").alias("first_at"))
    # Earliest delivery among strictly higher sequence numbers of the same block.
    in_block = Window.partitionBy("blk").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_seq = per_seq.withColumn("later_in_block", F.min("first_at").over(in_block))
    # Earliest delivery in every later block: the block table is small (one row per block).
    per_block = per_seq.groupBy("blk").agg(F.min("first_at").alias("block_first"))
    later_blocks = Window.orderBy(F.col("blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("later_blocks", F.min("block_first").over(later_blocks)).select("blk", "later_blocks")
    bound = per_seq.join(per_block, "blk").select(
        "seq", F.least("later_in_block", "later_blocks").alias("first_later")
    )
    late = files.join(bound, "seq").where(F.col("first_later") < F.col("delivered_at"))
    return late.select(
        "file_name",
        "seq",
        "delivered_at",
        F.floor((F.unix_micros("delivered_at") - F.unix_micros("first_later")) / 1_000_000).cast("bigint").alias("late_by_seconds"),
    )


def film_id(cell: str = "id"):
    """A record's film id: the id cell as a lenient int (spaces ignored, fraction truncated)."""
    return lenient_integer(cell, "int")


def keyed_records(deliveries: DataFrame) -> DataFrame:
    """Every delivered record with its film id (NULL when unreadable) and provenance."""
    recs = delivery_records(deliveries.select("file_name", "delivered_at", "content"))
    return recs.withColumn("__fid", film_id("id"))


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per film id: the winning record's cells, file_name, delivered_at and record_no.

    ``records`` carries ``__fid``, the raw cells, ``file_name``, ``delivered_at`` and
    ``record_no``; rows with a NULL id must already be set aside.
    """
    cells = [c for c in RAW_COLUMNS if c != "id"]
    payload = F.struct(*[F.col(c) for c in cells], F.col("file_name"), F.col("delivered_at"), F.col("record_no"))
    order = F.struct(F.col("delivered_at"), F.col("file_name"), F.col("record_no"))
    winners = records.groupBy("__fid").agg(F.max_by(payload, order).alias("w"))
    return winners.select(
        F.col("__fid").alias("id"), *[F.col(f"w.{c}").alias(c) for c in cells],
        F.col("w.file_name").alias("file_name"), F.col("w.delivered_at").alias("delivered_at"),
        F.col("w.record_no").alias("record_no"),
    )


def merge_current(current: DataFrame | None, records: DataFrame) -> DataFrame:
    """Merge keyed records into a current catalogue (as returned by :func:`latest_versions`).

    Current rows compete with the new records under the same ordering key, so the
    result equals one merge over all files and re-merging a file changes nothing.
    """
    fresh = records.where(F.col("__fid").isNotNull()).select(
        "__fid", *[c for c in RAW_COLUMNS if c != "id"], "file_name", "delivered_at", "record_no"
    )
    if current is not None:
        kept = current.select(
            F.col("id").alias("__fid"), *[c for c in RAW_COLUMNS if c != "id"], "file_name", "delivered_at",
            F.col("record_no"),
        )
        fresh = fresh.unionByName(kept)
    return latest_versions(fresh)


def unkeyed_records(records: DataFrame) -> DataFrame:
    """Records set aside because their id cell does not read as a film id."""
    return records.where(F.col("__fid").isNull()).drop("__fid")


def unmerged_files(tables: VersionedTables, deliveries: DataFrame) -> DataFrame:
    """The delivered files that a published merge doesn't hold yet."""
    return deliveries.join(tables.read("files"), "file_name", "left_anti") if tables.latest() else deliveries


def merge_catalogue(tables: VersionedTables, deliveries: DataFrame) -> None:
    """Bring the published ``current`` catalogue up to date with the files that it doesn't hold.

    ``files`` lists what is merged and ``set_aside`` holds the records without an id.  All three are replaced
    together, so a run that stops is made up for by the next, which reads the unmerged files again.
    """
    new = unmerged_files(tables, deliveries)
    if tables.latest() and new.isEmpty():
        return
    records, files = stored(keyed_records(new), "delivered-records"), new.select("file_name")
    current, set_aside = None, unkeyed_records(records)
    if tables.latest():
        current = tables.read("current")
        set_aside, files = tables.read("set_aside").unionByName(set_aside), tables.read("files").unionByName(files)
    tables.publish({"files": files, "set_aside": set_aside, "current": merge_current(current, records)})
