"""Every version of every film over all deliveries, and when each was current.

Versions are told apart by a digest of a record's cells.  Only ids, times and digests are
brought into order per film; the cells join again for those records that start a version.
An existing history takes part with each film's open version, so that merging files one
after the other gives the same table as one build over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.catalogue import RAW_COLUMNS
from reelhouse.plans.deliveries import keyed_records, unkeyed_records, unmerged_files
from reelhouse.session import stored
from reelhouse.sources.versions import VersionedTables

CELLS = [c for c in RAW_COLUMNS if c != "id"]
HISTORY_COLUMNS = ("id", "version", *CELLS, "file_name", "valid_from", "valid_to")


def _digest() -> F.Column:
    """Equal for equal cells; JSON keeps a null apart from any text, and one cell from the next."""
    return F.sha2(F.to_json(F.struct(*CELLS)), 256)


def merge_history(history: DataFrame | None, records: DataFrame) -> DataFrame:
    """The history with records of later files merged in.

    ``records`` are those of :func:`reelhouse.plans.deliveries.keyed_records`; the ones without an id are left out.
    Their files must come after all that the history holds, by ``delivered_at`` and then ``file_name``.
    """
    keyed = records.where("__fid IS NOT NULL")
    last = keyed.groupBy(F.col("__fid").alias("id"), F.col("delivered_at").alias("valid_from"), "file_name").agg(
        F.max(F.struct("record_no", _digest().alias("digest"))).alias("last")
    )
    places = last.select("id", "valid_from", "file_name", "last.*", F.lit(None).cast("int").alias("known"))
    if history is not None:
        current = history.where("valid_to IS NULL")
        places = places.unionByName(
            current.select("id", "valid_from", "file_name", F.lit(0).alias("record_no"), _digest().alias("digest"), F.col("version").alias("known"))
        )
    film, in_order = Window.partitionBy("id"), Window.partitionBy("id").orderBy("valid_from", "file_name")
    before = F.lag("digest").over(in_order)
    starts = (
        places.withColumn("before", before)
        .where("before IS NULL OR before <> digest")
        .withColumn("version", F.coalesce(F.max("known").over(film), F.lit(1)) + F.row_number().over(in_order) - 1)
        .withColumn("valid_to", F.lead("valid_from").over(in_order))
    )
    new = (
        starts.where("known IS NULL").select("id", "version", "file_name", "record_no", "valid_from", "valid_to")
        .join(keyed.select("file_name", "record_no", *CELLS), ["file_name", "record_no"])
        .select(*HISTORY_COLUMNS)
    )
    if history is None:
        return new
    ends = starts.where("known IS NOT NULL AND valid_to IS NOT NULL").select("id", "version", F.col("valid_to").alias("ended"))
    old = history.join(ends, ["id", "version"], "left").withColumn("valid_to", F.coalesce("valid_to", "ended"))
    return old.select(*HISTORY_COLUMNS).unionByName(new)


def build_history(tables: VersionedTables, deliveries: DataFrame) -> None:
    """Bring the published ``history`` up to date with the files that it doesn't hold.

    If one of them was delivered before a file that is already in, the history is built anew from all files.
    """
    new, history = unmerged_files(tables, deliveries), None
    place = F.struct("delivered_at", "file_name")
    if tables.latest():
        if new.isEmpty():
            return
        history, files = tables.read("history"), tables.read("files")
        if new.agg(F.min(place)).first()[0] < files.agg(F.max(place)).first()[0]:
            new, history = deliveries, None
    records = stored(keyed_records(new), "delivered-records")
    set_aside, files = unkeyed_records(records), new.select("file_name", "delivered_at")
    if history is not None:
        set_aside, files = tables.read("set_aside").unionByName(set_aside), tables.read("files").unionByName(files)
    tables.publish({"files": files, "set_aside": set_aside, "history": merge_history(history, records)})
