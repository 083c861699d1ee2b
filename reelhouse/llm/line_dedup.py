"""Deleting runs of lines that repeat earlier ones by winnowing, with Spark's own functions only.

A run of lines is worth deleting from a least number of characters on, whether one long
line or many short ones hold them.  A window is a shortest run of that size, from a line
downwards or to a line upwards.  Each window selects its line of least hash, and equal
windows select the same one: any repeat shows as a selected line that stands in several
places.  Only there are whole windows compared, by their lines' hashes.  Matches
extend both ways, since every line of a repeated run lies in a window that repeats, too.
Overlapping later windows are joined and deleted as one run, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored


def _windows(documents: DataFrame, characters: int) -> DataFrame:
    """(place, last, pick, run): each window's place and last line, its selected line, and a hash of all its lines."""
    # Rows of the same key and version are told apart here, so that their lines don't mix.
    texts = documents.withColumn("row", F.monotonically_increasing_id())
    texts = texts.select("key", "version", "row", F.posexplode(F.split("text", "\n")).alias("line", "own"))
    # Two seeds make 128 bits, so that different lines don't meet in a large corpus.
    lines = texts.select(
        "key", "version", "row", (F.col("line") + 1).alias("line"), F.length("own").cast("long").alias("size"),
        F.struct(F.xxhash64("own").alias("a"), F.xxhash64(F.lit(1), "own").alias("b")).alias("hash"),
    )
    text = Window.partitionBy("row")
    before = text.orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("end", F.sum(F.col("size") + 1).over(before) - 1).withColumn("start", F.col("end") - F.col("size"))

    def run(hashes: Column) -> Column:
        return F.struct(F.xxhash64(hashes).alias("a"), F.xxhash64(F.lit(1), hashes).alias("b"))

    def found(frame, first: Column, last: Column) -> DataFrame:
        measured = lines.select(
            "key", "version", first.alias("first"), last.alias("last"),
            F.min("start").over(frame).alias("start"), F.max("end").over(frame).alias("end"), F.max("start").over(frame).alias("last_start"),
            F.min(F.struct("hash", "line")).over(frame).alias("pick"), F.collect_list("hash").over(frame).alias("hashes"),
        )
        return measured.where(F.col("end") - F.col("start") >= characters)

    line = F.col("line")
    frame = text.orderBy("start").rangeBetween(Window.currentRow, characters)
    down = found(frame, line, F.max("line").over(frame))
    frame = text.orderBy("end").rangeBetween(-characters, Window.currentRow)
    # Where an upward window is shortest downwards, too, it is there already.
    up = found(frame, F.min("line").over(frame), line).where(F.col("last_start") - 1 - F.col("start") >= characters)
    return down.unionByName(up).select(F.struct("key", "version", "first").alias("place"), "last", "pick", run(F.col("hashes")).alias("run"))


def repeated_runs(documents: DataFrame, characters: int = 50) -> DataFrame:
    """(key, version, runs): for each document with repeats, the (first, last) lines of runs to delete, from 1.

    ``documents`` has ``key``, ``version`` and ``text``.  Earlier means a smaller key, then a smaller
    version, then a smaller line number.
    """
    # Stored before the joins: then these read plain shuffles, which adaptive execution can split at a frequent line.
    windows = stored(_windows(documents.where("key IS NOT NULL AND text IS NOT NULL"), characters), "line-windows")
    position = F.struct("place.key", "place.version", "pick.line")
    selected = windows.groupBy("pick.hash").agg(F.min(position).alias("earliest"), F.max(position).alias("latest")).where("earliest < latest")
    matched = stored(windows.join(selected.select("hash"), F.col("pick.hash") == F.col("hash"), "left_semi").select("place", "last", "run"), "line-matches")
    earliest = matched.groupBy("run").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest < latest")
    later = matched.join(stored(earliest.select("run", "earliest"), "line-runs"), "run").where("place > earliest")
    lines = F.struct(F.col("place.first").alias("first"), "last")
    repeats = later.groupBy("place.key", "place.version").agg(F.sort_array(F.collect_set(lines)).alias("parts"))
    n = F.size("parts")

    def apart(i: Column) -> Column:
        """Whether a line lies between parts i and i + 1; in this order, neither first nor last lines ever go back."""
        return F.element_at("parts", i + 1)["first"] > F.element_at("parts", i)["last"] + 1

    numbers = F.sequence(F.lit(1), n)
    firsts = F.filter(numbers, lambda i: F.when(i == 1, True).otherwise(apart(F.greatest(i - 1, F.lit(1)))))
    lasts = F.filter(numbers, lambda i: F.when(i == n, True).otherwise(apart(F.least(i, n - 1))))
    runs = F.zip_with(
        firsts, lasts,
        lambda a, b: F.struct(F.element_at("parts", a)["first"].alias("first"), F.element_at("parts", b)["last"].alias("last")),
    )
    return repeats.select("key", "version", runs.alias("runs"))


def delete_repeated_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", characters: int = 50, removed_as: str = "lines_removed"
) -> DataFrame:
    """The rows with repeated runs of lines deleted from ``text``, and their number as a last column.

    A run is one line or more with at least ``characters`` in all, line feeds between them
    included; shorter repeats are ordinary.  Lines are compared as they are, split at line
    feeds.  A text made up of repeats becomes empty.  Null texts, and rows with
    a null key, stay as they are and make nothing a repeat.  Rows that agree in key and text
    are one document and fare alike; those that agree in the key only are different ones.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text")
    )
    runs = repeated_runs(rows.select("key", "version", "text"), characters)
    lines = F.when(F.col("runs").isNotNull(), F.split("text", "\n")).alias("lines")
    joined = rows.join(runs.hint("shuffle_hash"), ["key", "version"], "left").select("row", "text", "runs", lines)
    n = F.size("runs")

    def kept(i: Column) -> Column:
        """The lines between run i - 1 and run i, counted from 0."""
        first = F.when(i == 0, 1).otherwise(F.get("runs", i - 1)["last"] + 1)
        return F.slice("lines", first, F.when(i == n, F.size("lines") + 1).otherwise(F.get("runs", i)["first"]) - first)

    left = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), n), kept)), "\n")
    removed = F.aggregate("runs", F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    return joined.select(
        *(
            F.when(F.col("runs").isNull(), F.col("text")).otherwise(left).alias(text) if c == text else F.col("row")[c].alias(c)
            for c in documents.columns
        ),
        F.coalesce(removed, F.lit(0)).alias(removed_as),
    )
