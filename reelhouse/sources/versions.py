"""Several tables that are always replaced together.

Each publication writes its tables to a new version folder and marks that as complete at the
very end.  Readers take the newest complete version, so they never see a part of one, and a
run that stops anywhere leaves the version before it in place.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.layers import write_layer

MARK = "complete"


class VersionedTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, version: int, name: str) -> str:
        return f"{self.folder}/version={version}/{name}"

    def latest(self) -> int:
        """The newest complete version, or 0 if there is none."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/version=*/{MARK}/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        names = [status.getPath().getParent().getParent().getName() for status in found or ()]
        return max((int(name.removeprefix("version=")) for name in names), default=0)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(self.latest(), name))

    def publish(
        self, tables: Mapping[str, DataFrame], check: Callable[[Callable[[str], DataFrame]], object] | None = None
    ) -> None:
        """Write the tables as the next version.

        ``check`` gets a function that reads the tables just written; if it raises, they stay unpublished.
        """
        version = self.latest() + 1
        for name, table in tables.items():
            write_layer(table, self._path(version, name))
        if check is not None:
            check(lambda name: self.spark.read.parquet(self._path(version, name)))
        write_layer(self.spark.range(1), self._path(version, MARK))
