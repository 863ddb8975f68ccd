"""Tables kept as numbered, immutable versions for incremental merges.

Layout under a root folder::

    <root>/v=00000003/...        Parquet files of version 3
    <root>/_commits/00000003     marker written after version 3 is complete

A version counts only once its marker exists, so a job stopped half-way
leaves the previous version current; rerunning it rewrites the unfinished
version.  Versions are numbered by the batch that produced them, so applying
the same batch twice finds its marker and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molino.sources.storage import list_children, path_exists, write_marker


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _data(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}"

    def committed_versions(self) -> list[int]:
        return sorted(int(name) for name in list_children(self.spark, f"{self.root}/_commits") if name.isdigit())

    def latest_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, self._marker(version))

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given (default: latest) committed version, or None if there is none."""
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._data(version))

    def read_all(self, before: int | None = None) -> DataFrame | None:
        """The rows of all committed versions (below ``before``), for tables whose versions hold only new rows."""
        paths = [self._data(v) for v in self.committed_versions() if before is None or v < before]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` and mark it committed; returns the written table."""
        df.write.mode("overwrite").parquet(self._data(version))
        write_marker(self.spark, self._marker(version), str(version))
        return self.spark.read.parquet(self._data(version))
