"""Keep stored word-count tables up to date by recounting only what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.functions.text import file_stem
from molino.operators.counting import count_words
from molino.operators.lines import distinct_lines
from molino.operators.tokens import drop_stop_words, token_rows
from molino.plans.counts.queries import current_runs, current_tables, runs
from molino.sources.storage import new_work_dir, reliable_checkpoint
from molino.sources.tables import corpus_lines, count_tables, read_table
from molino.sources.versioned import VersionedTable

FILE_ARRIVALS = "file_arrivals"
#: The version of tables that came from counting runs, before any refresh.
_STORED = -1


class RefreshedCounts:
    """Word-count tables by stem: those of ``stored`` runs, and recounts kept under ``root``.

    Each refresh adds one version with the tables it recounted, in full; a
    table's latest version is the current one.  A version counts once it is
    complete, so a refresh that stops half-way changes no table, and tables
    that were not recounted are never written again.
    """

    def __init__(self, spark: SparkSession, stored: DataFrame, root: str) -> None:
        self.stored = stored.where("stem != ''")
        self.words = VersionedTable(spark, f"{root}/words")
        self.root = root
        self.spark = spark

    def tables(self) -> DataFrame:
        """``stem``, ``version``, ``counted_until`` of the current tables, also of those without words."""
        known = current_runs(self.stored).join(runs(self.stored), ["stem", "run_id"])
        found = [known.select("stem", F.lit(_STORED).alias("version"), F.col("written_at").alias("counted_until"))]
        for version in self.words.committed_versions():
            found.append(self.spark.read.parquet(self._recounted(version)).select("stem", F.lit(version).alias("version"), "counted_until"))
        latest = reduce(DataFrame.unionAll, found).groupBy("stem").agg(F.max_by("counted_until", "version").alias("counted_until"), F.max("version").alias("version"))
        return latest.select("stem", "version", "counted_until")

    def read(self) -> DataFrame:
        """``stem``, ``word``, ``count``, ``version`` of all current tables."""
        found = [current_tables(self.stored).select("stem", "word", "count", F.lit(_STORED).alias("version"))]
        for version in self.words.committed_versions():
            found.append(self.words.read(version).select("stem", "word", "count", F.lit(version).alias("version")))
        return reduce(DataFrame.unionAll, found).join(self.tables().select("stem", "version"), ["stem", "version"])

    def refresh(self, lines: DataFrame, arrivals: DataFrame) -> int:
        """Recount the stale tables from ``lines`` and return the number of their version.

        A stem with lines is stale if it has no table, or if a version of one
        of its files first arrived after its table was written.
        """
        version = (self.words.latest_version() or 0) + 1
        lines = lines.withColumn("stem", file_stem(F.col("file_path"))).where("stem != ''")
        # a version that is delivered again brings nothing new
        first = arrivals.groupBy("file_path", "modified_at").agg(F.min("arrived_at").alias("arrived_at"))
        newest = first.groupBy(file_stem(F.col("file_path")).alias("stem")).agg(F.max("arrived_at").alias("newest"))
        judged = lines.select("stem").distinct().join(newest, "stem", "left").join(self.tables(), "stem", "left")
        is_stale = F.col("version").isNull() | F.coalesce(F.col("newest") > F.col("counted_until"), F.col("newest").isNotNull() & F.col("counted_until").isNull())
        # later refreshes compare with what had arrived by now, not with the clock
        stale = reliable_checkpoint(judged.where(is_stale).select("stem", F.col("newest").alias("counted_until")))
        changed = distinct_lines(lines.join(stale.select("stem"), "stem", "left_semi"), ("stem", "value"))
        counts = count_words(drop_stop_words(token_rows(changed, keep=("stem",), with_position=False)), by=("stem",))
        stale.write.mode("overwrite").parquet(self._recounted(version))
        self.words.commit(counts, version)
        return version

    def _recounted(self, version: int) -> str:
        return f"{self.root}/recounted/v={version:08d}"


def stale_counts_refresh_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recount the word-count tables whose files changed since; ``stem``, ``word``, ``count`` of all tables.

    ``recounted`` marks the tables that this run replaced.  With the ``root``
    of an earlier run, only what arrived since then is counted again.
    """
    tables = RefreshedCounts(spark, count_tables(spark, data_dir), root or new_work_dir(spark, "refreshed_counts"))
    version = tables.refresh(corpus_lines(spark, data_dir), read_table(spark, data_dir, FILE_ARRIVALS))
    return tables.read().select("stem", "word", "count", (F.col("version") == version).alias("recounted"))
