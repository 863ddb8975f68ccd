"""Queries over stored word-count tables written by earlier counting runs.

Each run wrote one table named after its stem; a later run of the same stem
replaced the earlier table.  The current table of a stem is therefore its run
with the latest ``written_at`` (ties: the larger ``run_id``).  A run's rows may
have been stored twice; copies count once.

Run selection works on the small table of runs (one row per run) and the
chosen run ids are applied to the word rows with a join, so the word rows are
never sorted or windowed per stem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molino.operators.counting import by_count_then_word
from molino.operators.ranking import top_k, top_k_per_group
from molino.sources.storage import new_work_dir
from molino.sources.tables import count_tables

RUN_KEY = ("run_id", "word")
_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def runs(counts: DataFrame) -> DataFrame:
    """One row per run: run_id, stem, written_at (a run writes one table at one time)."""
    return counts.select("run_id", "stem", "written_at").distinct()


def distinct_rows(counts: DataFrame) -> DataFrame:
    """run_id, word, count with stored copies counted once (copies are equal rows)."""
    return counts.select(*RUN_KEY, "count").distinct()


def run_order(written_at: str = "written_at", run_id: str = "run_id"):
    """One decimal that orders runs by written_at, then run_id.

    ``micros(written_at) * 10^19 + run_id`` fits in decimal(38, 0) and compares
    like the pair, so "latest run" is a plain ``max_by`` with fixed-width
    buffers: a hash aggregate with a map-side partial step, however many
    rows a stem has.
    """
    shift = F.lit("10000000000000000000").cast("decimal(38,0)")
    return F.unix_micros(written_at).cast("decimal(38,0)") * shift + F.col(run_id).cast("decimal(38,0)")


def current_runs(counts: DataFrame) -> DataFrame:
    """stem, run_id of each stem's current (latest) run."""
    return runs(counts).groupBy("stem").agg(F.max_by("run_id", run_order()).alias("run_id"))


def current_tables(counts: DataFrame) -> DataFrame:
    """stem, run_id, word, count of every stem's current table, copies counted once."""
    chosen = current_runs(counts)
    rows = counts.select(*RUN_KEY, "count").join(chosen, "run_id")
    return rows.select("stem", "run_id", "word", "count").distinct()


def latest_count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word rows of each stem's latest run, as overwriting would leave them."""
    return current_tables(count_tables(spark, data_dir))


def merged_count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One corpus-wide table over the current tables of all stems: word, count, n_stems."""
    tables = current_tables(count_tables(spark, data_dir))
    return tables.groupBy("word").agg(
        F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("n_stems")
    )


def stored_top_words_all_stems(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of every stem's current table."""
    tables = current_tables(count_tables(spark, data_dir))
    best = top_k_per_group(tables, ["stem"], k, by_count_then_word())
    return best.select("stem", "rank", "word", "count")


def stored_top_words_job(
    spark: SparkSession, data_dir: str, stem: str = "cronica_del_valle_entera", k: int = 20
) -> DataFrame:
    """Read one stem's stored counts table and return its ``k`` most frequent words, sorted.

    Always sorts before taking ``k``: the stored rows are in no particular order.
    """
    counts = count_tables(spark, data_dir).where(F.col("stem") == stem)
    table = current_tables(counts)
    return top_k(table.select("word", "count"), k, by_count_then_word()).select("rank", "word", "count")


def stored_counts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: its stem, time, version number within the stem, size, total and whether current."""
    counts = count_tables(spark, data_dir)
    sizes = distinct_rows(counts).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("count").cast("bigint").alias("total_count")
    )
    # The window sees one row per run, not the word rows.
    w = Window.partitionBy("stem").orderBy("written_at", "run_id")
    history = runs(counts).select(
        "run_id",
        "stem",
        "written_at",
        F.row_number().over(w).cast("int").alias("version"),
        F.count(F.lit(1)).over(Window.partitionBy("stem")).alias("_n"),
    )
    return history.join(sizes, "run_id").select(
        "run_id",
        "stem",
        "written_at",
        "version",
        "n_words",
        "total_count",
        (F.col("version") == F.col("_n")).alias("is_current"),
    )


def validate_runs(counts: DataFrame) -> DataFrame:
    """What is wrong with each stored run (see :func:`stored_counts_validation`).

    Three hash aggregates, each shrinking the data: distinct rows with their
    copies, then words per run, then runs.
    """
    copies = counts.groupBy(*RUN_KEY, "count").agg(F.count(F.lit(1)).alias("copies"))
    per_word = copies.groupBy(*RUN_KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("forms"),
        F.sum(F.when(F.col("count") < 1, F.col("copies")).otherwise(0)).alias("bad_count_rows"),
    )
    bad_word = (
        (F.col("word") == "")
        | F.col("word").rlike(_WHITESPACE)
        | (F.col("word") != F.lower(F.col("word")))
    )
    per_word = per_word.withColumn("bad_word", F.coalesce(bad_word, F.lit(True)))
    per_run = per_word.groupBy("run_id").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        (F.sum("rows") - F.sum("forms")).cast("bigint").alias("n_repeated_rows"),
        F.count(F.when(F.col("rows") >= 2, 1)).alias("n_repeated_words"),
        F.sum(F.when(F.col("bad_word"), F.col("rows")).otherwise(0)).cast("bigint").alias("n_bad_words"),
        F.sum("bad_count_rows").cast("bigint").alias("n_bad_counts"),
    )
    return per_run.join(runs(counts), "run_id").withColumn("empty_stem", F.col("stem") == "")


def stored_counts_validation(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per run: stored rows, repeated rows, repeated words, bad words, bad counts, empty stem.

    Runs with any problem are written to a report table under ``report_dir``.
    """
    report = validate_runs(count_tables(spark, data_dir)).select(
        "run_id", "stem", "written_at", "n_rows", "n_repeated_rows", "n_repeated_words",
        "n_bad_words", "n_bad_counts", "empty_stem",
    )
    problems = (
        (F.col("n_repeated_rows") > 0)
        | (F.col("n_repeated_words") > 0)
        | (F.col("n_bad_words") > 0)
        | (F.col("n_bad_counts") > 0)
        | F.col("empty_stem")
    )
    path = report_dir or new_work_dir(spark, "stored_counts_report")
    report.where(problems).write.mode("overwrite").parquet(path)
    return report


def word_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stem with two or more runs: words whose count changed between the last two runs."""
    counts = count_tables(spark, data_dir)
    w = Window.partitionBy("stem").orderBy(F.col("written_at").desc(), F.col("run_id").desc())
    ranked = runs(counts).select("run_id", "stem", F.row_number().over(w).alias("age"))
    last_two = ranked.where(F.col("age") <= 2)
    stems_with_two = last_two.where(F.col("age") == 2).select("stem")
    chosen = last_two.join(stems_with_two, "stem")
    rows = counts.select(*RUN_KEY, "count").join(chosen, "run_id").distinct()
    new = rows.where(F.col("age") == 1).select("stem", "word", F.col("count").alias("new_count"))
    old = rows.where(F.col("age") == 2).select("stem", "word", F.col("count").alias("old_count"))
    both = new.join(old, ["stem", "word"], "full_outer")
    changed = both.where(~F.col("old_count").eqNullSafe(F.col("new_count")))
    return changed.select(
        "stem",
        "word",
        "old_count",
        "new_count",
        (F.coalesce("new_count", F.lit(0)) - F.coalesce("old_count", F.lit(0))).cast("bigint").alias("delta"),
    )
