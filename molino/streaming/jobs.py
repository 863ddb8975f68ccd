"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint under ``state_root`` and
publishes its results as a :class:`~molino.sources.versioned.VersionedTable`
whose versions are numbered by micro-batch id.  After a stop, Spark replays
an unfinished micro-batch with the same rows.  A table whose version is
already committed is not merged again; those that follow from it are written
again, so nothing is lost or applied twice.

Lines that arrived before are found from stored bit masks, one for 64
neighbouring lines of a file, and records from their stored keys, so no job
holds the keys of all rows in memory.  What is left is counted and added to the
published table.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from molino.functions.text import is_blank
from molino.functions.time import utc_day
from molino.operators import classifier
from molino.operators.counting import by_count_then_word, count_words
from molino.operators.customers import RECORD_COLUMNS, RECORD_KEY, quarantined, upsert
from molino.operators.lines import LINE_KEY
from molino.operators.models import VERSION_KEY, latest_versions
from molino.operators.ranking import top_k
from molino.operators.tokens import drop_stop_words, token_rows
from molino.sources.storage import reliable_checkpoint
from molino.sources.versioned import VersionedTable

DAY_MICROS = 86_400_000_000
_EPOCH = datetime.date(1970, 1, 1)
#: At most so many stretches of lines that hold copies are broadcast (some 10 MB).
BROADCAST_ROWS = 50_000


def _start(
    df: DataFrame,
    state_root: str,
    sink: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("append")
        .option("checkpointLocation", f"{state_root}/_checkpoint")
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _previous(table: VersionedTable, batch_id: int) -> DataFrame | None:
    earlier = [v for v in table.committed_versions() if v < batch_id]
    return table.read(earlier[-1]) if earlier else None


def replace_rows(current: DataFrame | None, changed: DataFrame, key: Sequence[str]) -> DataFrame:
    """``current`` with the rows of ``changed`` replacing those with the same ``key``."""
    if current is None:
        return changed
    kept = current.join(changed.select(*key), list(key), "left_anti")
    return kept.unionByName(changed)


def _unseen(log: VersionedTable, rows: DataFrame, key: Sequence[str], batch_id: int) -> DataFrame:
    """Store in ``log`` one of ``rows`` for each ``key`` that no earlier batch had, and return them."""
    if log.is_committed(batch_id):
        return log.read(batch_id)
    # in a struct nulls are equal, and both steps can use one shuffle
    fresh = rows.withColumn("key", F.struct(*key)).dropDuplicates(["key"])
    earlier = log.read_all(before=batch_id)
    if earlier is not None:
        # stored keys take far less room than in memory, so they are never broadcast
        fresh = fresh.join(earlier.select(F.struct(*key).alias("key")).hint("merge"), "key", "left_anti")
    return log.commit(fresh.drop("key"), batch_id)


def _unseen_lines(log: VersionedTable, lines: DataFrame, batch_id: int) -> DataFrame:
    """One of ``lines`` for each ``LINE_KEY`` that no earlier batch had.

    ``log`` stores which lines a batch has: a bit mask for each stretch of 64
    line numbers of a file.  Only lines of stretches in which one comes again
    are compared; all others stay where they are.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.coalesce(F.col("line_no").bitwiseAND(63), F.lit(0)).cast("int"))
    placed = lines.withColumns({"stretch": F.shiftright("line_no", 6), "bit": bit})
    if not log.is_committed(batch_id):
        masks = placed.groupBy("file_path", "stretch").agg(F.bit_or("bit").alias("mask"), F.count(F.lit(1)).alias("n"))
        log.commit(masks, batch_id)
    nothing = F.lit(0).cast("bigint")
    known = log.read(batch_id).select("file_path", "stretch", "mask", "n", nothing.alias("seen"))
    earlier = log.read_all(before=batch_id)
    if earlier is not None:
        known = known.unionByName(earlier.select("file_path", "stretch", nothing.alias("mask"), nothing.alias("n"), F.col("mask").alias("seen")))
    known = known.groupBy(F.col("file_path").alias("in_file"), F.col("stretch").alias("in_stretch")).agg(
        F.bit_or("mask").alias("mask"), F.sum("n").alias("n"), F.bit_or("seen").alias("seen")
    )
    again = (F.col("n") > F.bit_count("mask")) | (F.col("mask").bitwiseAND(F.col("seen")) != 0)
    copied = reliable_checkpoint(known.where(again).select("in_file", "in_stretch", "seen"))
    n_copied = copied.count()
    if not n_copied:
        return lines
    same = F.col("file_path").eqNullSafe(F.col("in_file")) & F.col("stretch").eqNullSafe(F.col("in_stretch"))
    # masks are stored in far less room than they take in memory, so their size alone would have many broadcast
    marked = placed.join(F.broadcast(copied) if n_copied <= BROADCAST_ROWS else copied.hint("merge"), same, "left")
    # in a fixed number of parts, as later steps have much to do for each line
    n_parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = marked.where(F.col("bit").bitwiseAND(F.col("seen")) == 0).repartition(n_parts, *LINE_KEY).dropDuplicates(list(LINE_KEY))
    return marked.where("seen is null").unionByName(compared).select(*lines.columns)


def _adding_sink(
    state_root: str,
    table: VersionedTable,
    columns: Sequence[str],
    summary: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    totals: Sequence[Column],
    after: Callable[[DataFrame, DataFrame, int], None] | None = None,
):
    """A foreachBatch sink that adds the ``summary`` of each batch's new lines to ``table``.

    ``totals`` combine the rows of one ``key``, of the table and the summary.
    ``after`` gets the published table, the batch's new lines and its id.
    """
    log = VersionedTable(table.spark, f"{state_root}/lines")

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = _unseen_lines(log, batch.select(*LINE_KEY, *columns), batch_id)
        if table.is_committed(batch_id):
            published = table.read(batch_id)
        else:
            changed, current = summary(lines), _previous(table, batch_id)
            if current is not None:
                changed = current.unionByName(changed).groupBy(*key).agg(*totals)
            published = table.commit(changed, batch_id)
        if after is not None:
            after(published, lines, batch_id)

    return sink


def latest_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest published version of a job's table."""
    return VersionedTable(spark, root).read()


# --- word counts -----------------------------------------------------------------


def _kept_words(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return count_words(drop_stop_words(token_rows(lines, keep=by, with_position=False)), by=by)


def _counting_sink(state_root: str, table: VersionedTable, after=None):
    return _adding_sink(state_root, table, ["value"], _kept_words, ["word"], [F.sum("count").alias("count")], after)


def start_word_counts(lines: DataFrame, state_root: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<state_root>/counts`` equal to the word counts of all distinct lines so far."""
    table = VersionedTable(lines.sparkSession, f"{state_root}/counts")
    return _start(lines, state_root, _counting_sink(state_root, table), available_now=available_now)


def start_top_words(lines: DataFrame, state_root: str, k: int = 20, available_now: bool = True) -> StreamingQuery:
    """Like :func:`start_word_counts`, and publish the top ``k`` words after each batch."""
    spark = lines.sparkSession
    table = VersionedTable(spark, f"{state_root}/counts")
    top = VersionedTable(spark, f"{state_root}/top")

    def publish_top(counts: DataFrame, batch: DataFrame, batch_id: int) -> None:
        top.commit(top_k(counts, k, by_count_then_word()).select("rank", "word", "count"), batch_id)

    return _start(lines, state_root, _counting_sink(state_root, table, after=publish_top), available_now=available_now)


def start_windowed_word_counts(
    lines: DataFrame, state_root: str, allowance: str = "30 days", available_now: bool = True
) -> StreamingQuery:
    """Word counts per UTC day of modification, however late a file arrives.

    ``<state_root>/counts`` always holds every day's current counts.  A day's
    counts are also published in ``<state_root>/closed`` once the stream's
    progress has passed the end of that day by ``allowance``, and again with
    each batch that brings more lines for it; the latest version with a day
    holds its counts.
    """
    spark = lines.sparkSession
    table = VersionedTable(spark, f"{state_root}/counts")
    progress = VersionedTable(spark, f"{state_root}/progress")
    closed = VersionedTable(spark, f"{state_root}/closed")
    allowance_us = _interval_micros(spark, allowance)

    def with_day(fresh: DataFrame) -> DataFrame:
        return fresh.withColumn("day", utc_day(F.col("modified_at")))

    def close_days(published: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        before = _previous(progress, batch_id)
        old_mark = before.first()["mark"] if before is not None else None
        newest = published.agg(F.max("day").alias("d")).first()["d"]
        # The stream has reached at least the start of the newest day seen; a
        # day is closed once its end lies ``allowance`` before that point.
        new_mark = None
        if newest is not None:
            new_mark = (newest - _EPOCH).days * DAY_MICROS - allowance_us
        mark = max([m for m in (old_mark, new_mark) if m is not None], default=None)
        if mark is not None:
            day_end = (F.unix_date(F.col("day")).cast("bigint") + F.lit(1)) * F.lit(DAY_MICROS)
            changed = published.join(with_day(fresh).select("day").distinct(), "day", "left_semi")
            if old_mark is not None:
                newly = published.where((day_end <= F.lit(mark)) & (day_end > F.lit(old_mark)))
                changed = changed.where(day_end <= F.lit(old_mark)).unionByName(newly)
            else:
                changed = published.where(day_end <= F.lit(mark))
            closed.commit(changed, batch_id)
        progress.commit(spark.createDataFrame([(mark,)], "mark bigint"), batch_id)

    total = F.sum("count").alias("count")
    count = lambda fresh: _kept_words(with_day(fresh), by=("day",))
    sink = _adding_sink(state_root, table, ["value", "modified_at"], count, ["day", "word"], [total], close_days)
    return _start(lines, state_root, sink, available_now=available_now)


def _interval_micros(spark: SparkSession, interval: str) -> int:
    return spark.sql(f"SELECT unix_micros(timestamp_micros(0) + INTERVAL {interval}) AS m").first()["m"]


def start_line_count_per_file(lines: DataFrame, state_root: str, available_now: bool = True) -> StreamingQuery:
    """Running lines, blank-or-NULL lines and latest modification per file."""

    def per_file(fresh: DataFrame) -> DataFrame:
        return fresh.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("value").isNull() | is_blank(F.col("value")), 1)).alias("n_blank"),
            F.max("modified_at").alias("last_modified"),
        )

    table = VersionedTable(lines.sparkSession, f"{state_root}/files")
    totals = [F.sum("n_lines").alias("n_lines"), F.sum("n_blank").alias("n_blank"), F.max("last_modified").alias("last_modified")]
    sink = _adding_sink(state_root, table, ["value", "modified_at"], per_file, ["file_path"], totals)
    return _start(lines, state_root, sink, available_now=available_now)


def start_late_lines(lines: DataFrame, state_root: str, max_days_behind: int = 1, available_now: bool = True) -> StreamingQuery:
    """Set aside lines whose modification day is more than ``max_days_behind`` days
    behind the stream's progress (the newest modification day of earlier batches).

    Late lines are appended to ``<state_root>/late`` with the progress day and
    how many days behind they are; they are not otherwise dropped.
    """
    spark = lines.sparkSession
    log = VersionedTable(spark, f"{state_root}/lines")
    progress = VersionedTable(spark, f"{state_root}/progress")
    late = VersionedTable(spark, f"{state_root}/late")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if late.is_committed(batch_id):
            return
        fresh = _unseen_lines(log, batch.select(*LINE_KEY, "modified_at"), batch_id)
        fresh = fresh.withColumn("day", utc_day(F.col("modified_at")))
        before = _previous(progress, batch_id)
        stream_day = before.first()["day"] if before is not None else None
        behind = F.datediff(F.lit(stream_day).cast("date"), F.col("day"))  # null before there is any progress
        rows = fresh.where(behind > F.lit(max_days_behind)).select(
            *LINE_KEY, "modified_at", F.lit(stream_day).cast("date").alias("stream_day"), behind.alias("days_behind")
        )
        newest = fresh.agg(F.max("day").alias("day")).first()["day"]
        days = [d for d in (stream_day, newest) if d is not None]
        progress.commit(spark.createDataFrame([(max(days) if days else None,)], "day date"), batch_id)
        late.commit(rows, batch_id)

    return _start(lines, state_root, sink, available_now=available_now)


def read_late_lines(spark: SparkSession, state_root: str) -> DataFrame:
    """All lines set aside so far by :func:`start_late_lines`."""
    return VersionedTable(spark, f"{state_root}/late").read_all()


# --- customers and models --------------------------------------------------------


def start_customer_upsert(records: DataFrame, state_root: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving customer records into ``<state_root>/current``; rejects go to ``quarantine``."""
    spark = records.sparkSession
    current = VersionedTable(spark, f"{state_root}/current")
    rejects = VersionedTable(spark, f"{state_root}/quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if current.is_committed(batch_id):
            return
        batch = batch.select(*RECORD_COLUMNS).persist()
        try:
            rejects.commit(quarantined(batch), batch_id)
            current.commit(upsert(_previous(current, batch_id), batch), batch_id)
        finally:
            batch.unpersist()

    return _start(records, state_root, sink, available_now=available_now)


def start_customer_scoring(
    records: DataFrame,
    state_root: str,
    intercept: float,
    weights: Sequence[float],
    available_now: bool = True,
) -> StreamingQuery:
    """Score each arriving usable record (age and balance present) with fixed model weights.

    Stored copies of a record are scored once, however far apart they arrive.
    Each batch's scores are a version of ``<state_root>/scores``; :func:`read_scores` reads all.
    """
    scores = VersionedTable(records.sparkSession, f"{state_root}/scores")
    usable = records.where(
        F.col("edad").isNotNull() & F.col("saldo").isNotNull() & ~F.isnan("saldo")
    )
    scored = classifier.score(usable, intercept, weights).select(*RECORD_KEY, "margin", "probability", "prediction")
    return _start(scored, state_root, lambda batch, batch_id: _unseen(scores, batch, RECORD_KEY, batch_id), available_now=available_now)


def read_scores(spark: SparkSession, state_root: str) -> DataFrame:
    """All scores so far of :func:`start_customer_scoring`."""
    return VersionedTable(spark, f"{state_root}/scores").read_all()


def start_model_registry(models: DataFrame, state_root: str, available_now: bool = True) -> StreamingQuery:
    """Track the live version of each model folder in ``<state_root>/registry``."""
    spark = models.sparkSession
    versions = VersionedTable(spark, f"{state_root}/versions")
    registry = VersionedTable(spark, f"{state_root}/registry")
    columns = ["model_path", "saved_at", "metadata", "numClasses", "numFeatures", "isMultinomial"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        if registry.is_committed(batch_id):
            return
        seen = _previous(versions, batch_id)
        fresh = batch.select(*columns).dropDuplicates(list(VERSION_KEY))
        all_versions = fresh if seen is None else seen.unionByName(fresh).dropDuplicates(list(VERSION_KEY))
        all_versions = versions.commit(all_versions, batch_id)
        touched = fresh.select("model_path").distinct()
        changed = latest_versions(all_versions.join(touched, "model_path")).select(
            "model_path", "saved_at", "numClasses", "numFeatures", "isMultinomial", "n_versions"
        )
        registry.commit(replace_rows(_previous(registry, batch_id), changed, ["model_path"]), batch_id)

    return _start(models, state_root, sink, available_now=available_now)
