"""End-to-end text jobs: line count, word-frequency table, ingestion, incremental counts.

Jobs that write tables take an output folder; when none is given they use a
fresh folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.operators.counting import by_count_then_word, count_words
from molino.operators.lines import LINE_KEY, clean_line_table, distinct_lines
from molino.operators.ranking import top_k
from molino.operators.tokens import DEFAULT_STOP_WORDS, drop_stop_words, token_rows
from molino.sources.sinks import counts_table_path, write_counts_table
from molino.sources.storage import new_work_dir
from molino.sources.tables import CORPUS_LINES, corpus_lines, stored_batches, table_path
from molino.sources.text_files import read_text_lines
from molino.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def line_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of the text input, blank and NULL lines included: one row ``n_lines``.

    A missing or unreadable input raises instead of reporting zero lines.
    """
    lines = corpus_lines(spark, data_dir, list(LINE_KEY)).dropDuplicates(list(LINE_KEY))
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def kept_word_counts(lines: DataFrame, charset: str = "ascii") -> DataFrame:
    """word, count of a distinct-line table, stop words removed."""
    return count_words(drop_stop_words(token_rows(lines, charset, keep=(), with_position=False)))


def top_words_report(counts: DataFrame, k: int = 20) -> DataFrame:
    """rank, word, count of the ``k`` most frequent words of a counts table."""
    return top_k(counts, k, by_count_then_word()).select("rank", "word", "count")


def word_frequency_job(
    spark: SparkSession, data_dir: str, output_root: str | None = None, k: int = 20
) -> DataFrame:
    """Count kept words of the text input and write them as ``<stem>_counts``.

    The stem comes from the input's name (``corpus_lines`` here).  The table
    replaces any earlier one of that name; the top ``k`` words are then read
    from the written table and logged.  Returns the written table.
    """
    input_path = table_path(data_dir, CORPUS_LINES)
    out = counts_table_path(output_root or new_work_dir(spark, "word_frequency"), input_path)
    write_counts_table(kept_word_counts(distinct_lines(corpus_lines(spark, data_dir))), out)
    written = spark.read.parquet(out)
    for row in top_words_report(written, k).collect():
        log.info("top %2d  %-24s %d", row["rank"], row["word"], row["count"])
    return written


def word_frequency_files(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    charset: str = "ascii",
    stop_words=DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Count the kept words of raw text file(s) and write them as ``<stem>_counts``.

    ``input_path`` is a file, a folder or a glob; the table name comes from its
    last path element (cut before the first dot) and replaces any earlier
    table of that name under ``output_root``.  Returns the written table.
    """
    out = counts_table_path(output_root, input_path)
    tokens = token_rows(read_text_lines(spark, input_path), charset, keep=(), with_position=False)
    write_counts_table(count_words(drop_stop_words(tokens, stop_words)), out)
    return spark.read.parquet(out)


def ingest_lines(spark: SparkSession, lines: DataFrame, table_root: str, batch: int) -> DataFrame:
    """Add the distinct lines of ``lines`` that the table at ``table_root`` lacks.

    The table is an append log of committed batches; a batch already committed
    is not applied again, and lines already present are skipped, so loading
    the same rows twice gives the same table.  Returns the whole table.
    """
    table = VersionedTable(spark, table_root)
    if not table.is_committed(batch):
        fresh = clean_line_table(lines)
        earlier = [v for v in table.committed_versions() if v < batch]
        if earlier:
            seen = spark.read.parquet(*[table._data(v) for v in earlier]).select(*LINE_KEY)
            fresh = fresh.join(seen, list(LINE_KEY), "left_anti")
        table.commit(fresh, batch)
    return read_ingested(spark, table_root)


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    table = VersionedTable(spark, table_root)
    paths = [table._data(v) for v in table.committed_versions()]
    return spark.read.parquet(*paths).select("file_path", "line_no", "value", "modified_at", "stem")


def corpus_ingest(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Load raw text lines into the clean line table (one row per line, BOM removed, stem added)."""
    root = table_root or new_work_dir(spark, "corpus_ingest")
    return ingest_lines(spark, corpus_lines(spark, data_dir), root, batch=0)


def merge_word_counts(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add ``delta`` (word, count) into ``current`` (word, count)."""
    if current is None:
        return delta
    merged = current.join(delta.withColumnRenamed("count", "_add"), "word", "full_outer")
    return merged.select(
        "word", (F.coalesce("count", F.lit(0)) + F.coalesce("_add", F.lit(0))).cast("bigint").alias("count")
    )


def apply_counts_batch(spark: SparkSession, batch_lines: DataFrame, state_root: str, batch: int) -> DataFrame:
    """Merge one batch of raw lines into the stored counts table under ``state_root``.

    Lines already seen in an earlier batch add nothing; a batch already merged
    is skipped, so a rerun after a stop neither loses nor double-counts.
    """
    seen_log = VersionedTable(spark, f"{state_root}/lines")
    counts = VersionedTable(spark, f"{state_root}/counts")
    if counts.is_committed(batch):
        return counts.read(batch)
    fresh = distinct_lines(batch_lines)
    earlier = [v for v in seen_log.committed_versions() if v < batch]
    if earlier:
        seen = spark.read.parquet(*[seen_log._data(v) for v in earlier])
        fresh = fresh.join(seen, list(LINE_KEY), "left_anti")
    seen_log.commit(fresh.select(*LINE_KEY), batch)
    previous = [v for v in counts.committed_versions() if v < batch]
    current = counts.read(previous[-1]) if previous else None
    return counts.commit(merge_word_counts(current, kept_word_counts(fresh)), batch)


def incremental_word_counts(
    spark: SparkSession, data_dir: str, n_batches: int = 4, state_root: str | None = None
) -> DataFrame:
    """Keep a word-counts table current as lines arrive, batch by batch in row order."""
    root = state_root or new_work_dir(spark, "incremental_word_counts")
    raw = stored_batches(spark.read.parquet(table_path(data_dir, CORPUS_LINES)), n_batches)
    result = None
    for b in range(n_batches):
        result = apply_counts_batch(spark, raw.where(F.col("batch") == b).drop("batch"), root, b)
    return result
