"""Streams of lines and records: copies in later files, a stop and a restart."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter

from molino.sources.versioned import VersionedTable
from molino.streaming import jobs
from molino.streaming.sources import CUSTOMER_SCHEMA, LINE_SCHEMA, customer_stream, line_stream

DAY = datetime.datetime(2024, 5, 1, 12)
#: Made up for the test: three arrivals, of which the last repeats lines of the first.
FIRST = [("/a", 1, "uno dos", DAY), ("/a", 2, None, DAY), ("/a", 1, "uno dos", DAY)]
SECOND = [("/b", 1, "uno", DAY + datetime.timedelta(5)), ("/b", 2, " ", DAY + datetime.timedelta(5))]
THIRD = [("/a", 1, "uno dos", DAY), ("/a", 3, "tres uno", DAY)]


def run(spark, root, start, arrivals=(FIRST, SECOND, THIRD), schema=LINE_SCHEMA, stream=line_stream):
    """Start the stream anew for each arrival."""
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/input")
        start(stream(spark, f"{root}/input"), f"{root}/state").awaitTermination()
    assert not os.path.exists(f"{root}/state/_checkpoint/state")  # no keys in memory
    return f"{root}/state"


def test_counts_and_files(spark, scratch_dir):
    state = run(spark, os.path.join(scratch_dir, "stream_counts"), jobs.start_word_counts)
    assert {tuple(r) for r in jobs.latest_table(spark, f"{state}/counts").collect()} == {("uno", 3), ("dos", 1), ("tres", 1)}
    state = run(spark, os.path.join(scratch_dir, "stream_files"), jobs.start_line_count_per_file)
    files = jobs.latest_table(spark, f"{state}/files").select("file_path", "n_lines", "n_blank")
    assert {tuple(r) for r in files.collect()} == {("/a", 3, 1), ("/b", 2, 1)}


def test_late_lines_are_set_aside_once(spark, scratch_dir):
    state = run(spark, os.path.join(scratch_dir, "stream_late"), jobs.start_late_lines)
    late = jobs.read_late_lines(spark, state).select("file_path", "line_no", "days_behind")
    assert [tuple(r) for r in late.collect()] == [("/a", 3, 5)]


def test_records_are_scored_once(spark, scratch_dir):
    records = [(1, 30, 10.0, 1, DAY), (1, 30, 10.0, 1, DAY), (2, None, 1.0, 0, DAY)]
    start = lambda stream, state: jobs.start_customer_scoring(stream, state, 0.5, [0.1, 0.0])
    state = run(spark, os.path.join(scratch_dir, "stream_scores"), start, (records, records), CUSTOMER_SCHEMA, customer_stream)
    assert [(r["cliente_id"], round(r["margin"], 6)) for r in jobs.read_scores(spark, state).collect()] == [(1, 3.5)]


def test_copies_in_any_order_count_once(spark, scratch_dir):
    """Lines made up for the test arrive shuffled, some without a number or a file, and many of them again."""
    draw = random.Random(3)
    lines = [(f"/{i % 3}", None if i % 50 == 0 else draw.randrange(-100, 400), DAY) for i in range(900)] + [(None, 1, DAY)]
    lines = [(path, number, f"{path} {number}", day) for path, number, day in lines]
    arrivals = [lines[:400], lines[300:], draw.sample(lines, 500)]
    state = run(spark, os.path.join(scratch_dir, "stream_copies"), jobs.start_line_count_per_file, arrivals)
    files = {r["file_path"]: r["n_lines"] for r in jobs.latest_table(spark, f"{state}/files").collect()}
    assert files == Counter(path for path, _ in {line[:2] for line in lines})


def test_little_is_stored_to_know_lines_again(spark, scratch_dir):
    lines = [("/a", i, "uno dos", DAY) for i in range(6400)]
    state = run(spark, os.path.join(scratch_dir, "stream_masks"), jobs.start_top_words, [lines, lines[:10]])
    stored = spark.read.parquet(f"{state}/lines/v=00000000")
    assert stored.count() == 100 and "value" not in stored.columns


def test_stored_keys_are_not_broadcast(spark, scratch_dir):
    class Log(VersionedTable):
        def commit(self, df, version):
            self.plan = df._jdf.queryExecution().executedPlan().toString()
            return super().commit(df, version)

    log = Log(spark, os.path.join(scratch_dir, "keys"))
    for version, last in enumerate((50, 80)):
        jobs._unseen(log, spark.createDataFrame([(i or None, DAY) for i in range(last)], "cliente_id bigint, recorded_at timestamp"), ["cliente_id", "recorded_at"], version)
    assert "Broadcast" not in log.plan and log.read(1).count() == 30


def test_many_stretches_with_copies_are_not_broadcast(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "BROADCAST_ROWS", 10)
    log = VersionedTable(spark, os.path.join(scratch_dir, "masks"))
    for version, last in enumerate((3000, 3200)):
        lines = spark.createDataFrame([("/a", i, DAY) for i in range(last)], "file_path string, line_no bigint, modified_at timestamp")
        new = jobs._unseen_lines(log, lines, version)
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.line_no for row in new.collect()) == list(range(3000, 3200))
