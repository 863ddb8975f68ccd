"""Refreshing stored word counts: against SQL, over several runs, and after a stop half-way."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from molino.plans.counts.refresh import RefreshedCounts, stale_counts_refresh_job
from molino.plans.sql import load_sql
from molino.sources.versioned import VersionedTable

from .compare import assert_matches_sql
from .conftest import duck_for

COUNTS = "run_id bigint, stem string, written_at timestamp, word string, count bigint"
LINES = "file_path string, line_no bigint, value string, modified_at timestamp"
ARRIVALS = "arrived_at timestamp, file_path string, modified_at timestamp"


def day(n: int) -> datetime:
    return datetime(2024, 5, n)


def test_refresh_matches_sql(spark, data_dir):
    con = duck_for(data_dir)
    con.execute(f"CREATE VIEW file_arrivals AS SELECT * FROM read_parquet('{data_dir}/file_arrivals.parquet')")
    found = stale_counts_refresh_job(spark, data_dir)
    assert {r.recounted for r in found.select("recounted").distinct().collect()} == {True, False}
    assert_matches_sql(found, con, load_sql("molino.plans.counts", "refreshed_counts"))


@pytest.fixture
def tables(spark, scratch_dir, request):
    stored = [(1, "old", day(1), "perro", 7), (1, "old", day(1), "perro", 7), (2, "fresh", day(9), "gato", 5), (3, "gone", day(1), "pez", 2), (4, "", day(1), "x", 1)]
    return RefreshedCounts(spark, spark.createDataFrame(stored, COUNTS), os.path.join(scratch_dir, request.node.name))


LINE_ROWS = [
    ("/in/old.txt", 1, "Perro, perro y gato", day(2)),
    ("/in/old.txt", 1, "Perro, perro y gato", day(2)),
    ("/in/fresh.txt", 1, "other words", day(2)),
    ("/in/new.v2.txt", 1, "de la", day(2)),  # stop words only: a table without words
    ("/in/.hidden", 1, "no stem", day(2)),
]
ARRIVAL_ROWS = [(day(3), path, day(2)) for path in ("/in/old.txt", "/in/fresh.txt", "/in/new.v2.txt")] + [(day(12), "/in/fresh.txt", day(2))]
REFRESHED = {("old", "perro", 2): 1, ("old", "gato", 1): 1, ("fresh", "gato", 5): -1, ("gone", "pez", 2): -1}


def current(tables: RefreshedCounts) -> dict:
    rows = tables.read().collect()
    found = {(r.stem, r["word"], r["count"]): r.version for r in rows}
    assert len(found) == len(rows)
    return found


def test_only_what_arrived_since_is_counted_again(spark, tables):
    lines, arrivals = spark.createDataFrame(LINE_ROWS, LINES), spark.createDataFrame(ARRIVAL_ROWS, ARRIVALS)
    assert tables.refresh(lines, arrivals) == 1
    assert current(tables) == REFRESHED
    assert tables.refresh(lines, arrivals) == 2
    assert current(tables) == REFRESHED
    later = lines.union(spark.createDataFrame([("/in/new.txt", 1, "pan", day(4))], LINES))
    tables.refresh(later, arrivals.union(spark.createDataFrame([(day(5), "/in/new.txt", day(4))], ARRIVALS)))
    assert current(tables) == REFRESHED | {("new", "pan", 1): 3}


def test_a_stop_half_way_changes_no_table(spark, tables, monkeypatch):
    lines, arrivals = spark.createDataFrame(LINE_ROWS, LINES), spark.createDataFrame(ARRIVAL_ROWS, ARRIVALS)
    before = current(tables)

    def stopped(self, df, version):
        df.write.parquet(self._data(version))
        raise RuntimeError("stopped before the version was complete")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", stopped)
        with pytest.raises(RuntimeError):
            tables.refresh(lines, arrivals)
    assert current(tables) == before
    assert tables.refresh(lines, arrivals) == 1
    assert current(tables) == REFRESHED


def test_empty_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "nothing-to-refresh")
    for name, columns in (("count_tables", COUNTS), ("corpus_lines", LINES), ("file_arrivals", ARRIVALS)):
        spark.createDataFrame([], columns).write.parquet(f"{folder}/{name}.parquet")
    assert stale_counts_refresh_job(spark, folder).collect() == []
