"""Approximate queries within their stated error, job side effects, and plan shapes."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from molino.operators.customers import upsert
from molino.plans.customers import queries as customers
from molino.plans.text import approx, jobs, queries

from .conftest import data_root


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def exact(spark, sf):
    return {r["word"]: r["count"] for r in queries.word_counts(spark, sf).collect()}


def test_approx_distinct_words(spark, sf, exact):
    est = approx.approx_distinct_words(spark, sf).first()["n_words_estimate"]
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_approx_top_words(spark, sf, exact):
    n = sum(exact.values())
    got = {r["word"]: r["count_estimate"] for r in approx.approx_top_words(spark, sf).collect()}
    for w, c in exact.items():
        if c > 0.005 * n:
            assert w in got
    for w, c in got.items():
        assert exact[w] >= 0.004 * n
        assert abs(c - exact[w]) <= 0.001 * n


def test_approx_word_frequency_sketch(spark, sf, exact):
    n = sum(exact.values())
    got = {r["word"]: r["count_estimate"] for r in approx.approx_word_frequency_sketch(spark, sf).collect()}
    assert set(got) == set(exact)
    ok = sum(1 for w, c in exact.items() if c <= got[w] <= c + 0.0001 * n)
    assert ok >= 0.99 * len(exact)


def test_approx_line_length_quantiles(spark, sf):
    lines = queries.text_lines(spark, sf).select(F.coalesce(F.char_length("value"), F.lit(0)).alias("n"))
    lengths = sorted(r["n"] for r in lines.collect())
    n = len(lengths)
    for r in approx.approx_line_length_quantiles(spark, sf).collect():
        lo = sum(1 for x in lengths if x < r["length_estimate"])
        hi = sum(1 for x in lengths if x <= r["length_estimate"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sampled_word_counts_scale_up(spark, sf, exact):
    sample = approx.sampled_word_counts(spark, sf)
    total = sample.agg(F.sum("count_estimate")).first()[0]
    assert 0.8 * sum(exact.values()) < total < 1.2 * sum(exact.values())


def test_late_files_match_a_row_order_scan(spark):
    d = os.path.join(data_root(), "sf0.1")
    if not os.path.isdir(d):
        pytest.skip("sf0.1 not present")
    path = os.path.join(d, "corpus_lines.parquet")
    sql = f"""
    WITH c AS (SELECT file_path, modified_at, file_row_number AS rn
               FROM read_parquet('{path}', file_row_number = true)),
    r AS (SELECT file_path, rn, modified_at,
            max(modified_at) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM c),
    f AS (SELECT file_path, arg_min(modified_at, rn) AS m, arg_min(pm, rn) AS pm FROM r GROUP BY file_path)
    SELECT file_path FROM f WHERE pm > m"""
    want = sorted(r[0] for r in duckdb.sql(sql).fetchall())
    got = sorted(r["file_path"] for r in queries.late_files(spark, d).collect())
    assert got == want
    assert len(got) > 0


def test_word_frequency_job_writes_and_replaces(spark, small_dir):
    out = tempfile.mkdtemp(prefix="molino-wf-")
    first = sorted(jobs.word_frequency_job(spark, small_dir, out).collect())
    assert os.path.isdir(os.path.join(out, "corpus_lines_counts"))
    again = jobs.word_frequency_job(spark, small_dir, out)
    assert first == sorted(again.collect())
    assert again.count() == queries.word_counts(spark, small_dir).count()


def test_incremental_counts_rerun_adds_nothing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="molino-inc-")
    once = sorted(jobs.incremental_word_counts(spark, small_dir, 3, root).collect())
    twice = sorted(jobs.incremental_word_counts(spark, small_dir, 3, root).collect())
    want = sorted(queries.word_counts(spark, small_dir).collect())
    assert once == twice == want


def test_ingest_twice_gives_the_same_table(spark, small_dir):
    root = tempfile.mkdtemp(prefix="molino-ingest-")
    raw = spark.read.parquet(os.path.join(small_dir, "corpus_lines.parquet"))
    a = jobs.ingest_lines(spark, raw, root, batch=0).count()
    b = jobs.ingest_lines(spark, raw, root, batch=1).count()
    assert a == b == queries.line_count(spark, small_dir).first()["n_lines"]


def test_upsert_in_any_batch_order(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "bank_customers.parquet"))
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=1)
    forward = upsert(upsert(upsert(None, parts[0]), parts[1]), parts[2])
    backward = upsert(upsert(upsert(None, parts[2]), parts[1]), parts[0])
    once = customers.customer_upsert(spark, small_dir)
    cols = ["cliente_id", "edad", "saldo", "comprara_producto", "recorded_at"]
    rows = [sorted(df.select(*cols).collect()) for df in (forward, backward, once)]
    assert rows[0] == rows[1] == rows[2]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_plans_stay_in_the_jvm(spark, small_dir):
    for df in (queries.word_counts(spark, small_dir), queries.tokens(spark, small_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "SortAggregate" not in plan
    assert "TakeOrderedAndProject" in _plan(queries.top_words(spark, small_dir))
    assert "WindowGroupLimit" in _plan(queries.top_words_per_file(spark, small_dir))


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = queries.line_count_per_file(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "modified_at" not in plan


def test_tokenizing_runs_in_generated_code(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(queries.word_counts(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    generate = [line for line in plan.splitlines() if "Generate " in line]
    assert generate and all("*(" in line for line in generate), plan


def test_arrival_batches_span_files_in_order(spark, scratch_dir):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from molino.sources.tables import arrival_batches

    folder = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "t")
    sizes = [5, 1, 7, 3, 4]
    for i, n in enumerate(sizes):
        part = spark.range(n).select(F.lit(i).alias("f"), F.col("id").alias("k"))
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"part={i}"))
    got = arrival_batches(spark.read.parquet(folder), 4).orderBy("arrival").collect()
    assert [(r["part"], r["k"]) for r in got] == [(i, k) for i, n in enumerate(sizes) for k in range(n)]
    assert [r["arrival"] for r in got] == list(range(20))
    assert [r["batch"] for r in got] == [a // 5 for a in range(20)]


def test_class_balance_without_customers(spark, scratch_dir):
    from molino.plans.customers.queries import class_balance

    schema = "cliente_id bigint, edad int, saldo double, comprara_producto int, recorded_at timestamp"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{scratch_dir}/no_customers/bank_customers.parquet")
    rows = class_balance(spark, f"{scratch_dir}/no_customers").orderBy("label").collect()
    assert [tuple(r) for r in rows] == [(0, 0, None), (1, 0, None)]
