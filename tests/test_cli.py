"""The command line over raw text files, plain tables and saved model folders.

Every input here is built by the test; counts are checked against a plain
Python count of the same text.
"""

from __future__ import annotations

import io
import os
import random
import re
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from molino.cli import main
from molino.functions.split import hash_split
from molino.operators.tokens import DEFAULT_STOP_WORDS
from molino.sources.model_folders import read_model_folders

from .conftest import data_root

# Made-up text: accents, punctuation inside words, CRLF and CR endings, a
# blank line, a BOM, tabs and an unterminated last line.
BOOK_A = "\ufeffHola, señor del Valle.\r\nEl día de la cuenta\rDe\tla   mañana\n\nbien-estar 3.14 más lío\nhola HOLA_2"
BOOK_B = "Y dijo: ¡hola!\nLa casa, la casa.\n"


def run(spark, *argv) -> str:
    out = io.StringIO()
    assert main(list(argv), spark, out) == 0
    return out.getvalue()


def lines_of(text: str) -> list[str]:
    pieces = re.split(r"\r\n|\r|\n", text)
    return pieces[:-1] if pieces and pieces[-1] == "" else pieces


def brute_counts(texts, stop_words=DEFAULT_STOP_WORDS) -> Counter:
    stop = set(stop_words)
    counts = Counter()
    for text in texts:
        for line in lines_of(text.lstrip("\ufeff")):
            clean = re.sub(r"[^a-z0-9_ \t\n\x0b\x0c\r]", "", line.lower())
            counts.update(w for w in clean.split() if w not in stop)
    return counts


@pytest.fixture(scope="module")
def books():
    root = tempfile.mkdtemp(prefix="molino-books-")
    os.makedirs(f"{root}/libros")
    for name, text in (("a.v1.txt", BOOK_A), ("b.txt", BOOK_B)):
        with open(f"{root}/libros/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return root


def test_line_count(spark, books):
    out = run(spark, "line-count", f"{books}/libros/a.v1.txt")
    assert out.strip() == f"lines: {len(lines_of(BOOK_A))}"
    out = run(spark, "line-count", f"{books}/libros")
    assert out.strip() == f"lines: {len(lines_of(BOOK_A)) + len(lines_of(BOOK_B))}"


def test_word_count_table_equals_plain_count(spark, books):
    out_root = tempfile.mkdtemp(prefix="molino-counts-")
    out = run(spark, "word-count", f"{books}/libros", "--output-root", out_root, "--top", "3")
    table = {r["word"]: r["count"] for r in spark.read.parquet(f"{out_root}/libros_counts").collect()}
    expected = brute_counts([BOOK_A, BOOK_B])
    assert table == dict(expected)
    assert "ms" in table and "lo" not in table and "seor" in table and "bienestar" in table
    # Top three by count, ties broken by the word.
    top = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    shown = [line.split() for line in out.splitlines()[1:]]
    assert [(w, int(c)) for _, w, c in shown] == top


def test_word_count_names_table_by_stem_and_uses_stop_file(spark, books):
    out_root = tempfile.mkdtemp(prefix="molino-counts-")
    stop_file = f"{out_root}/stop.txt"
    with open(stop_file, "w", encoding="utf-8") as fh:
        fh.write("hola\nla\n")
    run(spark, "word-count", f"{books}/libros/a.v1.txt", "--output-root", out_root, "--stop-words", stop_file)
    table = {r["word"]: r["count"] for r in spark.read.parquet(f"{out_root}/a_counts").collect()}
    assert table == dict(brute_counts([BOOK_A], ["hola", "la"]))


def test_top_words_of_stored_table(spark):
    path = tempfile.mkdtemp(prefix="molino-stored-") + "/t_counts"
    rows = [("b", 5), ("a", 5), ("c", 9), ("d", 1)]
    spark.createDataFrame(rows, "word string, count bigint").repartition(3).write.parquet(path)
    out = run(spark, "top-words", path, "--top", "3")
    assert [line.split() for line in out.splitlines()] == [["1", "c", "9"], ["2", "a", "5"], ["3", "b", "5"]]


def made_up_customers(n: int, seed: int, keyed: bool):
    """Made-up labelled rows with a real age effect, plus unusable rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        age = rnd.randint(18, 90)
        balance = rnd.uniform(-2000, 60000)
        label = int(rnd.random() < 1 / (1 + 2.718281828 ** (-(age - 50) / 8)))
        rows.append((i, age, balance, label))
    rows += [(n, None, 10.0, 1), (n + 1, 40, float("nan"), 0), (n + 2, 40, 1.0, 7)]
    if not keyed:
        return [r[1:] for r in rows], "edad int, saldo double, comprara_producto int"
    # Two records per customer: an older one with another label, and the latest.
    stamped = []
    for cid, age, balance, label in rows:
        stamped.append((cid, age, balance, 1 - label if label in (0, 1) else label, "2020-01-01 00:00:00"))
        stamped.append((cid, age, balance, label, "2021-06-01 00:00:00"))
    return stamped, "cliente_id bigint, edad int, saldo double, comprara_producto int, recorded_at string"


def test_classify_plain_table_and_read_model(spark):
    root = tempfile.mkdtemp(prefix="molino-classify-")
    rows, schema = made_up_customers(600, 3, keyed=False)
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/bank.parquet")
    out = run(spark, "classify", f"{root}/bank.parquet", "--output-dir", f"{root}/job", "--preview", "4")

    sizes = re.search(r"train rows: (\d+)  test rows: (\d+)", out)
    assert int(sizes.group(1)) + int(sizes.group(2)) == 600
    assert 0.55 * 600 < int(sizes.group(1)) < 0.85 * 600
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{root}/job/quarantine").collect())
    assert reasons == ["edad_null", "label_invalid", "saldo_nan"]
    auc = float(re.search(r"auc: ([0-9.]+)%", out).group(1))
    assert 70.0 < auc <= 100.0

    intercept = float(re.search(r"intercept: (-?[0-9.]+)", out).group(1))
    w_edad = float(re.search(r"weight edad: (-?[0-9.]+)", out).group(1))
    report = run(spark, "read-model", f"{root}/job/model")
    assert report.splitlines()[0] == "data columns: numClasses, numFeatures, interceptVector, coefficientMatrix, isMultinomial"
    assert f"intercept: {intercept:.6f}" in report
    assert f"weight 1: {w_edad:.6f}" in report


def test_classify_keyed_records_uses_latest_record_and_hash_split(spark):
    root = tempfile.mkdtemp(prefix="molino-classify-")
    rows, schema = made_up_customers(500, 5, keyed=True)
    df = spark.createDataFrame(rows, schema).withColumn("recorded_at", F.to_timestamp("recorded_at"))
    df.write.parquet(f"{root}/records.parquet")
    out = run(spark, "classify", f"{root}/records.parquet", "--output-dir", f"{root}/job", "--preview", "2")

    ids = spark.range(500).withColumnRenamed("id", "cliente_id")
    n_train = ids.where(hash_split(F.col("cliente_id")) == "train").count()
    assert re.search(r"train rows: (\d+)  test rows: (\d+)", out).groups() == (str(n_train), str(500 - n_train))
    preview_ids = re.findall(r"cliente_id=(\d+)", out)
    test_ids = sorted(r["cliente_id"] for r in ids.where(hash_split(F.col("cliente_id")) == "test").collect())
    assert [int(i) for i in preview_ids] == test_ids[:2]
    # Both records of each of the three unusable customers are quarantined.
    assert spark.read.parquet(f"{root}/job/quarantine").count() == 6


def test_model_folders_have_the_saved_model_table_layout(spark):
    root = tempfile.mkdtemp(prefix="molino-classify-")
    rows, schema = made_up_customers(200, 7, keyed=False)
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/bank.parquet")
    for name in ("m1", "m2"):
        run(spark, "classify", f"{root}/bank.parquet", "--output-dir", f"{root}/{name}")
    models = read_model_folders(spark, f"{root}/m*/model")
    assert models.count() == 2
    table = pq.read_schema(os.path.join(data_root(), "sf0.001", "saved_models.parquet"))
    assert models.columns == table.names
    assert models.where(F.col("metadata").isNull()).count() == 0
    assert {r["model_path"].rsplit("/", 2)[-2] for r in models.collect()} == {"m1", "m2"}
