"""Hand-derived tokenizer cases, text files, output names and text laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from molino.functions.text import normalize, tokenize
from molino.operators.counting import by_count_then_word, count_words
from molino.operators.lines import distinct_lines
from molino.operators.ranking import top_k
from molino.operators.tokens import DEFAULT_STOP_WORDS, distinct_stop_words, drop_stop_words, token_rows
from molino.sources.sinks import counts_table_path, output_stem
from molino.sources.text_files import count_text_lines, read_text_lines

LINES = [
    "El molino, el MOLINO.",
    "",
    "¿Qué más, señor?",
    " bien-estar\t3.14 a_b ",
    "Él dijo: lío",
    "¡¡¡ ... !!!",
    "uno dos",
    None,
]

ASCII_TOKENS = ["molino", "molino", "qu", "ms", "seor", "bienestar", "314", "a_b", "l", "unodos"]
UNICODE_TOKENS = ["molino", "molino", "qué", "señor", "bienestar", "314", "a_b", "él", "lío", "unodos"]


def _lines(spark):
    rows = [("/in/f.txt", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, value string")


@pytest.mark.parametrize("charset,expected", [("ascii", ASCII_TOKENS), ("unicode", UNICODE_TOKENS)])
def test_kept_tokens_by_mode(spark, charset, expected):
    toks = drop_stop_words(token_rows(_lines(spark), charset))
    got = [r["word"] for r in toks.orderBy("line_no", "token_index").collect()]
    assert got == expected
    counts = count_words(toks)
    assert counts.count() == 9
    top = top_k(counts, 3, by_count_then_word()).collect()
    assert [(r["word"], r["count"]) for r in top] == [("molino", 2), ("314", 1), ("a_b", 1)]


def test_stop_list_has_28_distinct_words():
    words = distinct_stop_words(DEFAULT_STOP_WORDS)
    assert len(DEFAULT_STOP_WORDS) == 29
    assert len(words) == 28
    assert "más" in words


def test_token_positions_count_stop_words(spark):
    toks = token_rows(_lines(spark)).where(F.col("line_no") == 1).orderBy("token_index").collect()
    assert [(r["token_index"], r["word"]) for r in toks] == [(1, "el"), (2, "molino"), (3, "el"), (4, "molino")]
    kept = drop_stop_words(token_rows(_lines(spark))).where(F.col("line_no") == 1).collect()
    assert sorted(r["token_index"] for r in kept) == [2, 4]


def test_copies_count_once(spark):
    df = _lines(spark)
    doubled = df.unionByName(df.where(F.col("line_no") == 1))
    assert distinct_lines(doubled).count() == len(LINES)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=60))
def test_cleaning_is_idempotent_and_tokens_are_clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    for charset in ("ascii", "unicode"):
        once = df.select(normalize(F.col("value"), charset).alias("v"))
        twice = once.select(normalize(F.col("v"), charset).alias("w"), "v")
        assert twice.where(F.col("v") != F.col("w")).count() == 0
        toks = df.select(F.explode(tokenize(F.col("value"), charset)).alias("t"))
        bad = toks.where((F.col("t") == "") | F.col("t").rlike("[ \\t\\n\\x0B\\f\\r]|[A-Z]"))
        assert bad.count() == 0


def test_counts_sum_to_kept_tokens(spark, small_dir):
    from molino.plans.text import queries

    total = queries.word_counts(spark, small_dir).agg(F.sum("count")).first()[0]
    n = queries.content_tokens(spark, small_dir).count()
    assert total == n


def test_repartitioning_does_not_change_counts(spark):
    df = _lines(spark)
    a = sorted(count_words(drop_stop_words(token_rows(df))).collect())
    b = sorted(count_words(drop_stop_words(token_rows(df.repartition(5)))).collect())
    assert a == b


def test_text_files_line_endings(spark):
    folder = tempfile.mkdtemp(prefix="molino-text-")
    cases = {
        "lf.txt": (b"a\n\nb\n", ["a", "", "b"]),
        "mixed.txt": (b"a\r\nb\rc", ["a", "b", "c"]),
        "empty.txt": (b"", []),
        "bom.txt": (b"\xef\xbb\xbfa\n", ["a"]),
    }
    for name, (data, expected) in cases.items():
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(data)
        got = [r["value"] for r in read_text_lines(spark, path).collect()]
        assert got == expected, name
        assert count_text_lines(spark, path).first()["n_lines"] == len(expected)


def test_missing_text_input_fails(spark):
    with pytest.raises(Exception):
        count_text_lines(spark, "/nonexistent/molino/input.txt").collect()


def test_output_names():
    assert output_stem("/in/book.txt") == "book"
    assert counts_table_path("/out", "/in/book.txt") == "/out/book_counts"
    assert counts_table_path("/out/", "/in/book.v2.txt") == "/out/book_counts"
    with pytest.raises(ValueError):
        counts_table_path("/out", "/in/books/")
    with pytest.raises(ValueError):
        counts_table_path("/out", "/in/.hidden")


def test_output_stem_collisions_on_built_rows(spark, scratch_dir):
    from molino.plans.sql import load_sql
    from molino.plans.text.queries import output_stem_collisions

    from .compare import assert_matches_sql, rows_of_spark
    from .conftest import duck_for

    paths = [
        "/a/book.txt",
        "/b/book.v2.txt",
        "/a/book.txt",  # a copy of the same path counts once
        "/a/Book.txt",  # case counts: its own stem
        "/a/.hidden",
        "/b/.other.txt",
        "/a/solo.txt",
        "/a/",  # no file name at all: empty stem
    ]
    rows = [(p, i + 1, "x", None) for i, p in enumerate(paths)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, value string, modified_at timestamp")
    folder = tempfile.mkdtemp(dir=scratch_dir)
    df.write.parquet(os.path.join(folder, "corpus_lines.parquet"))
    got = sorted(rows_of_spark(output_stem_collisions(spark, folder)))
    assert got == [("", 3, "/a/", "/b/.other.txt"), ("book", 2, "/a/book.txt", "/b/book.v2.txt")]
    assert_matches_sql(
        output_stem_collisions(spark, folder), duck_for(folder), load_sql("molino.plans.text", "output_stem_collisions")
    )
