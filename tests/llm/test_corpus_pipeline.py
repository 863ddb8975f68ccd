"""Stages of the pipeline from documents to packed sequences."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from molino.llm.packing import in_sequence
from molino.llm.tables import written


def test_texts_come_to_python_in_small_batches(spark):
    """Texts made up for the test: 20 MB of them, few enough rows for one batch."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 500).alias("text"), F.lit("en").alias("lang"))
    kept = corpus_pipeline.known_language(spark, docs.coalesce(1), "")
    sizes = kept.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [batch.nbytes]}) for batch in batches), "size long").collect()
    assert sum(row.size for row in sizes) > 4000 * 5500 and max(row.size for row in sizes) < 5 << 20


def test_copies_are_dropped_by_row(spark):
    """Texts made up for the test; different ones share a doc_id or have none."""
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(5, "X"), (5, "Y"), (9, "x"), (None, "same"), (None, "same"), (None, "other"), (7, long), (7, long + " end"), (7, "seven"), (None, long + " stop")]
    table = [(i, *row) for i, row in enumerate(rows)]
    docs = written(spark.createDataFrame(table, f"{corpus_pipeline.KEY} bigint, doc_id bigint, text string"), "documents")
    docs = written(corpus_pipeline.one_of_equal_texts(spark, docs, ""), "distinct")
    kept = {row[0] for row in docs.collect()}
    assert kept - {3, 4} == {1, 2, 5, 6, 7, 8, 9} and len(kept & {3, 4}) == 1
    docs = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert sorted(row.text for row in docs.collect()) == sorted(["Y", "x", "same", "other", long, "seven"])


def test_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(i, "some words " * (i * 40 + 1)) for i in range(12)], "doc_id bigint, text string")
    rows = corpus_pipeline.to_sequences(spark, docs, "").select("*", F.spark_partition_id().alias("part")).collect()
    assert all(len(row.ids) == row.length for row in rows)
    places = [(row.part, row.sequence_id, row.offset) for row in rows]
    assert places == sorted(places)
    assert len({place[:2] for place in places}) == len({row.sequence_id for row in rows})


def test_ids_of_any_size_come_in_sequence(spark):
    """Half as many bytes are shuffled as ids of four bytes have, and none is changed."""
    pieces = [(i % 7, i // 7, 500, [(i * 7919 + k * 31) % (70_000 if i == 5 else 65_536) for k in range(500)]) for i in range(70)]
    table = spark.createDataFrame(pieces, "sequence_id bigint, offset bigint, length bigint, ids array<int>")
    found = in_sequence(table)
    rows = [tuple(row) for row in found.collect()]
    assert sorted(rows) == sorted(pieces) and found.schema == table.schema
    for i in range(7):
        assert [row[1] for row in rows if row[0] == i] == list(range(10))
