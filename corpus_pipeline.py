"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept and is written to the shared
folder before the next one reads it, so a lost executor never costs more than
a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.llm.exact_copies import exact_copies
from molino.llm.languages import fit_languages, identified
from molino.llm.mixing import mixed
from molino.llm.near_copies import near_copies
from molino.llm.packing import in_sequence, packed_documents
from molino.llm.tables import limit_batches, written
from molino.sources.tables import read_table

#: Names a row from the first stage until its text is packed; doc_ids may be missing or shared by different texts.
KEY = "row_key"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no letters or is in none of the languages of the corpus; give each row its ``KEY``.

    From here on the session hands texts to Python in batches of limited size.
    """
    limit_batches(spark)
    others = [F.col(c) for c in docs.columns if c != "text"]
    judged = identified(docs.select("text", F.struct(*others).alias("others")), fit_languages(docs))
    return judged.where("accepted").select("text", "others.*").select(*docs.columns, F.monotonically_increasing_id().alias(KEY))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal text, keep the one with the largest doc_id."""
    return docs.join(exact_copies(docs, key=KEY).where("not kept").select(KEY), KEY, "left_anti").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share at least 80 % of their shingles, keep the one with the smallest doc_id."""
    copies = near_copies(docs, key=KEY).where(F.col(KEY) != F.col("keep_key"))
    return docs.join(copies.select(KEY), KEY, "left_anti").select(*docs.columns)


def to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words."""
    return mixed(docs)


def to_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and bring their ids together in sequences of 1,024 tokens."""
    return in_sequence(packed_documents(docs, with_ids=True))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", one_of_equal_texts),
    ("near deduplication", one_of_near_copies),
    ("mixing to target weights", to_target_weights),
    ("packing", to_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
