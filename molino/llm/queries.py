"""The operators of this package over the tables of a data folder, with their everyday settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.llm.chat import canonical_turns, formatted, read_back
from molino.llm.exact_copies import exact_copies
from molino.llm.fill_in_middle import fill_in_middle, restored
from molino.llm.languages import fit_languages, identified
from molino.llm.licenses import license_scan
from molino.llm.mixing import repetitions
from molino.llm.near_copies import near_copies
from molino.llm.packing import packed_documents
from molino.llm.repeated_passages import without_repeats
from molino.llm.similar_vectors import linked_vectors
from molino.llm.tables import looked_up, written
from molino.llm.target_resampling import resampled
from molino.llm.web_archives import arc_records, read_warc, warc_records, write_warc
from molino.sources.storage import new_work_dir
from molino.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 85 % common five-word shingles, with the smallest id of each group."""
    return near_copies(read_table(spark, data_dir, "documents"), percent=85)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of equal text but for A-Z and a-z, with the one to keep."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources with weights 5, 2, 1."""
    mix = repetitions(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    fitted = fit_languages(docs.where(~held_out))
    return identified(docs.select("doc_id", held_out.alias("held_out"), "text"), fitted).drop("text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more, with the smallest id of each group."""
    return linked_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), limit=0.95)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, by phrase or by notice."""
    named = F.filter("places", lambda p: p["is_phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"])
    return license_scan(read_table(spark, data_dir, "documents", ["doc_id", "text"])).select(
        "doc_id",
        "n_words",
        F.size(named).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of 5 % of the documents that favours those whose words are like the benchmark's."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return resampled(docs, read_table(spark, data_dir, "benchmark", ["text"]))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle form and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return made.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is passages of 400 bytes or more that occur elsewhere, and a digest of the rest."""
    return without_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"])).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Digests of what chat ``records`` (``conv_id``, ``record``) say when they are read back from their training format."""
    back = read_back(formatted(canonical_turns(records)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )


def archived_pages(archives: DataFrame) -> DataFrame:
    """What is stored of each page after ARC ``archives`` (``path``, ``content``) became WARC files and were read again.

    An ``X-Page-Id`` header names the page.  Size and digest are those of the
    payload as read; a page that revisits another has those of the other.
    """
    page_id = F.regexp_extract("http", r"X-Page-Id: (-?\w+)", 1).try_cast("bigint")
    path = new_work_dir(archives.sparkSession, "warc")
    write_warc(warc_records(arc_records(archives), page_id), path)
    read = read_warc(archives.sparkSession, path)
    records = read.select("record_id", page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to_id")
    records = written(records, "archived_records")
    # rows that repeat a page are equal archives, so their records share an id
    stored = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("stored_bytes"), F.max("payload_digest").alias("stored_digest")
    )
    revisits = records.where("record_type = 'revisit'").groupBy("refers_to_id").agg(F.count(F.lit(1)).alias("n"))
    stored = written(stored.join(revisits, "refers_to_id"), "revisited_records")
    own = lambda column, other: F.when(F.col("record_type") == "revisit", F.col(other)).otherwise(F.col(column)).alias(column)
    return looked_up(records, stored, "refers_to_id", spread="record_id").select(
        "page_id", own("payload_bytes", "stored_bytes"), own("payload_digest", "stored_digest"), "record_type", "refers_to"
    )
