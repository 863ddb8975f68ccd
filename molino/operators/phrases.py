"""A positional word index and phrase searches in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.functions.text import tokenize
from molino.operators.lines import LINE_KEY

#: About so many word positions are sorted and stored together, however large the corpus.
FILE_POSITIONS = 1_000_000


class PhraseIndex:
    """An index of word positions, stored as two tables under ``root``.

    ``postings`` has a row per word occurrence with its position in the line,
    sorted by word, so that a search reads only the row groups that hold its words.
    ``lines`` has the words of each line, to show what is around a hit.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, lines: DataFrame) -> None:
        """Index ``lines`` (``file_path``, ``line_no``, ``value``; one row per line) under a new root."""
        words = lines.select(*LINE_KEY, tokenize(F.col("value")).alias("words")).where(F.size("words") > 0)
        words.write.parquet(f"{self.root}/lines")
        stored = self.spark.read.parquet(f"{self.root}/lines")
        n_files = (stored.agg(F.sum(F.size("words"))).first()[0] or 0) // FILE_POSITIONS + 1
        postings = stored.select(*LINE_KEY, F.posexplode("words").alias("position", "word"))
        postings = postings.select("word", *LINE_KEY, (F.col("position") + 1).alias("position"))
        # lines are part of the order, so that a frequent word spreads over several files
        order = ["word", *LINE_KEY, "position"]
        postings.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write.parquet(f"{self.root}/postings")

    def search(self, phrases: Sequence[str], around: int = 5) -> DataFrame:
        """``phrase``, ``file_path``, ``line_no``, ``position``, ``left_context``, ``right_context`` of each hit.

        A hit is a place where the words of the phrase follow each other in a
        line; case, punctuation and non-ASCII letters don't matter, and a
        phrase without words has no hits.  Every word of a phrase votes for the
        place where the phrase would begin, and hits have all votes.
        """
        asked = self.spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").withColumn("words", tokenize(F.col("phrase")))
        asked = asked.select("phrase", F.size("words").alias("n_words"), F.posexplode("words").alias("ahead", "word"))
        used = [row["word"] for row in asked.select("word").distinct().collect()]  # as many as the phrases have
        postings = self.spark.read.parquet(f"{self.root}/postings").where(F.col("word").isin(used))
        votes = postings.join(F.broadcast(asked), "word")
        hits = votes.groupBy("phrase", "n_words", *LINE_KEY, (F.col("position") - F.col("ahead")).alias("position")).count().where("count = n_words")
        shown = hits.join(self.spark.read.parquet(f"{self.root}/lines"), list(LINE_KEY))
        begin = F.greatest(F.lit(1), F.col("position") - around)
        return shown.select(
            "phrase",
            *LINE_KEY,
            F.col("position").cast("int").alias("position"),
            F.array_join(F.slice("words", begin, F.col("position") - begin), " ").alias("left_context"),
            F.array_join(F.slice("words", F.col("position") + F.col("n_words"), F.lit(around)), " ").alias("right_context"),
        )
