"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  Distinct blocks are sorted into
buckets and, within a bucket, by content; the place in that order is the
block's name, an integer that equal blocks share and different ones don't.
Adjacent names are then named as pairs in the same way, again and again, until
one name is left for each text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molino.llm.tables import looked_up, written
from molino.sources.storage import reliable_checkpoint

BLOCK_CHARS = 8192
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def named(rows: DataFrame, content: list[str], bucket_bits: int = 52) -> DataFrame:
    """Replace the ``content`` columns by ``name``: a bigint, equal for equal content only.

    Content is dealt to ``2**bucket_bits`` buckets by hash.  Nearly all hold
    one distinct content, whose place is 0; the rest are sorted.  Only distinct
    contents are shuffled, combined within each task first, so content that
    very many rows share costs no more than rare content.
    """
    others = [c for c in rows.columns if c not in content]
    places = 1 << (63 - bucket_bits)
    rows = rows.withColumn("bucket", F.shiftrightunsigned(F.xxhash64(*content), 64 - bucket_bits))
    distinct = rows.select("bucket", *content).distinct()
    shared = written(distinct.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"), "shared_buckets")
    if shared.isEmpty():
        return rows.select(*others, (F.col("bucket") * places).alias("name"))
    in_order = Window.partitionBy("bucket").orderBy(*content)
    later = rows.select("bucket", *content).join(shared, "bucket", "left_semi").distinct()
    later = written(later.withColumn("sorted_place", F.row_number().over(in_order) - 1).where("sorted_place > 0"), "later_places").alias("l")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ("bucket", *content)]
    place = F.coalesce("l.sorted_place", F.lit(0))
    name = F.when(place < places, F.col("r.bucket") * places + place).otherwise(
        F.raise_error(F.lit("a bucket holds too many different contents")).cast("bigint")
    )
    return rows.alias("r").join(later, reduce(Column.__and__, same), "left").select(*[F.col(f"r.{c}") for c in others], name.alias("name"))


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS, bucket_bits: int = 52, key: str | None = None) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` for each row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Texts are equal
    when they are identical after lower-casing A-Z; a null text counts as
    empty, and all empty texts are equal.  Of equal texts the row with the
    largest doc_id is kept; if that row is repeated, one of the repeats is.
    Rows without a doc_id lose against all others.  ``text_sha256`` is the
    hex digest of the lower-cased text.  An empty table gives an empty result.
    ``key`` names a stored bigint column that is different in each row; the
    result then has it too, so that decisions name rows and not doc_ids.  The
    time for a very long text grows in proportion to its length.
    """
    row = F.col(key) if key else F.monotonically_increasing_id()
    texts = docs.select(row.alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), normalised(F.col("text")).alias("text"))
    # The outer explode adds no filter on the pieces, which would cut each text twice.
    # Cutting takes one pass over the text; substrings would each be looked for from its beginning
    pieces = F.when(F.length("text") <= block_chars, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    cut = texts.select(
        "row", "doc_id", F.sha2("text", 256).alias("text_sha256"), F.ceil(F.length("text") / block_chars).alias("blocks"), pieces.alias("pieces")
    ).select("row", "doc_id", "text_sha256", "blocks", F.posexplode_outer("pieces").alias("place", "block"))
    names = reliable_checkpoint(named(cut, ["block"], bucket_bits))
    rows = names.where("place = 0").select("row", "doc_id", "text_sha256", "blocks")
    longest = names.agg(F.max("blocks")).first()[0] or 0

    level = names.select("row", "place", "blocks", "name")
    whole = [level.where("blocks <= 1").select("row", "name")]
    while longest > 1:
        pairs = (
            level.where("blocks > 1")
            .groupBy("row", F.shiftright("place", 1).alias("place"))
            .agg(
                F.first("blocks").alias("blocks"),
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
            )
            .withColumn("blocks", F.ceil(F.col("blocks") / 2))
        )
        level = reliable_checkpoint(named(pairs, ["left", "right"], bucket_bits))
        whole.append(level.where("blocks <= 1").select("row", "name"))
        longest = -(-longest // 2)
    # texts of different numbers of blocks differ, though their names may not
    identity = reduce(DataFrame.union, whole)
    rows = rows.join(identity, "row").select("row", "doc_id", "text_sha256", F.struct("blocks", "name").alias("identity"))
    rows = written(rows, "text_identities")
    # the largest doc_id, and of its rows the first; null is smaller than any id
    last = F.max(F.struct("doc_id", (-F.col("row")).alias("place")))
    groups = rows.groupBy("identity").agg(F.count(F.lit(1)).alias("n"), last.alias("last"))
    found = looked_up(rows, written(groups, "equal_texts"), "identity", spread="row")
    return found.select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == -F.col("last.place")).alias("kept"),
        "text_sha256",
        *([F.col("row").alias(key)] if key else []),
    )
