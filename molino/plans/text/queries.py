"""Queries over text lines: lines, tokens, word frequencies and corpus profiles.

Every query reads the raw line table ``corpus_lines`` of ``data_dir`` and
first reduces it to one row per distinct (file_path, line_no), because the
loader may have stored a line more than once.  Tokens follow the word count's
cleaning (see :mod:`molino.functions.text`): ascii mode unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.functions.text import (
    ascii_fold,
    code_points,
    file_stem,
    is_blank,
    normalize,
    strip_bom,
    tokenize,
    trim_edges,
)
from molino.functions.time import utc_day
from molino.operators.counting import by_count_then_word, count_words
from molino.operators.lines import LINE_KEY, distinct_lines, repeated_rows
from molino.operators.ranking import rank_with_running_totals, top_k, top_k_per_group
from molino.operators.tokens import (
    DEFAULT_STOP_WORDS,
    distinct_stop_words,
    drop_listed_words,
    drop_stop_words,
    line_words,
    token_rows,
)
from molino.sources.storage import reliable_checkpoint
from molino.sources.tables import corpus_lines, stop_lists


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct lines of the corpus with the extra ``columns`` (value by default)."""
    return distinct_lines(corpus_lines(spark, data_dir), columns or ("value",))


def _measured_lines(spark: SparkSession, data_dir: str, *measures: Column) -> DataFrame:
    """Distinct lines with ``measures`` of their value; only the measures are shuffled, not the text."""
    return corpus_lines(spark, data_dir, [*LINE_KEY, "value"]).select(*LINE_KEY, *measures).distinct()


def _kept_tokens(spark: SparkSession, data_dir: str, keep=(), charset: str = "ascii") -> DataFrame:
    """Word occurrences without stop words, carrying ``keep`` line columns."""
    extra = [c for c in keep if c not in LINE_KEY]
    lines = _lines(spark, data_dir, "value", *extra)
    return drop_stop_words(token_rows(lines, charset, keep=list(keep), with_position=False))


def _kept_counts(spark: SparkSession, data_dir: str, charset: str = "ascii") -> DataFrame:
    return count_words(_kept_tokens(spark, data_dir, charset=charset))


# --- lines -------------------------------------------------------------------


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line with its file and line number; a leading BOM is removed."""
    lines = _lines(spark, data_dir)
    return lines.select("file_path", "line_no", strip_bom(F.col("value")).alias("value"))


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, blank and NULL lines included: one row ``n_lines``."""
    lines = corpus_lines(spark, data_dir, list(LINE_KEY)).dropDuplicates(list(LINE_KEY))
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def line_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: all lines, blank lines (empty or whitespace/BOM only) and NULL lines."""
    blank = is_blank(F.col("value")).alias("blank")
    lines = _measured_lines(spark, data_dir, blank, F.col("value").isNull().alias("missing"))
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("blank"), 1)).alias("n_blank"),
        F.count(F.when(F.col("missing"), 1)).alias("n_null"),
    )


def lowercase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line lower-cased by the Unicode mapping; NULL stays NULL."""
    lines = _lines(spark, data_dir)
    return lines.select("file_path", "line_no", F.lower("value").alias("value"))


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lower-cased with punctuation and non-ASCII letters deleted."""
    lines = _lines(spark, data_dir)
    return lines.select("file_path", "line_no", normalize(F.col("value"), "ascii").alias("value"))


def normalized_lines_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines lower-cased with punctuation deleted, letters and digits of all scripts kept."""
    lines = _lines(spark, data_dir)
    return lines.select("file_path", "line_no", normalize(F.col("value"), "unicode").alias("value"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's list of words in order (stop words kept; empty list for blank/NULL)."""
    return line_words(_lines(spark, data_dir)).select("file_path", "line_no", "words")


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the loader stored more than once, with the number of stored copies."""
    return repeated_rows(corpus_lines(spark, data_dir, list(LINE_KEY)))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts (edges trimmed) found on two or more lines, with line and file counts."""
    lines = _lines(spark, data_dir).select("file_path", trim_edges(F.col("value")).alias("text"))
    lines = lines.where(F.col("text").isNotNull() & (F.col("text") != ""))
    return (
        lines.groupBy("text")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_path").alias("n_files"))
        .where(F.col("n_lines") >= 2)
    )


def longest_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` longest lines in code points, ties by file_path then line_no."""
    lines = _measured_lines(spark, data_dir, code_points(F.col("value")).alias("length"))
    order = [F.col("length").desc(), F.col("file_path").asc(), F.col("line_no").asc()]
    return top_k(lines, k, order).select("rank", "file_path", "line_no", "length")


def line_length_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, characters, longest line, tokens (stop words kept), tokens per line."""
    lines = _measured_lines(
        spark,
        data_dir,
        code_points(F.col("value")).alias("length"),
        F.coalesce(F.size(tokenize(F.col("value"))), F.lit(0)).alias("n_tok"),
    )
    stats = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("length").cast("bigint").alias("n_chars"),
        F.max("length").alias("max_length"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
    )
    return stats.withColumn("avg_tokens", F.col("n_tokens") / F.col("n_lines"))


def output_stem_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output names written by two or more input files, and files whose name is empty."""
    files = corpus_lines(spark, data_dir, ["file_path"]).distinct()
    stems = files.groupBy(file_stem(F.col("file_path")).alias("stem")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("file_path").alias("first_path"),
        F.max("file_path").alias("last_path"),
    )
    return stems.where((F.col("n_files") >= 2) | (F.col("stem") == ""))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after lines modified later than them, and by how much.

    Arrival order is the stored row order of the line table.  The stream's
    progress when a file arrives is the newest modified_at of every line
    stored before the file's first line; the file is late when its own
    modified_at (at that first line) is older, and the delay is the gap.

    The running maximum is computed over all lines in arrival order with a
    distributed prefix scan (sort keys only, no line text), so a file that
    holds a large share of the lines costs no more than any other.
    """
    raw = corpus_lines(spark, data_dir).select(
        "file_path",
        F.col("_metadata.file_path").alias("_src"),
        F.col("_metadata.row_index").alias("_row"),
        F.unix_micros("modified_at").alias("modified_us"),
    )
    ranked = rank_with_running_totals(
        raw, [F.col("_src"), F.col("_row")], maxes=["modified_us"], rank_col="arrival_rank"
    )
    first = ranked.groupBy("file_path").agg(
        F.min(F.struct("arrival_rank", "modified_us", "prior_max_modified_us")).alias("f")
    )
    late = first.select("file_path", "f.*").where(F.col("prior_max_modified_us") > F.col("modified_us"))
    delay_s = (F.col("prior_max_modified_us") - F.col("modified_us")) / F.lit(1_000_000.0)
    return late.select(
        "file_path",
        F.col("arrival_rank").alias("arrival_line"),
        F.timestamp_micros("modified_us").alias("modified_at"),
        F.timestamp_micros(F.col("prior_max_modified_us").cast("bigint")).alias("newest_earlier_modified_at"),
        delay_s.alias("delay_seconds"),
        (delay_s / F.lit(86_400.0)).alias("delay_days"),
    )


# --- tokens ------------------------------------------------------------------


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its 1-based position in the line."""
    return token_rows(_lines(spark, data_dir))


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences without stop words; positions count all tokens of the line."""
    return drop_stop_words(token_rows(_lines(spark, data_dir)))


def content_tokens_by_list(spark: SparkSession, data_dir: str, list_name: str = "ampliada") -> DataFrame:
    """Word counts after removing the stop words of a named list from the stop-list table."""
    listed = stop_lists(spark, data_dir).where(F.col("list_name") == list_name)
    toks = token_rows(_lines(spark, data_dir), keep=(), with_position=False)
    return drop_listed_words(count_words(toks), listed)


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each stop word removed (0 for a word that never occurs)."""
    stops = distinct_stop_words(DEFAULT_STOP_WORDS)
    toks = token_rows(_lines(spark, data_dir), keep=(), with_position=False)
    hits = toks.where(F.col("word").isin(stops)).groupBy("word").agg(F.count(F.lit(1)).alias("hits"))
    # One literal count column per stop word would also work; a tiny
    # one-row-per-stop-word table keeps the zero rows.
    listed = spark.createDataFrame([(w,) for w in stops], "word string")
    return listed.join(hits, "word", "left").select(
        "word", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


# --- word frequencies ---------------------------------------------------------


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every kept word, most frequent first (ties by word)."""
    return _kept_counts(spark, data_dir).orderBy(*by_count_then_word())


def word_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts keeping accented and non-Latin letters (``señor`` stays ``señor``)."""
    return _kept_counts(spark, data_dir, charset="unicode")


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent kept words, ranked 1..k."""
    return top_k(_kept_counts(spark, data_dir), k, by_count_then_word()).select("rank", "word", "count")


def top_words_per_file(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent kept words of every file."""
    counts = count_words(_kept_tokens(spark, data_dir, keep=("file_path",)), by=("file_path",))
    best = top_k_per_group(counts, ["file_path"], k, by_count_then_word())
    return best.select("file_path", "rank", "word", "count")


def word_counts_per_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-word counts per output name; files sharing a stem feed one table."""
    lines = _lines(spark, data_dir).withColumn("stem", file_stem(F.col("file_path")))
    lines = lines.where(F.col("stem") != "")
    toks = drop_stop_words(token_rows(lines, keep=("stem",), with_position=False))
    return count_words(toks, by=("stem",))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept word: number of files containing it and total occurrences."""
    per_file = count_words(_kept_tokens(spark, data_dir, keep=("file_path",)), by=("file_path",))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("count").cast("bigint").alias("count")
    )


def word_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-word counts per UTC day of file modification."""
    lines = _lines(spark, data_dir, "value", "modified_at").withColumn("day", utc_day(F.col("modified_at")))
    toks = drop_stop_words(token_rows(lines, keep=("day",), with_position=False))
    return count_words(toks, by=("day",))


def new_words_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: kept words first seen that day, and all distinct kept words seen that day."""
    # stored copies of a line cannot add a pair, so they need no removing first
    lines = corpus_lines(spark, data_dir, ["value", "modified_at"]).withColumn("day", utc_day(F.col("modified_at")))
    pairs = drop_stop_words(token_rows(lines, keep=("day",), with_position=False)).distinct()
    first = pairs.groupBy("word").agg(F.min("day").alias("day"))
    n_new = first.groupBy("day").agg(F.count(F.lit(1)).alias("n_new_words"))
    n_all = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("n_words"))
    return n_new.join(n_all, "day").select("day", "n_new_words", "n_words")


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and distinct words, before and after stop-word removal (one row)."""
    toks = token_rows(_lines(spark, data_dir), keep=(), with_position=False)
    per_word = count_words(toks).withColumn(
        "stop", F.col("word").isin(distinct_stop_words(DEFAULT_STOP_WORDS))
    )
    return per_word.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum(F.when(~F.col("stop"), F.col("count"))), F.lit(0)).cast("bigint").alias("n_content_tokens"),
        F.count(F.when(~F.col("stop"), 1)).alias("n_content_words"),
    )


def hapax_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept words occurring exactly once, with the file and line of that occurrence.

    Words carry two 64-bit hashes of their file's path instead of the path, so
    the aggregate keeps fixed-width values only; the paths of the few words
    left are joined back.
    """
    hashes = {"file_a": F.xxhash64("file_path"), "file_b": F.xxhash64("file_path", F.lit(1))}
    place = ["line_no", *hashes]
    toks = drop_stop_words(token_rows(_lines(spark, data_dir).withColumns(hashes), keep=place, with_position=False))
    once = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in place]).where(F.col("n") == 1)
    files = corpus_lines(spark, data_dir, ["file_path"]).distinct().withColumns(hashes)
    return once.join(files, list(hashes)).select("word", "file_path", "line_no")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of kept words that follow each other in a line: count, and lift over chance.

    A stop word between two words keeps them apart.  ``lift`` is
    ``count * N / (n1 * n2)`` with the occurrences of both words and of all
    kept words.
    """
    words = F.col("words")
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.struct(a.alias("word1"), b.alias("word2")))
    pairs = line_words(_lines(spark, data_dir)).select(F.explode(pairs).alias("p")).select("p.*")
    stop = distinct_stop_words(DEFAULT_STOP_WORDS)
    pairs = pairs.where(~F.col("word1").isin(stop) & ~F.col("word2").isin(stop))
    counts = pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("count"))
    single = reliable_checkpoint(_kept_counts(spark, data_dir))
    total = float(single.agg(F.sum("count")).first()[0] or 0)
    first = single.select(F.col("word").alias("word1"), F.col("count").cast("double").alias("n1"))
    second = single.select(F.col("word").alias("word2"), F.col("count").cast("double").alias("n2"))
    lift = F.col("count") * F.lit(total) / (F.col("n1") * F.col("n2"))
    return counts.join(first, "word1").join(second, "word2").select("word1", "word2", "count", lift.alias("lift"))


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words most characteristic of each file: frequent in it, rare in other files.

    The score is the word's occurrences in the file times
    ``ln((files + 1) / (files with the word + 1))``, to six places.
    """
    n_files = corpus_lines(spark, data_dir, ["file_path"]).distinct().count()
    per_file = reliable_checkpoint(count_words(_kept_tokens(spark, data_dir, keep=("file_path",)), by=("file_path",)))
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    score = F.round(F.col("count") * F.log(F.lit(n_files + 1.0) / (F.col("n_files") + 1)), 6)
    scored = per_file.join(spread, "word").select("file_path", "word", score.alias("score"))
    best = top_k_per_group(scored, ["file_path"], k, [F.col("score").desc(), F.col("word").asc()])
    return best.select("file_path", "rank", "word", "score")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token length (code points): kept occurrences and distinct kept words."""
    counts = _kept_counts(spark, data_dir).withColumn("length", F.char_length("word").cast("int"))
    return counts.groupBy("length").agg(
        F.sum("count").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_words")
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words by frequency rank with the running share of all kept tokens covered."""
    ranked = rank_with_running_totals(
        _kept_counts(spark, data_dir), by_count_then_word(), sums=["count"]
    )
    return ranked.select(
        "rank", "word", "count", (F.col("running_count") / F.col("total_count")).alias("coverage")
    )


def zipf_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line ln(count) = a + b ln(rank) over all kept words (one row)."""
    ranked = rank_with_running_totals(_kept_counts(spark, data_dir), by_count_then_word())
    xy = ranked.select(F.log(F.col("rank").cast("double")).alias("x"), F.log(F.col("count").cast("double")).alias("y"))
    fit = xy.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    keep = F.col("n_words") >= 2
    return fit.select(
        "n_words",
        F.when(keep, F.col("slope")).alias("slope"),
        F.when(keep, F.col("intercept")).alias("intercept"),
    )


def ascii_merge_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unicode-mode words that the ascii cleaning turns into the same word."""
    toks = token_rows(_lines(spark, data_dir), charset="unicode", keep=(), with_position=False)
    counts = count_words(toks).withColumn("ascii_word", ascii_fold(F.col("word")))
    counts = counts.where(F.col("ascii_word") != "")
    # An aggregate finds the shared ascii words (map-side partial, one row per
    # ascii word) and a join brings back their forms, so no task has to hold
    # all forms of a heavily shared ascii word at once.
    shared = (
        counts.groupBy("ascii_word")
        .agg(F.min("word").alias("_first"), F.max("word").alias("_last"))
        .where(F.col("_first") != F.col("_last"))
        .select("ascii_word")
    )
    return counts.join(shared, "ascii_word").select("ascii_word", F.col("word").alias("unicode_word"), "count")
