"""Importance resampling towards a target: choose the documents most like given texts.

Documents and target texts are seen as bags of hashed features, runs of one to
three words.  A bucket that is more frequent among the target's features than
among the documents' has a gain; a document's weight is the sum of its gains.
Random noise, fixed by seed and doc_id, is added to the weights, and the
highest sums are drawn, which samples without replacement in proportion to the
importance of each document.

The CRC-32 of features is worked out for many at once: distinct features are
grouped by length into matrices of bytes, and each column updates all checksums
of its matrix.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molino.llm.tables import written
from molino.llm.words import NOT_ALPHANUMERIC, by_size

BUCKETS = 10_000
LONGEST_RUN = 3
#: Words that are looked at together, few enough for the processor's cache; and bytes up to which features go into a matrix.
SLICE_WORDS, MATRIX_BYTES = 1 << 16, 1 << 12

#: What 16 steps of the checksum's shift register make of each two bytes.
_TABLE = np.arange(1 << 16, dtype=np.uint32)
for _ in range(16):
    _TABLE = np.where(_TABLE & 1, (_TABLE >> 1) ^ np.uint32(0xEDB88320), _TABLE >> 1)
_BLANK = ord(" ")
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[ord("A") : ord("Z") + 1] += 32
_NORMAL[NOT_ALPHANUMERIC] = _BLANK


def crc32_of_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each ``data[start : start + length]``."""
    sums = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, firsts[1:])):
        if size > MATRIX_BYTES:  # words of thousands of bytes are few
            sums[rows] = [zlib.crc32(data[at : at + size]) for at in starts[rows].tolist()]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, size)[starts[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        if size % 2:
            # one byte is the upper half of two
            crc = _TABLE[((crc ^ matrix[:, 0]) & 0xFF) << 8] ^ (crc >> 8)
        for column in np.ascontiguousarray(matrix[:, size % 2 :]).view("<u2").T:
            crc = _TABLE[(crc ^ column) & 0xFFFF] ^ (crc >> 16)
        sums[rows] = crc ^ 0xFFFFFFFF
    return sums


def hashed_features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature, text after text; and each text's number of words and of features.

    Words are runs of ASCII letters and digits and of all other characters, with
    A-Z lower-cased; a null text has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    # a blank after each text, so that no word reaches into the next
    data = np.insert(_NORMAL[raw], ends[1:] - ends[0], _BLANK)
    text_ends = ends[1:] - ends[0] + np.arange(1, len(ends))
    inside = data != _BLANK
    after = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    until = np.searchsorted(after, text_ends)
    n_words = np.diff(until, prepend=0)
    # words with one blank after each: a run of words is one slice
    inside[after] = True
    data = data[inside]
    stops = np.flatnonzero(data == _BLANK)
    starts = np.append(0, stops[:-1] + 1)[: len(stops)]
    last = np.repeat(until, n_words) - 1

    found = np.full((len(stops), LONGEST_RUN), -1, np.int32)
    for at in range(0, len(stops), SLICE_WORDS):
        to = min(at + SLICE_WORDS, len(stops))
        reach = min(to + LONGEST_RUN - 1, len(stops))
        name = _names(data, starts[at:reach], stops[at:reach])
        ids = np.zeros(to - at, np.int64)
        places, firsts, ends = [], [], []
        for run in range(LONGEST_RUN):
            whole = np.flatnonzero(last[at:to] >= np.arange(at + run, to + run))
            ids[whole] = ids[whole] * (name.max() + 1) + name[whole + run]
            first, same = _distinct(ids[whole])
            places.append((at + whole, run, same + sum(map(len, firsts))))
            firsts.append(starts[at + whole[first]])
            ends.append(stops[at + whole[first] + run])
        begin = np.concatenate(firsts)
        buckets_of = (crc32_of_slices(data, begin, np.concatenate(ends) - begin) % buckets).astype(np.int32)
        for words, run, feature in places:
            found[words, run] = buckets_of[feature]
    known = found >= 0
    per_word = np.append(0, np.cumsum(known.sum(axis=1)))
    return found[known], n_words, per_word[until] - per_word[until - n_words]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value is found, and for each value the number of the distinct one."""
    order = np.argsort(values)
    new = np.diff(values[order], prepend=-1) != 0
    same = np.empty(len(values), np.int64)
    same[order] = np.cumsum(new) - 1
    return order[new], same


def _names(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    part = data[starts[0] : stops[-1] + 1]
    offsets = np.append(0, np.cumsum(stops - starts))
    letters = np.ascontiguousarray(part[part != _BLANK])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def feature_table(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``features`` (16-bit buckets, as binary) of each row, stored."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found, n_words, n_features = hashed_features(batch["text"], buckets)
            offsets = np.append(0, np.cumsum(2 * n_features)).astype(np.int64)
            stored = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(found.astype("<u2"))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), stored.cast(pa.binary())],
                names=["doc_id", "n_words", "n_features", "features"],
            )

    return written(texts.mapInArrow(hashed, "doc_id bigint, n_words bigint, n_features bigint, features binary"), "features")


def _per_row(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 16-bit numbers of a binary column, and the row of each."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] // 2
    numbers = np.frombuffer(column.buffers()[2] or b"", "<u2")[ends[0] : ends[-1]]
    return numbers, np.repeat(np.arange(len(column)), np.diff(ends))


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a ``feature_table`` fall into each bucket; each task sends one row per bucket at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_per_row(batch["features"])[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = features.select("features").mapInArrow(counted, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target; counts start at one."""
    source, target = source.astype(float), target.astype(float)
    ratio = (target + 1) * (source.sum() + len(source)) / ((source + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """1000 times a Gumbel variate, rounded down, that depends on seed and doc_id alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, least_words: int = 20, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` for each row of ``docs``; drawn rows have a rank.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns
    are ignored.  ``percent`` of the documents with at least ``least_words``
    words are drawn, highest score first, ties by smaller doc_id.  A null,
    empty or blank text has no features and weight 0.  Rows without a doc_id
    share their noise and come last among ties; repeated rows are drawn each by
    itself.  Very long texts count whole.  With an empty ``target`` all
    weights come from the documents alone; an empty ``docs`` gives an empty
    result.  At most 65,536 ``buckets``.
    """
    text = F.col("text").cast("string").alias("text")
    features = feature_table(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text), buckets)
    wanted = feature_table(target.select(F.lit(None).cast("bigint").alias("doc_id"), text), buckets)
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "features", 1 << 22):
            found, row = _per_row(batch["features"])
            weight = np.bincount(row, gain[found], len(batch)).astype(np.int64)  # whole numbers far below 2**53
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(weight)], names=[*kept, "weight"])

    kept = ["doc_id", "n_words", "n_features"]
    scored = features.mapInArrow(weighed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id"))).withColumn("short", F.col("n_words") < least_words)

    scored = written(scored, "scores")  # sorting looks at its input twice

    # numbered in order: place within the sorted partition, plus the rows of the partitions before it
    in_order = scored.orderBy("short", F.desc("score"), F.asc_nulls_last("doc_id")).withColumn("place", F.monotonically_increasing_id())
    in_order = written(in_order, "ordered_scores").withColumn("part", F.shiftright("place", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = in_order.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    drawn = in_order.where("not short").count() * percent // 100
    rank = F.col("place").bitwiseAND((1 << 33) - 1) + F.col("before") + 1
    # one row per partition is broadcast
    numbered = in_order.join(F.broadcast(before), "part").withColumn("number", rank)
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(F.col("number") <= drawn, F.col("number")).alias("rank"))
