"""Removing passages that occur more than once anywhere in the documents.

A window is a run of ``WIDTH`` bytes.  Equal windows hold the same smallest
fingerprint of a shorter run, the anchor, so documents are cut into segments of
neighbouring windows with one anchor, and only segments with equal anchors can
share a window.  Counting finds segments that occur again as a whole, and
anchors that occur once; what is left, mostly the edges of repeated passages,
is sorted by bucket-pointer refinement, group by group of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.llm.bucket_pointers import bucket_pointers
from molino.llm.tables import written
from molino.llm.words import by_size, mix

WIDTH = 400
#: Bytes that an anchor covers: 8 times a power of two.
ANCHOR = 128
#: Windows that are cut into segments at a time, and at most so many in a segment.
SLICE_WINDOWS, SEGMENT_WINDOWS = 1 << 17, 1 << 13
#: Bytes sorted in one go; segments of an anchor with more are compared by fingerprints of their windows.
GROUP_BYTES = 1 << 20
#: Content with over one in so many of all rows is frequent; there are fewer kinds of it than this.
SHARES = 1000

_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def run_fingerprints(data: np.ndarray, size: int, factor: np.uint64 = _FACTORS[0]) -> np.ndarray:
    """A 64-bit fingerprint of the ``size`` bytes from each position on, built from those of shorter runs."""
    names = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)) * factor
    covered = 8
    while covered < size:
        step = min(covered, size - covered)
        names ^= names >> np.uint64(29)
        names = names[:-step] * factor + names[step:]
        covered += step
    return mix(names)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    n = len(values) - size + 1
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[size - 1 : size - 1 + n])


def _bytes(text: pa.Scalar) -> np.ndarray:
    buffer = text.as_buffer()
    return np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)


def _segments(data: np.ndarray, width: int) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """Start, windows, anchor, content and whether the anchor occurs twice, of each segment of a document."""
    for at in range(0, len(data) - width + 1, SLICE_WINDOWS):
        part = data[at : at + SLICE_WINDOWS + width - 1]
        prints = run_fingerprints(part, ANCHOR)
        reach = width - ANCHOR + 1
        lowest = sliding_minimum(prints, reach)
        cuts = np.union1d(np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, np.arange(0, len(lowest), SEGMENT_WINDOWS))
        anchors = lowest[cuts].view(np.int64).tolist()
        cuts = [*cuts.tolist(), len(lowest)]
        raw = memoryview(np.ascontiguousarray(part))
        for a, b, anchor in zip(cuts, cuts[1:], anchors):
            twice = np.count_nonzero(prints[a : b + reach - 1] == lowest[a]) > 1
            yield at + a, b - a, anchor, xxhash.xxh3_128_digest(raw[a : b + width - 1]), twice


def _occurring_again(rows: DataFrame, counts: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` whose ``keys`` are in ``counts`` (``keys``, ``n``).

    Frequent keys are fewer than ``SHARES`` and are broadcast, so that no task
    gets all rows of one of them; only the others are shuffled.
    """
    often = F.col("n") > max(1, total // SHARES)
    frequent = counts.where(often).select(*keys, F.lit(True).alias("frequent"))
    marked = rows.join(F.broadcast(frequent), keys, "left")
    rare = marked.where("frequent is null").join(counts.where(~often), keys, "left_semi")
    return marked.where("frequent").unionByName(rare).drop("frequent")


def _whole_segments(segments: DataFrame, contents: DataFrame) -> DataFrame:
    again = contents.where("n > 1").select("anchor", "content", "n")
    return _occurring_again(segments, again, ["anchor", "content"], segments.count())


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans``, ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    A byte of the UTF-8 text is removed if a run of ``width`` bytes that covers
    it also starts anywhere else, in the same document or another, overlapping
    runs included.  ``spans`` holds start and end of each removed stretch and
    ``kept`` the bytes that remain, which may end within a character.  All runs
    are judged on the texts as given, so every copy of a passage goes.  A null
    text counts as empty, texts under ``width`` bytes are kept whole, repeated
    rows remove each other, very long texts are worked through in slices, and
    other columns are ignored.  An empty table gives an empty result.
    ``width`` is at least ``ANCHOR``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # the hash names the row in stored tables, together with the id
    docs = docs.withColumns({"id": F.coalesce("doc_id", F.lit(0)), "hash": F.xxhash64("text", "doc_id")})
    row = ["id", "hash"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = [(i, *s) for i, text in enumerate(batch["text"]) for s in _segments(_bytes(text), width)]
            owner, *columns = zip(*found) if found else [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
            columns = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c].take(owner) for c in row), *columns], names=[*row, "at", "windows", "anchor", "content", "twice"])

    schema = "id bigint, hash bigint, at bigint, windows bigint, anchor bigint, content binary, twice boolean"
    segments = written(docs.where(F.octet_length("text") >= width).select(*row, "text").mapInArrow(cut, schema), "segments")
    whole = lambda contents: _whole_segments(segments, contents)

    # one segment stands for all of equal content
    place = F.monotonically_increasing_id()
    first = [F.min_by(c, "place").alias(c) for c in (*row, "at", "windows")]
    contents = segments.withColumn("place", place).groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"), *first)
    contents = written(contents, "segment_contents")
    size = F.sum(F.col("windows") + width - 1)
    open_anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("fewest"), F.max("twice").alias("twice"), size.alias("bytes"))
    open_anchors = open_anchors.where("fewest = 1 and (kinds > 1 or twice)").select("anchor", (F.col("bytes") > GROUP_BYTES).alias("large"))
    unsure = contents.drop("twice").join(open_anchors, "anchor")
    pieces = written(_with_text(docs, unsure, row, width), "unsure_segments")

    spans = (
        whole(contents).select(*row, F.col("at").alias("start"), (F.col("at") + F.col("windows") + width - 1).alias("end"))
        .unionByName(_sorted_groups(pieces.where("not large"), width))
        .unionByName(_large_groups(pieces.where("large"), width))
    )
    removed = spans.groupBy(*row).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(removed, row, "left").select("doc_id", "text", "spans").mapInArrow(_remaining, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")


def _with_text(docs: DataFrame, unsure: DataFrame, row: list[str], width: int) -> DataFrame:
    """The ``unsure`` segments with their ``bytes``."""
    wanted = ["at", "windows", "anchor", "n", "large"]
    lists = unsure.groupBy(*row).agg(F.collect_list(F.struct(*wanted)).alias("wanted"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            owner = pa.compute.list_parent_indices(batch["wanted"])
            flat = batch["wanted"].flatten()
            columns = {name: flat.field(name) for name in wanted}
            at, end = columns["at"].to_numpy(), columns["at"].to_numpy() + columns["windows"].to_numpy() + width - 1
            data = [_bytes(text) for text in batch["text"]]
            cut = [data[i][a:b].tobytes() for i, a, b in zip(owner.to_pylist(), at.tolist(), end.tolist())]
            yield pa.RecordBatch.from_pydict({c: batch[c].take(owner) for c in row} | columns | {"bytes": pa.array(cut, pa.binary())})

    schema = "id bigint, hash bigint, at bigint, windows bigint, anchor bigint, n bigint, large boolean, bytes binary"
    return docs.select(*row, "text").join(lists, row).mapInArrow(texts, schema)


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _sorted_groups(pieces: DataFrame, width: int) -> DataFrame:
    """Stretches of repeated windows in segments that occur once, anchors dealt to parts of about ``GROUP_BYTES``."""
    total = pieces.agg(F.sum(F.length("bytes"))).first()[0] or 0
    parts = total // GROUP_BYTES + 1

    def repeated(group: pa.Table) -> pa.Table:
        group = group.sort_by("anchor").combine_chunks()
        sizes = pa.compute.binary_length(group["bytes"]).to_numpy().astype(np.int64)
        anchors = group["anchor"].to_numpy()
        found = []
        begins = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors))
        ends = np.append(0, np.cumsum(sizes))
        a = 0
        while a < len(begins) - 1:  # as many whole anchors as are sorted in one go
            b = max(a + 1, int(np.searchsorted(ends[begins], ends[begins[a]] + GROUP_BYTES, "right")) - 1)
            rows = group.slice(begins[a], begins[b] - begins[a])
            found.append(_repeated_windows(rows, sizes[begins[a] : begins[b]], width))
            a = b
        return pa.concat_tables(found)

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts)))
    return dealt.groupBy("part").applyInArrow(repeated, "id bigint, hash bigint, start bigint, end bigint")


def _repeated_windows(rows: pa.Table, sizes: np.ndarray, width: int) -> pa.Table:
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    begins = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(begins, sizes)
    windows = np.flatnonzero(place <= np.repeat(sizes, sizes) - width)  # windows that end within their segment
    pointer = bucket_pointers(data, width)[windows]
    again = np.zeros(len(data) + 1, bool)
    again[windows] = np.bincount(pointer)[pointer] > 1
    # a segment ends with width - 1 places where no window begins, so stretches never cross
    first, last = _runs(again)
    owner = np.searchsorted(begins, first, "right") - 1
    once = rows["n"].to_numpy()[owner] == 1
    first, last, owner = first[once], last[once], owner[once]
    shift = rows["at"].to_numpy()[owner] - begins[owner]
    owner = pa.array(owner)
    return pa.table({"id": rows["id"].take(owner), "hash": rows["hash"].take(owner), "start": first + shift, "end": last + shift + width - 1})


def _large_groups(pieces: DataFrame, width: int) -> DataFrame:
    """The same for anchors with very many different segments: each window is counted by its fingerprint.

    So no task needs to hold all segments of an anchor.
    """
    names = ["anchor", "name", "other_name"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "bytes", 1 << 18):
            data = [_bytes(x) for x in batch["bytes"]]
            prints = [np.concatenate([run_fingerprints(x, width, factor) for x in data]).view(np.int64) for factor in _FACTORS]
            sizes = np.array([len(x) - width + 1 for x in data])
            owner = pa.array(np.repeat(np.arange(len(data)), sizes))
            start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + batch["at"].take(owner).to_numpy()
            columns = {c: batch[c].take(owner) for c in ("id", "hash", "anchor")}
            yield pa.RecordBatch.from_pydict(columns | {"name": prints[0], "other_name": prints[1], "start": start})

    found = written(pieces.mapInArrow(windows, "id bigint, hash bigint, anchor bigint, name bigint, other_name bigint, start bigint"), "windows")
    counts = written(found.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated_windows")
    again = _occurring_again(found, counts, names, found.count())
    return again.select("id", "hash", "start", (F.col("start") + width).alias("end"))


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in by_size(batches):
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = _bytes(text)
            change = np.zeros(len(data) + 1, np.int32)
            if spans.is_valid:
                np.add.at(change, spans.values.field("start").to_numpy(), 1)
                np.add.at(change, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            sizes.append(len(data))
            removed.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _runs(gone)))])
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
