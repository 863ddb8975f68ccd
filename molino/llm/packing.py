"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from molino.llm.patterns import fill
from molino.llm.tables import written
from molino.llm.words import by_size

CAPACITY = 1024
END_OF_TEXT = 2
#: A table of at most so many rows is broadcast (some 60 MB).
BROADCAST_ROWS = 1_000_000
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelTokenizer:
    """Encodes texts by the vocabulary of a byte-level BPE ``tokenizer.json`` file.

    The file is read once, where the object is made, and its vocabulary travels
    with it; special tokens that are written out in a text become their ids.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        content = json.loads(self.definition)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = {k: v for k, v in content["model"]["vocab"].items() if k not in self.special}
        self.ranks = {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items()}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in content["model"]["merges"]]
        order = [vocabulary[token] for token in merged]
        if order != sorted(order):
            raise ValueError(f"{path}: token ids don't follow the order of the merges")
        self.name = f"molino-{zlib.crc32(repr(sorted(self.ranks.items())).encode()):08x}"

    def encoding(self) -> tiktoken.Encoding:
        """The ready encoder, made once per Python process."""
        known = tiktoken.registry.ENCODINGS
        if self.name not in known:
            known[self.name] = tiktoken.Encoding(self.name, pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens=self.special)
        return known[self.name]

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``."""
        try:
            return self.encoding().encode_to_numpy(text, allowed_special="all")
        except ValueError:  # over about a million blanks in a row; the slower library has no such limit
            return np.array(Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: ByteLevelTokenizer, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (and ``ids``) of each document's token ids, ``part``, ``number``.

    An end-of-text id follows each text; a null text counts as empty.  Only
    documents of more than ``capacity`` ids are cut: into pieces of
    ``capacity`` ids, of which the first may be shorter.  ``number`` counts
    the pieces of equal length that one task cuts, and ``part`` names the task.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        cut = [0] * (capacity + 1)  # so far, by length
        for batch in by_size(batches):
            owner, number, starts, lengths, sums, texts, places = [], [], [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                ids = np.append(tokenizer.encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(i)
                    number.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(ids[a:b].tobytes()))
                    places.append(cut[b - a])
                    cut[b - a] += 1
                    if with_ids:
                        texts.append(ids[a:b].astype(np.int32))
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(owner, pa.int64())),
                "piece": pa.array(number, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(texts, pa.list_(pa.int32()))
            columns |= {"part": pa.array([part] * len(owner), pa.int32()), "number": pa.array(places, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids + ", part int, number bigint"
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pieces, schema)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as possible.

    The driver sees how many pieces there are of each length (``capacity``
    numbers at most) and plans the sequences from that.  Pieces of a length were
    numbered where they were cut; with the number of those in earlier parts
    added, each takes the place that the plan has for its number.  The pieces
    themselves stay where they are, unless parts and lengths are so many that
    those numbers can't be broadcast.  ``pieces`` is a stored ``token_pieces``.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = fill(counts, capacity)

    # places in order of length: runs of sequences that hold the length at the same offset
    runs, first = [], 0
    for n, lengths in plan:
        at = 0
        for length in lengths:
            runs.append((length, n, first, at))
            at += length
        first += n
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    begins = np.concatenate([[0], np.cumsum(runs[:, 1])])[:-1] if len(runs) else runs[:, 1]
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = pieces.groupBy("part", "length").count().select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ahead"))
    ahead = written(ahead, "pieces_ahead")
    few = ahead.count() <= BROADCAST_ROWS
    numbered = pieces.join(F.broadcast(ahead) if few else ahead, ["part", "length"]).withColumn("number", F.col("number") + F.col("ahead"))
    kept = [c for c in pieces.columns if c not in ("part", "number")]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = before[batch["length"].to_numpy()] + batch["number"].to_numpy()
            run = np.searchsorted(begins, slot, "right") - 1
            columns = {name: batch[name] for name in kept}
            columns["sequence_id"] = pa.array(runs[run, 2] + slot - begins[run])
            columns["offset"] = pa.array(runs[run, 3])
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*kept).schema)
    return numbered.select(*kept, "number").mapInArrow(places, schema + ", sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``): one row per piece, see ``token_pieces`` and ``packed``.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.  Each row of ``docs`` is packed, repeated ones and
    ones without a doc_id too.  Very long texts, and very long runs of blanks
    in them, are encoded whole.  An empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(written(token_pieces(docs, ByteLevelTokenizer(path), capacity, with_ids), "token_pieces"), capacity)


def in_sequence(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their ``ids``, those of a sequence next to each other in order.

    On their way the ids of a piece take two bytes each, unless one is too
    large for that, so only half as much is shuffled.
    """
    columns, schema = pieces.columns, pieces.schema

    def recoded(code: Callable[[pa.RecordBatch], pa.Array]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        return lambda batches: (pa.RecordBatch.from_pydict({c: code(b) if c == "ids" else b[c] for c in columns}) for b in batches)

    def short(batch: pa.RecordBatch) -> pa.Array:
        ids = [x.values.to_numpy() for x in batch["ids"]]
        return pa.array([x.astype("<u2" if x.max() < 1 << 16 else "<u4").tobytes() for x in ids], pa.binary())

    def whole(batch: pa.RecordBatch) -> pa.Array:
        kinds = ["<u2" if 2 * n == size else "<u4" for n, size in zip(batch["length"].to_pylist(), pa.compute.binary_length(batch["ids"]).to_pylist())]
        return pa.array([np.frombuffer(x.as_buffer(), kind).astype(np.int32) for x, kind in zip(batch["ids"], kinds)], pa.list_(pa.int32()))

    packed_ids = pieces.withColumn("ids", F.lit(b"")).schema
    dealt = pieces.mapInArrow(recoded(short), packed_ids).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return dealt.mapInArrow(recoded(whole), schema)
