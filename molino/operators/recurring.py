"""The longest word sequences that keep recurring in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.sources.storage import new_work_dir

#: Odd multipliers that mix the two halves of a sequence's 128-bit key.
_MIX = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
#: Ends a word within a stored piece: the unit separator, which no word holds.
_WORD_END = "\x1f"
#: Sequences of a block, whose equal ones are counted before they are sent on, and of a part, which are counted together.
BLOCK_PLACES, PART_PLACES = 1 << 17, 1 << 20

_OUTCOME = "kind string, words string, n_words int, amount bigint, name bigint, other_name bigint"


def longest_recurring(words: DataFrame, least_count: int = 5, least_words: int = 3) -> DataFrame:
    """``phrase``, ``n_words``, ``count`` of recurring sequences that are in no longer recurring one.

    ``words`` has a column of that name with the words of each line; null and
    short lines add nothing.  A sequence recurs if it begins at ``least_count``
    places or more, overlapping ones included.

    Sequences are counted by length, twice as many lengths each round.  Between
    rounds lines are cut where no sequence of the last length recurs, and equal
    pieces become one with a weight, so that little is left for long sequences
    and a line costs about the same however often it is copied.  A sequence is in a
    longer one exactly if a recurring one without its first or last word is it.

    Pieces are taken in blocks.  A block sends 64 bits of each different
    sequence to the part that the other half of the key names, and gets back
    those that recur, so that no row is needed for each place.
    """
    pieces = words.where(F.size("words") >= least_words).select(F.array_join("words", _WORD_END).alias("words"), F.lit(1).cast("bigint").alias("weight"))
    shortest = longest = least_words
    rounds = []
    while True:
        blocks = _in_blocks(pieces, longest - shortest + 1)
        n_words = blocks.agg(F.sum("n_words")).first()[0]
        if not n_words:
            break
        parts = n_words * (longest - shortest + 1) // PART_PLACES + 1
        again = _recurring(_sequences(blocks, shortest, longest, parts), least_count)
        outcome = _stored(_outcome(blocks, again, shortest, longest, least_words), "recurring_sequences")
        rounds.append(outcome.where("kind <> 'rest'"))
        pieces = outcome.where("kind = 'rest'").groupBy("words").agg(F.sum("amount").alias("weight"))
        shortest, longest = longest + 1, 2 * longest + 1
    if not rounds:
        return words.sparkSession.createDataFrame([], "phrase string, n_words int, count bigint")
    found = reduce(DataFrame.unionAll, rounds)
    within = found.where("kind = 'within'").select("name", "other_name")
    chosen = found.where("kind = 'phrase'").join(within, ["name", "other_name"], "left_anti")
    return chosen.select(F.translate("words", _WORD_END, " ").alias("phrase"), "n_words", F.col("amount").alias("count"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps see the same rows in the same blocks."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _in_blocks(pieces: DataFrame, lengths: int) -> DataFrame:
    """Store ``pieces`` with their ``n_words`` and a ``block``; one has about ``BLOCK_PLACES`` sequences of so many lengths."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            n_words = pc.add(pc.count_substring(batch["words"], _WORD_END), 1).cast(pa.int64())
            before = seen + np.cumsum(n_words.to_numpy()) - n_words.to_numpy()
            seen += pc.sum(n_words).as_py() or 0
            block = pa.array(first + before * lengths // BLOCK_PLACES)
            yield pa.RecordBatch.from_arrays([block, batch["words"], batch["weight"], n_words], names=["block", "words", "weight", "n_words"])

    return _stored(pieces.mapInArrow(numbered, "block bigint, words string, weight bigint, n_words bigint"), "pieces_in_blocks")


def _sequences(blocks: DataFrame, shortest: int, longest: int, parts: int) -> DataFrame:
    """For each ``part`` and ``block``: the different ``names`` of sequences there and how often each occurs (``counts``)."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, pieces in _block_by_block(batches):
            _, codes, sizes = _unpacked(pieces["words"])
            weight = np.repeat(pieces["weight"].to_numpy(), sizes)
            for length, at, keys, _, _ in _grown(codes, np.repeat(np.cumsum(sizes), sizes), longest):
                if length >= shortest and len(at):
                    yield _by_part(block, keys, weight[at], parts)

    return blocks.select("block", "words", "weight").mapInArrow(listed, "part bigint, block bigint, names array<bigint>, counts array<bigint>")


def _block_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each block with its rows; one that spans two batches comes twice."""
    for batch in batches:
        block = batch["block"].to_numpy()
        begins = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
        for a, b in zip(begins, [*begins[1:], len(block)]):
            yield block[a], batch.slice(a, b - a)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of a block as one compressed value, which takes half the room of their rows in a shuffle."""
    for block, pieces in _block_by_block(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pieces.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(pieces)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "pieces"])


def _by_part(block: int, keys: np.ndarray, weight: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each part with the different sequences that fall to it."""
    name, part = keys[0].view(np.int64), (keys[1] % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((name, part))
    name, part = name[order], part[order]
    first = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (part[1:] != part[:-1])))
    counts, name, part = np.add.reduceat(weight[order], first), name[first], part[first]
    begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    offsets = pa.array(np.append(begins, len(part)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (name, counts)]
    return pa.RecordBatch.from_arrays([pa.array(part[begins]), pa.array(np.full(len(begins), block)), *lists], names=["part", "block", "names", "counts"])


def _recurring(sequences: DataFrame, least_count: int) -> DataFrame:
    """The recurring ones of each block; one block is told how often a sequence occurs in all, the others get 0."""

    def counted(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        names, counts = (part[c].combine_chunks().flatten().to_numpy() for c in ("names", "counts"))
        sizes = pc.list_value_length(part["names"]).to_numpy()
        _, first, kind = np.unique(names, return_index=True, return_inverse=True)
        total = np.zeros(len(first), np.int64)
        np.add.at(total, kind, counts)
        again = total[kind] >= least_count
        told = np.zeros(len(names), np.int64)
        told[first] = total
        offsets = pa.array(np.append(0, np.cumsum(again))[np.append(0, np.cumsum(sizes))].astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values[again])) for values in (names, told)]
        found = pa.table([part["block"], *lists], names=["block", "names", "counts"])
        return found.filter(pc.greater(pc.list_value_length(found["names"]), 0))

    return sequences.groupBy("part").applyInArrow(counted, "block bigint, names array<bigint>, counts array<bigint>")


def _outcome(blocks: DataFrame, again: DataFrame, shortest: int, longest: int, least_words: int) -> DataFrame:
    """What a round finds, by ``kind``.

    * ``phrase``: a recurring sequence, once, with its count; left out if a longer one of this round is seen to hold it,
    * ``within``: the key of a sequence that is in a recurring one with a word more,
    * ``rest``: the longest stretches, with their weight, in which a sequence of ``longest`` words recurs wherever it fits.
    """

    def sorted_out(packed: pa.Table, known: pa.Table) -> pa.Table:
        rows = [_schema().empty_table()]
        if len(packed) and len(known):
            pieces = pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed["pieces"]])
            text, codes, sizes = _unpacked(pieces["words"].combine_chunks())
            text = text.to_pylist()
            names, of = np.unique(known["names"].combine_chunks().flatten().to_numpy(), return_inverse=True)
            totals = np.zeros(len(names), np.int64)
            np.maximum.at(totals, of, known["counts"].combine_chunks().flatten().to_numpy())
            phrases = None
            for length, at, keys, head, tail in _grown(codes, np.repeat(np.cumsum(sizes), sizes), longest):
                if length < shortest:
                    continue
                kind = np.minimum(np.searchsorted(names, keys[0].view(np.int64)), len(names) - 1)
                recurs = names[kind] == keys[0].view(np.int64)
                places = at[recurs]
                if phrases:
                    rows.append(_phrases(text, *phrases, longer=places))
                told = np.flatnonzero(recurs & (totals[kind] > 0))
                told = told[np.unique(kind[told], return_index=True)[1]]
                phrases = length, at[told], totals[kind[told]], keys[:, told]
                if length > least_words:
                    rows.append(_table("within", keys=np.concatenate([head[:, told], tail[:, told]], axis=1)))
            rows.append(_phrases(text, *phrases, longer=places[:0]))
            first, last = places[np.diff(places, prepend=-2) != 1], places[np.diff(places, append=-2) != 1]
            first, last = first[last > first], last[last > first]  # others hold no longer sequence
            weight = np.repeat(pieces["weight"].to_numpy(), sizes)[first]
            rows.append(_table("rest", [_WORD_END.join(text[a : b + longest]) for a, b in zip(first.tolist(), last.tolist())], amount=weight))
        return pa.concat_tables(rows)

    packed = blocks.select("block", "words", "weight").mapInArrow(_packed, "block bigint, pieces binary")
    return packed.groupBy("block").cogroup(again.groupBy("block")).applyInArrow(sorted_out, _OUTCOME)


def _schema() -> pa.Schema:
    return pa.schema([("kind", pa.string()), ("words", pa.string()), ("n_words", pa.int32()), ("amount", pa.int64()), ("name", pa.int64()), ("other_name", pa.int64())])


def _table(kind: str, words: list[str] | None = None, n_words: int | None = None, amount: np.ndarray | None = None, keys: np.ndarray | None = None) -> pa.Table:
    """Rows of one kind, with null for what they lack."""
    n = len(words) if words is not None else keys.shape[1]
    halves = [None] * 2 if keys is None else np.ascontiguousarray(keys).view(np.int64)
    columns = [[kind] * n, words, None if n_words is None else [n_words] * n, amount, *halves]
    return pa.table([pa.nulls(n, f.type) if c is None else pa.array(c, f.type) for c, f in zip(columns, _schema())], schema=_schema())


def _phrases(text: list[str], length: int, at: np.ndarray, counts: np.ndarray, keys: np.ndarray, longer: np.ndarray) -> pa.Table:
    """Sequences of ``length`` words at ``at``, without those in a recurring one with a word more at one of the places ``longer``."""
    alone = ~(np.isin(at, longer) | np.isin(at - 1, longer))
    words = [_WORD_END.join(text[i : i + length]) for i in at[alone].tolist()]
    return _table("phrase", words, length, counts[alone], keys[:, alone])


def _unpacked(pieces: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some pieces, their 128-bit codes in two rows, and the number of words of each piece."""
    split = pc.split_pattern(pieces, _WORD_END)
    words = split.flatten()
    different = words.dictionary_encode()
    digests = b"".join(blake2b(word, digest_size=16).digest() for word in different.dictionary.cast(pa.binary()).to_pylist())
    codes = np.frombuffer(digests, np.uint64).reshape(-1, 2).T[:, different.indices.to_numpy()]
    return words, codes, pc.list_value_length(split).to_numpy()


def _grown(codes: np.ndarray, ends: np.ndarray, longest: int) -> Iterator[tuple]:
    """For each length from 2: the places where such a sequence fits before the end, its key, and those of its head and tail."""
    keys, at = codes.copy(), np.arange(codes.shape[1])
    for length in range(2, longest + 1):
        at = at[at + length <= ends[at]]
        head, tail = keys[:, at], keys[:, at + 1]
        keys[:, at] = (head ^ (head >> np.uint64(29))) * _MIX + codes[:, at + length - 1]
        yield length, at, keys[:, at], head, tail
