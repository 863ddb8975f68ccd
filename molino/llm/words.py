"""Vectorised hashing of the words of whole Arrow text columns.

Words are maximal runs of non-separator bytes of the UTF-8 text, with A-Z
lower-cased.  Texts are worked through in slices of bounded size, so memory
does not depend on how long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BYTES = np.arange(256)
#: Space, tab, LF, VT, FF, CR.
BLANKS = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = (_BYTES < 0x80) & ~np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with about ``size`` bytes in ``column``; one longer text is a part of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, to - at)
            at = to


class WordHasher:
    """Hashes words as polynomials over a random value per byte (64 bits).

    ``separators`` marks the 256 byte values that end a word.  Equal words
    always get equal hashes, in every process.
    """

    def __init__(self, separators: np.ndarray = BLANKS) -> None:
        self.separators = separators
        values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        values[separators] = 0
        self.values = values

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """One array of word hashes per text, in order; null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not len(texts):
            return
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
            offsets = ends[first : last + 1] - ends[first]
            starts, hashes = self._words(data[ends[first] : ends[last]], offsets[:-1])
            cuts = np.searchsorted(starts, offsets)
            for i in range(last - first):
                yield hashes[cuts[i] : cuts[i + 1]]
            first = last

    def word(self, word: str) -> int:
        """The hash of one word."""
        return int(next(self.documents(pa.array([word])))[0])

    def _words(self, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each word; ``texts``: where texts begin, which also begins a word."""
        inside = ~self.separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        texts = texts[texts < len(data)]
        begins[texts] = inside[texts]
        starts = np.flatnonzero(begins)
        hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):  # slices end between words, so that a long text needs no more memory
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES)))
            end = starts[to] if to < len(starts) else len(data)
            own = starts[at:to] - starts[at]
            lengths = np.diff(own, append=end - starts[at])
            place = np.arange(end - starts[at]) - np.repeat(own, lengths)
            powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER))
            hashes[at:to] = np.add.reduceat(self.values[data[starts[at] : end]] * powers[place], own)
            at = to
        return starts, mix(hashes)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    total = np.full(runs, min(len(words), size), np.uint64)
    for i in range(min(size, len(words))):
        total = total * _MULTIPLIER + words[i : i + runs]
        total ^= total >> np.uint64(29)
    return np.unique(mix(total))
