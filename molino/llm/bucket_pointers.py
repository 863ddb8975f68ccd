"""Sorting the positions of a text by bucket-pointer refinement.

All positions are first sorted into buckets by the eight bytes that follow.  A
position's pointer is the place where its bucket begins.  Buckets are then
refined by sorting their members on the pointers at later offsets; as those
pointers already stand for as many bytes as have been compared, each round
triples the depth.  Refinement stops at the width that matters.
"""

from __future__ import annotations

import numpy as np

GRAM = 8
#: Three pointers are sorted as one 64-bit number.
MOST_BYTES = (1 << 21) - 1


def bucket_pointers(data: np.ndarray, width: int) -> np.ndarray:
    """A number per position of ``data``, equal where the next ``width`` bytes are.

    Only positions with ``width`` bytes after them have a meaningful number.
    ``width`` is at least ``GRAM``, and ``data`` at most ``MOST_BYTES`` long.
    """
    size = len(data)
    if size > MOST_BYTES:
        raise ValueError(f"{size} bytes are too many to sort at once")
    padded = np.append(data, np.zeros(GRAM, np.uint8))
    grams = np.ndarray(size, ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(grams)
    slots = np.arange(size)
    pointer = np.zeros(size, np.int64)
    begins = _begins(grams[order])
    pointer[order] = slots[begins]
    depth = GRAM
    while depth < width:
        first = begins == slots
        alone = first & np.append(first[1:], True)
        shared = np.flatnonzero(~alone)
        if not len(shared):
            break
        members = order[shared]
        later = [min(depth, width - depth), min(2 * depth, width - depth)]
        key = pointer[members]
        for offset in later:
            key = key * size + pointer[np.minimum(members + offset, size - 1)]
        again = np.argsort(key)
        order[shared] = members[again]
        begins[shared] = shared[_begins(key[again])]
        pointer[order[shared]] = begins[shared]
        depth = min(3 * depth, width)
    return pointer


def _begins(values: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values``, the first place that has the same value."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
