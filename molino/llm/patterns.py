"""Fitting length patterns to a histogram, to fill sequences of fixed capacity.

Everything here works on the number of pieces of each length, never on the
pieces, so its cost depends on the capacity alone.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 400
#: Parts of the fitted repeats that are tried.
SHARES = (1.0, 0.8, 0.5, 0.2)


def few_piece_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Every way to fill ``capacity`` exactly with two or three of the ``present`` lengths.

    One row per pattern, lengths falling, zero where there is no third piece.
    """
    known = np.zeros(capacity + 1, bool)
    known[present] = True
    known[0] = True
    rows = []
    for first in present[present * 3 >= capacity]:
        second = np.arange(-(-(capacity - first) // 2), min(first, capacity - first) + 1)
        third = capacity - first - second
        ok = known[second] & known[third] & (second > 0)
        rows.append(np.column_stack([np.full(ok.sum(), first), second[ok], third[ok]]))
    return np.concatenate(rows) if rows else np.zeros((0, 3), np.int64)


def non_negative_fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 of the patterns whose pieces come closest to ``counts`` in least squares.

    All quantities are non-negative, so multiplicative steps keep x
    non-negative and never raise the error.
    """
    size = len(counts)

    def used(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(column, repeats, size) for column in patterns.T)
        total[0] = 0
        return total

    wanted = counts.astype(float)
    wanted[0] = 0
    pull = wanted[patterns].sum(axis=1)
    repeats = np.full(len(patterns), wanted.sum() / max(1, 3 * len(patterns)))
    for _ in range(ROUNDS):
        repeats *= pull / np.maximum(used(repeats)[patterns].sum(axis=1), 1e-12)
    return repeats


def fill(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences that hold exactly the pieces of ``counts``: (how many alike, lengths in each).

    ``counts[n]`` is the number of pieces of length n, 1 <= n <= capacity.
    Rounded repeats of the fitted patterns come first; what is left over goes,
    longest first, where it leaves the least room.  Patterns use up short
    pieces that the left-overs may need, so several shares of the repeats are
    tried and the plan with the fewest sequences is taken.
    """
    counts = np.asarray(counts, np.int64)
    part = counts.copy()
    part[capacity] = 0
    patterns = few_piece_patterns(np.flatnonzero(part), capacity)
    repeats = non_negative_fit(patterns, part) if len(patterns) else np.zeros(0)
    least = int((part * np.arange(capacity + 1)).sum()) / capacity
    plans = []
    for share in SHARES:
        plan = _filled(part, capacity, patterns, np.rint(repeats * share).astype(np.int64))
        plans.append((sum(n for n, _ in plan), plan))
        if plans[-1][0] <= 1.001 * least:
            break
    whole = [(int(counts[capacity]), [capacity])] if counts[capacity] else []
    return whole + min(plans, key=lambda x: x[0])[1]


def _filled(counts: np.ndarray, capacity: int, patterns: np.ndarray, repeats: np.ndarray) -> list[tuple[int, list[int]]]:
    left = counts.copy()
    done: list[tuple[int, list[int]]] = []
    for i in np.argsort(-repeats, kind="stable")[: int((repeats > 0).sum())]:
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        n = int(min(repeats[i], (left[lengths] // times).min()))
        if n:
            left[lengths] -= n * times
            done.append((n, patterns[i][patterns[i] > 0].tolist()))

    room: list[list[tuple[int, list[int]]]] = [[] for _ in range(capacity + 1)]  # by free space
    for length in np.flatnonzero(left)[::-1].tolist():
        rest, space = int(left[length]), length
        while rest and space <= capacity:
            if not room[space]:
                space += 1
                continue
            n, lengths = room[space].pop()
            times = min(space // length, -(-rest // n))  # how often each of these n sequences takes the length
            alike = min(n, rest // times)
            if alike < n:
                room[space].append((n - alike, lengths))
            room[space - times * length].append((alike, lengths + [length] * times))
            rest -= alike * times
        each = capacity // length
        if rest >= each:
            room[capacity - each * length].append((rest // each, [length] * each))
        if rest % each:
            room[capacity - rest % each * length].append((1, [length] * (rest % each)))
    return done + [x for same in room for x in same]
