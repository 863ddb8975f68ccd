"""Changes in word use against all possible cuts, planted ones included."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from molino.operators.usage import usage_changes


def test_planted_changes(spark):
    """Counts made up for the test: steady words, one that comes up, one that vanishes and one of two days only."""
    draw = np.random.default_rng(1)
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(i) for i in range(40)]
    use = {f"steady{i}": draw.poisson(20, 40) for i in range(80)}
    use |= {"new": np.where(np.arange(40) < 25, 0, 9), "gone": np.where(np.arange(40) < 12, 30, 3), "rare": np.eye(40, dtype=int)[7] * 2}
    rows = [(day, word, int(n)) for word, counts in use.items() for day, n in zip(days, counts, strict=True) if n]
    found = {r.word: r for r in usage_changes(spark.createDataFrame([*rows, (None, "new", 900)], "day date, word string, count bigint")).collect()}
    assert {word: row.changed_on for word, row in found.items()} == {"new": days[25], "gone": days[12]}

    words = sum(use.values())
    for word, row in found.items():
        gains = []
        for at in range(1, 40):
            parts = [(use[word][:at].sum(), words[:at].sum()), (use[word][at:].sum(), words[at:].sum())]
            gains.append(2 * sum(k * math.log(k / (use[word].sum() * n / words.sum())) for k, n in parts if k))
        assert row.gain == pytest.approx(max(gains)) and row.changed_on == days[1 + int(np.argmax(gains))]
    assert (found["new"].count_before, found["new"].count_after) == (0, 135)
