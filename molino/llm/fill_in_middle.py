"""Fill-in-the-middle: documents rearranged so that a model learns to fill gaps.

A document is cut between lines into prefix, middle and suffix, and the middle
is moved to the end.  Cuts are drawn as numbers of lines; an indexable skip
list over the lines turns such a number into the place in the text.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molino.llm.words import by_size

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: So many links of a lane are passed by one link of the lane above.
STRIDE = 16


class LineSkipList:
    """The lines of a text, found by rank.

    Each lane is a list of links, and each link knows its widths: how many
    lines and how many code points it passes.  The lowest lane has a link per
    line; every lane above passes ``STRIDE`` links at once.
    """

    def __init__(self, text: str) -> None:
        points = [len(line) + 1 for line in text.split("\n")]
        points[-1] -= 1  # no line end after the last piece
        if not points[-1]:
            points.pop()
        self.lines = len(points)
        self.lanes = [([1] * len(points), points)]
        while len(self.lanes[-1][0]) > STRIDE:
            self.lanes.append(tuple([sum(lane[i : i + STRIDE]) for i in range(0, len(lane), STRIDE)] for lane in self.lanes[-1]))

    def code_points(self, lines: int) -> int:
        """How many code points the first ``lines`` lines have."""
        link = passed = total = 0
        for units, points in reversed(self.lanes):
            link *= STRIDE
            while link < len(units) and passed + units[link] <= lines:
                passed += units[link]
                total += points[link]
                link += 1
        return total


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``, ``output`` for each row of ``docs``.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of
    those with the suffix in front (form ``spm``, else ``psm``).  The draws
    depend on ``seed`` and doc_id alone, so reruns agree.  Form ``plain`` leaves
    the text as it is: documents not drawn, empty or null texts, and texts that
    contain a marker.  Rows without a doc_id share their draws, repeated rows
    are each returned, very long texts are cut like others, and other columns
    are ignored.  An empty table gives an empty result.
    """

    def rearranged(doc_id: int | None, text: str) -> tuple:
        lines = LineSkipList(text)
        name = f"{seed}:{'' if doc_id is None else doc_id}"
        first, second, drawn, order = struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])
        if not text or drawn % 100 >= percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
            return lines.lines, "plain", None, None, text
        a, b = sorted(lines.code_points(x % (lines.lines + 1)) for x in (first, second))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            return lines.lines, "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
        return lines.lines, "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            rows = [rearranged(i.as_py(), text.as_py() or "") for i, text in zip(batch["doc_id"], batch["text"])]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    schema = "doc_id bigint, n_lines bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(batches_of, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    ordered = lambda prefix, suffix: F.concat(F.get(parts, F.lit(prefix)), F.get(parts, F.lit(3)), F.get(parts, F.lit(suffix)))
    return F.when(form == "psm", ordered(1, 2)).when(form == "spm", ordered(2, 1)).otherwise(output)
