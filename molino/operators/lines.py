"""Line-table operators: one row per distinct (file_path, line_no).

The raw line table may hold exact copies of a line (a loader stored a stretch
twice).  Copies are equal in every column, so de-duplicating on the selected
columns keeps exactly one row per (file_path, line_no).  A plain ``distinct``
plans a hash aggregate on those columns with a map-side partial step, which
removes local copies before the shuffle; ``dropDuplicates`` on the key alone
would instead keep ``first(value)``, which forces a sort-based aggregate over
the whole text.  The shuffle is hashed on the line key among other columns,
so a file holding a large share of all lines still spreads over every reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.functions.text import file_stem, strip_bom

LINE_KEY = ("file_path", "line_no")


def distinct_lines(lines: DataFrame, columns: Sequence[str] = ("value",)) -> DataFrame:
    """One row per (file_path, line_no) carrying ``columns``; copies count once."""
    wanted = list(LINE_KEY) + [c for c in columns if c not in LINE_KEY]
    return lines.select(*wanted).distinct()


def clean_line_table(lines: DataFrame) -> DataFrame:
    """The ingested line table: distinct lines, BOM removed, plus the output stem.

    Columns: file_path, line_no, value, modified_at, stem.  Everything else in
    the value (NULL, blanks, case, tabs, spaces) is kept exactly.
    """
    return distinct_lines(lines, ("value", "modified_at")).select(
        "file_path",
        "line_no",
        strip_bom(F.col("value")).alias("value"),
        "modified_at",
        file_stem(F.col("file_path")).alias("stem"),
    )


def repeated_rows(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, copies) for every line stored two or more times."""
    return (
        lines.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
