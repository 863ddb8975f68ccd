"""Writers for word-count tables.

A counting run over an input named ``<dir>/<stem>.<anything>`` writes its
table to ``<output_root>/<stem>_counts``, replacing any earlier table of that
name.  The stem is the file name cut before its first dot, so
``book.txt`` and ``book.v2.txt`` write the same table; an input whose name
starts with a dot has an empty stem and is rejected.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame


def output_stem(input_path: str) -> str:
    """The stem of an input path: file name after the last '/', before its first dot."""
    return input_path.rsplit("/", 1)[-1].split(".", 1)[0]


def counts_table_path(output_root: str, input_path: str) -> str:
    """``<output_root>/<stem>_counts``; raises ``ValueError`` for an empty stem."""
    stem = output_stem(input_path)
    if not stem:
        raise ValueError(f"input {input_path!r} has an empty output name")
    return posixpath.join(output_root.rstrip("/"), f"{stem}_counts")


def write_counts_table(counts: DataFrame, path: str) -> None:
    """Write ``counts`` (word, count) as Parquet at ``path``, replacing what is there.

    Spark's overwrite removes the previous files before committing new ones,
    so a rerun after a failed run leaves exactly one complete table.
    """
    counts.select("word", "count").write.mode("overwrite").parquet(path)
