"""A saved model that is replaced as a whole.

Layout under a root folder::

    <root>/<number>-<run>/       a model in MLlib's folder layout
    <root>/_live/<number>        marker that names the folder, written last

The marker with the highest number tells which model is live.  A job that stops
while it saves leaves a folder without a marker, and the earlier model stays.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from molino.sources.storage import list_children, read_marker, write_marker


class LiveModel:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[str]:
        return sorted(name for name in list_children(self.spark, f"{self.root}/_live") if name.isdigit())

    def path(self) -> str | None:
        """The folder of the live model, or None if none was published."""
        numbers = self._numbers()
        return f"{self.root}/{read_marker(self.spark, f'{self.root}/_live/{numbers[-1]}')}" if numbers else None

    def load(self) -> LogisticRegressionModel | None:
        path = self.path()
        return LogisticRegressionModel.load(path) if path else None

    def publish(self, model: LogisticRegressionModel) -> str:
        """Save ``model`` and make it the live one; returns its folder."""
        numbers = self._numbers()
        number = f"{int(numbers[-1]) + 1 if numbers else 1:08d}"
        folder = f"{number}-{uuid.uuid4().hex[:12]}"
        model.save(f"{self.root}/{folder}")
        write_marker(self.spark, f"{self.root}/_live/{number}", folder)
        return f"{self.root}/{folder}"
