"""Where jobs keep the tables they write, and how they find committed versions.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(the same place reliable checkpoints go), so output survives the loss of any
executor.  Only a ``local[...]`` session without that setting gets a private
temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to the other nodes.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder every node can reach"
        )
    local = tempfile.mkdtemp(prefix="molino-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def _ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<shared>/molino/<name>-<uuid>`` for one run of a job."""
    return f"{shared_dir(spark)}/molino/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later stage must see exactly the rows and partitions an
    earlier stage saw (for example range-partitioned data whose boundaries come
    from sampling), and where a lost executor must not force a recomputation
    that could differ.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def move_file(spark: SparkSession, path: str, target: str) -> None:
    """Give a file another path in the same store, whose folder is made if need be."""
    fs, source = _fs(spark, path)
    _, goal = _fs(spark, target)
    fs.mkdirs(goal.getParent())
    if not fs.rename(source, goal):
        raise OSError(f"{path} can't be moved to {target}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small file; used as a commit marker."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
