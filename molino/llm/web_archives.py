"""Converting ARC web archives to WARC, and reading WARC archives back."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molino.llm.tables import looked_up, written

#: Fields of a record's header line by version, as the archive's first record names them.
FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
#: Payloads of fewer bytes are stored in full each time.
LEAST_REVISIT = 1000
RECORD_END = "\r\n\r\n"
ARCHIVE_BYTES = 1 << 24

_ARC = "url string, ip string, date string, type string, http string, payload binary, payload_digest string, record_id string"
_WARC = "record_id string, record_type string, url string, date string, refers_to_id string, payload_bytes bigint, payload_digest string, http string, payload binary"
_ARROW = {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC files of version 1 or 2: one row each, the version block left out.

    ``archives`` has ``path`` and ``content``, as Spark's ``binaryFile``
    source gives them.  Each record is a header line, so many bytes as it
    declares, and a line end.  HTTP headers (``http``) are parted from the
    ``payload``.  ``record_id`` is made from the file's path and the record's
    place in it, so reruns agree.  A null or empty file has no records; a
    file whose first line isn't a version block, or that ends within a
    record, is an error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            size = 0
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                for row in _parsed(path or "", content.as_py() or b""):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema=_arc_schema())
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_arc_schema())

    return archives.select("path", "content").mapInArrow(parse, _ARC)


def _arc_schema() -> pa.Schema:
    return pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in _ARC.split(", ")])


def _parsed(path: str, content: bytes) -> Iterator[dict]:
    fields, at = None, 0
    while at < len(content):
        end = content.find(b"\n", at)
        values = content[at:end].split(b" ") if end >= 0 else []
        if fields is None:
            version = content[end + 1 : content.find(b"\n", end + 1)].split(b" ")[0]
            if not values[0:1] or not values[0].startswith(b"filedesc:") or version not in FIELDS:
                raise ValueError(f"{path}: no ARC version block")
        elif len(values) != len(fields):
            raise ValueError(f"{path}: bad header line at byte {at}")
        length = int(values[-1])
        block = content[end + 1 : end + 1 + length]
        if len(block) != length:
            raise ValueError(f"{path}: the record at byte {at} is cut off")
        if fields is None:
            fields = FIELDS[version]
        else:
            row = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
            http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            yield {
                "url": row["url"],
                "ip": row["ip"],
                "date": datetime.strptime(row["date"], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ"),
                "type": row["type"],
                "http": (http + gap).decode("utf-8", "replace"),
                "payload": payload,
                "payload_digest": hashlib.sha1(payload).hexdigest(),
                "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>",
            }
        at = end + 1 + length
        at += content[at : at + 1] == b"\n"


def warc_records(records: DataFrame, order: Column) -> DataFrame:
    """WARC records for ``arc_records``: of equal payloads, the last in ``order`` is stored and others revisit it.

    ``order`` must be a bigint.  Payloads under ``LEAST_REVISIT`` bytes are
    always stored.  Adds ``record_type``, ``refers_to_id`` and ``warc``, the
    record's text up to its end mark.
    """
    large = records.where(F.length("payload") >= LEAST_REVISIT).groupBy("payload_digest")
    shared = large.agg(F.max_by("record_id", order).alias("stored_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = looked_up(records, written(shared, "shared_payloads"), "payload_digest", spread="record_id").drop("n")
    revisit = F.coalesce((F.length("payload") >= LEAST_REVISIT) & (F.col("stored_id") != F.col("record_id")), F.lit(False))
    found = found.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
    found = found.withColumn("refers_to_id", F.when(revisit, F.col("stored_id")))
    block = F.when(revisit, F.col("http").cast("binary")).otherwise(F.concat(F.col("http").cast("binary"), "payload"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to_id"),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length(block).cast("string")),
    )
    return found.withColumn("warc", F.concat(F.concat(lines, F.lit(RECORD_END)).cast("binary"), block)).drop("stored_id")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the ``warc`` column as compressed archives of about ``ARCHIVE_BYTES`` each under ``path``."""
    # a string column may hold any bytes; the line separator is the end mark of a record
    size = records.agg(F.sum(F.length("payload"))).first()[0] or 0
    texts = records.select(F.col("warc").cast("string").alias("value")).repartition(size // ARCHIVE_BYTES + 1)
    texts.write.text(path, compression="gzip", lineSep=RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all compressed WARC archives under ``path``, cut by their declared lengths.

    ``payload_bytes`` and ``payload_digest`` are worked out from the payload as
    read; a stored payload that doesn't have the digest declared for it is an
    error.  Revisits have no payload, so their size is null and their digest
    the declared one.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import gzip

        schema = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, _WARC.split(", "))])
        for batch in batches:
            for packed in batch["content"]:
                content, at, rows, size = gzip.decompress(packed.as_py()), 0, [], 0
                while at < len(content):
                    end = content.index(b"\r\n\r\n", at)
                    head = dict(line.split(": ", 1) for line in content[at:end].decode("utf-8", "replace").split("\r\n")[1:])
                    block = content[end + 4 : end + 4 + int(head["Content-Length"])]
                    http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    declared = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    stored = head["WARC-Type"] == "response"
                    if stored and hashlib.sha1(payload).hexdigest() != declared:
                        raise ValueError(f"{head['WARC-Record-ID']}: the payload is damaged")
                    rows.append(
                        {
                            "record_id": head["WARC-Record-ID"],
                            "record_type": head["WARC-Type"],
                            "url": head.get("WARC-Target-URI"),
                            "date": head["WARC-Date"],
                            "refers_to_id": head.get("WARC-Refers-To"),
                            "payload_bytes": len(payload) if stored else None,
                            "payload_digest": declared,
                            "http": (http + gap).decode("utf-8", "replace"),
                            "payload": payload,
                        }
                    )
                    at = end + 4 + len(block) + 4
                    size += len(block)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _WARC)
