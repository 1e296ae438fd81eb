"""Web archive (WARC) files: writing pages as records and reading them back.

A WARC record ends with two line breaks, so Spark's text files with that
separator are valid archives, and large ones are read as a stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import arrow_schema

BREAK = "\r\n\r\n"
LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)")
RECORD_ID = re.compile(rb"\r\nWARC-Record-ID: *([^\r]*)")

RECORD_SCHEMA = "file string, record_id string, offset long, length long, digest string"


def page_record(page_id: Column, url: Column, html: Column) -> Column:
    """A page as the text of a WARC record. Null values count as empty; line
    breaks in an address are left out."""
    body = F.coalesce(html, F.lit(""))
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce(url, F.lit("")), "[\r\n]", ""),
        F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit(BREAK),
        body,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Place and SHA-256 digest of every record of the gzip-compressed WARC
    files in a folder. ``file`` is the part of the name up to the second hyphen,
    which copies of an archive share.

    Where a record is longer or shorter than its header says, reading goes on
    at the next record, and the damaged one is hashed as far as it is whole
    text between record breaks. A task holds one record at a time.
    """
    lines = spark.read.option("lineSep", BREAK).text(path)
    name = F.regexp_extract("_metadata.file_name", r"^([^-]*-[^-.]*)", 1)
    arrow = arrow_schema(RECORD_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, reader = None, None
        for batch in batches:
            rows = []
            for name_, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name_ != file:
                    rows += [(file, *r) for r in reader.end()] if reader else []
                    file, reader = name_, RecordReader()
                rows += [(file, *r) for r in reader.add(part)]
            yield _batch(rows, arrow)
        if reader:
            yield _batch([(file, *r) for r in reader.end()], arrow)

    return lines.select(name.alias("file"), F.col("value").cast("binary").alias("part")).mapInArrow(run, RECORD_SCHEMA)


def _batch(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)], schema=arrow)


class RecordReader:
    """Puts the parts between record breaks of one file together again."""

    def __init__(self) -> None:
        self.parts: list[bytes] = []
        self.offset = 0

    def add(self, part: bytes) -> list[tuple[str, int, int, str]]:
        """``(record_id, offset, length, digest)`` of the records that end here."""
        self.parts.append(part)
        out = []
        while len(self.parts) > 1:
            wanted = LENGTH.search(self.parts[0])
            missing = int(wanted[1]) if wanted else 0
            size = sum(map(len, self.parts[1:])) + len(BREAK) * (len(self.parts) - 2)
            if size < missing:
                break
            out.append(self._close(len(self.parts) if size == missing else 2))
        return out

    def end(self) -> list[tuple[str, int, int, str]]:
        """What a truncated file leaves over."""
        out = []
        while self.parts:
            out.append(self._close(2))
        return out

    def _close(self, n: int) -> tuple[str, int, int, str]:
        record = BREAK.encode().join(self.parts[:n])
        found = RECORD_ID.search(self.parts[0])
        row = (found[1].decode("utf-8", "replace") if found else "", self.offset, len(record), hashlib.sha256(record).hexdigest())
        self.offset += len(record) + len(BREAK)
        self.parts = self.parts[n:]
        return row
