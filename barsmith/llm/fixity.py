"""Finds damage in a copy of an archive by comparing hash trees.

Records are hashed, then the records of each range of offsets, then the ranges
of each file, then the files. Two copies are compared from the top, and only
branches that differ are followed down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.common import stored

RANGE_BYTES = 1 << 20


def _parent(children: DataFrame, keys: list[str], order: str) -> DataFrame:
    listed = F.array_sort(F.collect_list(F.struct(order, "digest")))
    text = F.array_join(F.transform(listed, lambda c: F.concat_ws(":", c[order].cast("string"), c["digest"])), ",")
    return children.groupBy(*keys).agg(F.sha2(text, 256).alias("digest"))


def hash_tree(records: DataFrame) -> dict[str, DataFrame]:
    """The levels ``archive``, ``files``, ``ranges`` and ``records`` of an
    archive's tree. ``records`` are rows of ``(file, record_id, offset, digest)``."""
    leaves = stored(records.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)), "record-digests")
    ranges = stored(_parent(leaves, ["file", "range"], "offset"), "range-digests")
    files = _parent(ranges, ["file"], "range")
    return {"archive": _parent(files, [], "file"), "files": files, "ranges": ranges, "records": leaves}


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    both = a.withColumnRenamed("digest", "one").join(b.withColumnRenamed("digest", "other"), keys, "full")
    return both.where(~F.col("one").eqNullSafe(F.col("other"))).select(*keys)


def damaged_records(original: DataFrame, copy: DataFrame) -> DataFrame:
    """``(file, record_id, status, original_offset, copy_offset)`` of each record
    that is ``changed``, ``missing`` or ``added`` in ``copy``.

    Records are matched by file, id and, for repeated ids, order. A record that
    only moved, since one before it changed its length, is whole and not
    listed. Equal archives, two empty ones too, give no rows and are compared
    by one digest each.
    """
    a, b = hash_tree(original), hash_tree(copy)
    empty = None
    if a["archive"].first() == b["archive"].first():
        empty = a["records"].limit(0)
    files = _differing(a["files"], b["files"], ["file"])
    inside = lambda tree: tree["ranges"].join(files, "file", "left_semi")
    ranges = _differing(inside(a), inside(b), ["file", "range"])

    def leaves(tree: dict[str, DataFrame], name: str) -> DataFrame:
        rows = empty if empty is not None else tree["records"].join(ranges, ["file", "range"], "left_semi")
        turn = F.row_number().over(Window.partitionBy("file", "record_id", "digest").orderBy("offset"))
        return rows.select("file", "record_id", "digest", turn.alias("turn"), F.col("offset").alias(f"{name}_offset"))

    same = ["file", "record_id", "digest", "turn"]
    one, other = leaves(a, "original"), leaves(b, "copy")
    again = lambda side: F.row_number().over(Window.partitionBy("file", "record_id").orderBy(f"{side}_offset"))
    lost = one.join(other, same, "left_anti").select("file", "record_id", "original_offset", again("original").alias("turn"))
    new = other.join(one, same, "left_anti").select("file", "record_id", "copy_offset", again("copy").alias("turn"))
    damaged = lost.join(new, ["file", "record_id", "turn"], "full")
    status = (
        F.when(F.col("copy_offset").isNull(), "missing").when(F.col("original_offset").isNull(), "added").otherwise("changed")
    )
    return damaged.select("file", "record_id", status.alias("status"), "original_offset", "copy_offset")
