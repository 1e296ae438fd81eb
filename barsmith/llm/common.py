"""Shared helpers of the text operators: inputs, stored intermediates and
batch-wise Python steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsmith.plans.common import fresh_dir, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def columns_of(df: DataFrame, *without: str, of: str = "") -> list[Column]:
    """The columns of ``df``, whatever their names, but those named in ``without``
    in any case; ``of`` is an alias of ``df`` in a join."""
    names = [c.replace("`", "``") for c in df.columns if c.lower() not in without]
    return [F.col(f"{of}.`{c}`" if of else f"`{c}`") for c in names]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read
    it back: the rows are computed once and outlive any executor."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a schema written as ``name type, ...``."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, step: Callable[[dict[str, list]], dict[str, list]], schema: str, rows: int = 1 << 30
) -> DataFrame:
    """Apply ``step`` to each Arrow batch, or ``rows`` of its rows at a time, as
    plain Python lists by column.

    ``step`` returns lists (or arrays) by column, in the order of ``schema``.
    Memory is bounded by one batch (``spark.sql.execution.arrow.maxRecordsPerBatch``).
    """
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                out = step({name: column.to_pylist() for name, column in zip(batch.schema.names, batch.columns)})
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
