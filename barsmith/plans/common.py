"""Shared plumbing of the named jobs: table locations and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from barsmith.sinks.jdbc import JdbcBarSink
from barsmith.sources.archive import history_trades, read_bar_store, read_trade_history
from barsmith.sources.topic import read_topic_dump

HISTORY = "trade_history"
MESSAGES = "trade_messages"
BAR_STORE = "bar_store"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trade_history(spark, table_path(data_dir, HISTORY))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_trades(history(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_dump(spark, table_path(data_dir, MESSAGES))


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_store(spark, table_path(data_dir, BAR_STORE))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables,
    as named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local session (one machine, as
    in tests) without it gets a fresh temporary folder, set as its checkpoint
    folder for the rest of the session.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
        d = tempfile.mkdtemp(prefix="barsmith-")
        spark.sparkContext.setCheckpointDir(d)
        spark.conf.set("spark.checkpoint.dir", d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def memory_sink(spark: SparkSession, name: str) -> JdbcBarSink:
    """A relational bar table in an embedded database, which only this process sees."""
    url = f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:10]};create=true"
    return JdbcBarSink(spark, url, properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
