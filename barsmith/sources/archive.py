"""The typed trade archive and the stored bar table, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import BAR_STORE_SCHEMA, HISTORY_SCHEMA

TRADE_COLUMNS = ["symbol", "seq", "timestamp", "arrival_ts", "side", "size", "price"]


def read_trade_history(spark: SparkSession, path: str) -> DataFrame:
    """The trade archive (Parquet) with its fixed schema; Spark prunes the
    columns a job does not use and pushes its filters into the scan."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def history_trades(history: DataFrame) -> DataFrame:
    """The columns the bar rules use: series, order, times, side, size, price."""
    return history.select(*TRADE_COLUMNS)


def read_bar_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored bar table: symbol and the 23 published bar columns."""
    return spark.read.schema(BAR_STORE_SCHEMA).parquet(path)
