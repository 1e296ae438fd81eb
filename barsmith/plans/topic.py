"""Named jobs over the trade topic (a stored dump of its records)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.measures import measure_columns
from barsmith.operators import bars as B
from barsmith.operators import closing as C
from barsmith.operators import reports as R
from barsmith.operators.running import running_states
from barsmith.plans.common import fresh_dir, history, records
from barsmith.sinks.files import write_quarantine, write_trades
from barsmith.sources import topic as T
from barsmith.sources.topic import decimal_lit

SYMBOL = ("symbol",)


def decoded(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Distinct topic records of the dump, parsed and checked."""
    return T.decode_records(records(spark, data_dir), strict=strict)


def topic_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades of the dump, numbered in arrival order."""
    return T.decoded_trades(decoded(spark, data_dir))


def decode_and_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode the topic dump once, writing trades to ``out_dir/trades`` and
    rejected records to ``out_dir/quarantine``; returns both tables as read
    back, so later steps start from the written tables."""
    # Both outputs come from one parse and one shuffle; the decoded records
    # are kept (spilling to disk) only between the two writes.
    d = decoded(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(T.rejected_records(d), f"{out_dir}/quarantine")
        write_trades(T.decoded_trades(d), f"{out_dir}/trades")
    finally:
        d.unpersist()
    return (
        spark.read.parquet(f"{out_dir}/trades"),
        spark.read.parquet(f"{out_dir}/quarantine"),
    )


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades of the topic dump, one row per trade, written to a table; malformed messages are quarantined."""
    trades, _ = decode_and_quarantine(spark, data_dir, fresh_dir(spark, "decoded-topic"))
    return trades


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records whose payload fails decoding, with their raw text and reason, written to a quarantine folder."""
    out = fresh_dir(spark, "quarantine")
    write_quarantine(T.rejected_records(decoded(spark, data_dir)), out)
    return spark.read.parquet(out)


def strict_message_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record, accepted or not under strict decoding that also refuses unknown fields."""
    # Copies are dropped after parsing, so that no payload is shuffled.
    return T.strict_check(T.parse_records(records(spark, data_dir), strict=True)).dropDuplicates(["partition", "offset"])


def message_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted message with trades and its event time, the greatest trade time it holds."""
    return T.message_event_times(T.parse_records(records(spark, data_dir))).dropDuplicates(["partition", "offset"])


def replay_topic_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars rebuilt from the topic dump by trade time, after quarantining bad messages."""
    trades, _ = decode_and_quarantine(spark, data_dir, fresh_dir(spark, "replay-topic"))
    return B.trade_bars(trades, SYMBOL, "1 minute")


def topic_late_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-only bars the live job sets aside, recomputed from the topic dump."""
    return C.late_trade_bars(topic_trades(spark, data_dir), SYMBOL, "1 minute", "4 seconds")


def topic_running_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running bar after every trade, as the live job published them, recomputed from the topic dump."""
    t = topic_trades(spark, data_dir).select(
        "partition", "offset", "position", "symbol", "seq", "timestamp", "side", "size", "price"
    )
    st = running_states(t, SYMBOL, "1 minute", "seq")
    return st.select("partition", "offset", "position", "symbol", "window_end", *measure_columns())


def unified_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars over the archive and the decoded topic together. Arrival
    order is (arrival time, archive before topic, each table's own seq), held
    exactly in one decimal(38,0) key: arrival microseconds, a source digit and
    the 19-digit seq."""
    cols = ["symbol", "timestamp", "side", "size", "price"]

    def order(source: int):
        us = F.unix_micros("arrival_ts").cast("decimal(38,0)")
        return (us * decimal_lit(10**20) + decimal_lit(source * 10**19) + F.col("seq").cast("decimal(38,0)")).cast(
            "decimal(38,0)"
        )

    a = history(spark, data_dir).select(*cols, order(0).alias("_order"))
    t = topic_trades(spark, data_dir).select(*cols, order(1).alias("_order"))
    return B.trade_bars(a.unionByName(t), SYMBOL, "1 minute", order_by="_order")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, repeated deliveries and missing offsets."""
    return R.offset_audit(records(spark, data_dir))


def message_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, accepted messages that reached the broker after the watermark lag and the closing deadline."""
    return R.message_lateness(message_event_time(spark, data_dir))


