"""Fixed schemas and column lists of the trade and bar data model.

Every reader states its schema explicitly; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw record of the trade topic, as Spark's Kafka source delivers it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Field names of one trade inside a message, in their published order.
TRADE_FIELDS = [
    "timestamp",
    "symbol",
    "side",
    "size",
    "price",
    "tickDirection",
    "trdMatchID",
    "grossValue",
    "homeNotional",
    "foreignNotional",
    "trdType",
]

# Top-level field names of a message.
MESSAGE_FIELDS = ["table", "action", "data"]

# Trade fields that must hold a number (or text holding a number).
NUMERIC_TRADE_FIELDS = ["size", "price", "grossValue", "homeNotional", "foreignNotional"]

# Message as parsed before validation: every trade leaf is kept as text so that
# quoted numbers and epoch-millisecond times can be coerced and checked later.
CORRUPT_COLUMN = "_corrupt_record"
RAW_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField(
            "data",
            T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in TRADE_FIELDS])),
        ),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# The typed trade archive.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("tickDirection", T.StringType()),
        T.StructField("trdMatchID", T.StringType()),
        T.StructField("grossValue", T.LongType()),
        T.StructField("homeNotional", T.DoubleType()),
        T.StructField("foreignNotional", T.DoubleType()),
        T.StructField("trdType", T.StringType()),
    ]
)

# Decoded trade rows from the topic.
DECODED_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("tickDirection", T.StringType()),
        T.StructField("trdMatchID", T.StringType()),
        T.StructField("grossValue", T.LongType()),
        T.StructField("homeNotional", T.DoubleType()),
        T.StructField("foreignNotional", T.DoubleType()),
        T.StructField("trdType", T.StringType()),
    ]
)

# The 19 bar measures, in their published order.
MEASURES = [
    "trades",
    "buys",
    "sells",
    "buy_volume",
    "sell_volume",
    "buy_open",
    "sell_open",
    "buy_high",
    "sell_high",
    "buy_low",
    "sell_low",
    "buy_close",
    "sell_close",
    "last_buy_timestamp",
    "last_sell_timestamp",
    "open",
    "high",
    "low",
    "close",
]

COUNT_MEASURES = ["trades", "buys", "sells"]
VOLUME_MEASURES = ["buy_volume", "sell_volume"]
PRICE_MEASURES = [
    "buy_open",
    "sell_open",
    "buy_high",
    "sell_high",
    "buy_low",
    "sell_low",
    "buy_close",
    "sell_close",
    "open",
    "high",
    "low",
    "close",
]
TIME_MEASURES = ["last_buy_timestamp", "last_sell_timestamp"]

# The four stamp columns a final bar carries after its measures.
STAMPS = ["timestamp", "timestamp_tf_rounded_ntz", "timestamp_tf_rounded_tz", "processing_timestamp"]

# The 23 published bar columns, in order.
BAR_COLUMNS = MEASURES + STAMPS

# Published JSON names of the 23 bar columns, in the same order.
JSON_NAMES = [
    "trades",
    "buys",
    "sells",
    "buyVolume",
    "sellVolume",
    "buyOpen",
    "sellOpen",
    "buyHigh",
    "sellHigh",
    "buyLow",
    "sellLow",
    "buyClose",
    "sellClose",
    "lastBuyTimestamp",
    "lastSellTimestamp",
    "open",
    "high",
    "low",
    "close",
    "timestamp",
    "timestamp_tf_rounded_ntz",
    "timestamp_tf_rounded_tz",
    "processing_timestamp",
]

BAR_STORE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(n, T.LongType()) for n in COUNT_MEASURES]
    + [T.StructField(n, T.DoubleType()) for n in VOLUME_MEASURES]
    + [T.StructField(n, T.DoubleType()) for n in PRICE_MEASURES[:8]]
    + [T.StructField(n, T.TimestampType()) for n in TIME_MEASURES]
    + [T.StructField(n, T.DoubleType()) for n in PRICE_MEASURES[8:]]
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_tf_rounded_ntz", T.TimestampNTZType()),
        T.StructField("timestamp_tf_rounded_tz", T.TimestampType()),
        T.StructField("processing_timestamp", T.TimestampType()),
    ]
)

STORE_COLUMNS = ["symbol"] + BAR_COLUMNS
