"""Trade-topic records: reading, decoding, validation and quarantine.

A record is one ``(partition, offset)`` of the topic, with the broker's
columns ``value, partition, offset, timestamp``. Its value is UTF-8 JSON,
normally ``{"table", "action", "data": [trade, ...]}``.

Decoding parses every trade leaf as text with one ``from_json`` call and then
checks and coerces each leaf with built-in expressions, so a quoted number,
an epoch-millisecond time and a malformed payload are all handled inside the
JVM. A message with any bad part is rejected whole and kept, with its raw
text and a reason, for inspection.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barsmith.functions.columns import cut_to_millis
from barsmith.schemas import (
    MESSAGE_FIELDS,
    NUMERIC_TRADE_FIELDS,
    RAW_MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    TRADE_FIELDS,
)

# Below the arrival millisecond, seq holds the trade's rank within it.
SEQ_RANK_BITS = 21
_MAX_EPOCH_MILLIS = 100_000_000_000_000


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A stored dump of the trade topic (Parquet) with the broker's schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_topic_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """The trade topic read from Kafka as a bounded table (needs the Kafka
    connector on the class path)."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "earliest"))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


# A JSON number, quoted or not; an ISO-8601 date with an optional time and zone.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

# The same without dashes and colons, with or without seconds.
_BASIC = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})"
_BASIC_REST = r"([.,][0-9]+)?(Z|[+-][0-9]{2}([0-9]{2})?)?$"


def _extended(text: Column) -> Column:
    """Basic ISO-8601 text in its extended form; other text stays as it is."""
    full = F.regexp_replace(text, f"{_BASIC}([0-9]{{2}})(?={_BASIC_REST})", "$1-$2-$3T$4:$5:$6")
    short = F.regexp_replace(text, f"{_BASIC}(?=(Z|[+-][0-9]{{2}}([0-9]{{2}})?)?$)", "$1-$2-$3T$4:$5")
    is_basic = F.regexp_like(text, F.lit(f"{_BASIC}[0-9]{{2}}"))
    return F.when(F.substring(text, 5, 1) == "-", text).when(is_basic, full).otherwise(short)


def parse_timestamp(text: Column) -> Column:
    """ISO-8601 text with a date, or epoch milliseconds, to a timestamp; null
    when neither. A time without a zone is UTC."""
    digits = F.regexp_like(text, F.lit(r"^-?[0-9]+$"))
    millis = text.try_cast("long")
    from_millis = F.when(
        millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )
    iso = F.translate(_extended(text), ",", ".")
    # Spark's cast wants seconds.
    timed = F.regexp_replace(iso, "^(.{10}[T ][0-9]{2}:[0-9]{2})(?=$|[Z+-])", "$1:00")
    iso = F.when(F.substring(iso, 17, 1) == ":", iso).otherwise(timed)
    zoned = (
        F.when(F.regexp_like(iso, F.lit(f"^{_DATE}{_TIME}[+-][0-9]{{2}}$")), F.concat(iso, F.lit(":00")))
        .when(F.regexp_like(iso, F.lit(f"^{_DATE}{_TIME}{_ZONE}$")), iso)
        .when(F.regexp_like(iso, F.lit(f"^{_DATE}{_TIME}$")), F.concat(iso, F.lit("Z")))
        .when(F.regexp_like(iso, F.lit(f"^{_DATE}$")), F.concat(iso, F.lit("T00:00:00Z")))
    )
    return F.when(digits, from_millis).otherwise(zoned.try_cast("timestamp"))


def _bad_number(text: Column) -> Column:
    return text.isNotNull() & ~F.regexp_like(text, F.lit(_NUMBER))


def _reason() -> Column:
    """Short label of the first failure of a record, null when it decodes."""
    msg = F.col("_msg")
    data = msg["data"]
    reason = (
        F.when(F.col("value").isNull(), F.lit("null payload"))
        .when(msg.isNull(), F.lit("not a JSON object"))
        .when(data.isNull(), F.lit("no data array"))
        .when(F.exists(data, lambda t: t.isNull()), F.lit("null trade"))
        .when(F.exists(data, lambda t: t["timestamp"].isNull()), F.lit("trade without timestamp"))
        .when(F.exists(data, lambda t: parse_timestamp(t["timestamp"]).isNull()), F.lit("bad timestamp"))
    )
    for f in NUMERIC_TRADE_FIELDS:
        reason = reason.when(F.exists(data, _bad_field(f)), F.lit(f"bad {f}"))
    return reason


def _bad_field(name: str):
    def check(t: Column) -> Column:
        return _bad_number(t[name])

    return check


def _strict_ok() -> Column:
    """True when no top-level or trade field lies outside the published names."""
    top = F.json_object_keys("_payload")
    keyed = F.from_json("_payload", "struct<data:array<map<string,string>>>")["data"]
    extra_top = F.size(F.array_except(F.coalesce(top, F.array().cast("array<string>")), F.array(*map(F.lit, MESSAGE_FIELDS))))
    trade_keys = F.flatten(F.transform(F.coalesce(keyed, F.array().cast("array<map<string,string>>")),
                                       lambda m: F.coalesce(F.map_keys(m), F.array().cast("array<string>"))))
    extra_trade = F.size(F.array_except(trade_keys, F.array(*map(F.lit, TRADE_FIELDS))))
    return (extra_top == 0) & (extra_trade == 0)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; redelivered copies are identical,
    so any one stands.

    Copies share their broker time, so this runs inside the same shuffle by
    arrival millisecond that later numbers the trades.
    """
    w = Window.partitionBy("_arrival_ms").orderBy("timestamp", "partition", "offset")
    prev_p = F.lag("partition").over(w)
    prev_o = F.lag("offset").over(w)
    return (
        records.withColumn("_arrival_ms", F.unix_millis("timestamp"))
        .withColumn("_dup", prev_p.eqNullSafe(F.col("partition")) & prev_o.eqNullSafe(F.col("offset")))
        .where(~F.col("_dup"))
        .drop("_dup")
    )


def parse_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Records with their parsed message and a ``reason`` column (null for an
    accepted record); row by row, so it also runs on a stream. ``strict``
    also refuses fields outside the published names."""
    payload = F.make_valid_utf8(F.col("value").cast("string"))
    # As the only element of an array, a payload with anything after its object
    # is malformed; on its own, the parser would stop at the object's end.
    listed = F.concat(F.lit("["), F.col("_payload"), F.lit("]"))
    elements = F.from_json(listed, ArrayType(RAW_MESSAGE_SCHEMA), {"allowSingleQuotes": "false"})
    # The parse sits in a one-row generator so that filters on the checks
    # above it cannot be rewritten to repeat the parse once per check.
    out = (
        records.withColumn("_payload", payload)
        .select("*", F.inline(F.array(F.struct(elements.alias("_elements")))))
        .withColumn("_msg", F.when(F.size("_elements") == 1, F.get("_elements", 0)))
        .drop("_elements")
        .withColumn("reason", _reason())
    )
    if strict:
        out = out.withColumn(
            "reason", F.when(F.col("reason").isNull() & ~_strict_ok(), F.lit("unknown field")).otherwise(F.col("reason"))
        )
    return out


def decode_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct records, parsed and checked (see ``parse_records``)."""
    return parse_records(distinct_records(records), strict)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Records whose payload failed decoding: raw text (invalid UTF-8 bytes
    replaced) and the first failure found."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", F.col("_payload").alias("payload"), "reason"
    )


def accepted_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def message_event_times(decoded: DataFrame) -> DataFrame:
    """Each accepted record with trades, its number of trades and its event
    time: the greatest trade time it contains, cut to milliseconds."""
    data = F.col("_msg.data")
    return (
        accepted_messages(decoded)
        .where(F.size(data) > 0)
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("arrival_ts"),
            F.size(data).alias("trades"),
            cut_to_millis(F.array_max(F.transform(data, lambda t: parse_timestamp(t["timestamp"])))).alias("event_time"),
        )
    )


def _number(text: Column) -> Column:
    return text.try_cast("double")


def _whole(text: Column) -> Column:
    return F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"))


def decoded_trades(decoded: DataFrame) -> DataFrame:
    """One typed row per trade of each accepted message.

    ``seq`` orders trades by (record time, partition, offset, position): the
    arrival millisecond in the high bits and the trade's rank within that
    millisecond in the low ``SEQ_RANK_BITS`` bits. The rank is a running sum
    of trade counts over the records of one millisecond, in the same window
    partitioning that removed redelivered copies, so no extra shuffle is
    needed and the numbering does not depend on how the input is split.
    """
    w = Window.partitionBy("_arrival_ms").orderBy("timestamp", "partition", "offset")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    n = F.size("_msg.data")
    base = F.coalesce(F.sum(n).over(before), F.lit(0))
    msgs = accepted_messages(decoded).withColumn("_base", base)
    t = msgs.select(
        "partition",
        "offset",
        "timestamp",
        "_arrival_ms",
        "_base",
        F.posexplode("_msg.data").alias("position", "_t"),
    )
    rank = F.col("_base") + F.col("position")
    limit = 1 << SEQ_RANK_BITS
    high = F.shiftleft(F.col("_arrival_ms"), SEQ_RANK_BITS)
    seq = F.when(rank < F.lit(limit), high + rank).otherwise(F.raise_error(F.lit(f"more than {limit} trades arrived within one millisecond")).cast("long"))
    position = F.col("position").cast("int").alias("position")
    return t.select("partition", "offset", position, seq.cast("long").alias("seq"), *_trade_columns())


def _trade_columns() -> list[Column]:
    """The typed columns of the exploded trade ``_t`` of a record."""
    tr = F.col("_t")
    return [
        F.col("timestamp").alias("arrival_ts"),
        cut_to_millis(parse_timestamp(tr["timestamp"])).alias("timestamp"),
        tr["symbol"].alias("symbol"),
        tr["side"].alias("side"),
        F.coalesce(_number(tr["size"]), F.lit(0.0)).alias("size"),
        F.coalesce(_number(tr["price"]), F.lit(0.0)).alias("price"),
        tr["tickDirection"].alias("tickDirection"),
        tr["trdMatchID"].alias("trdMatchID"),
        _whole(tr["grossValue"]).alias("grossValue"),
        _number(tr["homeNotional"]).alias("homeNotional"),
        _number(tr["foreignNotional"]).alias("foreignNotional"),
        tr["trdType"].alias("trdType"),
    ]


def numbered_trades(trades: DataFrame) -> DataFrame:
    """``trades`` with ``seq`` as :func:`decoded_trades` numbers them, whatever
    batches they were decoded in."""
    ms = F.unix_millis("arrival_ts")
    rank = F.row_number().over(Window.partitionBy(ms).orderBy("arrival_ts", "partition", "offset", "position")) - 1
    return trades.withColumn("seq", F.shiftleft(ms, SEQ_RANK_BITS) + rank)


def decimal_lit(n: int) -> Column:
    """A whole number beyond 64 bits as a decimal(38,0) literal."""
    return F.lit(Decimal(n)).cast("decimal(38,0)")


def arrival_order(arrival="timestamp", partition="partition", offset="offset", position="position") -> Column:
    """An exact arrival-order key without numbering: decimal(38,0) of
    (record millisecond, partition, offset, position), for streams where
    analytic windows are not available. Fails on values beyond its digits."""
    ms = F.unix_millis(F.col(arrival)).cast("decimal(38,0)")
    p, o, q = F.col(partition), F.col(offset), F.col(position)
    ok = p.between(0, 99_999) & o.between(0, 999_999_999_999_999) & q.between(0, 99_999)
    key = (
        ms * decimal_lit(10**25)
        + p.cast("decimal(38,0)") * decimal_lit(10**20)
        + o.cast("decimal(38,0)") * decimal_lit(10**5)
        + q.cast("decimal(38,0)")
    )
    return F.when(ok, key.cast("decimal(38,0)")).otherwise(
        F.raise_error(F.lit("partition, offset or position beyond the arrival-order key")).cast("decimal(38,0)")
    )


def exploded_trades(parsed: DataFrame) -> DataFrame:
    """Typed trades of accepted parsed records without numbering them, for
    streams: arrival order is the ``arrival_order`` key instead of ``seq``."""
    t = parsed.where(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", F.posexplode("_msg.data").alias("position", "_t")
    )
    position = F.col("position").cast("int").alias("position")
    return t.select("partition", "offset", position, arrival_order().alias("arrival_order"), *_trade_columns())


def strict_check(decoded_strict: DataFrame) -> DataFrame:
    """Each distinct record, accepted or not under strict decoding."""
    return decoded_strict.select("partition", "offset", F.col("reason").isNull().alias("accepted"))
