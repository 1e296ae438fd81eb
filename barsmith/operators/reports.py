"""Data-quality and sizing reports over trades and topic records.

Every report is a chain of grouped aggregations with partial aggregation
before each shuffle; distinct counts are written as two grouping levels so
that no single group gathers its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import is_buy, micros_between, plus, utc_wall_time, window_end


def trade_redeliveries(history: DataFrame) -> DataFrame:
    """Match ids the archive holds more than once: copies (rows), deliveries
    (distinct ``seq``), least symbol, first and last arrival."""
    per_seq = history.groupBy("trdMatchID", "seq").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("symbol").alias("_symbol"),
        F.min("arrival_ts").alias("_first"),
        F.max("arrival_ts").alias("_last"),
    )
    agg = per_seq.groupBy("trdMatchID").agg(
        F.min("_symbol").alias("symbol"),
        F.sum("_rows").alias("copies"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    return agg.where(F.col("copies") >= 2)


def offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct offsets, repeats, offset range,
    offsets missing inside it, and the first and last record time."""
    per_offset = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    agg = per_offset.groupBy("partition").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )
    return agg.select(
        "partition",
        "records",
        "distinct_offsets",
        (F.col("records") - F.col("distinct_offsets")).alias("repeated"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        "first_ts",
        "last_ts",
    )


def arrival_delay_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: trades with a time, approximate median, 99th and 99.9th
    percentile of the arrival delay in milliseconds, and the exact maximum.
    The quantile sketch merges partially before the shuffle."""
    t = trades.where(F.col("timestamp").isNotNull())
    delay = (micros_between("arrival_ts", "timestamp") / F.lit(1000.0)).alias("_d")
    q = F.percentile_approx("_d", [0.5, 0.99, 0.999], accuracy)
    agg = t.select("symbol", delay).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q"), F.max("_d").alias("max_delay_ms")
    )
    return agg.select(
        "symbol",
        "trades",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p99_ms"),
        F.col("_q")[2].alias("p999_ms"),
        "max_delay_ms",
    )


def validation_report(history: DataFrame) -> DataFrame:
    """Per symbol, the rows whose values the bar rules treat specially."""
    side = F.col("side")
    return history.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(side.isNull()).alias("null_side"),
        F.count_if(side.isNotNull() & ~side.isin("Buy", "Sell")).alias("other_side"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") <= 0).alias("nonpositive_price"),
        F.count_if(F.col("size").isNull()).alias("null_size"),
        F.count_if(F.col("size") <= 0).alias("nonpositive_size"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
    )


def late_trade_report(trades: DataFrame, width="1 minute", grace="4 seconds") -> DataFrame:
    """Per symbol and UTC day: trades, trades that missed the closing deadline,
    windows with such trades, and the greatest lateness past the deadline."""
    t = trades.where(F.col("timestamp").isNotNull()).withColumn("window_end", window_end("timestamp", width))
    deadline = plus("window_end", grace)
    lateness = micros_between("arrival_ts", deadline)
    late = F.col("arrival_ts") >= deadline
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz")))
    per_window = t.groupBy("symbol", day.alias("day"), "window_end").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(late).alias("_late"),
        F.max(F.when(late, F.floor(lateness / F.lit(1000)))).alias("_max"),
    )
    return per_window.groupBy("symbol", "day").agg(
        F.sum("_n").alias("trades"),
        F.sum("_late").alias("late_trades"),
        F.count_if(F.col("_late") > 0).alias("late_minutes"),
        F.max("_max").cast("long").alias("max_lateness_ms"),
    )


def grace_sensitivity(trades: DataFrame, graces_seconds: Sequence[int] = (1, 4, 10, 60, 300), width="1 minute") -> DataFrame:
    """For each candidate grace: all trades, trades that would be late, windows
    with a late trade, and symbols with a late trade.

    Aggregates once per window, then per symbol, then overall; the five graces
    are columns until the last step, so trades are read and shuffled once."""
    t = trades.where(F.col("timestamp").isNotNull()).withColumn("window_end", window_end("timestamp", width))
    delay = micros_between("arrival_ts", "window_end")
    gs = [int(g) for g in graces_seconds]
    per_window = t.groupBy("symbol", "window_end").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(delay).alias("_worst"),
        *[F.count_if(delay >= F.lit(g * 1_000_000)).alias(f"_late{g}") for g in gs],
    )
    per_symbol = per_window.groupBy("symbol").agg(
        F.sum("_n").alias("_n"),
        F.max("_worst").alias("_worst"),
        *[F.sum(f"_late{g}").alias(f"_late{g}") for g in gs],
        *[F.count_if(F.col("_worst") >= F.lit(g * 1_000_000)).alias(f"_bars{g}") for g in gs],
    )
    total = per_symbol.agg(
        F.sum("_n").alias("_n"),
        *[F.sum(f"_late{g}").alias(f"_late{g}") for g in gs],
        *[F.sum(f"_bars{g}").alias(f"_bars{g}") for g in gs],
        *[F.count_if(F.col("_worst") >= F.lit(g * 1_000_000)).alias(f"_sym{g}") for g in gs],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(g).alias("grace_seconds"),
                    F.col("_n").alias("trades"),
                    F.col(f"_late{g}").alias("late_trades"),
                    F.col(f"_bars{g}").alias("late_bars"),
                    F.col(f"_sym{g}").alias("symbols_affected"),
                )
                for g in gs
            ]
        )
    )
    out = total.select(rows.alias("r")).select("r.*")
    return out.select(
        F.col("grace_seconds").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("trades", "late_trades", "late_bars", "symbols_affected")],
    )


def top_symbols_by_hour(trades: DataFrame, top: int = 5, width="1 hour") -> DataFrame:
    """Per hour, the ``top`` symbols by traded size (ties by symbol, byte
    order). The rank filter lets Spark keep only the top rows of each hour in
    every partition before the shuffle."""
    t = trades.where(F.col("timestamp").isNotNull())
    per = t.groupBy(window_end("timestamp", width).alias("hour_end"), "symbol").agg(
        F.sum(F.coalesce(F.col("size").cast("double"), F.lit(0.0))).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )
    w = Window.partitionBy("hour_end").orderBy(F.col("volume").desc(), F.col("symbol").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("hour_end", F.col("rank").cast("int"), "symbol", "volume", "trades")


def message_lateness(event_times: DataFrame, width="1 hour") -> DataFrame:
    """Per hour of event time: accepted messages, those that reached the
    broker more than 3 s and 4 s after their event time, and the worst delay."""
    d = micros_between("arrival_ts", "event_time")
    return event_times.groupBy(window_end("event_time", width).alias("hour_end")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(d > F.lit(3_000_000)).alias("over_3s"),
        F.count_if(d > F.lit(4_000_000)).alias("over_4s"),
        F.max(F.floor(d / F.lit(1000))).cast("long").alias("max_delay_ms"),
    )


def assign_window(trades: DataFrame, width="1 minute") -> DataFrame:
    """Every trade with the end of its window; null when the time is null."""
    return trades.select("seq", "symbol", "timestamp", window_end("timestamp", width).alias("window_end"))



def first_deliveries(history: DataFrame) -> DataFrame:
    """The row with the least ``seq`` of each exchange match id."""
    first = Window.partitionBy("trdMatchID").orderBy("seq")
    return history.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")


def daily_market_report(history: DataFrame) -> DataFrame:
    """Per symbol and UTC day: prices, volume, average price, share of buys,
    active minutes and realised volatility.

    Rows without a trade time or without a positive price and size are left
    out; of the others, each exchange match id counts once. Volatility is the
    square root of the sum of squared log ratios of successive minutes' last
    prices. Trades are summed up per minute first, so only minutes are ordered.
    """
    columns = ["trdMatchID", "symbol", "seq", "timestamp", "side", "size", "price"]
    valid = history.where((F.col("price") > 0) & (F.col("size") > 0) & F.col("timestamp").isNotNull()).select(*columns)
    minutes = (
        first_deliveries(valid)
        .groupBy("symbol", window_end("timestamp", "1 minute").alias("_end"))
        .agg(
            F.count("*").alias("trades"),
            F.sum("size").alias("volume"),
            F.sum(F.col("price") * F.col("size")).alias("_paid"),
            F.sum(F.when(is_buy(), F.col("size")).otherwise(0)).alias("_bought"),
            F.min("seq").alias("_first"),
            F.max("seq").alias("_last"),
            F.min_by("price", "seq").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "seq").alias("close"),
        )
        .withColumn("day", F.to_date(utc_wall_time(F.timestamp_micros(F.unix_micros("_end") - 1))))
    )
    before = F.lag("close").over(Window.partitionBy("symbol", "day").orderBy("_end"))
    days = minutes.withColumn("_change", F.ln(F.col("close") / before)).groupBy("symbol", "day")
    volume = F.sum("volume")
    return days.agg(
        F.sum("trades").alias("trades"),
        volume.cast("long").alias("volume"),
        (F.sum("_paid") / volume).alias("vwap"),
        (F.sum("_bought") / volume).alias("buy_share"),
        F.min_by("open", "_first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_last").alias("close"),
        F.count("*").alias("active_minutes"),
        F.sqrt(F.coalesce(F.sum(F.col("_change") * F.col("_change")), F.lit(0.0))).alias("volatility"),
    )
