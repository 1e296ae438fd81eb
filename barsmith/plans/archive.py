"""Named jobs over the trade archive: bars, their parts, series work and
closing-clock bars. Each takes the session and the folder holding the tables
and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.render import bar_json, bar_text
from barsmith.operators import bars as B
from barsmith.operators import closing as C
from barsmith.operators import gaps as G
from barsmith.operators import reports as R
from barsmith.operators import orders as O
from barsmith.operators.feed import carried_final_bars, live_bar_feed, running_bars
from barsmith.operators.indicators import bar_indicators as indicators_of
from barsmith.operators.volume import volume_bars as bars_by_volume
from barsmith.plans.common import fresh_dir, history, trades
from barsmith.sinks.files import write_lines
from barsmith.schemas import BAR_COLUMNS, MEASURES

SYMBOL = ("symbol",)
ARCHIVE_END = "2024-05-13T00:00:00Z"


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute buy and sell OHLC bars with counts and volumes per symbol."""
    return B.trade_bars(trades(spark, data_dir), SYMBOL, "1 minute")


def merged_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars over all instruments merged into one series, as a single-key job keys them."""
    return B.trade_bars(trades(spark, data_dir), (), "1 minute")


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour bars per symbol, where several trades per bar make open, high, low and close differ."""
    return B.trade_bars(trades(spark, data_dir), SYMBOL, "1 hour")


def multi_width_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars per symbol at 1, 5, 15, 60 and 1440 minutes, from one aggregation of the trades."""
    return B.multi_width_bars(trades(spark, data_dir), SYMBOL, (1, 5, 15, 60, 1440))


def _part(data_dir, spark, cols):
    return minute_bars(spark, data_dir).select("symbol", "window_end", *cols)


def ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, highest, lowest and last price per symbol and minute, in arrival order."""
    return _part(data_dir, spark, ["open", "high", "low", "close"])


def buy_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, highest, lowest and last buy price per symbol and minute; -1 without buys."""
    return _part(data_dir, spark, ["buy_open", "buy_high", "buy_low", "buy_close"])


def sell_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, highest, lowest and last sell price per symbol and minute; every non-buy is a sell."""
    return _part(data_dir, spark, ["sell_open", "sell_high", "sell_low", "sell_close"])


def trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, buys and sells per symbol and minute."""
    return _part(data_dir, spark, ["trades", "buys", "sells"])


def side_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded size per side, per symbol and minute."""
    return _part(data_dir, spark, ["buy_volume", "sell_volume"])


def last_trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade time of the last buy and last sell to arrive, per symbol and minute."""
    return _part(data_dir, spark, ["last_buy_timestamp", "last_sell_timestamp"])


def assign_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived trade labelled with the end of its one-minute window."""
    return R.assign_window(trades(spark, data_dir))


def running_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade with the bar of its symbol's minute so far, in arrival order."""
    t = trades(spark, data_dir).select("symbol", "seq", "timestamp", "side", "size", "price")
    return running_bars(t, SYMBOL).select("seq", "symbol", "window_end", *MEASURES)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars with each idle minute inside a symbol's span carried flat from the bar before."""
    return G.fill_gaps(minute_bars(spark, data_dir), SYMBOL, "1 minute")


def fill_gaps_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars carried flat through idle minutes and on to the end of the archive, so every series ends together."""
    return G.fill_gaps(minute_bars(spark, data_dir), SYMBOL, "1 minute", until=ARCHIVE_END)


def hourly_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars with each idle hour inside a symbol's span carried flat."""
    return G.fill_gaps(hourly_bars(spark, data_dir), SYMBOL, "1 hour")


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how many minutes of its active span had no trades: the size of the gap-filling work."""
    return G.gap_report(minute_bars(spark, data_dir), SYMBOL, "1 minute")


def bars_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars rolled up from minute bars without rereading the trades."""
    return B.bars_from_bars(minute_bars(spark, data_dir), SYMBOL, "1 hour")


def dedup_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars counting each exchange match id once: the row with the
    least ``seq`` of each match id stands for it."""
    h = history(spark, data_dir).select("trdMatchID", "symbol", "seq", "timestamp", "side", "size", "price")
    return B.trade_bars(R.first_deliveries(h), SYMBOL, "1 minute")


def deadline_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final bars the live job emits: trades that arrived within 4 s of their minute's end, stamped."""
    return C.deadline_bars(trades(spark, data_dir), SYMBOL, "1 minute", "4 seconds")


def late_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flagged late-only bar per minute that received trades after its 4 s deadline."""
    return C.late_trade_bars(trades(spark, data_dir), SYMBOL, "1 minute", "4 seconds")


def revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """A minute's cumulative bar re-emitted for each late trade within a 5-minute retention."""
    return C.revised_bars(trades(spark, data_dir), SYMBOL, "1 minute", "4 seconds", "5 minutes")


def heartbeat_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bars repeated every 63 s while no newer bar arrives, so consumers see a series is alive."""
    return C.heartbeat_bars(deadline_bars(spark, data_dir), SYMBOL, "63 seconds", until=ARCHIVE_END)


def live_bar_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed: a running bar after every trade and the final and carried bars of each minute."""
    return live_bar_feed(trades(spark, data_dir), SYMBOL)


def encode_bars_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bars as JSON payloads with the published field names and epoch-millisecond times."""
    return deadline_bars(spark, data_dir).select("symbol", "window_end", bar_json().alias("payload"))


def bars_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bars as the printed text lines, also written to a text folder."""
    out = fresh_dir(spark, "bar-text")
    deadline_bars(spark, data_dir).select("symbol", "window_end", bar_text().alias("line")).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    write_lines(lines, f"{out}/text")
    return lines


def carried_deadline_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped deadline bars with idle minutes carried, as the backfill stores them."""
    from barsmith.operators.bars import stamp_bars

    return stamp_bars(carried_final_bars(trades(spark, data_dir), SYMBOL)).select(
        "symbol", "window_end", *BAR_COLUMNS, "is_filled"
    )


def trade_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange trades the archive received more than once, how often and when."""
    return R.trade_redeliveries(history(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, how long trades take to arrive: quantiles to choose the watermark and the grace."""
    return R.arrival_delay_quantiles(trades(spark, data_dir))


def trade_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, rows the bar rules treat specially: odd sides, zero or missing prices and sizes, missing times."""
    return R.validation_report(history(spark, data_dir))


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day, trades that missed the 4 s closing deadline and by how much."""
    return R.late_trade_report(trades(spark, data_dir))


def grace_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trades, bars and symbols each candidate grace would leave late."""
    return R.grace_sensitivity(trades(spark, data_dir))


def hourly_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five symbols with the most traded size in each hour."""
    return R.top_symbols_by_hour(trades(spark, data_dir))


def daily_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: prices, volume, average price, buying pressure, activity and volatility."""
    return R.daily_market_report(history(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of 100,000 contracts per symbol, so busy periods get more bars than quiet ones."""
    return bars_by_volume(history(spark, data_dir).select("symbol", "seq", "timestamp", "side", "size", "price"))


def merged_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars over all instruments merged into one series, idle minutes carried flat."""
    return G.fill_gaps(merged_minute_bars(spark, data_dir), (), "1 minute")


def bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages, price bands, relative strength and true range on gap-free hourly bars of valid prices."""
    bars = B.trade_bars(trades(spark, data_dir).where("price > 0"), SYMBOL, "1 hour")
    return indicators_of(G.fill_gaps(bars, SYMBOL, "1 hour"))


def order_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming order rebuilt from its fills, with what it paid and the price before it and a minute later."""
    fills = fresh_dir(spark, "fills")
    O.fills_by_time(history(spark, data_dir)).write.parquet(fills)
    return O.price_impact(spark.read.parquet(fills))
