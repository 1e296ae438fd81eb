"""Volume bars against a plain loop, and the upkeep of the stored bar table on
small hand-made bars."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barsmith.functions.columns import utc_wall_time
from barsmith.operators.store import consolidate_store, missing_bars
from barsmith.operators.volume import volume_bars
from barsmith.plans import archive
from barsmith.schemas import MEASURES, STORE_COLUMNS

NOON = dt.datetime(2024, 5, 10, 12, 0)


@pytest.mark.parametrize("chunks", [1, 7])
def test_volume_bars_against_a_loop(spark, chunks):
    draw = random.Random(5)
    rows = [(draw.choice(["A", "A", "A", "B", None]), i, NOON, "Buy", draw.choice([None, 0, 1, 40, 250]), 1.0 + i) for i in range(300)]
    rows.append(("A", 300, None, "Buy", 99, 1.0))
    trades = spark.createDataFrame(rows, "symbol string, seq long, timestamp timestamp, side string, size long, price double")
    total, expected = {}, {}
    for symbol, seq, time, _, size, price in rows:
        if time:
            bar = total.get(symbol, 0) // 100
            first, _, n, opened, _ = expected.get((symbol, bar), (seq, seq, 0, price, price))
            expected[symbol, bar] = (first, seq, n + 1, opened, price)
            total[symbol] = total.get(symbol, 0) + (size or 0)
    found = volume_bars(trades, 100, chunks=chunks).select("symbol", "bar", "first_seq", "last_seq", "trades", "open", "close")
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected


def stored_bars(spark, rows):
    """A bar table of ``(symbol, minute, trades, buys, price, written)`` rows."""
    bars = spark.createDataFrame(rows, "symbol string, minute int, trades long, buys long, price double, written int")
    end = F.timestamp_seconds(F.lit(1715342400) + 60 * F.col("minute"))
    price = {
        "buy": F.when(F.col("buys") > 0, F.col("price")).otherwise(-1.0),
        "sell": F.when(F.col("trades") > F.col("buys"), F.col("price")).otherwise(-1.0),
    }
    columns = {c: price.get(c.split("_")[0], F.col("price")) for c in MEASURES}
    columns |= {"trades": F.col("trades"), "buys": F.col("buys"), "sells": F.col("trades") - F.col("buys")}
    columns |= {"buy_volume": F.col("buys") * 10.0, "sell_volume": (F.col("trades") - F.col("buys")) * 10.0}
    columns |= {"last_buy_timestamp": F.when(F.col("buys") > 0, end), "last_sell_timestamp": F.lit(None).cast("timestamp")}
    columns |= {"timestamp": end, "timestamp_tf_rounded_ntz": utc_wall_time(end), "timestamp_tf_rounded_tz": end}
    columns |= {"symbol": F.col("symbol"), "processing_timestamp": F.timestamp_seconds(F.unix_seconds(end) + F.col("written"))}
    return bars.select(*[columns[c].alias(c) for c in STORE_COLUMNS])


def test_consolidated_bars_merge_late_rows_and_drop_copies(spark):
    table = stored_bars(spark, [
        ("A", 1, 2, 2, 5.0, 4), ("A", 1, 2, 2, 5.0, 4), ("A", 1, 1, 0, 9.0, 30), ("A", 1, 0, 0, 1.0, 2),
        ("A", 2, 0, 0, 7.0, 4), ("A", 2, 0, 0, 8.0, 5), (None, 1, 1, 0, 3.0, 4),
    ])
    one = consolidate_store(table)
    columns = ["trades", "buys", "sells", "buy_volume", "open", "high", "low", "close", "buy_close", "sell_open"]
    found = {(r.symbol, r.timestamp.minute): tuple(r[c] for c in columns) for r in one.collect()}
    assert found == {
        ("A", 1): (3, 2, 1, 20.0, 5.0, 9.0, 5.0, 9.0, 5.0, 9.0),
        ("A", 2): (0, 0, 0, 0.0, 7.0, 7.0, 7.0, 7.0, -1.0, -1.0),
        (None, 1): (1, 0, 1, 0.0, 3.0, 3.0, 3.0, 3.0, -1.0, 3.0),
    }
    assert consolidate_store(one).exceptAll(one).isEmpty() and one.count() == 3


def test_missing_bars_follow_the_last_stored_one(spark):
    table = stored_bars(spark, [("A", 1, 1, 1, 5.0, 4), ("A", 1, 1, 0, 6.0, 9), (None, 3, 1, 1, 2.0, 4)])
    new = stored_bars(spark, [("A", 1, 9, 9, 9.0, 4), ("A", 3, 1, 1, 8.0, 4), ("B", 2, 1, 1, 4.0, 4), ("B", 9, 1, 1, 4.0, 4)])
    clock = dt.datetime(2024, 5, 10, 12, 4, 10, tzinfo=dt.timezone.utc)
    missing = missing_bars(table, new.withColumn("window_end", F.col("timestamp")), clock)
    found = sorted((str(r.symbol), r.timestamp.minute, r.trades, r.close) for r in missing.collect())
    assert found == [
        ("A", 2, 0, 5.0), ("A", 3, 1, 8.0), ("A", 4, 0, 8.0),
        ("B", 2, 1, 4.0), ("B", 3, 0, 4.0), ("B", 4, 0, 4.0), ("None", 4, 0, 2.0),
    ]
    stored = table.unionByName(missing)
    assert missing_bars(stored, new.withColumn("window_end", F.col("timestamp")), clock).isEmpty()


def test_volume_bars_hold_all_trades(spark, sf001):
    totals = [F.sum(c).alias(c) for c in ("trades", "buy_volume", "sell_volume")]
    by_volume = archive.volume_bars(spark, sf001).groupBy("symbol").agg(*totals)
    by_minute = archive.minute_bars(spark, sf001).groupBy("symbol").agg(*totals)
    assert by_volume.exceptAll(by_minute).isEmpty() and by_minute.exceptAll(by_volume).isEmpty()
