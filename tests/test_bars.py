"""Bar rules on small hand-made trades, including the worked cases of the
job: final bars with gap filling, running bars, late trades, odd prices,
payloads and heartbeats."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from barsmith.operators import bars as B
from barsmith.operators import closing as C

SCHEMA = "seq long, symbol string, arrival_ts timestamp, timestamp timestamp, side string, size long, price double"


def t(h, m, s, ms=0):
    return dt.datetime(2024, 1, 1, h, m, s, ms * 1000)


# Trades made up for the test; arrival order differs from trade-time order.
SAMPLE = [
    (10, "S0", t(0, 0, 10, 200), t(0, 0, 10), "Buy", 100, 100.0),
    (20, "S0", t(0, 0, 10, 200), t(0, 0, 10), "Sell", 200, 99.5),
    (30, "S0", t(0, 0, 30, 200), t(0, 0, 30), "Buy", 300, 102.0),
    (40, "S0", t(0, 0, 31), t(0, 0, 5), "Buy", 50, 101.0),
    (50, "S0", t(0, 1, 0, 200), t(0, 1, 0), "Buy", 10, 103.0),
    (60, "S0", t(0, 1, 2), t(0, 0, 59, 999), None, 25, 98.0),
    (70, "S0", t(0, 4, 20, 200), t(0, 4, 20), "Sell", 40, 97.0),
]
LATE = (65, "S0", t(0, 3, 30), t(0, 0, 40), "Sell", 5, 90.0)


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(SAMPLE, SCHEMA)


def row_of(df, **where):
    rows = [r for r in df.collect() if all(getattr(r, k) == v for k, v in where.items())]
    assert len(rows) == 1, rows
    return rows[0]


def prices(r, side=""):
    p = f"{side}_" if side else ""
    return (getattr(r, f"{p}open"), getattr(r, f"{p}high"), getattr(r, f"{p}low"), getattr(r, f"{p}close"))


def test_prices_around_orders(spark):
    from barsmith.operators.orders import fills_by_time, price_impact

    # Trades made up for the test; two fills of one order, a copy, a null time.
    rows = [
        ("a", 1, "X", t(0, 0, 1), "Buy", 2, 10.0), ("b", 2, "X", t(0, 0, 1), "Buy", 1, 13.0), ("a", 9, "X", t(0, 0, 1), "Buy", 2, 10.0),
        ("c", 3, "X", t(0, 0, 1), None, 5, 9.0), ("d", 4, "X", t(0, 1, 1), "Sell", 1, 8.0), ("e", 5, "X", t(3, 59, 30), "Buy", 1, 7.0),
        ("f", 6, "X", t(4, 0, 29), "Buy", 1, 6.0), ("g", 7, "X", None, "Buy", 1, 5.0), ("h", 8, "Y", t(4, 0, 29), "Buy", 1, 0.0),
    ]
    history = spark.createDataFrame(rows, "trdMatchID string, seq long, symbol string, timestamp timestamp, side string, size long, price double")
    found = price_impact(fills_by_time(history)).orderBy("timestamp", "side").collect()
    assert [tuple(r)[1:] for r in found] == [
        (t(0, 0, 1), "Buy", 2, 3, 11.0, 13.0, None, 8.0),
        (t(0, 0, 1), "Sell", 1, 5, 9.0, 9.0, None, 8.0),
        (t(0, 1, 1), "Sell", 1, 1, 8.0, 8.0, 9.0, 8.0),
        (t(3, 59, 30), "Buy", 1, 1, 7.0, 7.0, 8.0, 6.0),
        (t(4, 0, 29), "Buy", 1, 1, 6.0, 6.0, 7.0, 6.0),
    ]


def test_utc_wall_time_in_a_repeated_hour(spark):
    from barsmith.functions.columns import utc_wall_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        wall = spark.sql("select timestamp_seconds(1730615400) as at").select(utc_wall_time("at").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert wall == "2024-11-03 06:30:00"


def test_late_policies(spark):
    df = spark.createDataFrame(SAMPLE + [LATE], SCHEMA)
    final = C.deadline_bars(df)
    assert row_of(final, window_end=t(0, 1, 0)).trades == 5
    late = C.late_trade_bars(df).collect()
    assert len(late) == 1 and late[0].is_late
    assert (late[0].trades, late[0].sells, late[0].sell_volume, prices(late[0], "sell"), prices(late[0], "buy")) == (
        1, 1, 5.0, (90.0,) * 4, (-1.0,) * 4)
    rev = C.revised_bars(df)
    r1 = row_of(rev, window_end=t(0, 1, 0), revision=1)
    assert (r1.trades, r1.buys, r1.sells, r1.sell_volume) == (6, 3, 3, 230.0)
    assert prices(r1, "sell") == (99.5, 99.5, 90.0, 90.0) and prices(r1) == (100.0, 102.0, 90.0, 90.0)
    assert r1.last_sell_timestamp == t(0, 0, 40)
    assert row_of(rev, window_end=t(0, 1, 0), revision=0).trades == 5


def test_true_extremes_for_odd_prices(spark):
    def bar(ps):
        rows = [(i, "S", t(0, 0, 1), t(0, 0, 1), "Buy", 1, p) for i, p in enumerate(ps)]
        return prices(B.trade_bars(spark.createDataFrame(rows, SCHEMA)).collect()[0])

    assert bar([5.0, 0.0, 7.0]) == (5.0, 7.0, 0.0, 7.0)
    assert bar([-3.0, -2.0]) == (-3.0, -2.0, -3.0, -2.0)
    assert bar([-1.0, 4.0]) == (-1.0, 4.0, -1.0, 4.0)
    assert bar([None, 4.0]) == (0.0, 4.0, 0.0, 4.0)


def test_series_keys(spark):
    rows = [(1, "A", t(0, 0, 1), t(0, 0, 1), "Buy", 1, 1.0), (2, "B", t(0, 0, 2), t(0, 0, 2), "Buy", 1, 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert B.trade_bars(df, ()).count() == 1
    assert B.trade_bars(df, ("symbol",)).count() == 2


def test_heartbeat_copies(sample):
    final = C.deadline_bars(sample).where(F.col("window_end") == t(0, 1, 0)).withColumn("processing_timestamp", F.lit(t(0, 1, 3)))
    beats = C.heartbeat_bars(final, until=dt.datetime(2024, 1, 1, 0, 4, tzinfo=dt.timezone.utc)).orderBy("timestamp").collect()
    assert [(r.timestamp, r.is_copy, r.trades) for r in beats] == [
        (t(0, 1, 0), False, 5), (t(0, 2, 6), True, 5), (t(0, 3, 9), True, 5)]


def test_bar_aggregation_is_one_exchange_without_python(spark, sample):
    plan = B.trade_bars(sample)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_multi_width_rollup_equals_direct_bars(spark, sf001):
    from barsmith.plans.common import trades

    tr = trades(spark, sf001)
    multi = B.multi_width_bars(tr, ("symbol",), (1, 15, 60))
    for w in (15, 60):
        direct = B.trade_bars(tr, ("symbol",), f"{w} minutes")
        mine = multi.where(F.col("width_minutes") == w).drop("width_minutes")
        assert mine.exceptAll(direct).count() == 0 and direct.exceptAll(mine).count() == 0


def test_revisions_without_a_symbol_keep_trades_in_time(spark):
    from barsmith.operators.closing import revised_bars

    rows = [(1, None, t(0, 0, 1), t(0, 0, 1), "Buy", 1, 10.0), (2, None, t(0, 2, 0), t(0, 0, 2), "Buy", 1, 11.0)]
    got = sorted((r.revision, r.trades, r.open, r.close) for r in revised_bars(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 1, 10.0, 10.0), (1, 2, 10.0, 11.0)]
