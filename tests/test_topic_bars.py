"""Bars built from the decoded topic, checked with DuckDB over the decoded
trades (whose decoding is checked on its own), and approximate quantiles
checked against exact ranks."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from barsmith.plans import archive, topic
from tests.frames import assert_same_rows

def measures(over: str = "") -> str:
    o = f" {over}" if over else ""
    return f"""count(*){o} AS trades, count_if(b){o} AS buys, count_if(NOT b){o} AS sells,
  sum(CASE WHEN b THEN q ELSE 0 END){o} AS buy_volume, sum(CASE WHEN NOT b THEN q ELSE 0 END){o} AS sell_volume,
  coalesce(arg_min(px, o) FILTER (WHERE b){o}, -1) AS buy_open, coalesce(arg_min(px, o) FILTER (WHERE NOT b){o}, -1) AS sell_open,
  coalesce(max(px) FILTER (WHERE b){o}, -1) AS buy_high, coalesce(max(px) FILTER (WHERE NOT b){o}, -1) AS sell_high,
  coalesce(min(px) FILTER (WHERE b){o}, -1) AS buy_low, coalesce(min(px) FILTER (WHERE NOT b){o}, -1) AS sell_low,
  coalesce(arg_max(px, o) FILTER (WHERE b){o}, -1) AS buy_close, coalesce(arg_max(px, o) FILTER (WHERE NOT b){o}, -1) AS sell_close,
  arg_max(ts, o) FILTER (WHERE b){o} AS last_buy_timestamp, arg_max(ts, o) FILTER (WHERE NOT b){o} AS last_sell_timestamp,
  arg_min(px, o){o} AS open, max(px){o} AS high, min(px){o} AS low, arg_max(px, o){o} AS close"""


MEASURES = measures()


def tables(spark, d):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    decoded = topic.decode_trades(spark, d).toPandas()
    history = archive.history(spark, d).toPandas()
    con.register("decoded", decoded)
    con.register("history", history)
    return con


def prep(src, order):
    return f"""SELECT symbol, {order} AS o, timestamp AS ts, arrival_ts, (side = 'Buy' AND side IS NOT NULL) AS b,
        coalesce(CAST(size AS DOUBLE), 0) AS q, coalesce(price, 0) AS px,
        time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_end FROM {src} WHERE timestamp IS NOT NULL"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, tables(spark, d)


def test_replay_topic_bars(spark, case):
    d, con = case
    want = con.execute(f"SELECT symbol, window_end, {MEASURES} FROM ({prep('decoded', 'seq')}) GROUP BY 1, 2").df()
    assert_same_rows(topic.replay_topic_bars(spark, d).toPandas(), want)


def test_topic_late_trade_bars(spark, case):
    d, con = case
    want = con.execute(
        f"SELECT symbol, window_end, {MEASURES}, true AS is_late FROM ({prep('decoded', 'seq')}) "
        "WHERE arrival_ts >= window_end + INTERVAL 4 SECOND GROUP BY 1, 2"
    ).df()
    assert_same_rows(topic.topic_late_trade_bars(spark, d).toPandas(), want)


def test_topic_running_bars(spark, case):
    d, con = case
    over = "OVER (PARTITION BY symbol, window_end ORDER BY o RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    m = measures(over)
    src = prep("decoded", "seq").replace("SELECT symbol,", "SELECT partition, \"offset\", position, symbol,")
    want = con.execute(f"SELECT partition, \"offset\", position, symbol, window_end, {m} FROM ({src})").df()
    assert_same_rows(topic.topic_running_bars(spark, d).toPandas(), want)


def test_unified_bar_history(spark, case):
    d, con = case
    src = f"""SELECT *, row_number() OVER (ORDER BY arrival_ts, src, seq) AS rk FROM (
        SELECT symbol, seq, timestamp, arrival_ts, side, size, price, 0 AS src FROM history
        UNION ALL SELECT symbol, seq, timestamp, arrival_ts, side, size, price, 1 AS src FROM decoded)"""
    want = con.execute(f"SELECT symbol, window_end, {MEASURES} FROM ({prep(f'({src})', 'rk')}) GROUP BY 1, 2").df()
    assert_same_rows(topic.unified_bar_history(spark, d).toPandas(), want)


def test_message_lateness(spark, case):
    d, con = case
    events = topic.message_event_time(spark, d).toPandas()
    con.register("events", events)
    want = con.execute(
        """SELECT time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS hour_end, count(*) AS messages,
           count_if(epoch_us(arrival_ts) - epoch_us(event_time) > 3000000) AS over_3s,
           count_if(epoch_us(arrival_ts) - epoch_us(event_time) > 4000000) AS over_4s,
           max((epoch_us(arrival_ts) - epoch_us(event_time)) // 1000) AS max_delay_ms
           FROM events GROUP BY 1"""
    ).df()
    assert_same_rows(topic.message_lateness_report(spark, d).toPandas(), want)


def test_delay_quantiles_within_rank_error(spark, sf001):
    got = archive.arrival_delay_quantiles(spark, sf001).toPandas().set_index("symbol")
    h = archive.history(spark, sf001).toPandas()
    h = h[h["timestamp"].notna()]
    h["d"] = (h["arrival_ts"] - h["timestamp"]).dt.total_seconds() * 1000
    for sym, g in h.groupby("symbol"):
        ds = np.sort(g["d"].to_numpy())
        row = got.loc[sym]
        assert row.trades == len(ds)
        assert abs(row.max_delay_ms - ds[-1]) < 1e-6
        for col, q in (("p50_ms", 0.5), ("p99_ms", 0.99), ("p999_ms", 0.999)):
            hits = np.flatnonzero(np.isclose(ds, row[col], atol=1e-6))
            assert len(hits), (sym, col)
            fracs = (hits + 1) / len(ds)
            assert np.min(np.abs(fracs - q)) <= 0.01 + 1.0 / len(ds), (sym, col)
