"""Bars, running bars and gap filling on random trades against a sequential
model that folds trades one by one in arrival order."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barsmith.operators import bars as B

SCHEMA = "seq long, symbol string, timestamp timestamp, side string, size long, price double"
BASE = dt.datetime(2024, 1, 1)

# Random trades made up for the test: odd sides, null, zero and negative
# prices and sizes, times over a few minutes, some rows repeated.
trade = st.tuples(
    st.sampled_from(["A", "B"]),
    st.integers(0, 299_999),
    st.sampled_from(["Buy", "Sell", "buy", "", None]),
    st.one_of(st.none(), st.integers(-5, 500)),
    st.one_of(st.none(), st.sampled_from([0.0, -2.5, 1.0, 99.5, 100.0, 101.25])),
)
trades_strategy = st.lists(trade, min_size=1, max_size=40).flatmap(
    lambda ts: st.lists(st.integers(0, len(ts) - 1), max_size=3).map(lambda rep: (ts, rep))
)


def rows_of(case):
    ts, repeats = case
    rows = [(i * 10, sym, BASE + dt.timedelta(milliseconds=ms), side, size, price) for i, (sym, ms, side, size, price) in enumerate(ts)]
    return rows + [rows[i] for i in repeats]


def window_of(t: dt.datetime) -> dt.datetime:
    return BASE + dt.timedelta(minutes=(t - BASE) // dt.timedelta(minutes=1) + 1)


def fold(rows):
    """Sequential model: fold trades of one window in seq order."""
    bar = {"trades": 0, "buys": 0, "sells": 0, "buy_volume": 0.0, "sell_volume": 0.0, "open": None, "high": None,
           "low": None, "close": None, "last_buy_timestamp": None, "last_sell_timestamp": None}
    for s in ("buy", "sell"):
        for p in ("open", "high", "low", "close"):
            bar[f"{s}_{p}"] = None
    for seq, _, ts, side, size, price in sorted(rows, key=lambda r: r[0]):
        p = 0.0 if price is None else price
        q = 0.0 if size is None else float(size)
        s = "buy" if side == "Buy" else "sell"
        bar["trades"] += 1
        bar[f"{s}s"] += 1
        bar[f"{s}_volume"] += q
        for pre in ("", f"{s}_"):
            bar[f"{pre}open"] = p if bar[f"{pre}open"] is None else bar[f"{pre}open"]
            bar[f"{pre}high"] = p if bar[f"{pre}high"] is None else max(bar[f"{pre}high"], p)
            bar[f"{pre}low"] = p if bar[f"{pre}low"] is None else min(bar[f"{pre}low"], p)
            bar[f"{pre}close"] = p
        bar[f"last_{s}_timestamp"] = ts
    for k, v in list(bar.items()):
        if v is None and not k.startswith("last_"):
            bar[k] = -1.0
    return bar


def model_bars(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r[1], window_of(r[2])), []).append(r)
    return {k: fold(v) for k, v in groups.items()}


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(trades_strategy)
def test_bars_equal_sequential_model(spark, case):
    rows = rows_of(case)
    got = {(r.symbol, r.window_end): r.asDict() for r in B.trade_bars(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = model_bars(rows)
    assert set(got) == set(want)
    for k, bar in want.items():
        for n, v in bar.items():
            assert same(got[k][n], v), (k, n, got[k][n], v)
        g = got[k]
        assert g["trades"] == g["buys"] + g["sells"]
        assert g["low"] <= min(g["open"], g["close"]) and max(g["open"], g["close"]) <= g["high"]
