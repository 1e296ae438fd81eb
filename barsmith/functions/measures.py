"""The bar measures as Spark aggregate expressions.

A *bar state* holds the 19 measures with NULL for the prices and times of a
side that has no trade, plus six order columns (``first_seq``, ``last_seq`` and
their per-side forms) that record where in arrival order the first and last
trade of the bar lie. States of disjoint sets of trades merge exactly, which is
what lets wide bars be rolled up from narrow ones, running bars be split into
chunks, and streams be folded batch by batch.

Rules:

* ``trades`` counts rows; ``buys`` rows whose side is exactly ``Buy``; ``sells``
  all other rows, null side included.
* volumes sum ``size`` per side; null size counts as 0.
* ``open``/``close`` are the prices of the least/greatest order value,
  ``high``/``low`` the greatest/least price; null price counts as 0.
* side prices use the same rules within the side; the last buy/sell time is
  the trade time of that side's greatest order value.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import col_of, is_buy
from barsmith.schemas import MEASURES, PRICE_MEASURES

SEQ_COLUMNS = ["first_seq", "last_seq", "buy_first_seq", "buy_last_seq", "sell_first_seq", "sell_last_seq"]
STATE_COLUMNS = MEASURES + SEQ_COLUMNS


def state_exprs(order_by="seq", side="side", size="size", price="price", ts="timestamp") -> dict[str, Column]:
    """Unaliased expressions of the bar state, by column name."""
    buy = is_buy(side)
    sell = ~buy
    seq = col_of(order_by)
    p = F.coalesce(col_of(price).cast("double"), F.lit(0.0))
    q = F.coalesce(col_of(size).cast("double"), F.lit(0.0))
    t = col_of(ts)
    buy_seq = F.when(buy, seq)
    sell_seq = F.when(sell, seq)
    return {
        "trades": F.count(F.lit(1)),
        "buys": F.count_if(buy),
        "sells": F.count_if(sell),
        "buy_volume": F.sum(F.when(buy, q).otherwise(F.lit(0.0))),
        "sell_volume": F.sum(F.when(sell, q).otherwise(F.lit(0.0))),
        "buy_open": F.min_by(p, buy_seq),
        "sell_open": F.min_by(p, sell_seq),
        "buy_high": F.max(F.when(buy, p)),
        "sell_high": F.max(F.when(sell, p)),
        "buy_low": F.min(F.when(buy, p)),
        "sell_low": F.min(F.when(sell, p)),
        "buy_close": F.max_by(p, buy_seq),
        "sell_close": F.max_by(p, sell_seq),
        "last_buy_timestamp": F.max_by(t, buy_seq),
        "last_sell_timestamp": F.max_by(t, sell_seq),
        "open": F.min_by(p, seq),
        "high": F.max(p),
        "low": F.min(p),
        "close": F.max_by(p, seq),
        "first_seq": F.min(seq),
        "last_seq": F.max(seq),
        "buy_first_seq": F.min(buy_seq),
        "buy_last_seq": F.max(buy_seq),
        "sell_first_seq": F.min(sell_seq),
        "sell_last_seq": F.max(sell_seq),
    }


def merge_exprs() -> dict[str, Column]:
    """Unaliased expressions merging bar states, by column name."""
    c = F.col
    return {
        "trades": F.sum("trades"),
        "buys": F.sum("buys"),
        "sells": F.sum("sells"),
        "buy_volume": F.sum("buy_volume"),
        "sell_volume": F.sum("sell_volume"),
        "buy_open": F.min_by("buy_open", c("buy_first_seq")),
        "sell_open": F.min_by("sell_open", c("sell_first_seq")),
        "buy_high": F.max("buy_high"),
        "sell_high": F.max("sell_high"),
        "buy_low": F.min("buy_low"),
        "sell_low": F.min("sell_low"),
        "buy_close": F.max_by("buy_close", c("buy_last_seq")),
        "sell_close": F.max_by("sell_close", c("sell_last_seq")),
        "last_buy_timestamp": F.max_by("last_buy_timestamp", c("buy_last_seq")),
        "last_sell_timestamp": F.max_by("last_sell_timestamp", c("sell_last_seq")),
        "open": F.min_by("open", c("first_seq")),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": F.max_by("close", c("last_seq")),
        "first_seq": F.min("first_seq"),
        "last_seq": F.max("last_seq"),
        "buy_first_seq": F.min("buy_first_seq"),
        "buy_last_seq": F.max("buy_last_seq"),
        "sell_first_seq": F.min("sell_first_seq"),
        "sell_last_seq": F.max("sell_last_seq"),
    }


def _earlier(a_seq: Column, b_seq: Column) -> Column:
    """True when state a's order value comes first (or b has none)."""
    return b_seq.isNull() | (a_seq.isNotNull() & (a_seq <= b_seq))


def _later(a_seq: Column, b_seq: Column) -> Column:
    return b_seq.isNull() | (a_seq.isNotNull() & (a_seq >= b_seq))


def combine_states(a: str, b: str) -> list[Column]:
    """Column expressions merging two bar states held side by side in struct
    columns ``a`` and ``b`` (either may be null). Exact for disjoint trade sets."""

    def x(s, n):
        return F.col(f"{s}.{n}")

    def add(n):
        return (F.coalesce(x(a, n), F.lit(0)) + F.coalesce(x(b, n), F.lit(0))).alias(n)

    def pick_first(n, seq):
        return F.when(_earlier(x(a, seq), x(b, seq)), x(a, n)).otherwise(x(b, n)).alias(n)

    def pick_last(n, seq):
        return F.when(_later(x(a, seq), x(b, seq)), x(a, n)).otherwise(x(b, n)).alias(n)

    return [
        add("trades"),
        add("buys"),
        add("sells"),
        (F.coalesce(x(a, "buy_volume"), F.lit(0.0)) + F.coalesce(x(b, "buy_volume"), F.lit(0.0))).alias("buy_volume"),
        (F.coalesce(x(a, "sell_volume"), F.lit(0.0)) + F.coalesce(x(b, "sell_volume"), F.lit(0.0))).alias("sell_volume"),
        pick_first("buy_open", "buy_first_seq"),
        pick_first("sell_open", "sell_first_seq"),
        F.greatest(x(a, "buy_high"), x(b, "buy_high")).alias("buy_high"),
        F.greatest(x(a, "sell_high"), x(b, "sell_high")).alias("sell_high"),
        F.least(x(a, "buy_low"), x(b, "buy_low")).alias("buy_low"),
        F.least(x(a, "sell_low"), x(b, "sell_low")).alias("sell_low"),
        pick_last("buy_close", "buy_last_seq"),
        pick_last("sell_close", "sell_last_seq"),
        pick_last("last_buy_timestamp", "buy_last_seq"),
        pick_last("last_sell_timestamp", "sell_last_seq"),
        pick_first("open", "first_seq"),
        F.greatest(x(a, "high"), x(b, "high")).alias("high"),
        F.least(x(a, "low"), x(b, "low")).alias("low"),
        pick_last("close", "last_seq"),
        F.least(x(a, "first_seq"), x(b, "first_seq")).alias("first_seq"),
        F.greatest(x(a, "last_seq"), x(b, "last_seq")).alias("last_seq"),
        F.least(x(a, "buy_first_seq"), x(b, "buy_first_seq")).alias("buy_first_seq"),
        F.greatest(x(a, "buy_last_seq"), x(b, "buy_last_seq")).alias("buy_last_seq"),
        F.least(x(a, "sell_first_seq"), x(b, "sell_first_seq")).alias("sell_first_seq"),
        F.greatest(x(a, "sell_last_seq"), x(b, "sell_last_seq")).alias("sell_last_seq"),
    ]


def measure_columns(missing_price: float | None = -1.0) -> list[Column]:
    """The 19 measures of a bar state in published order; prices of a side
    without trades become ``missing_price`` (-1 by default; None keeps NULL)."""
    out = []
    for n in MEASURES:
        c = F.col(n)
        if n in ("trades", "buys", "sells"):
            c = F.coalesce(c.cast("long"), F.lit(0).cast("long"))
        elif n in ("buy_volume", "sell_volume"):
            c = F.coalesce(c.cast("double"), F.lit(0.0))
        elif n in PRICE_MEASURES and missing_price is not None:
            c = F.coalesce(c.cast("double"), F.lit(float(missing_price)))
        out.append(c.alias(n))
    return out


def state_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{n}").alias(n) for n in STATE_COLUMNS])


def state_aggregates(order_by="seq", side="side", size="size", price="price", ts="timestamp") -> list[Column]:
    """Aggregate expressions turning trades into one bar state per group.

    Usable in ``groupBy().agg``, where Spark aggregates partially before the
    shuffle, so a hot group never travels as raw rows.
    """
    return [e.alias(n) for n, e in state_exprs(order_by, side, size, price, ts).items()]


def state_over(w: Window, order_by="seq", side="side", size="size", price="price", ts="timestamp") -> list[Column]:
    """The bar state of each row's window frame."""
    return [e.over(w).alias(n) for n, e in state_exprs(order_by, side, size, price, ts).items()]


def merge_aggregates() -> list[Column]:
    """Aggregate expressions merging several bar states of one group into one."""
    return [e.alias(n) for n, e in merge_exprs().items()]


def merge_over(w: Window) -> list[Column]:
    """merge_aggregates evaluated over a window frame."""
    return [e.over(w).alias(n) for n, e in merge_exprs().items()]
