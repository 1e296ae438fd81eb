"""Closing bars on the arrival clock: deadline bars, late-only bars, revised
bars and heartbeats.

The live job closes a window ``grace`` after it ends by the wall clock. On a
table the arrival time of each trade stands for that clock: a trade is on time
when ``arrival_ts < window_end + grace``. On time or late is a property of the
row, so closing needs no state: every operator here is a filter followed by
grouped aggregations or ordered windows over bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import plus, to_micros, utc_wall_time
from barsmith.functions.measures import STATE_COLUMNS, combine_states, measure_columns, state_aggregates, state_struct
from barsmith.operators.bars import finish_bars, stamp_bars, with_window_end
from barsmith.operators.running import running_states
from barsmith.schemas import MEASURES


def on_time(grace="4 seconds", arrival="arrival_ts"):
    return F.col(arrival) < plus("window_end", grace)


def deadline_bars(
    trades: DataFrame, keys: Sequence[str] = ("symbol",), width="1 minute", grace="4 seconds", order_by="seq"
) -> DataFrame:
    """The final bars the live job emits: per series and window, the trades
    that arrived before the window end plus ``grace``; stamped with the window
    end, and emitted at window end plus ``grace``."""
    keys = list(keys)
    t = with_window_end(trades, width).where(on_time(grace))
    states = t.groupBy(*keys, "window_end").agg(*state_aggregates(order_by))
    return stamp_bars(finish_bars(states, keys), grace=grace)


def late_trade_bars(
    trades: DataFrame, keys: Sequence[str] = ("symbol",), width="1 minute", grace="4 seconds", order_by="seq"
) -> DataFrame:
    """One extra bar per window that received trades after its deadline,
    holding only those late trades; flagged ``is_late``."""
    keys = list(keys)
    t = with_window_end(trades, width).where(~on_time(grace))
    states = t.groupBy(*keys, "window_end").agg(*state_aggregates(order_by))
    return finish_bars(states, keys, extra=[F.lit(True).alias("is_late")])


def late_arrival_bars(labelled: DataFrame, keys: Sequence[str] = ("symbol",), grace="4 seconds", order_by="seq") -> DataFrame:
    """Late-only bars as a live job emits them: one per series, window and
    arrival time of late trades, stamped with that time. ``labelled`` trades
    carry their ``window_end``."""
    g = [*keys, "window_end", "arrival_ts"]
    states = labelled.where(~on_time(grace)).groupBy(*g).agg(*state_aggregates(order_by))
    return stamp_bars(states.select(*g, *measure_columns()), processing=F.col("arrival_ts")).drop("arrival_ts")


def revised_bars(
    trades: DataFrame,
    keys: Sequence[str] = ("symbol",),
    width="1 minute",
    grace="4 seconds",
    retention="5 minutes",
    order_by="seq",
) -> DataFrame:
    """Revision 0 is the deadline bar; each late trade arriving before window
    end plus ``retention`` then re-emits the window's cumulative bar, in arrival
    order: revision k covers the on-time trades and the first k such late
    trades. Later trades are dropped."""
    keys = list(keys)
    g = [*keys, "window_end"]
    t = with_window_end(trades, width)
    timely = t.where(on_time(grace))
    base = timely.groupBy(*g).agg(*state_aggregates(order_by))
    late = t.where(~on_time(grace) & (F.col("arrival_ts") < plus("window_end", retention)))
    running = running_states(late, keys, width, order_by, rank_col="revision", labelled=True)
    # Null keys make a series like any other.
    seeds = base.select(*[F.col(c).alias(f"_of_{c}") for c in g], state_struct().alias("_base"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in g]
    seeded = running.select(*g, "revision", state_struct().alias("_late")).join(seeds, same, "left")
    revisions = seeded.select(*g, F.col("revision").cast("int").alias("revision"), *combine_states("_base", "_late"))
    first = base.select(*g, F.lit(0).alias("revision"), *STATE_COLUMNS)
    return first.unionByName(revisions).select(*g, "revision", *measure_columns())


def heartbeat_bars(
    final_bars: DataFrame, keys: Sequence[str] = ("symbol",), period="63 seconds", until=None
) -> DataFrame:
    """Every final bar, plus copies repeating it every ``period`` after its
    emission time while the series' next bar has not arrived (and before
    ``until``). Copies keep all measures, counts included, and are labelled
    with the repeat time; ``is_copy`` marks them."""
    keys = list(keys)
    p_us = to_micros(period)
    by_series = Window.partitionBy(*keys).orderBy("processing_timestamp")
    arrive = F.unix_micros("processing_timestamp")
    limits = [F.unix_micros(F.lead("processing_timestamp").over(by_series))]
    if until is not None:
        from barsmith.operators.gaps import _micros_of

        limits.append(_micros_of(until))
    stop = F.least(*limits) if len(limits) > 1 else limits[0]
    # Copies k = 1..n with arrive + k * period < stop.
    n = F.when(stop.isNull(), F.lit(0)).otherwise(F.ceil((stop - arrive) / F.lit(p_us)) - 1).cast("long")
    base = final_bars.select(*keys, *MEASURES, "timestamp", "processing_timestamp", n.alias("_n"))
    k = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("_n"), F.lit(0).cast("long"))))
    spread = base.select(*keys, *MEASURES, "timestamp", "processing_timestamp", k.alias("_k"))
    copy = F.col("_k") > 0
    label = F.timestamp_micros(F.unix_micros("processing_timestamp") + F.col("_k") * F.lit(p_us))
    ts = F.when(copy, label).otherwise(F.col("timestamp"))
    return spread.select(
        *keys,
        *MEASURES,
        ts.alias("timestamp"),
        utc_wall_time(ts).alias("timestamp_tf_rounded_ntz"),
        ts.alias("timestamp_tf_rounded_tz"),
        F.when(copy, label).otherwise(F.col("processing_timestamp")).alias("processing_timestamp"),
        copy.alias("is_copy"),
    )
