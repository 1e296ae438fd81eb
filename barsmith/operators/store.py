"""Maintenance of the stored bar table: replayed inserts, conflicting bars,
rule checks, merges and reconciliation with recomputed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import plus, to_micros, utc_wall_time
from barsmith.operators.bars import stamp_bars
from barsmith.operators.gaps import fill_gaps
from barsmith.schemas import MEASURES, STORE_COLUMNS

STORE_KEY = ["symbol", "timestamp"]


def dedupe_store(store: DataFrame) -> DataFrame:
    """Collapse rows equal in all 24 columns (nulls equal) into one, counting
    the copies; distinct rows for the same key all stay."""
    return store.groupBy(*STORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(*STORE_COLUMNS, "copies")


def store_conflicts(store: DataFrame) -> DataFrame:
    """Keys ``(symbol, timestamp)`` holding two or more distinct rows."""
    distinct = dedupe_store(store)
    agg = distinct.groupBy(*STORE_KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("trades").alias("total_trades"),
        F.min("processing_timestamp").alias("first_written"),
        F.max("processing_timestamp").alias("last_written"),
    )
    return agg.where(F.col("distinct_rows") >= 2).select(
        *STORE_KEY, "rows", "distinct_rows", "total_trades", "first_written", "last_written"
    )


def broken_rules(store: DataFrame) -> DataFrame:
    """One row per stored row and bar rule it breaks: ``counts``, ``range``,
    ``buy_side``, ``sell_side``, ``stamps``."""
    c = F.col

    def outside(x, lo, hi):
        return (c(x) < c(lo)) | (c(x) > c(hi))

    rules = {
        "counts": (c("trades") != c("buys") + c("sells")) | (c("trades") < 0) | (c("buys") < 0) | (c("sells") < 0),
        "range": (c("trades") > 0) & ((c("low") > c("high")) | outside("open", "low", "high") | outside("close", "low", "high")),
        "buy_side": ((c("buys") > 0) & (c("buy_low") > c("buy_high"))) | ((c("buys") == 0) & (c("buy_volume") != 0)),
        "sell_side": ((c("sells") > 0) & (c("sell_low") > c("sell_high"))) | ((c("sells") == 0) & (c("sell_volume") != 0)),
        "stamps": ~c("timestamp_tf_rounded_tz").eqNullSafe(c("timestamp"))
        | ~c("timestamp_tf_rounded_ntz").eqNullSafe(utc_wall_time("timestamp")),
    }
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return store.select("symbol", "timestamp", "processing_timestamp", F.explode(broken).alias("rule"))


def upsert_store(store: DataFrame, new_bars: DataFrame) -> DataFrame:
    """The bar table after merging ``new_bars``: every stored row whose
    ``(symbol, timestamp)`` has a new bar is replaced, copies and late-only
    rows included, by the new bar, once. Other rows stay as they are.
    Merging the same bars again gives the same table."""
    fresh = new_bars.select(*STORE_COLUMNS).dropDuplicates(STORE_KEY)
    stored = store.select(*STORE_COLUMNS)
    replaced = fresh.select(*[F.col(k).alias(f"new_{k}") for k in STORE_KEY])
    kept = stored.join(replaced, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in STORE_KEY], "left_anti")
    return kept.unionByName(fresh)


def reconcile(store: DataFrame, recomputed: DataFrame, first_end, last_end) -> DataFrame:
    """Compare stored and recomputed bars with window ends in
    ``[first_end, last_end]`` (time-zone-aware datetimes or timestamp
    Columns), one row per key in either, in one shuffle.

    ``status`` is ``missing`` (nothing stored), ``extra`` (nothing
    recomputed), ``equal`` (a stored row matches the recomputed one in all 19
    measures, nulls equal) or ``differ``.
    """
    in_period = F.col("timestamp").between(F.lit(first_end), F.lit(last_end))
    m = F.struct(*[F.col(n) for n in MEASURES])
    stored = (
        store.where(in_period)
        .select(*STORE_COLUMNS)
        .distinct()
        .select(*STORE_KEY, F.lit(True).alias("_stored"), m.alias("_m"), "trades", "processing_timestamp")
    )
    fresh = recomputed.where(in_period).select(
        *STORE_KEY, F.lit(False).alias("_stored"), m.alias("_m"), "trades", F.lit(None).cast("timestamp").alias("processing_timestamp")
    )
    both = stored.unionByName(fresh)
    agg = both.groupBy(*STORE_KEY).agg(
        F.count_if("_stored").alias("stored_rows"),
        F.collect_list(F.when(F.col("_stored"), F.col("_m"))).alias("_sm"),
        F.max(F.when(~F.col("_stored"), F.col("_m"))).alias("_rm"),
        F.count_if(~F.col("_stored")).alias("_nr"),
        F.max_by(F.when(F.col("_stored"), F.col("trades")), F.when(F.col("_stored"), F.col("processing_timestamp"))).alias(
            "trades_stored"
        ),
        F.max(F.when(~F.col("_stored"), F.col("trades"))).alias("trades_recomputed"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, F.lit("missing"))
        .when(F.col("_nr") == 0, F.lit("extra"))
        .when(F.exists("_sm", lambda s: s.eqNullSafe(F.col("_rm"))), F.lit("equal"))
        .otherwise(F.lit("differ"))
    )
    return agg.select(*STORE_KEY, "stored_rows", status.alias("status"), "trades_stored", "trades_recomputed")


def _as_written() -> list[str]:
    """Columns that put the rows of a key in the order they were written, ties
    by all other columns."""
    return ["processing_timestamp", *[c for c in STORE_COLUMNS if c != "processing_timestamp"]]


def consolidate_store(store: DataFrame) -> DataFrame:
    """One bar per ``(symbol, timestamp)``: copies dropped and the rows that
    hold trades merged in the order they were written, so late-only bars join
    their minute. A key without trades keeps its first row. Consolidating the
    result again changes nothing."""
    by_key = Window.partitionBy(*STORE_KEY).orderBy(*_as_written())
    ranked = store.select(*STORE_COLUMNS).distinct().withColumn("_rank", F.row_number().over(by_key))
    traded, bought, sold = F.col("trades") > 0, F.col("buys") > 0, F.col("sells") > 0

    def merged(name: str):
        side = bought & traded if "buy" in name else sold & traded if "sell" in name else traded
        rank = F.when(side, F.col("_rank"))
        if name in ("trades", "buys", "sells", "buy_volume", "sell_volume"):
            return F.sum(F.when(traded, F.col(name)))
        if name.endswith("high"):
            found = F.max(F.when(side, F.col(name)))
        elif name.endswith("low"):
            found = F.min(F.when(side, F.col(name)))
        elif name.endswith("open") or name.startswith("timestamp_tf"):
            found = F.min_by(name, rank)
        else:
            found = F.max_by(name, rank)
        return F.coalesce(found, F.lit(-1.0)) if name.startswith(("buy_", "sell_")) else found

    values = [c for c in STORE_COLUMNS if c not in STORE_KEY]
    any_trades = F.max(traded)
    columns = [F.when(any_trades, merged(c)).otherwise(F.min_by(c, "_rank")).alias(c) for c in values]
    return ranked.groupBy(*STORE_KEY).agg(*columns).select(*STORE_COLUMNS)


def missing_bars(store: DataFrame, bars: DataFrame, clock, width="1 minute", grace="4 seconds") -> DataFrame:
    """The rows that bring the bar table up to ``clock``: per symbol, one for
    every window that closed since its last stored bar, or since its first bar
    if nothing is stored. Windows without a bar in ``bars`` carry the bar
    before them. Once they are stored, nothing is missing."""
    last = Window.partitionBy("symbol").orderBy(F.desc("timestamp"), *_as_written())
    stored = store.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1)
    us = F.unix_micros("timestamp")
    seeds = stored.select(
        "symbol", F.timestamp_micros(us - F.pmod(us, F.lit(to_micros(width)))).alias("window_end"), *MEASURES, F.lit(True).alias("_stored")
    )
    ends = stored.select(F.col("symbol").alias("_of"), F.col("timestamp").alias("_until"))
    closed = bars.where(plus("window_end", grace) <= F.lit(clock))
    is_known = F.col("symbol").eqNullSafe(F.col("_of")) & (F.col("window_end") <= F.col("_until"))
    fresh = closed.join(ends, is_known, "left_anti").select("symbol", "window_end", *MEASURES, F.lit(False).alias("_stored"))
    until = F.timestamp_micros(F.unix_micros(F.lit(clock)) - F.lit(to_micros(grace)))
    filled = fill_gaps(seeds.unionByName(fresh), ("symbol",), width, until=until, extra=["_stored"])
    return stamp_bars(filled.where(~F.col("_stored") | F.col("is_filled")), grace=grace).select(*STORE_COLUMNS)
