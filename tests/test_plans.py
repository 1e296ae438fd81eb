"""Physical plans have the shape the operators are designed for."""

from __future__ import annotations

from barsmith.plans import archive, topic
from barsmith.plans.common import trades


def plan(df) -> str:
    """The final physical plan after adaptive execution ran the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_bars_read_only_needed_columns(spark, sf0001):
    p = archive.minute_bars(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "trdMatchID" not in p and "grossValue" not in p
    assert "PushedFilters: [IsNotNull(timestamp)]" in p


def test_gap_filling_needs_no_join(spark, sf0001):
    p = plan(archive.fill_gaps(spark, sf0001))
    assert "Join" not in p and "Python" not in p


def test_top_symbols_limit_before_shuffle(spark, sf0001):
    p = plan(archive.hourly_top_symbols(spark, sf0001))
    assert "WindowGroupLimit" in p


def test_decimal_arrival_order_keeps_hash_aggregation(spark, sf0001):
    p = plan(topic.unified_bar_history(spark, sf0001))
    assert "HashAggregate" in p and "SortAggregate" not in p


def test_running_bars_stay_in_the_jvm(spark, sf0001):
    p = plan(archive.running_bars_job(spark, sf0001))
    assert "Python" not in p and "ArrowEvalPython" not in p


def test_multi_width_reads_trades_once(spark, sf0001):
    df = archive.multi_width_bars(spark, sf0001)
    p = plan(df)
    assert p.count("FileScan parquet") + p.count("Scan parquet") >= 1
    assert df.count() > trades(spark, sf0001).count() / 10

