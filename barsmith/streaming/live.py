"""The live bar job on a stream: decode, quarantine, close each window a
grace after it ends, set late trades aside, and deliver bars.

Each micro-batch is handled in ``foreachBatch`` with batch (not streaming)
operators, and everything it writes goes to folders named by its batch id,
overwritten when Spark replays the batch after a failure. The bar state is a
log of partial bar states per batch; bars are the merge of all partial states
of a key, which is exact for any split of the trades into batches. So a stop
and restart, or a replayed batch, gives the same bars.

Folders under ``out``:

* ``trades/batch_id=N``: decoded trades; ``quarantine/batch_id=N``: rejects.
* ``states/batch_id=N``: partial states of on-time and late trades.
* ``clock/batch_id=N``: the greatest record time seen in the batch, which
  stands for the clock when replaying a dump.
* ``final/batch_id=N``, ``text/batch_id=N``, ``feed/batch_id=N``: bars emitted
  during the batch (closed, carried and late-only ones), their text lines and
  the topic records of the running and emitted bars, when delivery is on.

A batch folder is the only thing the job ever replaces: the same batch id,
written again when Spark replays that batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barsmith.functions.columns import plus, to_micros, window_end
from barsmith.functions.measures import combine_states, measure_columns, merge_aggregates, state_aggregates, state_struct
from barsmith.functions.render import bar_text
from barsmith.operators.bars import stamp_bars
from barsmith.operators.closing import late_arrival_bars
from barsmith.operators.gaps import fill_gaps
from barsmith.operators.running import running_states
from barsmith.schemas import MEASURES, STORE_COLUMNS
from barsmith.sinks.kafka import bar_feed_records
from barsmith.sources.topic import decode_records, exploded_trades, numbered_trades, rejected_records


class LiveBarJob:
    """``foreachBatch`` handler of the live job.

    ``keys`` are the series columns (``()`` merges all instruments), ``width``
    the window, ``grace`` the closing delay after the window end, and ``late``
    the late policy: ``"separate"`` keeps late trades as late-only bars,
    ``"drop"`` ignores them, ``"revise"`` folds late trades that arrive before
    window end plus ``retention`` into the window's bar.
    """

    def __init__(
        self,
        out: str,
        keys: Sequence[str] = ("symbol",),
        width="1 minute",
        grace="4 seconds",
        late: str = "separate",
        deliver: bool = False,
        jdbc_sink=None,
        store_path: str | None = None,
        compact_every: int | None = None,
        retention="5 minutes",
    ):
        if late not in ("separate", "drop", "revise"):
            raise ValueError("late must be 'separate', 'drop' or 'revise'")
        if jdbc_sink is not None and list(keys) != ["symbol"]:
            raise ValueError("the relational table is keyed by symbol")
        self.out = out.rstrip("/")
        self.keys = list(keys)
        self.width = width
        self.grace = grace
        self.late = late
        self.deliver = deliver
        self.jdbc_sink = jdbc_sink
        self.store_path = store_path
        self.compact_every = compact_every
        self.retention = retention

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.out}/{name}/batch_id={int(batch_id)}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Every action on the micro-batch would run its plan again, so the
        # batch and its decoding are kept for the three writes below. A
        # micro-batch is bounded by the source's per-trigger limit.
        batch = batch.persist()
        if batch.isEmpty():
            # A batch run only to advance the watermark carries no records.
            batch.unpersist()
            return
        decoded = decode_records(self._unseen(batch, batch_id)).persist()
        try:
            rejected_records(decoded).write.mode("overwrite").parquet(self._path("quarantine", batch_id))
            exploded_trades(decoded).write.mode("overwrite").parquet(self._path("trades", batch_id))
            batch.agg(F.max("timestamp").alias("clock")).write.mode("overwrite").parquet(self._path("clock", batch_id))
        finally:
            decoded.unpersist()
            batch.unpersist()
        trades = spark.read.parquet(self._path("trades", batch_id))
        labelled = trades.where(F.col("timestamp").isNotNull()).withColumn("window_end", window_end("timestamp", self.width))
        is_late = F.col("arrival_ts") >= plus("window_end", self.grace)
        kept = ~is_late | (F.col("arrival_ts") < plus("window_end", self.retention))
        states = (
            labelled.withColumn("is_late", is_late)
            .withColumn("kept", kept)
            .groupBy(*self.keys, "window_end", "is_late", "kept")
            .agg(*state_aggregates("arrival_order"))
        )
        if self.late == "drop":
            states = states.where(~F.col("is_late"))
        states.write.mode("overwrite").parquet(self._path("states", batch_id))
        if self.deliver:
            self._deliver(spark, labelled, batch_id)
        if self.store_path:
            self._merge_store(spark, labelled, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            compact_states(spark, self.out, self.keys, batch_id)

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records that no earlier batch wrote as trades or rejects, in
        whatever order files and partitions arrive. Of the earlier batches,
        only offsets within this batch's range are read."""
        spark, key = batch.sparkSession, ["partition", "offset"]
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        for name in ("trades", "quarantine"):
            if _exists(spark, f"{self.out}/{name}"):
                written = spark.read.parquet(f"{self.out}/{name}").where(F.col("batch_id") < batch_id)
                batch = batch.join(written.where(F.col("offset").between(low, high)).select(*key).distinct(), key, "left_anti")
        return batch

    def _merge_store(self, spark: SparkSession, labelled: DataFrame, batch_id: int) -> None:
        """Merge the bars this batch may have changed into the bar table, by
        symbol and window end, once per batch id.

        Every bar from the earliest window that received on-time trades in
        this batch, or that came due since the previous batch, is recomputed
        from the state log and merged; earlier bars cannot have changed. A
        marker per merged batch makes a replayed batch skip the merge; a
        crash between merge and marker repeats an idempotent merge."""
        from barsmith.sinks.files import merge_bar_table

        marker = self._path("store_batches", batch_id)
        if _exists(spark, marker):
            return
        before = self._clock_before(spark, batch_id)
        touched = labelled.where(F.col("arrival_ts") < plus("window_end", self.grace)).agg(F.min("window_end")).collect()[0][0]
        starts = [x for x in (touched,) if x is not None]
        if before is not None:
            starts.append(before - _timedelta(self.grace) - _timedelta(self.width))
        policy = "revise" if self.late == "revise" else "separate"
        since = min(starts) - dt.timedelta(microseconds=1) if starts else None
        bars = final_bars(spark, self.out, self.keys, self.width, self.grace, up_to_batch=batch_id, late=policy, since=since)
        merge_bar_table(spark, self.store_path, bars.select(*STORE_COLUMNS), self._path("store_staging", batch_id))
        spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("overwrite").parquet(marker)

    def _clock_before(self, spark: SparkSession, batch_id: int):
        try:
            rows = spark.read.parquet(f"{self.out}/clock").where(F.col("batch_id") < batch_id).agg(F.max("clock")).collect()
            return rows[0][0]
        except AnalysisException:
            return None

    def _deliver(self, spark: SparkSession, labelled: DataFrame, batch_id: int) -> None:
        """Bars whose deadline the clock passed during this batch, carried bars
        included, the late-only bars of trades that arrived in it, and the
        running bar of every trade of the batch, seeded with the states that
        earlier batches logged for the same windows. An on-time trade that is
        read after its bar was delivered counts in :func:`final_bars` only."""
        g = [*self.keys, "window_end"]
        before = self._clock_before(spark, batch_id)
        now = stream_clock(spark, self.out, batch_id)
        since = None if before is None else before - _timedelta(self.grace)
        closed = final_bars(spark, self.out, self.keys, self.width, self.grace, up_to_batch=batch_id, since=since)
        final = closed.where(plus("window_end", self.grace) <= F.lit(now)).withColumn("is_late", F.lit(False))
        if self.late == "separate":
            late = late_arrival_bars(labelled, self.keys, self.grace, "arrival_order")
            final = final.unionByName(late.withColumns({"is_filled": F.lit(False), "is_late": F.lit(True)}))
        final.write.mode("overwrite").parquet(self._path("final", batch_id))
        final = spark.read.parquet(self._path("final", batch_id))
        final.select(bar_text().alias("value")).write.mode("overwrite").text(self._path("text", batch_id))
        if self.jdbc_sink is not None:
            self.jdbc_sink.write(final.select(*STORE_COLUMNS), batch_id)

        earlier = logged_states(spark, self.out, batch_id - 1).where(F.col("batch_id") < batch_id)
        here = labelled.select(*[F.col(c).alias(f"_of_{c}") for c in g]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in g]
        seed = earlier.join(here, same, "left_semi").groupBy(*g).agg(*merge_aggregates())
        seed = seed.select(*[F.col(c).alias(f"_of_{c}") for c in g], state_struct().alias("_seed"))
        running = running_states(labelled.select(*g, "arrival_order", "timestamp", "side", "size", "price"), self.keys, self.width, "arrival_order", labelled=True)
        running = running.select(*g, state_struct().alias("_cur")).join(seed, same, "left")
        running = running.select(*g, *combine_states("_seed", "_cur")).select(*g, *measure_columns())
        emitted = final.select(*g, *MEASURES, "processing_timestamp", F.lit(True).alias("is_final"))
        feed = emitted.unionByName(running.withColumn("is_final", F.lit(False)), allowMissingColumns=True)
        bar_feed_records(feed, self.keys, self.grace).write.mode("overwrite").parquet(self._path("feed", batch_id))


def _latest_compaction(spark: SparkSession, out: str, up_to_batch: int | None) -> int | None:
    """Batch id covered by the newest complete compaction (at most ``up_to_batch``)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/compacted")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("upto="):
            continue
        n = int(name.split("=", 1)[1])
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if done and (up_to_batch is None or n <= up_to_batch) and (best is None or n > best):
            best = n
    return best


def logged_states(spark: SparkSession, out: str, up_to_batch: int | None = None) -> DataFrame:
    """All logged partial states (up to a batch): the newest compaction of
    on-time states, plus the batch folders after it, plus every late state."""
    out = out.rstrip("/")
    states = spark.read.parquet(f"{out}/states")
    if up_to_batch is not None:
        states = states.where(F.col("batch_id") <= up_to_batch)
    upto = _latest_compaction(spark, out, up_to_batch)
    if upto is None:
        return states
    compacted = spark.read.parquet(f"{out}/compacted/upto={upto}").withColumn("batch_id", F.lit(upto))
    recent = states.where(F.col("is_late") | (F.col("batch_id") > upto))
    return recent.unionByName(compacted.select(*recent.columns))


def compact_states(spark: SparkSession, out: str, keys: Sequence[str], up_to_batch: int) -> None:
    """Merge the on-time states of all batches up to ``up_to_batch`` into one
    table, so that later reads touch one state per window instead of one per
    window and batch. Rewriting the same compaction is harmless; late states
    stay per batch, since late-only bars may be grouped by batch."""
    g = [*keys, "window_end"]
    timely = logged_states(spark, out, up_to_batch).where(~F.col("is_late"))
    merged = timely.groupBy(*g).agg(*merge_aggregates()).withColumn("is_late", F.lit(False)).withColumn("kept", F.lit(True))
    merged.write.mode("overwrite").parquet(f"{out.rstrip('/')}/compacted/upto={int(up_to_batch)}")


def stream_clock(spark: SparkSession, out: str, up_to_batch: int | None = None):
    """The greatest record time the job has seen (up to a batch)."""
    clocks = spark.read.parquet(f"{out.rstrip('/')}/clock")
    if up_to_batch is not None:
        clocks = clocks.where(F.col("batch_id") <= up_to_batch)
    return clocks.agg(F.max("clock")).collect()[0][0]


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _timedelta(width) -> dt.timedelta:
    return dt.timedelta(microseconds=to_micros(width))


def final_bars(
    spark: SparkSession,
    out: str,
    keys: Sequence[str] = ("symbol",),
    width="1 minute",
    grace="4 seconds",
    up_to_batch: int | None = None,
    late: str = "separate",
    since: dt.datetime | None = None,
) -> DataFrame:
    """The job's final bars: per series, one bar per window with on-time
    trades (merged over all batches, or those up to ``up_to_batch``), and
    after the series' first bar a flat carried bar for every idle window whose
    deadline the clock has passed. With ``late="revise"`` a window's bar also
    holds its late trades within the retention (its last revision).

    With ``since``, only windows that end after it are returned; of the earlier
    ones, only each series' last bar is rebuilt, to carry it on."""
    keys = list(keys)
    g = [*keys, "window_end"]
    logged = logged_states(spark, out, up_to_batch)
    states = logged.where(F.col("kept")) if late == "revise" else logged.where(~F.col("is_late"))
    if since is not None:
        earlier = states.where(F.col("window_end") <= F.lit(since))
        last = earlier.groupBy(*keys).agg(F.max("window_end").alias("window_end")).select(*[F.col(c).alias(f"_of_{c}") for c in g])
        earlier = earlier.join(last, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in g], "left_semi")
        states = states.where(F.col("window_end") > F.lit(since)).unionByName(earlier)
    bars = states.groupBy(*g).agg(*merge_aggregates()).select(*g, *measure_columns())
    clock = stream_clock(spark, out, up_to_batch)
    until = F.timestamp_micros(F.unix_micros(F.lit(clock)) - F.lit(to_micros(grace)))
    filled = fill_gaps(bars, keys, width, until=until)
    if since is not None:
        filled = filled.where(F.col("window_end") > F.lit(since))
    due = plus("window_end", grace) <= F.lit(clock)
    return stamp_bars(filled.where(~F.col("is_filled") | due), grace=grace)


def late_bars(spark: SparkSession, out: str, keys: Sequence[str] = ("symbol",), per_batch: bool = False) -> DataFrame:
    """Late-only bars: the trades of a window that arrived after its deadline,
    all together, or grouped by the micro-batch that brought them."""
    keys = list(keys)
    g = [*keys, "window_end"] + (["batch_id"] if per_batch else [])
    states = logged_states(spark, out).where(F.col("is_late"))
    merged = states.groupBy(*g).agg(*merge_aggregates())
    return merged.select(*g, *measure_columns(), F.lit(True).alias("is_late"))


def stream_trades(spark: SparkSession, out: str) -> DataFrame:
    """The trades of all batches, numbered by arrival."""
    trades = numbered_trades(spark.read.parquet(f"{out.rstrip('/')}/trades"))
    first = ["partition", "offset", "position", "seq"]
    return trades.select(*first, *[c for c in trades.columns if c not in (*first, "batch_id", "arrival_order")])


def stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/quarantine").drop("batch_id")


def run_live_job(
    records: DataFrame,
    out: str,
    checkpoint: str,
    keys: Sequence[str] = ("symbol",),
    width="1 minute",
    grace="4 seconds",
    late: str = "separate",
    deliver: bool = False,
    jdbc_sink=None,
    trigger: dict | None = None,
    store_path: str | None = None,
    compact_every: int | None = None,
    retention="5 minutes",
):
    """Start the live job on a stream of topic records; returns the query.
    With ``store_path``, every micro-batch merges its bars into that
    day-partitioned bar table; with ``compact_every``, every that many
    batches the on-time states logged so far are merged into one table."""
    handler = LiveBarJob(out, keys, width, grace, late, deliver, jdbc_sink, store_path, compact_every, retention)
    writer = records.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()

