"""Draws the documents of a corpus that look most like a target set.

Texts are bags of hashed features. The gain of a feature is how much more often
it occurs in the target than in the corpus; a document's weight is the sum of
its gains. Adding Gumbel noise to the weights and keeping the highest scores
draws documents without replacement, with odds that follow their weights.

The gains fit one array, whatever the corpus size. The cutoff comes from a
quantile sketch: it gives a bracket, exact counts outside prove or widen it,
and only the rows inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import map_batches, read_table, stored

KEPT_WORDS = 200_000
ROWS = 1_000
SKETCH_ACCURACY = 10_000

# Lower-cases A-Z; every other ASCII character but a-z and 0-9 parts words.
LETTERS = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in bytes(range(256)).lower())


class Buckets(dict):
    """The bucket of each feature met so far, up to ``KEPT_WORDS`` of them."""

    def __init__(self, n: int):
        self.n = n

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % self.n
        if len(self) < KEPT_WORDS and len(feature) < 100:
            self[feature] = bucket
        return bucket


@lru_cache(1)
def known_buckets(n: int) -> Buckets:
    """Buckets that this process has met, for later batches."""
    return Buckets(n)


@dataclass(frozen=True)
class Features:
    """Runs of ``shortest`` to ``longest`` words, hashed into ``buckets``."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def of(self, text: bytes | None, known: Buckets) -> tuple[int, np.ndarray]:
        """The number of words of a text in UTF-8 and the buckets of its
        features, repeats included. A null text has none."""
        words = (text or b"").translate(LETTERS).split()
        found = []
        for n in range(self.shortest, self.longest + 1):
            runs = words if n == 1 else [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
            found.extend(map(known.__getitem__, runs))
        return len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How often each bucket occurs in all of ``text``.

    Every task adds up one array, so the driver gets one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = known_buckets(features.buckets), np.zeros(features.buckets, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                for text in batch.column(0).slice(start, ROWS).to_pylist():
                    total += np.bincount(features.of(text, known)[1], minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(features.buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    t_all, s_all = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    gain = lambda t, s: math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
    return np.array([gain(t, s) for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def noise(doc_id: int | None, seed: str) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the id (null counts
    as an empty one)."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored_documents(docs: DataFrame, target: DataFrame, features: Features, seed: str) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every document by its
    likeness to the texts of ``target``."""
    gains = bucket_gains(bucket_counts(target, features), bucket_counts(docs, features))

    def step(rows: dict[str, list]) -> dict[str, list]:
        known = known_buckets(features.buckets)
        found = [features.of(text, known) for text in rows["text"]]
        weights = [int(gains[buckets].sum()) for _, buckets in found]
        return {
            "doc_id": rows["doc_id"],
            "n_words": [n for n, _ in found],
            "n_features": [len(buckets) for _, buckets in found],
            "weight": weights,
            "score": [w + noise(d, seed) for w, d in zip(weights, rows["doc_id"])],
        }

    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")), step, schema, ROWS)


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with a ``place`` from 1 on in the given order.

    Rows are dealt to tasks by range and numbered within each; what stands
    before a range is added afterwards, so no task holds more than its range."""
    at = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    at = stored(at, "in-order").withColumn("_range", F.shiftright("_at", 33))
    before, total = {}, 0
    for part, n in sorted(map(tuple, at.groupBy("_range").count().collect())):
        before[part] = total
        total += n
    offsets = df.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "_range long, _before long")
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return at.join(F.broadcast(offsets), "_range").withColumn("place", place).drop("_range", "_at", "_before")


def cutoff(scored: DataFrame, k: int, accuracy: int = SKETCH_ACCURACY) -> int:
    """The ``k``-th highest ``score``, for ``k`` from 1 to the number of rows.

    The sketch's bracket is widened until exact counts prove that it holds the
    wanted row; then only its rows are sorted."""
    rows, least, most = scored.agg(F.count("*"), F.min("score"), F.max("score")).first()
    share, margin = 1 - k / rows, 2 / accuracy
    while True:
        at = [max(0.0, share - margin), min(1.0, share + margin)]
        low, high = scored.agg(F.percentile_approx("score", at, accuracy)).first()[0]
        low, high = (least if at[0] == 0 else low), (most if at[1] == 1 else high)
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < k <= above + inside:
            break
        margin *= 4
    bracket = in_order(scored.where(F.col("score").between(low, high)).select("score"), F.desc("score"))
    return bracket.where(F.col("place") == k - above).first().score


def draw(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``scored`` with the ``rank`` of each document drawn, from 1 on; null for
    the others.

    Of the documents with at least ``least_words`` words, ``percent`` percent
    are drawn, rounded down: those with the highest scores, ties to the smaller
    id and then null ids. Of rows equal in both, any are drawn."""
    eligible = F.col("n_words") >= least_words
    k = percent * scored.where(eligible).count() // 100
    nobody = F.lit(None).cast("long").alias("rank")
    if k == 0:
        return scored.select("*", nobody)
    reaches = eligible & (F.col("score") >= cutoff(scored.where(eligible), k))
    first = in_order(scored.where(reaches), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = first.withColumn("rank", F.when(F.col("place") <= k, F.col("place"))).drop("place")
    return drawn.unionByName(scored.where(~reaches).select("*", nobody))


def document_target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of ``documents``, those most like ``benchmark``."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    scored = stored(scored_documents(docs, target, Features(), seed="2024"), "scored-documents")
    return draw(scored, percent=10, least_words=20).select("doc_id", "n_features", "weight", "score", "rank")
