"""Removes passages that occur more than once in a corpus.

Every window of words has an anchor: the short phrase in it with the least
hash. Equal windows have equal anchors, so only stretches of text around the
same anchor need comparing. Stretches of the same anchor that are not all equal
form reference shards; a suffix automaton of each shard tells which of their
windows repeat. An anchor found in too many surroundings for one shard has its
stretches cut into single windows, each compared with its equals alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.automaton import SuffixAutomaton
from barsmith.llm.common import arrow_schema, map_batches, read_table, stored

WINDOW = 35
ANCHOR = 8
SHARD_WORDS = 50_000
ROWS = 500
BASE = 0x9E3779B97F4A7C15


class SpanHashes:
    """Hashes of any spans of a sequence of word hashes, from sums of powers."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, words: list[bytes]):
        n = len(words)
        if len(self.powers) <= n:
            base = np.array([1] + [BASE] * 2 * n, np.uint64)
            SpanHashes.powers = np.multiply.accumulate(base)
            base[1:] = pow(BASE, -1, 1 << 64)
            SpanHashes.inverse = np.multiply.accumulate(base)
        self.words = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.words * self.powers[:n], dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64)
        x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ x >> np.uint64(29)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return (text or "").encode().split()


def stretches(words: list[bytes], window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """``(anchor hash, content hash, start, length)`` of each stretch of
    consecutive windows that share one occurrence of their anchor."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    hashes = SpanHashes(words)
    starts = np.arange(len(words) - anchor + 1)
    phrases = hashes.of(starts, starts + anchor)
    at = np.lib.stride_tricks.sliding_window_view(phrases, window - anchor + 1).argmin(1)
    at += np.arange(len(at))
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    end = np.r_[first[1:], len(at)] - 1 + window
    return phrases[at[first]].view(np.int64), hashes.of(first, end).view(np.int64), first, end - first


def repeated_windows(contents: list[list[int]], times: list[int], window: int) -> list[list[int]]:
    """For each content the starts of its windows that occur more than once in
    all ``contents``, the i-th of which occurs ``times[i]`` times.

    The contents are cut into shards of about ``SHARD_WORDS`` words. One
    automaton exists at a time, and all contents are streamed through it.
    """
    totals = [np.zeros(len(c) - window + 1, np.int64) for c in contents]
    shard, size = [], 0
    for i, content in enumerate(contents):
        shard.append((content, times[i]))
        size += len(content)
        if size >= SHARD_WORDS or i == len(contents) - 1:
            automaton = SuffixAutomaton(shard)
            for total, other in zip(totals, contents):
                total += automaton.window_counts(other, window)
            shard, size = [], 0
    return [np.flatnonzero(t > 1).tolist() for t in totals]


def _all_stretches(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def step(rows: dict[str, list]) -> dict[str, list]:
        found = [stretches(split_words(t), window, anchor) for t in rows["text"]]
        names = ("anchor", "content", "start", "length")
        out = {n: np.concatenate([f[i] for f in found]) for i, n in enumerate(names)}
        return out | {"doc": np.repeat(np.array(rows["doc"], np.int64), [len(f[0]) for f in found])}

    return map_batches(docs.select("doc", "text"), step, "anchor long, content long, start int, length int, doc long", ROWS)


def _single_windows(docs: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """The windows in the stretches ``found``, as stretches of their own whose
    anchor is the whole window."""
    asked = found.groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("asked"))

    def step(rows: dict[str, list]) -> dict[str, list]:
        starts, contents = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text, asked_ in zip(rows["text"], rows["asked"]):
            hashes = SpanHashes(split_words(text))
            starts.append(np.concatenate([np.arange(a["start"], a["start"] + a["length"] - window + 1) for a in asked_]))
            contents.append(hashes.of(starts[-1], starts[-1] + window).view(np.int64))
        out = {"anchor": np.concatenate(contents), "start": np.concatenate(starts)}
        lengths = np.full(len(out["start"]), window)
        return out | {"content": out["anchor"], "length": lengths, "doc": np.repeat(np.array(rows["doc"], np.int64), [len(x) for x in starts[1:]])}

    cut = asked.join(docs.select("doc", "text"), "doc")
    return map_batches(cut, step, "anchor long, content long, start int, length int, doc long", ROWS)


def _contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted (doc, anchor, content, times, start, length)`` with the word
    hashes of each stretch instead of its place."""
    asked = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "content", "times", "start", "length")).alias("asked"))

    def step(rows: dict[str, list]) -> dict[str, list]:
        out = {"anchor": [], "content": [], "times": [], "words": []}
        for text, asked_ in zip(rows["text"], rows["asked"]):
            words = split_words(text)
            for a in asked_:
                for name in ("anchor", "content", "times"):
                    out[name].append(a[name])
                part = words[a["start"] : a["start"] + a["length"]]
                out["words"].append(np.fromiter(map(xxhash.xxh3_64_intdigest, part), np.uint64, len(part)).tobytes())
        return out

    # A repeated row gives its contents twice; they repeat in any case.
    found = asked.join(docs.select("doc", "text"), "doc").select("text", "asked")
    return map_batches(found, step, "anchor long, content long, times long, words binary", ROWS)


def _compare(contents: DataFrame, window: int) -> DataFrame:
    """``(content, start)`` of the windows that repeat, comparing the contents
    of each anchor. A task holds one anchor's contents, or several small ones."""
    arrow = arrow_schema("content long, starts array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, times, words, size, last = [], [], [], 0, None

        def compared() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(repeated_windows(words, times, window), pa.list_(pa.int32()))], schema=arrow
            )

        for batch in batches:
            for anchor, content, n, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_WORDS and anchor != last:
                    yield compared()
                    ids, times, words, size = [], [], [], 0
                ids.append(content)
                times.append(n)
                words.append(np.frombuffer(packed, np.uint64).tolist())
                size += len(words[-1])
                last = anchor
        if ids:
            yield compared()

    return contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "content long, starts array<int>")


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``(doc, start, length)`` of spans of words that windows cover whose word
    sequence also starts elsewhere in ``docs (doc, text)``, in the same text or
    in another. Spans may overlap."""
    found = stored(_all_stretches(docs, window, anchor), "stretches")
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("n"),
        (F.min("content") != F.max("content")).alias("mixed"),
        (F.sum("length") > SHARD_WORDS).alias("frequent"),
    )
    # Stored on its own, so that the join can split an anchor found very often.
    anchors = stored(anchors.where("n > 1").drop("n"), "anchors")
    repeated = stored(found.join(anchors, "anchor"), "repeated-anchors")
    mixed = repeated.where("mixed")
    contents = mixed.where("frequent").groupBy("anchor", "content").agg(F.max("length").alias("length"))
    crowded = contents.groupBy("anchor").agg(F.sum("length").alias("words")).where(F.col("words") > SHARD_WORDS)
    crowded = stored(crowded.select("anchor"), "crowded-anchors")
    single = stored(_single_windows(docs, mixed.where("frequent").join(crowded, "anchor", "left_semi"), window), "single-windows")
    shared = mixed.join(crowded, "anchor", "left_anti").select(*single.columns)

    def distinct(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct("doc", "start", "length"))
        wanted = rows.groupBy("anchor", "content").agg(F.count("*").alias("times"), first.alias("at"))
        return wanted.select("anchor", "content", "times", "at.*")

    wanted = distinct(shared).union(distinct(single).where("times > 1"))
    windows = _compare(_contents(docs, wanted), window).where(F.size("starts") > 0)
    parts = shared.union(single).join(windows, "content").select("doc", F.explode("starts").alias("from"), "start")
    return (
        repeated.where("not mixed").select("doc", "start", "length")
        .union(parts.select("doc", F.col("start") + F.col("from"), F.lit(window)))
    )


def without_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: every row of ``docs`` without
    the words covered by a window of ``window`` words that occurs more than once.

    Windows are judged on the input, so all copies of a passage go. The words
    left are joined by single spaces. A null text has no words; equal rows are
    copies of each other.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text")
    keyed = keyed.withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed, window, anchor).groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("spans"))

    def step(rows: dict[str, list]) -> dict[str, list]:
        out = {"doc_id": rows["doc_id"], "n_words": [], "n_removed": [], "text": []}
        for text, spans_ in zip(rows["text"], rows["spans"]):
            words = split_words(text)
            n = len(words)
            if spans_:
                edges = np.zeros(n + 1, np.int64)
                np.add.at(edges, [s["start"] for s in spans_], 1)
                np.add.at(edges, [s["start"] + s["length"] for s in spans_], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:n] == 0).tolist()]
            out["n_words"].append(n)
            out["n_removed"].append(n - len(words))
            out["text"].append(b" ".join(words).decode())
        return out

    return map_batches(
        keyed.join(spans, "doc", "left").select("doc_id", "text", "spans"),
        step,
        "doc_id long, n_words long, n_removed long, text string",
        ROWS,
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes repeated passages of 35 words from ``documents``; returns word
    counts and a digest of what is left."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
