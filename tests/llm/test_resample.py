"""Draws by likeness to a target against a plain version over lists."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from barsmith.llm import resample
from barsmith.llm.resample import Buckets, Features, cutoff, draw, in_order, scored_documents

SCHEMA = "doc_id long, text string, score string, rank int"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_buckets(text):
    return [crc32(w.encode()) % 10000 for w in plain_words(text)]


def plain_draw(rows, target, percent=10, least=20):
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(plain_buckets(text))
    for text in target:
        t.update(plain_buckets(text))
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000))))
    out = []
    for doc_id, text in rows:
        weight = sum(map(gain, plain_buckets(text)))
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(plain_words(text)), weight, score, None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(able[: percent * len(able) // 100]):
        row[4] = i + 1
    return sorted(map(tuple, out))


def drawn(spark, rows, target):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    scored = scored_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), Features(), "2024")
    found = draw(scored, 10, 20).select("doc_id", "n_features", "weight", "score", "rank")
    return sorted((tuple(r) for r in found.collect()), key=lambda r: r[0])


def test_small_rows(spark):
    rng = random.Random(4)
    words = [f"W{i}" for i in range(80)] + ["é", "É", "漢字", "a-b", "don't", "x_y"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(250)]
    rows += [(900 + i, "same words here " * 9) for i in range(9)]
    rows += [(990, None), (991, ""), (992, "\x00\x7f,;"), (993, "w1 " * 60_000), (994, "w" * 100_000)]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(20)] + [None, ""]
    assert drawn(spark, rows, target) == plain_draw(rows, target)


def test_odd_table(spark, odd_docs, data_root):
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{data_root}/odd/benchmark.parquet").select("text").collect()]
    scored = scored_documents(odd_docs, spark.createDataFrame([(t,) for t in target], "text string"), Features(), "2024")
    found = [tuple(r) for r in draw(scored, 10, 20).select("doc_id", "n_features", "weight", "score", "rank").collect()]
    key = lambda r: (r[0], r[3], r[4] or 0)
    expected = plain_draw(rows, target)
    assert sorted(r[:4] for r in found) == sorted(r[:4] for r in expected)
    assert sorted((r[4], r[0], r[3]) for r in found if r[4]) == sorted((r[4], r[0], r[3]) for r in expected if r[4])
    assert len(found) == len(sorted(found, key=key)) == len(rows)


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert draw(scored_documents(none, none, Features(), "1"), 10, 20).count() == 0
    docs = spark.createDataFrame([(None, "word " * 30, "", 0)] * 10, SCHEMA)
    ranks = [r.rank for r in draw(scored_documents(docs, none, Features(), "1"), 50, 20).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 10


def test_longer_runs_of_words():
    n, buckets = Features(1, 3, 50).of(b"One two, THREE", Buckets(50))
    runs = ["one", "two", "three", "one two", "two three", "one two three"]
    assert (n, buckets.tolist()) == (3, [crc32(r.encode()) % 50 for r in runs])


@pytest.mark.parametrize("accuracy", [2, 50, 10_000])
def test_cutoff_with_any_sketch(spark, accuracy):
    """A coarse sketch misses the row, so its bracket must widen."""
    rng = random.Random(accuracy)
    scores = [rng.choice([5, 5, rng.randrange(2000)]) for _ in range(3000)]
    df = spark.createDataFrame([(s,) for s in scores], "score long").repartition(4)
    ranked = sorted(scores, reverse=True)
    for k in (1, 2, 700, 1500, 2999, 3000):
        assert cutoff(df, k, accuracy) == ranked[k - 1]


def test_places_follow_the_order(spark):
    df = spark.range(5000).withColumn("v", F.pmod(F.xxhash64("id"), F.lit(700))).repartition(7)
    rows = in_order(df, F.desc("v"), F.asc("id")).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(1, 5001))
    assert [(-r.v, r.id) for r in rows] == sorted((-r.v, r.id) for r in rows)


def test_known_buckets_stay_bounded(monkeypatch):
    monkeypatch.setattr(resample, "KEPT_WORDS", 3)
    known = Buckets(10)
    assert [known[b"%d" % i] for i in range(9)] == [crc32(b"%d" % i) % 10 for i in range(9)]
    assert len(known) == 3
