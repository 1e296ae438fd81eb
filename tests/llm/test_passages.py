"""Removed passages against a dictionary of all windows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.llm import passages
from barsmith.llm.automaton import SuffixAutomaton
from barsmith.llm.passages import without_repeats


@given(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=12), st.integers(1, 3)), max_size=6), st.lists(st.integers(0, 2), max_size=12), st.integers(1, 5))
@settings(max_examples=400, deadline=None)
def test_window_counts(sequences, other, size):
    automaton = SuffixAutomaton(sequences)
    windows = lambda s: [tuple(s[i : i + size]) for i in range(len(s) - size + 1)]
    for symbols in [other, *(s for s, _ in sequences)]:
        expected = [sum(n * windows(s).count(w) for s, n in sequences) for w in windows(symbols)]
        assert automaton.window_counts(symbols, size) == expected


def plain(rows, window):
    split = [(i, (t or "").encode().split()) for i, t in rows]
    seen = {}
    for _, w in split:
        for s in range(len(w) - window + 1):
            key = tuple(w[s : s + window])
            seen[key] = seen.get(key, 0) + 1
    out = []
    for i, w in split:
        gone = {j for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for j in range(s, s + window)}
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def result(docs, *args):
    return sorted(tuple(r) for r in without_repeats(docs, *args).collect())


def test_small_rows(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_WORDS", 60)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    passages_ = [draw.choices(words, k=draw.randrange(5, 40)) for _ in range(8)]
    rows = []
    for i in range(120):
        text = draw.choices(words, k=draw.randrange(15))
        for _ in range(draw.randrange(3)):
            part = list(draw.choice(passages_))
            if draw.random() < 0.5:
                part[draw.randrange(len(part))] = "edited"
            text += part + draw.choices(words, k=draw.randrange(15))
        rows.append((i, " ".join(text)))
    rows += [(200, None), (201, ""), (202, "a " * 300), (203, "a b c " * 50), (204, " \n"), (5, rows[5][1]), (205, "a " * 9), (206, "é " * 12)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, start string, doc int")
    assert result(docs, 10, 3) == plain(rows, 10)


def test_line_in_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_WORDS", 200)
    most, compare = [], passages._compare

    def measured(contents, window):
        words = contents.groupBy("anchor").agg(F.sum(F.octet_length("words") / 8).alias("n"))
        most.append(words.agg(F.max("n")).first()[0])
        return compare(contents, window)

    monkeypatch.setattr(passages, "_compare", measured)
    line = "all rights reserved by the owners of this text"
    rows = [(i, " ".join([*(f"a{i}-{j}" for j in range(8)), line, *(f"b{i // 2}-{j}" for j in range(8))])) for i in range(300)]
    docs = spark.createDataFrame(rows + [(300, rows[7][1])], "doc_id long, text string")
    assert result(docs, 12, 3) == plain(rows + [(300, rows[7][1])], 12)
    assert most[0] <= 200


def test_odd_table(odd_docs):
    assert result(odd_docs) == plain([(r.doc_id, r.text) for r in odd_docs.collect()], 35)


def test_empty_table(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string")) == []
