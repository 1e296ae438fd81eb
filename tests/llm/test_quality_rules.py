"""Text counts against plain Python, cutoffs against exact binomial tails."""

import re
from math import comb

import pytest
from pyspark.sql import functions as F

from barsmith.llm.quality_rules import COUNTS, Rule, binomial_tail, judge, safe_cutoffs, text_measures

SCHEMA = "doc_id long, text string, lang string, n_words string"
TEXTS = [
    None, "", " \n\t", "a", "a b", "a a a", "a a a a", "x y z x y z", "x y z x y", "é漢字 ab\x0bcd\x0cef\rgh\x1cij\u00a0kl",
    "line\nline\n\nline \nline", "#a $b | < > && %", "a b c d " * 3000, "one two three " * 20 + "four", "𝒳 y\n𝒳 y",
    " ".join(f"w{i}" for i in range(5000)), "p q r s\n" * 30, "ab c\nabc\n a bc",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_against_plain_python(spark, odd_docs):
    rows = [(i, t, None, "taken") for i, t in enumerate(TEXTS)]
    rows += [(1000 + i, r.text, r.lang, "") for i, r in enumerate(odd_docs.collect())]
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in text_measures(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain(t) for i, t, _, _ in rows}


@pytest.mark.parametrize("n,k,p", [(10, 0, 0.1), (50, 7, 0.2), (400, 3, 0.01), (5, 5, 0.5), (1000, 990, 0.02)])
def test_binomial_tail(spark, n, k, p):
    exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    row = spark.range(1).select(binomial_tail(F.lit(n).cast("long"), F.lit(k).cast("long"), p).alias("t")).first()
    assert row.t == pytest.approx(exact, rel=1e-9)


def test_cutoffs_stay_within_the_limit(spark):
    rule = Rule("size", "v", (10.0, 20.0, 30.0))
    rows = [("many", float(i % 25)) for i in range(5000)] + [("few", 1.0)] * 20 + [(None, 1.0)] * 5000
    good = spark.createDataFrame(rows, "kind string, v double")
    got = {r.stratum: r.max_size for r in safe_cutoffs(good, "kind", (rule,), limit=0.3, doubt=0.05).collect()}
    assert got == {"many": 20.0, None: 10.0, "few": 10.0}
    strict = {r.stratum: r.max_size for r in safe_cutoffs(good, "kind", (rule,), limit=0.01).collect()}
    assert strict == {"many": 30.0, None: 10.0}


def test_few_labels_prove_cutoffs(spark):
    rules = (Rule("symbols", "s", (0.1, 0.4)), Rule("long_words", "w", (10, 20)))
    rows = [("en", 0.0, 5.0)] * 230 + [("de", 0.0, 5.0)] * 230 + [("fi", 0.0, 15.0)] * 1000 + [("zh", 0.0, 40.0)] * 1000
    good = spark.createDataFrame(rows + [("la", 0.0, 5.0)] * 40, "lang string, s double, w double")
    got = {r.stratum: (r.max_symbols, r.max_long_words) for r in safe_cutoffs(good, "lang", rules).collect()}
    assert got == {"en": (0.1, 10.0), "de": (0.1, 10.0), "fi": (0.1, 20.0), "zh": (0.1, None)}


def test_cutoffs_together_stay_within_the_limit(spark):
    rules = (Rule("a", "a", (1,)), Rule("b", "b", (1,)))
    rows = [(1, 2 * (i % 80 == 0), 2 * (i % 80 == 1)) for i in range(8000)]
    good = spark.createDataFrame(rows, "kind int, a int, b int")
    assert [tuple(r) for r in safe_cutoffs(good, "kind", rules).collect()] == [(1, 1.0, None)]


def test_judgement(spark):
    clean = " ".join(f"w{i}" for i in range(60))
    noisy = " ".join(f"w{i}$$$" for i in range(60))
    rows = [(i, clean, "en", None) for i in range(3000)]
    rows += [(5000, noisy, "en", None), (5001, noisy, "xx", None), (5002, "w " * 60, "en", None), (5003, None, None, None)]
    rows += [(5004, clean, None, None), (5004, clean, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(3000)] + [(0, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge(docs, labels).where("doc_id >= 5000 or doc_id = 7").collect()}
    assert got == {
        7: (False, True), 5000: (False, False), 5001: (False, True), 5002: (True, False), 5003: (True, False),
        5004: (False, True),
    }
    assert judge(docs, labels).count() == len(rows)
    assert judge(docs, labels.limit(0)).where("kept").count() == 3004


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert judge(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_no_python_on_the_executors(spark, odd_docs):
    plan = text_measures(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
