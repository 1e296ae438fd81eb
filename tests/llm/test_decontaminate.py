"""Benchmark matches against an exact comparison of all windows."""

import random

import pytest

from barsmith.llm.decontaminate import ItemIndex, allowed_edits, benchmark_matches, edit_distance, words_of

SCHEMA = "doc_id long, text string, item_id string"


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance():
    draw = random.Random(4)
    for _ in range(3000):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(1, 10))] for _ in range(2))
        most = draw.randrange(5)
        assert edit_distance(a, b, most) == min(plain_distance(a, b), most + 1)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    items = [" ".join(draw.choices(words, k=draw.randrange(8, 50))) for _ in range(40)]
    docs = []
    for i in range(400):
        item = draw.choice(items).split()
        for _ in range(draw.randrange(allowed_edits(len(item)) + 2)):
            change, at = draw.randrange(3), draw.randrange(len(item))
            item[at : at + (change != 0)] = [] if change == 2 else [draw.choice(words)]
        docs.append(" ".join([*draw.choices(words, k=draw.randrange(60)), *item, *draw.choices(words, k=draw.randrange(60))]))
    return items, docs


def plain_matches(items, text):
    words = words_of(text)
    found = set()
    for k, item in enumerate(map(words_of, items)):
        n = len(item)
        if n >= 8 and any(plain_distance(words[s : s + n], item) <= allowed_edits(n) for s in range(len(words) - n + 1)):
            found.add(k)
    return found


def test_recall_and_no_false_matches(corpus):
    items, docs = corpus
    found = [{m[0] for m in row} for row in ItemIndex(items).find(docs)]
    expected = [plain_matches(items, d) for d in docs[:50]]
    total = sum(map(len, expected))
    assert total > 25
    assert all(f <= e for f, e in zip(found, expected))
    assert sum(len(f & e) for f, e in zip(found, expected)) >= 0.95 * total


@pytest.mark.parametrize("n", [*range(8, 20), 30, 60])
def test_recall_of_each_length(n):
    draw = random.Random(n)
    words = [f"w{i}" for i in range(3000)]
    items = [draw.choices(words, k=n) for _ in range(100)]
    texts = []
    for item in items:
        places = draw.sample(range(n), 1 if n < 30 else allowed_edits(n))
        edited = ["other" if i in places else w for i, w in enumerate(item)]
        texts.append(" ".join([*draw.choices(words, k=20), *edited, *draw.choices(words, k=20)]))
    found = ItemIndex([" ".join(i) for i in items]).find(texts)
    assert sum(i in {m[0] for m in row} for i, row in enumerate(found)) >= 90


def test_short_items_and_scripts_without_spaces():
    items = ["who wrote the red book", "yes", "水の沸点は標高が高いほど低くなる", "กขคงจฉชซ"]
    texts = [
        "asked: Who wrote the red book? yes", "who wrote the old book", "Yes!", "yes yes", None, "",
        "問題。水の沸点は標高が高いほど低くなる。", "水の沸点は標高が低いほど低くなる", "水の味は", "x กขคงจฉชซ y",
    ]
    found = [[m[0] for m in row] for row in ItemIndex(items).find(texts)]
    assert found == [[0], [], [1], [], [], [], [2], [2], [], [3]]


def test_odd_rows_and_blocks(spark):
    item = "one two three four five six seven eight nine ten"
    other = "alpha beta gamma delta epsilon zeta eta theta iota"
    rows = [
        (1, None), (2, ""), (3, item), (3, item), (4, f"x {item.upper()}! y {item}"), (5, "one two three four five"),
        (6, f"{other}\n{item.replace('four', '4')}"), (7, "too short"), (8, "one two three four"), (9, "five six seven eight nine ten"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).coalesce(1)
    benchmark = spark.createDataFrame([(10, item), (10, item), (11, other), (12, None), (13, ""), (14, "too short")], "item_id long, text string")
    expected = [
        (3, 10, 0, 10, 0), (3, 10, 0, 10, 0), (4, 10, 1, 10, 0), (4, 10, 12, 10, 0), (6, 10, 9, 10, 1), (6, 11, 0, 9, 0),
        (7, 14, 0, 2, 0),
    ]
    assert sorted(tuple(r) for r in benchmark_matches(docs, benchmark).collect()) == expected
    assert sorted(tuple(r) for r in benchmark_matches(docs, benchmark, block_chars=20).collect()) == expected
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_planted_items_are_found(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    verbatim = {(d, r.item_id) for r in benchmark.collect() for d, t in texts.items() if r.text in t}
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()}
    assert verbatim and verbatim <= found
    assert len(found) <= 1.1 * len(verbatim)
