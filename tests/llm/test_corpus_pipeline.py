"""The corpus pipeline keeps clean documents and drops or mends the others."""

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run


def test_stages_one_by_one(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    benchmark = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text]
    texts = [r.text for r in docs.collect()]
    assert not any(item in text for item in benchmark for text in texts)
    assert docs.where(F.col("text").rlike("[0-9a-f]{24}")).count() == 0


def test_null_and_repeated_ids(spark, sf0001):
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    item = next(r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect() if r.text)
    rows = [(1, text("a")), (2, text("b")), (2, text("a")), (None, text("c")), (None, text("b")), (None, text("d"))]
    rows += [(None, text("d")), (None, item), (3, text("e")), (3, item)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    pairs = lambda found: sorted(((r.doc_id or 0, r.text) for r in found.collect()))
    once = corpus_pipeline.keep_one_of_each(spark, docs, sf0001)
    kept = [(0, text("c")), (0, text("d")), (1, text("a")), (2, text("b")), (3, text("e"))]
    assert pairs(once) == sorted([*kept, (3, item)])
    clean = corpus_pipeline.drop_benchmarks(spark, docs, sf0001)
    assert pairs(clean) == sorted((i or 0, t) for i, t in rows if t != item)


def test_columns_of_any_name(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ("row_key", "stratum", "max_symbols", "words", "windows", "kept", "component_id", "a.b", "given", "doc")
    plain = docs
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        docs, plain = stage(spark, docs, folder).cache(), stage(spark, plain, folder).cache()
        assert docs.columns == columns, name
        assert docs.count() == plain.count(), name
        for c in names:
            assert docs.where(F.col(f"`{c}`") != F.concat(F.lit(c), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))).count() == 0


def test_whole_run(spark, sf0001):
    encoded = run(spark, sf0001)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    assert encoded.where("n_tokens * 4 <> octet_length(ids)").count() == 0
    assert encoded.count() > 100


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0
