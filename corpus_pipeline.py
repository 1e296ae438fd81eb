"""Prepares documents for language-model training, stage by stage.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.bpe import encode_texts, share_lexicon
from barsmith.llm.common import columns_of, read_table, stored
from barsmith.llm.decontaminate import benchmark_matches
from barsmith.llm.quality_rules import judge
from barsmith.llm.secrets import redact_secrets, train_model
from barsmith.llm.simhash import near_duplicates


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that only equal rows share, as ids may be null or
    repeated, and the name of its column, which ``docs`` doesn't have."""
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    return docs.withColumn(key, F.xxhash64(*columns_of(docs))), key


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed, key = with_row_key(docs)
    judged = judge(keyed.select(key, "doc_id", "text", "lang"), read_table(spark, data_dir, "labels"))
    return keyed.join(judged.where("kept").select(key).distinct(), key, "left_semi").drop(key)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    A null id comes after all others, and one of several rows with the smallest
    id is kept. Different texts with the same id, or without one, are documents
    of their own."""
    keyed, key = with_row_key(docs)
    rows = keyed.select(F.col(key).alias("row_key"), "doc_id", "text")
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select(F.col("first.row_key").alias(key)), key, "left_semi").drop(key).dropDuplicates()


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    keyed, key = with_row_key(docs)
    found = benchmark_matches(keyed.select(F.col(key).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").drop(key)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = redact_secrets(docs, train_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(docs, tokenizer_file, share_lexicon(docs, tokenizer_file))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("secret scans", hide_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, storing what each one returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
