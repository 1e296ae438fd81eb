"""A quality score for documents, learned without labels.

Simple heuristics vote on every document. Expectation-maximisation estimates
from their agreement how far each can be trusted, which gives every document a
probable label; a linear model over hashed words learns these labels and
scores all documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import read_table, stored

FEATURES = 1 << 16
TRAIN_DOCUMENTS = 5_000

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that it for on with as by this "
    "der die und das ist nicht von mit für ein zu den "
    "le la les de des et en un une que qui dans est pour "
    "el los las y del por con una no se"
).split()


def votes(text: Column) -> dict[str, Column]:
    """Each heuristic's vote on ``text``, its array column ``words`` and their
    number of distinct words ``n_distinct``: 1 good, -1 bad, 0 no opinion."""
    n = F.greatest(F.size("words"), F.lit(1))
    judge = lambda value, good, bad: F.when(good(value), 1).when(bad(value), -1).otherwise(0)
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>{}]")) / n
    common = F.size(F.filter("words", lambda w: w.isin(FUNCTION_WORDS))) / n
    return {
        "few_symbols": judge(symbols, lambda v: v < 0.05, lambda v: v > 0.3),
        "function_words": F.when(n < 20, 0).otherwise(judge(common, lambda v: v > 0.15, lambda v: v < 0.05)),
        "rich_words": judge(F.col("n_distinct") / F.least(n, 3 * F.sqrt(n)), lambda v: v > 0.8, lambda v: v < 0.4),
        "varied_words": judge(F.col("n_distinct") / n, lambda v: v > 0.3, lambda v: v < 0.1),
        "word_length": judge(F.length(text) / n, lambda v: (v > 4) & (v < 9), lambda v: (v < 3) | (v > 14)),
    }


def label_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that documents with each pattern of votes are good.

    ``patterns`` has a row for each pattern seen and a column of -1, 0 or 1 for
    each heuristic. Starts from the majority and estimates, in turn, how often
    each heuristic votes each way on good and on bad documents, and the labels.
    """
    chance = 1 / (1 + np.exp(-patterns.sum(1, dtype=float)))
    for _ in range(rounds):
        weights = np.stack([1 - chance, chance]) * counts
        logs = np.log((weights.sum(1) + 1) / (counts.sum() + 2))[:, None] + np.zeros_like(weights)
        for votes_ in patterns.T:
            told = np.stack([(weights * (votes_ == v)).sum(1) + 1 for v in (-1, 1)], 1)
            logs += np.where(votes_ == 0, 0, np.log(told / told.sum(1, keepdims=True))[:, (votes_ > 0).astype(int)])
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chance


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with lower-case ``words``, null texts having none."""
    split = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+")
    return docs.withColumn("words", F.filter(split, lambda w: w != ""))


def weak_labels(docs: DataFrame) -> DataFrame:
    """``(doc_id, chance)``: how probably each document is good by the votes."""
    ballot = F.concat_ws(",", *votes(F.coalesce("text", F.lit(""))).values())
    worded = with_words(docs.select(F.col("doc_id").cast("long"), "text"))
    worded = worded.withColumn("n_distinct", F.size(F.array_distinct("words")))
    cast = stored(worded.select("doc_id", ballot.alias("votes")), "votes")
    # At most 3 to the power of the number of heuristics.
    seen = cast.groupBy("votes").count().orderBy("votes").collect()
    if not seen:
        return cast.select("doc_id", F.lit(0.5).alias("chance"))
    patterns = np.array([list(map(int, r.votes.split(","))) for r in seen])
    chances = label_chances(patterns, np.array([r["count"] for r in seen], float))
    known = docs.sparkSession.createDataFrame([(r.votes, float(c)) for r, c in zip(seen, chances)], "votes string, chance double")
    return cast.join(F.broadcast(known), "votes").select("doc_id", "chance")


def features(docs: DataFrame) -> DataFrame:
    """``(doc_id, tokens)``: the last three characters of each word, or ``=``
    for a word that repeats the one before."""
    token = lambda w, i: F.when(w == F.get("words", i - 1), "=").otherwise(F.right(w, F.lit(3)))
    return with_words(docs).select(F.col("doc_id").cast("long"), F.transform("words", token).alias("tokens"))


def train_scorer(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> PipelineModel:
    """A linear scorer for ``tokens``, fitted on at most ``limit`` documents,
    picked by a hash of their id; sure labels weigh more."""
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    hashing = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=FEATURES)
    scale = Normalizer(inputCol="counts", outputCol="features")
    sample = features(docs.join(picked.select("doc_id").distinct(), "doc_id", "left_semi")).join(picked, "doc_id")
    sample = sample.withColumn("label", F.when(F.col("chance") >= 0.5, 1.0).otherwise(0.0))
    sample = sample.withColumn("weight", F.abs(2 * F.col("chance") - 1) + F.lit(1e-3))
    steps = PipelineModel([hashing, scale])
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(steps.transform(sample))
    return PipelineModel([hashing, scale, fitted])


def quality_scores(docs: DataFrame) -> DataFrame:
    """``(doc_id, quality, kept)`` for every row of ``docs``.

    ``quality`` is the chance that the document is good, ``kept`` whether it
    is at least one half. Blank and null texts get the score of no words. With
    no documents, or if all look alike, the votes' chance is the score.
    """
    labels = weak_labels(docs)
    kinds = labels.agg(F.count_if(F.col("chance") >= 0.5), F.count_if(F.col("chance") < 0.5)).first()
    if not all(kinds):
        scored = labels.withColumnRenamed("chance", "quality")
    else:
        scored = train_scorer(docs, labels).transform(features(docs))
        scored = scored.select("doc_id", vector_to_array("probability")[1].alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= 0.5)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document of ``documents``."""
    return quality_scores(read_table(spark, data_dir, "documents"))
