"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)`` except the roots;
    ``root`` is the smallest id reachable from ``node``.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours to the smallest id it sees, then its smaller ones. The
    number of passes grows with the logarithm of the longest chain. Each pass
    is written to the shared folder, so the plan stays short and a lost
    executor costs one pass at most. Links with a null end and links of a node
    to itself are ignored; no links give an empty result.
    """
    forest = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = None
    while (now := _fingerprint(forest)) != before:
        before = now
        forest = stored(_hand_down(_hand_up(forest)), "links")
    return forest


def _fingerprint(forest: DataFrame) -> tuple:
    return tuple(forest.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _hand_up(forest: DataFrame) -> DataFrame:
    both = forest.union(forest.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()


def _hand_down(forest: DataFrame) -> DataFrame:
    least = forest.groupBy("node").agg(F.min("root").alias("least"))
    smaller = forest.join(least, "node").where("root <> least").select(F.col("root").alias("node"), "least")
    return least.union(smaller).toDF("node", "root").distinct()
