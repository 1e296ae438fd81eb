"""Quality rules whose cutoffs are chosen under a proven limit on the good
documents they reject.

Everything runs as DataFrame expressions. Text measures are computed once per
document and stored; cutoffs come from counts over labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log, log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import columns_of, read_table, stored

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Rejects documents for which ``measure`` exceeds a cutoff out of ``grid``."""

    name: str
    measure: str
    grid: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / n_words", (0.1, 0.2, 0.4, 0.8)),
    Rule("duplicate_lines", "n_dup_lines / n_words", (0.01, 0.02, 0.05, 0.1)),
    Rule("repeated_words", "n_repeat_words / n_words", (0.1, 0.2, 0.3, 0.4)),
    Rule("long_words", "word_chars / n_words", (10, 12, 15, 20)),
)


def repeated_word_count(words: Column) -> tuple[Column, Column, Column]:
    """Three columns to be computed one after the other from an array column
    of words: the sorted three-word windows ``windows``, the sorted starts
    ``starts`` of those found twice or more, and the number of words they cover."""
    window = F.transform(
        F.col("words"),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")),
    )
    windows = F.array_sort(F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    same = lambda j, w: F.coalesce(F.get("windows", j)["h"] == w["h"], F.lit(False))
    starts = F.sort_array(
        F.transform(
            F.filter(F.col("windows"), lambda w, j: same(j - 1, w) | same(j + 1, w)),
            lambda w: w["i"],
        )
    )
    covered = F.aggregate(
        F.transform(F.col("starts"), lambda s, j: F.least(F.lit(3), F.coalesce(F.get("starts", j + 1) - s, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return windows, starts, covered


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` without its text but with counts of each whole text.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows found twice or more. A null
    text counts like an empty one. Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    windows, starts, covered = repeated_word_count(F.col("words"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    # Packed, the other columns can have any name.
    given = F.struct(*columns_of(docs, "text", *COUNTS)).alias("given")
    return (
        docs.select(given, "text")
        .withColumn("words", F.filter(F.split(text, f"{SPACE}+"), lambda w: w != ""))
        .withColumn("lines", lines)
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("windows", windows)
        .withColumn("starts", starts)
        .withColumn("n_repeat_words", covered)
        .select("given.*", *COUNTS)
    )


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """``P(X <= k)`` of a binomial ``X`` with ``n`` trials of chance ``p``,
    summed exactly term by term in logarithms."""
    first = n * F.log1p(F.lit(-p))
    step = F.log(F.lit(p / (1 - p)))
    terms = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda acc, i: F.struct(
            (acc["log"] + F.log((n - i + 1) / i) + step).alias("log"),
            (acc["sum"] + F.exp(acc["log"] + F.log((n - i + 1) / i) + step)).alias("sum"),
        ),
    )
    return F.when(k >= n, F.lit(1.0)).otherwise(terms["sum"])


def doubt_per_stratum(sizes: list[int], limit: float, doubt: float) -> float:
    """``doubt`` shared among those strata alone whose number of good documents,
    out of ``sizes``, can prove anything at such a share."""
    able = lambda share: sum(n * log1p(-limit) <= log(share) for n in sizes)
    return next(doubt / m for m in range(1, len(sizes) + 2) if able(doubt / m) <= m)


def safe_cutoffs(
    good: DataFrame, stratum: str, rules: tuple[Rule, ...] = RULES, limit: float = 0.02, doubt: float = 0.05
) -> DataFrame:
    """``(stratum, max_<rule name>...)``: per stratum the strictest cutoffs
    proven to reject few good documents; null, or no row, where none is proven.

    ``good`` holds the measures of labelled good documents. With chance
    ``1 - doubt`` over the labels drawn, the cutoffs of each stratum together
    reject at most ``limit`` of its good documents. A null stratum is one of
    its own.

    Cutoffs are tightened in a fixed order, all rules from their loosest to
    their strictest. A step is proven by the exact binomial tail of the good
    documents that all cutoffs then reject. As only the first step beyond the
    limit can be proven wrongly, steps share no doubt. A rule whose step fails
    stays as it is, and the others go on with the doubt divided by ten times the
    number of steps, which covers every place where a step can fail. At the
    default limit and doubt, about 220 good documents in each of four strata
    are enough for a cutoff.
    """
    grids = [sorted(map(float, rule.grid)) for rule in rules]
    order = sorted((len(grid) - at, i, at) for i, grid in enumerate(grids) for at in range(len(grid)))
    steps = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(at).alias("at")) for _, i, at in order])
    # A document's level under a rule is the number of cutoffs it exceeds.
    levels = F.array(
        *[sum((F.expr(f"if({r.measure} > {c}, 1, 0)") for c in grid), F.lit(0)) for r, grid in zip(rules, grids)]
    )
    alike = good.groupBy(F.col(stratum).alias("stratum"), levels.alias("levels")).agg(F.count("*").alias("n"))
    counts = alike.groupBy("stratum").agg(F.sum("n").alias("n"), F.collect_list(F.struct("levels", "n")).alias("alike"))
    share = doubt_per_stratum([r.n for r in counts.select("n").collect()], limit, 0.9 * doubt)

    def state(cuts: Column, stopped: Column) -> Column:
        return F.struct(cuts.alias("cuts"), stopped.alias("stopped"))

    def tighten(now: Column, step: Column) -> Column:
        cuts = F.transform(now["cuts"], lambda at, i: F.when(i == step["rule"], step["at"]).otherwise(at))
        over = F.filter(
            "alike", lambda group: F.exists(F.zip_with(group["levels"], cuts, lambda level, at: level > at), lambda x: x)
        )
        rejected = F.aggregate(over, F.lit(0).cast("long"), lambda total, group: total + group["n"])
        allowed = share * F.pow(F.lit(0.1 / len(order)), F.size(now["stopped"]))
        return (
            F.when(F.array_contains(now["stopped"], step["rule"]), now)
            .when(binomial_tail(F.col("n"), rejected, limit) <= allowed, state(cuts, now["stopped"]))
            .otherwise(state(now["cuts"], F.array_append(now["stopped"], step["rule"])))
        )

    start = state(F.array(*[F.lit(len(grid)) for grid in grids]), F.array().cast("array<int>"))
    # The generator keeps Spark from repeating the search for every cutoff.
    found = counts.select("stratum", F.explode(F.array(F.aggregate(steps, start, tighten)["cuts"])).alias("cuts"))
    names = [f"max_{rule.name}" for rule in rules]
    return found.select(
        "stratum", *[F.get(F.array(*map(F.lit, grid)), F.col("cuts")[i]).alias(n) for i, (n, grid) in enumerate(zip(names, grids))]
    ).dropna("all", subset=names)


def judge(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", rules: tuple[Rule, ...] = RULES, limit: float = 0.02
) -> DataFrame:
    """The columns of ``docs`` but its text, the counts of
    :func:`text_measures`, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words or with over half
    its words in repeated windows. Others are kept unless a measure exceeds
    the cutoff proven for their stratum on good documents that pass the base
    rules. ``labels (doc_id, quality)`` names good documents by ``quality`` 1;
    without enough of them a stratum has no cutoffs and keeps whatever passes
    the base rules. Repeated labels of a document count once, good if any says so.
    Columns of ``docs`` named like the new ones are replaced.
    """
    measured = stored(text_measures(docs), "measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cutoffs = safe_cutoffs(measured.where(~failed).join(good, "doc_id", "left_semi"), stratum, rules, limit)
    over = [F.coalesce(F.expr(f"{r.measure} > cut.max_{r.name}"), F.lit(False)) for r in rules]
    exceeds = over[0]
    for one in over[1:]:
        exceeds = exceeds | one
    return measured.alias("doc").join(
        cutoffs.alias("cut"), F.col(f"doc.{stratum}").eqNullSafe(F.col("cut.stratum")), "left"
    ).select(
        *columns_of(measured, "base_failed", "kept", of="doc"),
        failed.alias("base_failed"),
        (~failed & ~exceeds).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every document of ``documents`` by rules calibrated on ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge(docs, read_table(spark, data_dir, "labels")).select("doc_id", *COUNTS, "base_failed", "kept")
