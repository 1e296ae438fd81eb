"""Allow and block rules for page addresses, found through an index of tokens.

Each rule is stored under the rarest of the tokens that an address must
contain to match it. The tokens of an address fetch candidate rules, and only
those run their regular expressions.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import columns_of, read_table

TOKEN = "[a-z0-9]+"
BROADCAST_RULES = 100_000
RULE_COLUMNS = "name string, verdict string, pattern string, tokens array<string>, place boolean"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a regular expression that is searched for in the lower-cased
    host followed by the path (``place``) or in the whole lower-cased address.
    ``tokens`` are runs of a-z and 0-9 found whole in all that match it."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    place: bool = False


def place_rule(verdict: str, place: str) -> UrlRule:
    """A rule for a host with its subdomains and the start of a path, written
    like ``example.org/news/``. The path is matched as written."""
    host, slash, path = place.partition("/")
    if not slash:
        raise ValueError(f"a place needs a slash after its host: {place}")
    whole = re.findall(TOKEN, host) + re.findall(rf"(?<![a-z0-9]){TOKEN}(?=[^a-z0-9])", path.lower())
    return UrlRule(place, verdict, rf"^([^/]*\.)?{java_quote(host + slash + path)}", tuple(whole), place=True)


def java_quote(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def word_rule(verdict: str, *words: str) -> UrlRule:
    """A rule for addresses that hold all of these words as whole tokens."""
    ahead = "".join(rf"(?=.*(?<![a-z0-9]){w}(?![a-z0-9]))" for w in words)
    return UrlRule("+".join(words), verdict, f"(?s)^{ahead}", words)


PLACE_RULES = (
    place_rule("allow", "org/"),
    place_rule("block", "example.org/es/"),
    place_rule("block", "example.org/en/1"),
    place_rule("allow", "com/fr/"),
    place_rule("block", "com/de/"),
)

WORD_RULES = tuple(
    word_rule("block", *words)
    for words in (
        ("casino",), ("porn",), ("xxx",), ("torrent",), ("viagra",), ("escort",), ("payday", "loan"),
        ("wp", "login"), ("cart", "checkout"), ("session", "id"), ("print", "version"), ("utm", "source"),
    )
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both are empty if
    it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rule_table(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``rules`` as a table with the columns ``RULE_COLUMNS``, which can be
    stored and passed to :func:`judge_urls` later."""
    listed = F.lit(json.dumps([asdict(rule) for rule in rules]))
    return spark.range(1).select(F.inline(F.from_json(listed, f"array<struct<{RULE_COLUMNS}>>")))


def rule_index(urls: DataFrame, rules: DataFrame, small: bool) -> DataFrame:
    """``(token, name, verdict, pattern, place)``: every rule under the one of
    its tokens that fewest rows of ``urls (tokens)`` hold. ``small`` rules are
    sent to all tasks."""
    keys = rules.select("name", "verdict", "pattern", "place", F.explode("tokens").alias("token"))
    wanted = keys.select("token").distinct()
    held = urls.select(F.explode(F.array_distinct("tokens")).alias("token"))
    seen = held.join(F.broadcast(wanted) if small else wanted, "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"]
    index = keys.join(seen, "token", "left").groupBy("name", "verdict", "pattern", "place").agg(rarest.alias("token"))
    return F.broadcast(index) if small else index


def judge_urls(pages: DataFrame, rules: DataFrame | tuple[UrlRule, ...], default: str = "allow") -> DataFrame:
    """The columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are a table with the columns ``RULE_COLUMNS`` or a tuple. Of the
    place rules that match, the longest decides and is named in
    ``rule``; otherwise ``rule`` is null, and a word rule that matches or else
    ``default`` decides (``block`` wins over ``allow``). Equal addresses are judged once. Null
    addresses get ``default``. Columns of ``pages`` with these names are replaced.
    """
    if not isinstance(rules, DataFrame):
        rules = rule_table(pages.sparkSession, rules)
    n_rules, bare = rules.agg(F.count("*"), F.count_if(F.coalesce(F.size("tokens"), F.lit(0)) < 1)).first()
    if bare:
        raise ValueError("every rule needs a token to be indexed by")
    host, path = url_parts(F.col("url"))
    urls = (
        pages.select("url").where("url is not null").distinct()
        .withColumn("tokens", F.regexp_extract_all(lower_ascii(F.col("url")), F.lit(f"({TOKEN})")))
        .withColumn("place_text", F.concat(host, path))
        .withColumn("url_text", lower_ascii(F.col("url")))
    )
    matches = (
        urls.select("url", "place_text", "url_text", F.explode(F.array_distinct("tokens")).alias("token"))
        .join(rule_index(urls, rules, n_rules <= BROADCAST_RULES), "token")
        .where(F.expr("if(place, place_text, url_text) rlike pattern"))
    )
    named = F.when(F.col("place"), F.struct(F.length("name").alias("length"), "name", "verdict"))
    verdicts = matches.groupBy("url").agg(
        F.max(named).alias("longest"), F.max(F.when(~F.col("place"), F.col("verdict"))).alias("worded")
    )
    host, path = url_parts(F.col("page.url"))
    return pages.alias("page").join(verdicts.alias("found"), F.col("page.url") == F.col("found.url"), "left").select(
        *columns_of(pages, "host", "path", "rule", "verdict", of="page"),
        host.alias("host"),
        path.alias("path"),
        F.col("found.longest.name").alias("rule"),
        F.coalesce("found.longest.verdict", "found.worded", F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the address of every row of ``pages``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PLACE_RULES + WORD_RULES).drop("url")
