"""Finds credentials in texts: known formats, and strings that look random.

Two Markov models of characters, one of random strings and one of ordinary
identifiers, score each long run of key characters by the logarithm of its
likelihood ratio.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import map_batches, read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"

LETTERS = string.ascii_letters + string.digits + "+/_=-"
TRAIN_DOCUMENTS = 500
TRAIN_STRINGS = 5_000


class RandomStringModel:
    """Log-likelihood ratio of random strings over ordinary identifiers, from
    the chance of each character after the one before."""

    def __init__(self, samples: Iterable[tuple[str, bool]], odds: float = 1e-4):
        """``samples`` are strings with whether they are random. ``odds`` are
        those of a random string among the runs to be judged."""
        counts = np.full((2, len(LETTERS), len(LETTERS)), 0.5)
        for text, is_random in samples:
            codes = self.codes(text)
            np.add.at(counts[int(is_random)], (codes[:-1], codes[1:]), 1)
        chances = np.log(counts / counts.sum(2, keepdims=True))
        self.ratio = chances[1] - chances[0]
        self.least = -float(np.log(odds))

    @staticmethod
    def codes(text: str) -> np.ndarray:
        return np.array([c for c in map(LETTERS.find, text) if c >= 0], np.int64)

    def score(self, text: str) -> float:
        codes = self.codes(text)
        return float(self.ratio[codes[:-1], codes[1:]].sum())

    def is_random(self, text: str) -> bool:
        return self.score(text) > self.least


def labelled_strings(words: list[str], secrets: list[str], n: int = TRAIN_STRINGS) -> list[tuple[str, bool]]:
    """Labelled samples: ``secrets`` and ``n`` drawn strings of each common
    alphabet are random; ``words`` and identifiers joined from them are not.
    The draw is the same for the same input."""
    draw = random.Random(17)
    alphabets = (string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_letters + string.digits, LETTERS[:-3])
    samples = [(s, True) for s in secrets]
    samples += [("".join(draw.choices(a, k=40)), True) for a in alphabets for _ in range(n)]
    samples += [(w, False) for w in words]
    for _ in range(4 * n if words else 0):
        parts = draw.choices(words, k=draw.randint(2, 5))
        if draw.random() < 0.3:
            parts.append(str(draw.randint(0, 2030)))
        samples.append((draw.choice(("_", "-", "/", "")).join(parts), False))
    return samples


def train_model(docs: DataFrame, limit: int = TRAIN_DOCUMENTS) -> RandomStringModel:
    """A model for the identifiers of ``docs``, fitted on at most ``limit``
    documents, picked by a hash of their text."""
    # The hashes come first, so that tasks send no texts that aren't picked.
    hashed = docs.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    least = hashed.select("hash").distinct().orderBy("hash").limit(limit).collect()
    picked = hashed.where(F.col("hash") <= least[-1].hash).select("text").distinct().collect() if least else []
    words, secrets = set(), set()
    for row in picked:
        found = base_spans(row.text)
        secrets.update(row.text[a:b] for kind, a, b in found if kind != "assign")
        words.update(w for w in re.findall(r"[A-Za-z]{2,}", row.text) if len(w) < 30)
    return RandomStringModel(labelled_strings(sorted(words), sorted(secrets)))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Known formats, leftmost first and without overlaps within a kind: an
    assigned value of 6 characters or more, an access key id of 20 or more,
    and 24 hexadecimal digits or more."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def secret_spans(text: str | None, model: RandomStringModel) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, then kind; ``end`` is exclusive. A run
    that looks random is added where it overlaps no known format."""
    if not text:
        return []
    runs = [m.span() for m in RUN.finditer(text)]
    spans = base_spans(text) if runs or any(h in text.lower() for h in ASSIGN_HINTS) else []
    known = sorted((a, b) for _, a, b in spans)
    # ``reach`` is where the known formats that start before a run's end stop.
    at, reach = 0, 0
    for start, end in runs:
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][1])
            at += 1
        if reach <= start and model.is_random(text[start:end]):
            spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """``(doc_id, spans)`` of every row of ``docs``; a null text has no spans."""

    def step(rows: dict[str, list]) -> dict[str, list]:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, model)] for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "spans": found}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, model: RandomStringModel, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping
    secrets give one mark. Other rows and columns are unchanged."""

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for _, start, end in secret_spans(text, model):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    # Columns go by number, as Spark takes no name with a dot into a Python step.
    numbered = [f"c{i}" for i in range(len(docs.columns))]
    text = numbered[[c.lower() for c in docs.columns].index("text")]

    def step(rows: dict[str, list]) -> dict[str, list]:
        return rows | {text: [clean(t) for t in rows[text]]}

    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(numbered, docs.schema))
    return map_batches(docs.toDF(*numbered), step, schema).toDF(*docs.columns)


def span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end`` and joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts of each known format, a
    digest of those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs, train_model(docs)).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(span_list(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )
