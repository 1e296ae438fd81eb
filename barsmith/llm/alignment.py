"""Aligns the tokens that two tokenizers give the same texts.

The byte offsets at which tokens of both end cut a text into groups, and tokens
that share bytes are linked. Most groups hold one token on each side with the
same bytes. An array from the ids of A to the ids of B knows these, so that they
are counted in arrays as long as the vocabulary; only other pairs are shuffled.

Neither tokenizer joins a space to a character before it that isn't white
space. Texts are therefore aligned piece by piece, and equal pieces once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.bpe import byte_pairs
from barsmith.llm.common import map_batches, read_table, stored
from barsmith.llm.pieces import GLUED

KEPT_PIECES = 500_000
KEPT_LENGTH = 60
JOINED_PIECES = 200
SENT_PAIRS = 1 << 20
HELD_PAIRS = 4_000_000
ROWS = 1_000

# B gives an empty piece no token, so a space at the end isn't cut off.
LATER_SPACE = re.compile(r"(?<=\S) (?!\Z)")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

Piece = tuple[bytes, str]

# Stands for the links of a piece whose bytes B doesn't give back.
REFUSED = (np.int64(-1).tobytes(), "")


@dataclass(frozen=True)
class Tokenizers:
    """A: a byte-level ``tokenizers`` file. B: a ``sentencepiece`` model that puts
    a space before each text. Both must exist on every machine."""

    a_file: str
    b_file: str


def pieces_of(text: str) -> list[str]:
    """What follows the first space of each piece of ``" " + text``."""
    if "  " not in text and " " not in (text[0], text[-1]) and not GLUED.search(text):
        return text.split(" ")
    first, *others = LATER_SPACE.split(" " + text)
    return [first[1:], *others]


class Aligner:
    """Encodes texts with both tokenizers and links their tokens.

    A link is one number: the pair of ids, and two bits that tell whether a
    token of A and one of B end where the link ends."""

    def __init__(self, tokenizers: Tokenizers):
        # Every core has a task of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(tokenizers.a_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=tokenizers.b_file)
        a_bytes = byte_pairs(tokenizers.a_file).bytes
        self.n_a, self.n_b = max(a_bytes) + 1, self.b.get_piece_size()
        self.b_bytes = [self._bytes(self.b.id_to_piece(i)) for i in range(self.n_b)]
        self.a_sizes = np.array([len(a_bytes.get(i, b"")) for i in range(self.n_a)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # Single bytes come first, so that a piece of the same bytes wins.
        of_bytes = {self.b_bytes[i]: i for i in sorted(range(self.n_b), key=lambda i: not self.b.is_byte(i))}
        self.same = np.array([of_bytes.get(a_bytes.get(i), -1) for i in range(self.n_a)])
        # The ids as text: within a side of a group, and at its end.
        a_names, b_names = list(map(str, range(self.n_a))), list(map(str, range(self.n_b)))
        self.names = [i + "," for i in a_names + b_names] + [i + "|" for i in a_names] + [i + ";" for i in b_names]
        self.links: dict[str, bytes] = {}
        self.groups: dict[str, str] = {}

    @staticmethod
    def _bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, str]]:
        """The links and groups of each text. A text has none if it is null or
        empty or if B doesn't give back its bytes."""
        cuts = [pieces_of(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(cuts)).difference(self.links))
        room = KEPT_PIECES - len(self.links)
        for key, (links, groups) in zip(new, self._pieces(new)):
            self.links[key], self.groups[key] = links, groups
        out = []
        for keys in cuts:
            links = np.frombuffer(b"".join(map(self.links.__getitem__, keys)), np.int64)
            if len(links) and links.min() < 0:
                out.append((links[:0], ""))
            else:
                out.append((links, "".join(map(self.groups.__getitem__, keys))[:-1]))
        for i, key in enumerate(new):
            if i >= room or len(key) > KEPT_LENGTH:
                del self.links[key], self.groups[key]
        return out

    def _pieces(self, keys: list[str]) -> Iterator[Piece]:
        """Pieces that end in no white space are encoded many at a time."""
        ends = [bool(key) and not key[-1].isspace() and "▁" not in key for key in keys]
        words = [key for key, end in zip(keys, ends) if end]
        joined = iter(self._linked([words[i : i + JOINED_PIECES] for i in range(0, len(words), JOINED_PIECES)]))
        alone = iter(self._linked([[key] for key, end in zip(keys, ends) if not end]))
        return (next(joined) if end else next(alone) for end in ends)

    def _linked(self, parts: list[list[str]]) -> list[Piece]:
        """The links and groups of the pieces of some texts."""
        out = []
        for start in range(0, len(parts), JOINED_PIECES):
            some = parts[start : start + JOINED_PIECES]
            texts = [" ".join(keys) for keys in some]
            a_ids = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
            for keys, text, a, b in zip(some, texts, a_ids, self.b.encode(texts, num_threads=1)):
                if b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                    out.extend(self._cut(np.array(a), np.array(b), [len(key.encode()) + 1 for key in keys]))
                else:
                    out.extend([REFUSED] if len(keys) == 1 else self._linked([[key] for key in keys]))
        return out

    def _cut(self, a: np.ndarray, b: np.ndarray, sizes: list[int]) -> Iterator[Piece]:
        """The links and groups of consecutive pieces with ``sizes`` bytes."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Each stretch between two ends lies in one token of A and one of B.
        ends = np.union1d(a_ends, b_ends)
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        a_stops, b_stops = a_ends[a_at] == ends, b_ends[b_at] == ends
        links = ((a[a_at] * self.n_b + b[b_at]) << 2 | a_stops << 1 | b_stops).astype(np.int64).tobytes()
        # The tokens of each group, those of A first, each with what follows it.
        both = ends[a_stops & b_stops]
        group = np.concatenate((2 * np.searchsorted(both, a_ends), 2 * np.searchsorted(both, b_ends) + 1))
        last = np.isin(np.concatenate((a_ends, b_ends)), both)
        names = np.concatenate((a, b + self.n_a)) + last * (self.n_a + self.n_b)
        order = np.argsort(group, kind="stable")
        texts = list(map(self.names.__getitem__, names[order].tolist()))
        stops = np.cumsum(sizes)
        link = (8 * np.searchsorted(ends, stops) + 8).tolist()
        text = np.searchsorted(group[order], 2 * np.searchsorted(both, stops) + 1, "right").tolist()
        found = [links[i:x] for i, x in zip([0, *link], link)]
        return zip(found, ["".join(texts[i:x]) for i, x in zip([0, *text], text)])


@lru_cache(1)
def aligner(tokenizers: Tokenizers) -> Aligner:
    return Aligner(tokenizers)


def linked_documents(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``(doc_id, links, groups)`` of every document: its compressed links, and its
    groups as ``a1,a2|b1;a3|b2,b3``. Texts without tokens (see
    :meth:`Aligner.align`) have none."""

    def step(rows: dict[str, list]) -> dict[str, list]:
        pack = zstandard.ZstdCompressor(level=1).compress
        links, groups = zip(*aligner(tokenizers).align(rows["text"]))
        return {"doc_id": rows["doc_id"], "links": [pack(x.tobytes()) for x in links], "groups": groups}

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, step, "doc_id long, links binary, groups string", ROWS)


def unpacked(links: list[bytes]) -> Iterator[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (np.frombuffer(unpack(x), np.int64) for x in links)


def linked_pairs(linked: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``(pair, a, n, is_best)``: in how many of the documents each pair of ids is
    linked, and whether no other pair of its A id is in more."""
    n_b = sentencepiece.SentencePieceProcessor(model_file=tokenizers.b_file).get_piece_size()

    def rows(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(tokenizers)
        same, others, held = np.zeros(both.n_a, np.int64), [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                for links in unpacked(batch.column(0).slice(start, ROWS).to_pylist()):
                    pairs = np.unique(links >> 2)
                    a, b = np.divmod(pairs, both.n_b)
                    regular = both.same[a] == b
                    same[a[regular]] += 1
                    others.append(pairs[~regular])
                    held += len(others[-1])
                if held > HELD_PAIRS:
                    yield rows(*np.unique(np.concatenate(others), return_counts=True))
                    others, held = [], 0
        if others:
            yield rows(*np.unique(np.concatenate(others), return_counts=True))
        used = np.flatnonzero(same)
        yield rows(used * both.n_b + both.same[used], same[used])

    counts = linked.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("a", F.expr(f"pair div {n_b}")), "pair-counts")
    # One row for each id of A.
    best = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most")))
    return stored(counts.join(best, "a").select("pair", "a", "n", (F.col("n") == F.col("most")).alias("is_best")), "linked-pairs")


def aligned_documents(linked: DataFrame, pairs: DataFrame, sent: int = SENT_PAIRS) -> DataFrame:
    """``linked``, which may hold other texts beside ``links``, with numbers in
    their place: ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` of its tokens, groups
    and links, ``n_best`` of the links whose pair is the best of its A id, and the
    counts of all links added up in ``count_sum``.

    Pairs that make up at least one in ``sent`` of all counts are sent to the
    tasks; there can't be more than ``sent``. Links of other pairs are not in
    ``n_best`` and ``count_sum`` but in ``rest``, for :func:`with_rest`."""
    total = pairs.agg(F.sum("n")).first()[0] or 0
    often = pairs.where(F.col("n") >= total / sent).select("pair", "n", "is_best").toPandas().sort_values("pair")
    # The last pair is above all others.
    counts = (
        np.append(often["pair"].to_numpy(np.int64), np.iinfo(np.int64).max),
        np.append(often["n"].to_numpy(np.int64), 0),
        np.append(often["is_best"].to_numpy(bool), False),
    )
    shared = linked.sparkSession.sparkContext.broadcast(counts)

    def step(rows: dict[str, list]) -> dict[str, list]:
        keys, n, is_best = shared.value
        out: dict[str, list] = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "rest")}
        for links in unpacked(rows["links"]):
            codes = links >> 2
            at = np.searchsorted(keys, codes)
            sent_ = keys[at] == codes
            rest, times = np.unique(codes[~sent_], return_counts=True)
            out["n_a"].append(int((links >> 1 & 1).sum()))
            out["n_b"].append(int((links & 1).sum()))
            out["n_groups"].append(int((links & 3 == 3).sum()))
            out["n_links"].append(len(links))
            out["n_best"].append(int(is_best[at[sent_]].sum()))
            out["count_sum"].append(int(n[at[sent_]].sum()))
            out["rest"].append([{"pair": p, "times": t} for p, t in zip(rest.tolist(), times.tolist())])
        return rows | out

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    texts = "".join(f", {c} string" for c in linked.columns if c not in ("doc_id", "links"))
    return map_batches(linked, step, f"{schema}{texts}, rest array<struct<pair: long, times: long>>", ROWS)


def with_rest(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``aligned`` with the links of ``rest`` added to ``n_best`` and
    ``count_sum``. Frequent pairs are never among them, so no key is hot."""
    kept = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    rest = kept.select("_row", F.inline("rest")).join(pairs, "pair")
    more = rest.groupBy("_row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum")
    )
    added = {c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in (("n_best", "_best"), ("count_sum", "_sum"))}
    return kept.join(more, "_row", "left").withColumns(added).drop("_row", "_best", "_sum", "rest")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligns the tokens of a byte-level and of a piece tokenizer over
    ``documents``; the groups of each are returned as a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    linked = linked_documents(read_table(spark, data_dir, "documents"), tokenizers)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    linked = stored(linked.withColumn("groups_sha256", digest).drop("groups"), "linked-documents")
    pairs = linked_pairs(linked, tokenizers)
    return with_rest(aligned_documents(linked, pairs), pairs)
