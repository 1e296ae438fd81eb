"""Byte-level BPE encoding and decoding of whole texts.

The most frequent pieces of the corpus are compiled into an automaton that
gives their ids; every other piece is merged exactly, pair by pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import map_batches, read_table
from barsmith.llm.lexicon import Lexicon, compile_lexicon
from barsmith.llm.pieces import KnownPieces, cut, encode_pieces, piece

LEXICON_WORDS = 65_536
LONG_WORD = 200
KEPT_WORDS = 300_000
COUNTED_PIECES = 400_000
ROWS = 1_000

# The split pattern of byte-level BPE tokenizers.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the other bytes take
    the letters from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairs:
    """The merges of a ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        # The same as sorted arrays; the last pair is above all others.
        self.n_ids = max(vocab.values()) + 1
        pairs = np.array([a * self.n_ids + b for a, b in self.merges] + [np.iinfo(np.int64).max])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.joined = np.array([joined for _, joined in self.merges.values()], np.int64)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in vocab.items()}
        self.bytes |= {i: token.encode() for token, i in self.added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the number of merges if it never joins."""
        pairs = left * self.n_ids + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], len(self.joined))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word: joins its pair of lowest rank, leftmost first,
        until none is left. All words take a step at a time."""
        found = [np.array(self._merge_long(word), "<u4").tobytes() if len(word) > LONG_WORD else b"" for word in words]
        short = [i for i, word in enumerate(words) if 0 < len(word) <= LONG_WORD]
        ids = self.first[np.frombuffer(b"".join([words[i] for i in short]), np.uint8)]
        owner = np.repeat(np.arange(len(short)), [len(words[i]) for i in short])
        never = len(self.joined)
        ranks = np.full(len(ids), never)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inner] = self._ranks(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            lowest = np.minimum.reduceat(ranks, starts)
            live = np.repeat(lowest < never, sizes)
            done.append((owner[~live], ids[~live]))
            best = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & live)
            best = best[np.diff(owner[best], prepend=-1) != 0]
            ids[best] = self.joined[ranks[best]]
            live[best + 1] = False
            # A joined pair takes over the place of its left half.
            best = np.cumsum(live)[best] - 1
            ids, owner, ranks = ids[live], owner[live], ranks[live]
            changed = np.concatenate((best, best[best > 0] - 1))
            after = np.minimum(changed + 1, len(ids) - 1)
            same = (owner[changed] == owner[after]) & (changed != after)
            ranks[changed] = never
            changed, after = changed[same], after[same]
            ranks[changed] = self._ranks(ids[changed], ids[after])
        if done:
            owner, ids = map(np.concatenate, zip(*done))
            packed = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(owner))).tolist()
            for i, start, end in zip(short, [0, *ends], ends):
                found[i] = packed[start:end]
        return found

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one long word, joining all equal pairs in one pass."""
        ids = self.first[np.frombuffer(word, np.uint8)].tolist()
        find = self.merges.get
        while len(ids) > 1:
            best = min((m for m in map(find, zip(ids, ids[1:])) if m), default=None)
            if best is None:
                break
            joined, i = [], 0
            while i < len(ids):
                if i + 1 < len(ids) and find((ids[i], ids[i + 1])) == best:
                    joined.append(best[1])
                    i += 2
                else:
                    joined.append(ids[i])
                    i += 1
            ids = joined
        return ids

    def words(self, text: str) -> list[str]:
        """The words and added tokens of a text, in order."""
        words = []
        for part in self.split_added.split(text) if self.split_added else [text]:
            words.extend([part] if part in self.added else WORDS.findall(part))
        return words

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; ``known``
        keeps the ids of words of ``LONG_WORD`` characters or fewer seen before."""
        cuts = list(map(self.words, texts))
        known.update((token, np.array([i], "<u4").tobytes()) for token, i in self.added.items())
        new = list({word for words in cuts for word in words if word not in known})
        known.update(zip(new, self.merge([word.encode() for word in new])))
        found = [b"".join(map(known.__getitem__, words)) for words in cuts]
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
        return found


@lru_cache(1)
def byte_pairs(tokenizer_file: str) -> BytePairs:
    return BytePairs(tokenizer_file)


@lru_cache(1)
def known_words(tokenizer_file: str) -> dict[str, bytes]:
    """Ids of words that this process has merged, for later batches."""
    return {}


@lru_cache(1)
def known_pieces(lexicon: str) -> KnownPieces:
    """Ids of pieces that this process has encoded, for later batches."""
    return KnownPieces()


@lru_cache(1)
def open_lexicon(name: str) -> Lexicon:
    return Lexicon.open(SparkFiles.get(name))


def frequent_pieces(docs: DataFrame, tokenizer_file: str, n: int) -> dict[str, int]:
    """The ``n`` most frequent pieces of all texts with their counts.

    Pieces that occur less than once in ``64 * n`` characters are left out
    before sorting: so few others exist, at any corpus size, that the driver can
    take them.
    """

    def rows(count: Counter) -> pa.RecordBatch:
        found = [pa.array(map(piece, count.keys()), pa.string()), pa.array(count.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(found, ["piece", "n"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added, count = list(byte_pairs(tokenizer_file).added), Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                for text in batch.column(0).slice(start, ROWS).to_pylist():
                    keys = cut(text or "", added)
                    if len(keys) > 1:
                        count.update(keys)
                if len(count) > COUNTED_PIECES:
                    yield rows(count)
                    count = Counter()
        yield rows(count)

    counts = docs.select("text").mapInArrow(step, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    often = counts.where(F.col("n") >= chars // (64 * n))
    return {r.piece: r.n for r in often.orderBy(F.desc("n"), "piece").limit(n).collect()}


def share_lexicon(docs: DataFrame, tokenizer_file: str, n: int = LEXICON_WORDS) -> str:
    """Compile the ``n`` most frequent pieces of ``docs`` with their ids, ship
    the file to every machine of the cluster and return its name there. It
    bounds the work, not the result: other pieces encode the same way, slower."""
    pieces = list(frequent_pieces(docs, tokenizer_file, n))
    ids = BytePairs(tokenizer_file).encode(pieces, {})
    entries = {p.encode(): np.frombuffer(i, "<u4").tolist() for p, i in zip(pieces, ids)}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, compile_lexicon(entries))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def ids_of_texts(texts: list[str | None], tokenizer_file: str, lexicon: str) -> list[bytes]:
    """The ids of each text, inside a task."""
    pairs, words, known = byte_pairs(tokenizer_file), open_lexicon(lexicon), known_words(tokenizer_file)
    if len(known) > KEPT_WORDS:
        known.clear()

    def encode(pieces: list[str]) -> list[bytes]:
        numbers = words.find([p.encode() for p in pieces]).tolist()
        unseen = iter(pairs.encode([p for p, number in zip(pieces, numbers) if number < 0], known))
        return [words.ids_of(number) if number >= 0 else next(unseen) for number in numbers]

    return encode_pieces(texts, encode, list(pairs.added), known_pieces(lexicon))


def text_of_ids(ids: bytes | None, tokenizer_file: str) -> str:
    """The text of some ids, inside a task."""
    known = byte_pairs(tokenizer_file).bytes
    return b"".join(map(known.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_file: str, lexicon: str) -> DataFrame:
    """``(doc_id, ids)`` of every whole text, null counting as empty; ``ids``
    holds little-endian unsigned 32-bit integers. ``lexicon`` comes from
    :func:`share_lexicon`."""

    def step(rows: dict[str, list]) -> dict[str, list]:
        return {"doc_id": rows["doc_id"], "ids": ids_of_texts(rows["text"], tokenizer_file, lexicon)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, "doc_id long, ids binary", ROWS)


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded (doc_id, ids)`` with the decoded ``text``, added tokens
    included. Bytes that are not UTF-8 become U+FFFD."""

    def step(rows: dict[str, list]) -> dict[str, list]:
        return rows | {"text": [text_of_ids(ids, tokenizer_file) for ids in rows["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), step, "doc_id long, ids binary, text string", ROWS)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encodes and decodes every text of ``docs`` and returns per document the
    number of tokens and the digests of its ids and of the decoded text."""
    lexicon = share_lexicon(docs, tokenizer_file)
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def step(rows: dict[str, list]) -> dict[str, list]:
        ids = ids_of_texts(rows["text"], tokenizer_file, lexicon)
        return {
            "doc_id": rows["doc_id"],
            "n_tokens": [len(x) // 4 for x in ids],
            "ids_sha256": [digest(x) for x in ids],
            "decoded_sha256": [digest(text_of_ids(x, tokenizer_file).encode()) for x in ids],
        }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, schema, ROWS)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE round trip of every text of ``documents``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer_file)
