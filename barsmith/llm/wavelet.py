"""Token ids of documents in wavelet matrices, one compressed file per shard.

A shard file is a Parquet file of blocks, each in a row group of its own. A block
holds the ids of consecutive documents as one bit-plane per id bit, with a count
of ones before every ``RANK_BITS`` bits, so that a token can be read, counted or
located without decoding the rest.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.common import arrow_schema, read_table
from barsmith.llm.pieces import KnownPieces, added_tokens, encode_pieces
from barsmith.plans.common import fresh_dir

RANK_BITS = 512
BLOCK_TOKENS = 1 << 20
SHARD_CHARS = 16_000_000
JOINED_PIECES = 200
ROWS = 2_000

BLOCK_SCHEMA = (
    "shard int, block int, shard_offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """A sequence of small non-negative integers as succinct bit-planes."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]
        self.zeros = [n - int(r[-1]) for r in self.ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """The highest bit comes first; each plane orders the next one by its
        bit, zeros before ones."""
        planes, ranks = [], []
        highest = int(ids.max(initial=0))
        level = ids.astype(np.min_scalar_type(highest))
        for bit in range(max(1, highest.bit_length()) - 1, -1, -1):
            ones = (level & level.dtype.type(1 << bit)).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            planes.append(plane.tobytes())
            counts = np.bitwise_count(np.pad(plane, (0, -len(plane) % (RANK_BITS // 8)))).reshape(-1, RANK_BITS // 8)
            ranks.append(np.concatenate(([0], np.cumsum(counts.sum(1, dtype=np.int64)))).astype("<u4").tobytes())
            level = np.concatenate((level[~ones], level[ones]))
        return cls(len(ids), planes, ranks)

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (i & 7) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // RANK_BITS
        part = self.planes[level][block * RANK_BITS // 8 : (i + 7) // 8]
        count = int(self.ranks[level][block]) + int(np.bitwise_count(part).sum())
        return count - (int(part[-1]) >> (i & 7)).bit_count() if i & 7 else count

    def access(self, i: int) -> int:
        """The value at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level, zeros in enumerate(self.zeros):
            one = self._bit(level, i)
            ones = self._ones(level, i)
            i = zeros + ones if one else i - ones
            value = value << 1 | one
        return value

    def _span(self, value: int, i: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before position ``i`` lie after
        the last plane."""
        start, end = 0, i
        if value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, i: int) -> int:
        """How often ``value`` occurs before position ``i``."""
        start, end = self._span(value, i)
        return end - start

    def select(self, value: int, k: int) -> int:
        """The position of occurrence ``k`` (from 0) of ``value``."""
        start, end = self._span(value, self.n)
        if not 0 <= k < end - start:
            raise IndexError(k)
        i = start + k
        for level in range(len(self.zeros) - 1, -1, -1):
            one = value >> (len(self.zeros) - 1 - level) & 1
            i = self._nth(level, one, i - self.zeros[level] if one else i)
        return i

    def _nth(self, level: int, one: int, k: int) -> int:
        """The position of the ``k``-th one or zero of a plane."""
        ones = self.ranks[level].astype(np.int64)
        before = ones if one else np.minimum(np.arange(len(ones)) * RANK_BITS, self.n) - ones
        block = int(np.searchsorted(before, k, "right")) - 1
        part = self.planes[level][block * RANK_BITS // 8 : (block + 1) * RANK_BITS // 8]
        bits = np.unpackbits(part, bitorder="little")[: self.n - block * RANK_BITS]
        return block * RANK_BITS + int(np.flatnonzero(bits == one)[k - before[block]])

    def decode(self) -> np.ndarray:
        """All values in order, as unsigned 32-bit integers."""
        level = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane, zeros, bit in zip(self.planes[::-1], self.zeros[::-1], range(len(self.planes))):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            upper = np.empty_like(level)
            upper[~ones] = level[:zeros]
            upper[ones] = level[zeros:] | level.dtype.type(1 << bit)
            level = upper
        return level.astype("<u4")


class LibraryEncoder:
    """Encodes pieces with the ``tokenizers`` library.

    Pieces that start with a space and hold no white space at either end
    otherwise are encoded many at a time as one text and told apart by their
    lengths. ``known`` keeps the ids of short pieces for later batches.
    """

    def __init__(self, tokenizer_file: str):
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary = self.library.get_vocab()
        # A byte-level token has one letter for each byte.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)
        self.known = KnownPieces()

    def __call__(self, pieces: list[str]) -> list[bytes]:
        joins = [len(p) > 1 and p[0] == " " and p[1:].strip() == p[1:] for p in pieces]
        words = [p for p, join in zip(pieces, joins) if join]
        texts = ["".join(words[i : i + JOINED_PIECES]) for i in range(0, len(words), JOINED_PIECES)]
        together = iter(self._parts(texts, [len(word.encode()) for word in words]))
        alone = iter(self._encode([p for p, join in zip(pieces, joins) if not join]))
        return [next(together) if join else next(alone).tobytes() for join in joins]

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for i in range(0, len(texts), JOINED_PIECES):
            for encoded in self.library.encode_batch_fast(texts[i : i + JOINED_PIECES], add_special_tokens=False):
                yield np.array(encoded.ids, "<u4")

    def _parts(self, texts: list[str], lengths: list[int]) -> list[bytes]:
        """The ids of consecutive parts of all texts, given by their bytes."""
        if not texts:
            return []
        ids = np.concatenate(list(self._encode(texts)))
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths)) + 4).tolist()
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip([0, *cuts], cuts)]


@lru_cache(1)
def library_encoder(tokenizer_file: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_file)


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of ``docs (doc_id, text)``, each followed by ``end_id``,
    in ascending ``doc_id`` order (null last) as wavelet matrices, one file per
    shard, into the new folder ``path``.

    Shards are ranges of ``doc_id`` with about equal numbers of documents; one task
    encodes and writes each. It holds one block at a time: ``BLOCK_TOKENS`` tokens
    and the rest of the batch that reaches that number. ``tokenizer_file`` must exist
    on every machine."""
    size = docs.agg(F.sum(F.length("text")), F.count("*")).first()
    shards = max(1, min(int(size[0] or 0) // SHARD_CHARS + 1, size[1]))
    added, end = list(added_tokens(tokenizer_file)), np.array([end_id], "<u4").tobytes()
    arrow = arrow_schema(BLOCK_SCHEMA)

    def build(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = library_encoder(tokenizer_file), TaskContext.get().partitionId()
        number, offset, doc_ids, lengths, ids = 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            planes, ranks = ([x.tobytes() for x in part] for part in (matrix.planes, matrix.ranks))
            row = (shard, number, offset, matrix.n, doc_ids, lengths, planes, ranks)
            return pa.RecordBatch.from_pylist([dict(zip(arrow.names, row))], schema=arrow)

        for batch in rows:
            for start in range(0, batch.num_rows, ROWS):
                some = batch.slice(start, ROWS)
                doc_ids.extend(some.column(0).to_pylist())
                for x in encode_pieces(some.column(1).to_pylist(), encoder, added, encoder.known):
                    ids.append(x + end)
                    lengths.append(len(x) // 4 + 1)
                if sum(lengths) >= BLOCK_TOKENS:
                    yield block()
                    number, offset = number + 1, offset + sum(lengths)
                    doc_ids, lengths, ids = [], [], []
        if doc_ids:
            yield block()

    place = F.asc_nulls_last("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shards, place)
    written = texts.sortWithinPartitions(place, "text").mapInArrow(build, BLOCK_SCHEMA).write
    # A row group for each block, so that a block can be read alone.
    own = {"compression": "zstd", "parquet.block.size": 1, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1}
    written.options(**own).parquet(path)


class TokenShard:
    """One shard file; a token is read, counted or located in the bit-planes of
    the blocks concerned, without decoding them."""

    def __init__(self, file: str):
        self.file = pq.ParquetFile(file)
        sizes = self.file.read(columns=["n_tokens"]).column(0).to_pylist()
        if self.file.num_row_groups != len(sizes):
            raise ValueError("a shard file holds one block to a row group")
        self.starts = np.cumsum([0, *sizes]).tolist()

    def __len__(self) -> int:
        return self.starts[-1]

    def _block(self, i: int) -> WaveletMatrix:
        row = self.file.read_row_group(i, columns=["n_tokens", "planes", "ranks"]).to_pylist()[0]
        return WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"])

    def access(self, i: int) -> int:
        """The token at position ``i`` of the shard."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        block = bisect_right(self.starts, i) - 1
        return self._block(block).access(i - self.starts[block])

    def count(self, token: int) -> int:
        """How often ``token`` occurs."""
        return sum(m.rank(token, m.n) for m in map(self._block, range(len(self.starts) - 1)))

    def locate(self, token: int, k: int) -> int:
        """The position of occurrence ``k`` (from 0) of ``token``."""
        left = k
        for start, matrix in zip(self.starts, map(self._block, range(len(self.starts) - 1))):
            found = matrix.rank(token, matrix.n)
            if 0 <= left < found:
                return start + matrix.select(token, left)
            left -= found
        raise IndexError(k)


def read_token_shards(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in shard files;
    ``start`` counts the tokens of all documents before it, ``ids`` holds
    little-endian unsigned 32-bit integers. With ``checksums``, ``ids_crc32`` holds
    their CRC-32 instead."""
    last = "ids_crc32 long" if checksums else "ids binary"
    blocks = spark.read.parquet(path)
    # One row per shard, so one task orders them all.
    sizes = [tuple(r) for r in blocks.groupBy("shard").agg(F.sum("n_tokens")).orderBy("shard").collect()]
    before, total = {}, 0
    for shard, n in sizes:
        before[shard] = total
        total += n

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: c[i].as_py() for n, c in zip(batch.schema.names, batch.columns)}
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"]).decode()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                parts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(before[row["shard"]] + row["shard_offset"] + starts, pa.int64()),
                        pa.array(row["doc_tokens"], pa.int64()),
                        pa.array(map(crc32, parts), pa.int64()) if checksums else pa.array(parts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", last.split()[0]],
                )

    return blocks.drop("block").mapInArrow(unfold, f"doc_id long, start long, n_tokens long, {last}")


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the tokens of ``documents`` to shard files and returns, as read
    back from them, each document's place, length and checksum."""
    path = fresh_dir(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_shards(spark, path, checksums=True)
