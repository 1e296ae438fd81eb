"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import map_batches, read_table, stored
from barsmith.llm.components import connected_components

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    Words are separated by ASCII white space; A-Z are lower-cased. A bit is
    set if more than half the shingles' XXH64 values have it. A text shorter
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1 :]
    spans = zip(first[: len(last)].tolist(), last.tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint is a
    signed long with the same 64 bits."""

    def step(rows: dict[str, list]) -> dict[str, list]:
        prints = np.array([fingerprint(t, shingle_words) for t in rows["text"]], np.uint64)
        return {"doc_id": rows["doc_id"], "fingerprint": prints.view(np.int64)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, "doc_id long, fingerprint long")


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of every choice of ``blocks - max_bits`` of the blocks that the
    64 bits are cut into. Fingerprints that differ in ``max_bits`` bits or
    fewer agree under at least one mask."""
    if not max_bits < blocks <= 64:
        raise ValueError("there must be more blocks than differing bits, and at most 64")
    cuts = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(choice) for choice in combinations(parts, blocks - max_bits)]


def bucket_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect the distinct fingerprints of one bucket exactly as
    all their close pairs would, at most one per fingerprint.

    Walks outwards from a fingerprint and takes out whatever it reaches, so a
    dense group of near copies is used up after a few comparisons each.
    """
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            close = np.bitwise_count(rest ^ here) <= max_bits
            if close.any():
                found, rest = rest[close], rest[~close]
                yield int(here), found
                reached.extend(found)


def close_links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``prints (fingerprint)``
    that join exactly those groups that pairs within ``max_bits`` bits join.

    Fingerprints meet in one bucket per mask of :func:`block_masks`. A bucket
    gives a forest of links rather than its pairs, so a large group of near
    copies gives no more rows than it has members. A task holds 16 bytes per
    fingerprint of its partition.
    """
    masks = block_masks(max_bits, blocks)
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keyed = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("mask"))
    bucket = F.col("fingerprint").bitwiseAND(F.get(F.array(*map(F.lit, signed)), F.col("mask")))
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        print_, mask = (np.concatenate(x) for x in zip(*parts))
        print_ = print_.view(np.uint64)
        key = print_ & np.array(masks, np.uint64)[mask]
        order = np.lexsort((print_, key, mask))
        print_, key, mask = print_[order], key[order], mask[order]
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])])
        ends = np.r_[starts[1:], len(key)]
        several = ends - starts > 1
        links = set()
        for a, b in zip(starts[several].tolist(), ends[several].tolist()):
            for here, found in bucket_links(print_[a:b], max_bits):
                links.update((min(here, x), max(here, x)) for x in found.tolist())
        if links:
            a, b = np.array(sorted(links), np.uint64).view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=arrow)

    return keyed.repartition(F.col("mask"), bucket).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits. Documents whose fingerprints
    differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document itself included.
    Null and blank texts have fingerprint 0 and are linked like any other.
    Rows with equal ``doc_id`` stay separate rows. Other columns are ignored;
    an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct.select("fingerprint"), max_bits, blocks))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word shingles, four bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
