"""Finds benchmark items in documents, edited copies included.

A random walk over the words of a text turns edit distance into the number of
places in which two walks differ. Windows of a document and items that agree
in a few sampled places of any of several walks are compared exactly.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import map_batches, read_table

WORD = re.compile(r"\w+")
# Letters of scripts that put no spaces between words, each a word of its own:
# Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED = "\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED_LETTER = re.compile(f"[{UNSPACED}]")
WORD_OR_LETTER = re.compile(rf"(?=\w)[{UNSPACED}]|[^\W{UNSPACED}]+")

PASSAGE_WORDS = 5
EDITED_WORDS = 8
EDIT_SHARE = 0.2
RECALL = 0.99
WALKS = 256
SAMPLED = 2
TRIALS = 500
CHUNK_CELLS = 4_000_000
BLOCK_CHARS = 4_000_000


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (WORD if text.isascii() or not UNSPACED_LETTER.search(text) else WORD_OR_LETTER).findall(text)


def allowed_edits(n_words: int) -> int:
    """A fifth of the words; short items have to be repeated word for word."""
    return int(EDIT_SHARE * n_words) if n_words >= EDITED_WORDS else 0


def edit_distance(a: list[int], b: list[int], most: int) -> int:
    """Words inserted, deleted or replaced between ``a`` and ``b``, or
    ``most + 1`` if there are more than ``most``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        low, high = max(1, i - most), min(len(b), i + most)
        last, row[low - 1] = row[low - 1], i if low == 1 else most + 1
        for j in range(low, high + 1):
            above = row[j] if j < i + most else most + 1
            last, row[j] = row[j], min(above + 1, row[j - 1] + 1, last + (x != b[j - 1]))
        if min(row[low - 1 : high + 1]) > most:
            return most + 1
    return min(row[-1], most + 1)


class ItemIndex:
    """Benchmark items by sampled places of random walks over their words."""

    def __init__(self, texts: list[str]):
        """Items of fewer than ``PASSAGE_WORDS`` words name no passage; they are
        kept in ``whole`` for texts that consist of nothing else. Each length of
        the others has its own number of walks, see :meth:`_walks_needed`."""
        split = [words_of(t) for t in texts]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for s in split for w in s}), 1)}
        self.items, self.whole, same_length = {}, defaultdict(list), defaultdict(list)
        for i, words in enumerate(split):
            ids = np.array([self.vocabulary[w] for w in words], np.int64)
            if len(ids) >= PASSAGE_WORDS:
                self.items[i] = ids
                same_length[len(ids)].append(i)
            elif len(ids):
                self.whole[tuple(ids.tolist())].append(i)
        self.lengths = sorted(same_length)
        draw = np.random.default_rng(5)
        self.steps = draw.integers(1, 1 << 32, (2 * max(self.lengths, default=0), WALKS), dtype=np.uint32) | np.uint32(1)
        self.places = draw.random((WALKS, SAMPLED))
        pairs = {n: np.unique([self.pair_keys(self.items[i]) for i in some]) for n, some in same_length.items()}
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs.values()]))
        self.pairs_of = {n: np.isin(self.pairs, own) for n, own in pairs.items()}
        self.walks, self.buckets = {}, defaultdict(list)
        for n, some in same_length.items():
            items = np.stack([self.items[i] for i in some])
            self.walks[n] = self._walks_needed(items)
            for i, row in zip(some, self.keys(items, self.walks[n]).tolist()):
                for key in row:
                    self.buckets[key].append(i)

    @staticmethod
    def pair_keys(ids: np.ndarray) -> np.ndarray:
        return (ids[:-1] << 31) | ids[1:]

    def keys(self, windows: np.ndarray, walks: int) -> np.ndarray:
        """One key per walk for each row of ``windows``. A walk writes the word
        it stands on and moves on or stays, as a hash of step and word says."""
        out = np.zeros((len(windows), walks), np.int64)
        rows = max(1, CHUNK_CELLS // (2 * windows.shape[1] * walks))
        for first in range(0, len(windows), rows):
            out[first : first + rows] = self._keys(windows[first : first + rows], walks)
        return out

    def _keys(self, windows: np.ndarray, walks: int) -> np.ndarray:
        count, n = windows.shape
        words = np.zeros((count, 2 * n), np.uint32)
        words[:, :n] = windows
        words = words.ravel()
        at = np.zeros((walks, count), np.int32) + np.arange(count, dtype=np.int32) * (2 * n)
        written = np.empty((2 * n, walks, count), np.uint32)
        for step in range(2 * n):
            here = np.take(words, at, out=written[step])
            at += ((here + np.uint32(step + 1)) * self.steps[step, :walks, None] >> np.uint32(31)).view(np.int32)
        key = np.arange(walks, dtype=np.uint64)[:, None] << np.uint64(32) | np.uint64(n)
        for sampled in self.places[:walks].T:
            wanted = (sampled * 2 * n).astype(np.int64)
            key = (key ^ written[wanted, np.arange(walks)]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key.view(np.int64).T

    def _walks_needed(self, items: np.ndarray) -> int:
        """How many walks find ``RECALL`` of ``TRIALS`` items of one length,
        changed in as many words as allowed: some replaced, some moved out of
        the window by others put in."""
        n, draw = items.shape[1], random.Random(11)
        if not allowed_edits(n):
            return 1
        originals = items[[draw.randrange(len(items)) for _ in range(TRIALS)]]
        edited = originals.tolist()
        for ids in edited:
            left = allowed_edits(n)
            while left:
                if left > 1 and draw.random() < 0.5:
                    ids.pop(draw.randrange(n))
                    ids.insert(draw.randrange(n), 0)
                    left -= 2
                else:
                    ids[draw.randrange(n)] = 0
                    left -= 1
        agree = self.keys(np.array(edited), WALKS) == self.keys(originals, WALKS)
        found = np.logical_or.accumulate(agree, 1).mean(0) >= RECALL
        if not found[-1]:
            raise ValueError(f"{WALKS} walks find too few of the edited items of {n} words")
        return int(found.argmax()) + 1

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text ``(item, start, words, edits)``: windows as long as the
        item, by position in words, that differ from it in the allowed number
        of edits at most. Overlapping windows of one item give the closest."""
        look_up = self.vocabulary.get
        parts, starts, total = [], [], 0
        for text in texts:
            starts.append(total)
            parts.append(np.array([look_up(w, 0) for w in words_of(text)] + [-1], np.int64))
            total += len(parts[-1])
        ids = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        near = defaultdict(set)
        for n, places in self._windows(ids):
            windows = np.lib.stride_tricks.sliding_window_view(ids, n)[places]
            for start, row in zip(places.tolist(), self.keys(windows, self.walks[n]).tolist()):
                for key in row:
                    for item in self.buckets.get(key, ()):
                        if len(self.items[item]) == n:
                            near[item].add(start)
        short = [tuple(part[:-1].tolist()) if len(part) <= PASSAGE_WORDS else () for part in parts]
        out = [[(item, 0, len(words), 0) for item in self.whole.get(words, ())] for words in short]
        for item, places in near.items():
            for start, edits in self._closest(ids, self.items[item], sorted(places)):
                doc = int(np.searchsorted(starts, start, "right")) - 1
                out[doc].append((item, start - starts[doc], len(self.items[item]), edits))
        return [sorted(m, key=lambda x: (x[1], x[0])) for m in out]

    @staticmethod
    def _closest(ids: np.ndarray, item: np.ndarray, places: list[int]) -> list[tuple[int, int]]:
        """``(start, edits)`` of the windows close to ``item``, without those
        that overlap a closer one or an equally close one before."""
        n, taken, out = len(item), set(), []
        free = lambda start: start not in taken and start + n - 1 not in taken

        def take(start: int, edits: int) -> None:
            if free(start):
                taken.update(range(start, start + n))
                out.append((start, edits))

        equal = (np.lib.stride_tricks.sliding_window_view(ids, n)[places] == item).all(1).tolist()
        for start, same in zip(places, equal):
            if same:
                take(start, 0)
        most, words = allowed_edits(n), item.tolist()
        others = [(edit_distance(ids[s : s + n].tolist(), words, most), s) for s in places if free(s)]
        for edits, start in sorted(others):
            if edits <= most:
                take(start, edits)
        return out

    def _windows(self, ids: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """For each length the starts of windows that may be close to an item
        of this length. An edit breaks two pairs of neighbouring words at most, so a
        window with fewer pairs known from such items is close to none."""
        if len(ids) < 2 or not self.items:
            return []
        known = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        pairs = (ids[known] << 31) | ids[known + 1]
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hit = self.pairs[place] == pairs
        known, place = known[hit], place[hit]
        hits = np.zeros(len(ids) + 1, np.int32)
        hits[known + 1] = 1
        hits = np.cumsum(hits, dtype=np.int32)
        text_ends = np.flatnonzero(ids == -1)
        out = []
        for n in self.lengths:
            if n < len(ids):
                least = n - 1 - 2 * allowed_edits(n)
                starts = np.flatnonzero(hits[n - 1 : -1] - hits[:-n] >= least)
                own = known[self.pairs_of[n][place]]
                starts = starts[np.searchsorted(own, starts + n - 1) - np.searchsorted(own, starts) >= least]
                starts = starts[np.searchsorted(text_ends, starts) == np.searchsorted(text_ends, starts + n)]
                out.append((n, starts))
        return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, item_id, start, words, edits)`` for every passage of ``docs``
    that repeats an item of ``benchmark (item_id, text)``.

    A passage repeats an item if it has as many words and at most a fifth of
    them need editing; case and punctuation don't count. Items of 5 to 7 words
    have to be repeated word for word, and shorter ones match only documents
    that hold nothing else. In scripts without spaces each letter counts as a
    word. Positions count words from 0. Documents without a match, with null texts too, give no row.

    The items go to every task in blocks of about ``block_chars`` characters,
    each of which reads the documents once, so that no task holds more.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        matches = _matches(docs, [r.item_id for r in rows], ItemIndex([r.text for r in rows]))
        out = out.union(matches) if out else matches
    return out


def _matches(docs: DataFrame, item_ids: list[int], index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((item_ids, index))

    def step(rows: dict[str, list]) -> dict[str, list]:
        ids, index = shared.value
        out = [(d, ids[i], *rest) for d, found in zip(rows["doc_id"], index.find(rows["text"])) for i, *rest in found]
        names = ("doc_id", "item_id", "start", "words", "edits")
        return {n: [r[i] for r in out] for i, n in enumerate(names)}

    schema = "doc_id long, item_id long, start long, words long, edits long"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, schema)


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``documents`` that repeat items of ``benchmark``."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
