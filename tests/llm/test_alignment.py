"""Token alignment against a plain version that compares byte ranges of whole
texts."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm import alignment
from barsmith.llm.alignment import Aligner, Tokenizers, aligned_documents, linked_documents, linked_pairs, pieces_of, with_rest
from barsmith.llm.bpe import byte_letters

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def files(byte_bpe):
    return Tokenizers(byte_bpe, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def plain(files):
    """The links and groups of one text, from the libraries' own tokens."""
    a = Tokenizer.from_file(files.a_file)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files.b_file)
    letters = byte_letters()

    def b_bytes(i):
        hexed = re.fullmatch("<0x(..)>", b.id_to_piece(i))
        return bytes.fromhex(hexed[1]) if hexed else b.id_to_piece(i).replace("▁", " ").encode()

    def ranges(tokens):
        out, at = [], 0
        for i, size in tokens:
            out.append((i, at, at + size))
            at += size
        return out

    def align(text):
        if not text:
            return None
        x = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, b_bytes(i)) for i in b.encode(text)]
        if not b"".join(t for _, t in x) == b"".join(t for _, t in y) == (" " + text).encode():
            return None
        x, y = ranges([(i, len(t)) for i, t in x]), ranges([(i, len(t)) for i, t in y])
        links = [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e] if len(x) < 300 else None
        ends = sorted({e for *_, e in x} & {f for *_, f in y})
        groups, start = [], 0
        for end in ends:
            side = lambda tokens: ",".join(str(i) for i, s, e in tokens if start <= s and e <= end)
            groups.append(f"{side(x)}|{side(y)}")
            start = end
        return len(x), len(y), groups, links

    return align


def expected_rows(rows, plain):
    found = {i: plain(text) for i, text in rows}
    counts = Counter(pair for f in found.values() if f for pair in set(f[3]))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    out = []
    for i, f in found.items():
        if not f:
            out.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = f
        n_best = sum(counts[p] == best[p[0]] for p in links)
        out.append((i, n_a, n_b, len(groups), len(links), n_best, sum(counts[p] for p in links), ";".join(groups)))
    return sorted(out)


@pytest.mark.parametrize("sent", [1 << 20, 40, 1])
def test_small_rows(spark, files, plain, sent):
    """With a small ``sent``, most counts come from the join."""
    rng = random.Random(6)
    words = "the thesaurus aaa aaaa Antidisestablishment 漢字 naïve don't x<|endoftext|>y  \n\t ( </s> tokenization's 12345".split(" ")
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " "), (103, "   "), (104, "a▁b"), (105, "▁"), (106, "end "), (107, "\x00﻿​")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, groups string, pair int").repartition(3)
    linked = linked_documents(docs, files)
    pairs = linked_pairs(linked, files)
    got = with_rest(aligned_documents(linked, pairs, sent), pairs).select(COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == expected_rows(rows, plain)


@given(text=st.text(alphabet=st.sampled_from("  \n\t\x1c\xa0ab'1é漢!▁　"), min_size=1, max_size=30))
@settings(max_examples=400, deadline=None)
def test_pieces_align_like_whole_texts(files, plain, text):
    assert " " + " ".join(pieces_of(text)) == " " + text
    both = alignment.aligner(files)
    (links, groups), = both.align([text])
    whole = plain(text)
    if whole is None:
        assert not len(links) and not groups
    else:
        assert groups == ";".join(whole[2])
        assert sorted(divmod(x >> 2, both.n_b) for x in links.tolist()) == sorted(whole[3])


def test_kept_pieces_are_bounded(files, monkeypatch):
    monkeypatch.setattr(alignment, "KEPT_PIECES", 5)
    both = Aligner(files)
    texts = [f"a{i} b{i}   " + "z" * 200 + f" {i}" for i in range(20)]
    first = [groups for _, groups in both.align(texts)]
    assert len(both.links) <= 5 and all(len(k) < 100 for k in both.links)
    assert [groups for _, groups in both.align(texts)] == first


def test_long_text_and_empty_table(spark, files):
    long = spark.createDataFrame([(1, "word  " * 50_000), (2, "x" * 100_000)], "doc_id long, text string")
    for docs, n in ((long, 2), (long.limit(0), 0)):
        linked = linked_documents(docs, files)
        pairs = linked_pairs(linked, files)
        assert with_rest(aligned_documents(linked, pairs), pairs).where("n_a > 0").count() == n
