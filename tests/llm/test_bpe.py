"""The automaton against a dictionary; encoding and decoding against the
tokenizers library."""

import hashlib
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm.bpe import BytePairs, round_trip
from barsmith.llm.lexicon import Lexicon, compile_lexicon

TEXTS = [
    None, "", " ", "  ", "a", "It's we'll they'RE", "tab\t\ttab \n\n x", "<|endoftext|>", "a  <|endoftext|>  b <|endoftext",
    "é漢字 🙂🙂 ́ ‍", "x\x1cy\x85z　w v", "123 4567890 ½ Ⅷ", "$$$ &&& %%%the###", "na\x00na", "Word " * 20000,
]


@pytest.fixture(scope="module")
def library(byte_bpe):
    return Tokenizer.from_file(byte_bpe)


@pytest.fixture(scope="module")
def pairs(byte_bpe):
    return BytePairs(byte_bpe)


@given(st.dictionaries(st.binary(max_size=6), st.lists(st.integers(0, 60000), max_size=4), max_size=60), st.lists(st.binary(max_size=7)))
@settings(max_examples=100, deadline=None)
def test_lexicon_against_a_dictionary(entries, others):
    lexicon = Lexicon(compile_lexicon(entries))
    words = [*entries, *others]
    for word, number in zip(words, lexicon.find(words).tolist()):
        assert (number >= 0) == (word in entries)
        if number >= 0:
            assert np.frombuffer(lexicon.ids_of(number), "<u4").tolist() == entries[word]


def test_lexicon_shares_suffixes():
    words = {a + b"ation": [1] for a in (b"cre", b"st", b"form", b"n")}
    n_edges = int(compile_lexicon(words)[0])
    assert n_edges == len("cre") + len("st") + len("form") + len("n") + len("ation")


def check_encoding(library, pairs, texts):
    found = [np.frombuffer(ids, "<u4").tolist() for ids in pairs.encode(texts, {})]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


@given(st.lists(st.text(max_size=30) | st.text("aeinst", max_size=30), max_size=8))
@settings(max_examples=500, deadline=None)
def test_merges_like_the_library(library, pairs, texts):
    check_encoding(library, pairs, texts)


@pytest.mark.parametrize("size", [199, 200, 201, 3000])
def test_merges_long_words_like_the_library(library, pairs, size):
    check_encoding(library, pairs, ["a" * size, ("banana" * size)[:size], ("=-" * size)[:size], "the end"])


def test_round_trip_like_the_library(spark, odd_docs, library, byte_bpe):
    rows = list(enumerate(TEXTS)) + [(1000 + i, r.text) for i, r in enumerate(odd_docs.collect())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    expected = {}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[i] = (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(decoded.encode()))
    assert {r[0]: tuple(r)[1:] for r in round_trip(docs, byte_bpe).collect()} == expected


def test_empty_table(spark, byte_bpe):
    assert round_trip(spark.createDataFrame([], "doc_id long, text string"), byte_bpe).count() == 0
