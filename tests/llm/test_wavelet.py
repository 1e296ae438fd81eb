"""Token shards: exact round trips against the tokenizers library, and
rank, select and access against plain lists."""

import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm import wavelet
from barsmith.llm.pieces import ENTRY_BYTES, KEPT_LENGTH, KnownPieces, added_tokens, cut, encode_pieces, piece
from barsmith.llm.wavelet import TokenShard, WaveletMatrix, library_encoder, read_token_shards, write_token_shards


@pytest.fixture(scope="module")
def library(byte_bpe):
    return Tokenizer.from_file(byte_bpe)


@pytest.fixture(scope="module")
def encoder(byte_bpe):
    return library_encoder(byte_bpe)


@given(st.lists(st.integers(0, 70), max_size=1500), st.integers(0, 80))
@settings(max_examples=60, deadline=None)
def test_matrix_against_a_list(values, wanted):
    m = WaveletMatrix.build(np.array(values, np.uint32))
    assert m.decode().tolist() == values
    assert m.rank(wanted, len(values)) == values.count(wanted)
    places = [i for i, v in enumerate(values) if v == wanted]
    assert [m.select(wanted, k) for k in range(len(places))] == places
    for i in range(0, len(values), 37):
        assert m.access(i) == values[i]
        assert m.rank(values[i], i) == values[:i].count(values[i])
    with pytest.raises(IndexError):
        m.select(wanted, len(places))


@given(st.text(alphabet=st.sampled_from(" \n\t  \x1c'sab1é漢!<|>"), max_size=40))
@settings(max_examples=300, deadline=None)
def test_pieces_encode_like_whole_texts(library, encoder, text):
    assert "".join(map(piece, cut(text, ["<|endoftext|>"]))) == text
    whole = library.encode(text, add_special_tokens=False).ids
    known = KnownPieces()
    (ids,) = encode_pieces([text], encoder, ["<|endoftext|>"], known)
    assert encode_pieces([text], lambda new: [], ["<|endoftext|>"], known) == [ids]
    assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == whole


def test_known_pieces_are_bounded(encoder):
    indented = [f"def f{i}():\n    return {i}   # " + "indented text " * 20 for i in range(10_000)]
    known = KnownPieces()
    encode_pieces(indented, encoder, [], known)
    assert not known
    words = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(200)]
    small = KnownPieces(100 * ENTRY_BYTES)
    first = encode_pieces(words, encoder, [], small)
    assert 0 < len(small) < 100 and max(map(len, small)) <= KEPT_LENGTH
    assert encode_pieces(words, encoder, [], small) == first


def test_added_tokens(byte_bpe):
    assert added_tokens(byte_bpe) == {"<|endoftext|>": 50256}


def expected_rows(rows, byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    return out


def test_shards_round_trip(spark, byte_bpe, tmp_path, monkeypatch):
    monkeypatch.setattr(wavelet, "SHARD_CHARS", 2000)
    monkeypatch.setattr(wavelet, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(wavelet, "ROWS", 3)
    rows = [(i * 7 % 101, f"Text {i} with   several words.\n" * (i % 9)) for i in range(101)]
    rows += [(200, None), (201, ""), (202, "<|endoftext|> x<|endoftext|>"), (203, "long " * 30000), (204, " \n \n ")]
    path = str(tmp_path / "shards")
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int").repartition(5)
    write_token_shards(docs, path, byte_bpe, 2)
    files = sorted(str(f) for f in (tmp_path / "shards").glob("*.parquet"))
    assert spark.read.parquet(path).select("shard").distinct().count() == len(files) > 3
    assert sorted(tuple(r) for r in read_token_shards(spark, path).collect()) == expected_rows(rows, byte_bpe)

    # The files in order hold all tokens, which the shards find like a list.
    tokens = [i for *_, ids in expected_rows(rows, byte_bpe) for i in struct.unpack(f"<{len(ids) // 4}I", ids)]
    for shard in map(TokenShard, files):
        held, tokens = tokens[: len(shard)], tokens[len(shard) :]
        for i in range(0, len(held), 1 + len(held) // 7):
            places = [j for j, token in enumerate(held) if token == held[i]]
            assert shard.access(i) == held[i] and shard.count(held[i]) == len(places)
            assert shard.locate(held[i], len(places) - 1) == places[-1]
            assert shard.locate(held[i], places.index(i)) == i
        with pytest.raises(IndexError):
            shard.locate(2, held.count(2))
    assert not tokens


def test_empty_table(spark, byte_bpe, tmp_path):
    path = str(tmp_path / "none")
    write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path, byte_bpe, 2)
    assert read_token_shards(spark, path).count() == 0
