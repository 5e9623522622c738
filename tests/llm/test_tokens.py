"""Encoding, token files and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import functools
import json
import os
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import bpe, packing, token_files, words
from strata.llm.files import new_folder

# Made-up texts with odd white space, scripts, emoji and long runs.
TEXTS = [
    None, "", " ", "plain words, plain words", "  two  spaces   and\n\n lines \t", "日本語のテキスト été 🙂🙂", "it's 's 12345 67",
    "a" * 300, " \n  x", "<|endoftext|> said <|endoftext|>", "\0 nul \0", "word " * 3000, "word " * 3000,
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def table(spark, texts=TEXTS):
    """Documents with a key, a text and a column that clashes with an output name."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@functools.cache
def library(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(path, text):
    return library(path).encode(text or "", add_special_tokens=False).ids


def test_transducer_encodes_as_the_library(spark, folder):
    import tiktoken

    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    encoded = bpe.encode_texts(table(spark), path)
    assert encoded.columns == ["doc_id", "token_ids", "ids"]
    for row in bpe.decode_ids(encoded, path).collect():
        assert row.token_ids == library.encode_ordinary(TEXTS[row.doc_id] or "")
        assert row.decoded == (TEXTS[row.doc_id] or "")
    apart, together = bpe.decode_ids(encoded, path), bpe.encode_and_decode(table(spark), path)
    assert sorted(map(tuple, together.select(apart.columns).collect())) == sorted(map(tuple, apart.collect()))


TINY = {bytes([i]): i for i in range(256)} | {t: 256 + i for i, t in enumerate([b"ab", b"bc", b"aa", b"abc", b"aab", b"aaaa", b"cab"])}


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=24))
def test_transducer_merges_by_rank(text):
    assert TRANSDUCER.encode(text.encode()) == (bpe.merge(TINY, text.encode()) if text.encode() not in TINY else [TINY[text.encode()]])


TRANSDUCER = bpe.Transducer(TINY, limit=20)


def test_borders_hold_where_merging_keeps_both_tokens():
    ranks = TINY | {b"xyz": len(TINY)}  # merging never makes the last one
    tokens = sorted(ranks, key=ranks.__getitem__)
    borders, some = bpe.Borders(ranks, tokens), [i for i, token in enumerate(tokens) if token.isalpha() and token in b"abcaabcabaaaaxyz"]
    for left in some:
        for right in some:
            kept = bpe.merge(ranks, tokens[left] + tokens[right]) == [left, right]
            assert borders.hold(left, right) == kept, (tokens[left], tokens[right])


def test_decoding_keeps_characters_that_are_split_between_lists():
    raw = "é🙂z".encode()
    assert "".join(bpe.decode_stream([[byte] for byte in raw], [bytes([i]) for i in range(256)])) == "é🙂z"
    assert "".join(bpe.decode_stream([[raw[0]]], [bytes([i]) for i in range(256)])) == "�"


def test_rank_files_are_read(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n" + base64.b64encode(b" b") + b" 1\n")
    assert bpe.read_ranks(str(tmp_path / "ranks")) == {b"a": 0, b" b": 1}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_as_in_the_whole_text(folder, name):
    path = os.path.join(folder, name)
    encoder = words.library_encoder(path)
    for _ in range(2):  # the second time from memory
        found = [array("I", ids).tolist() for ids in encoder([t or "" for t in TEXTS])]
        assert found == [library_ids(path, t) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_marks_stand_around_it(folder, name):
    words.library_encoder.cache_clear()
    encoder = words.library_encoder(os.path.join(folder, name))
    list(encoder([" ".join(f" word{mark}" for mark in [".", ",", "!", "?", ".\n", ";", ":", "..."])]))
    assert sum("word" in piece for piece in encoder.known) == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_all_characters_are_encoded_as_by_the_library(folder, name):
    path = os.path.join(folder, name)
    every = [chr(i) for i in range(0x20000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}b {c} 1{c}{c}.{c}A\u0301{c}\u0323 " for c in every[i : i + 16]) for i in range(0, len(every), 16)]
    texts += ["ΟΔΟΣ ΣΑΣ. İ.", "I\u0307. H\u0331", "x\x1cy \x85 z"]
    wrong = [t for t, ids in zip(texts, words.library_encoder(path)(texts), strict=True) if array("I", ids).tolist() != library_ids(path, t)]
    assert not wrong


def test_pieces_asked_for_lately_are_kept():
    encoded = []
    pieces = words.Pieces(lambda piece: encoded.append(piece) or piece.encode(), limit=4)
    for piece in ["a", "b", "c", "a", "d", "e", "a", "f", "g", "a", "b"]:
        assert pieces[piece] == piece.encode()
        pieces.forget()
    assert encoded == ["a", "b", "c", "d", "e", "f", "g", "b"]


def test_other_tokenizers_are_encoded_by_whole_words(folder, tmp_path):
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = json.load(file) | {"normalizer": {"type": "NFC"}}
    path = tmp_path / "other.json"
    path.write_text(json.dumps(settings), encoding="utf-8")
    encoder = words.library_encoder(str(path))
    for _ in range(2):
        found = [array("I", ids).tolist() for ids in encoder([t or "" for t in TEXTS])]
        assert found == [library_ids(str(path), t) for t in TEXTS]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 60_000), min_size=1, max_size=200))
def test_blocks_come_back(ids):
    assert token_files.unpack_block(token_files.pack_block(np.array(ids, "<u8"))).tolist() == ids


def test_any_range_of_a_file_can_be_read():
    ids = np.random.default_rng(1).zipf(1.3, 20_000).clip(0, 50_000).astype("<u4")
    parts = [ids[:5].tobytes(), b"", ids[5:].tobytes()]
    file = token_files.TokenFile(token_files.pack_file([3, 4, 9], parts) + token_files.END)
    assert file.keys.tolist() == [3, 4, 9] and file.lengths.tolist() == [5, 0, 19_995]
    for a, b in [(0, 0), (0, 20_000), (4095, 4097), (8192, 12_288), (19_999, 20_000)]:
        assert (file.read(a, b) == ids[a:b]).all()


@pytest.mark.parametrize("few", [0, 100])
def test_token_files_hold_all_documents_in_order(spark, folder, monkeypatch, few):
    monkeypatch.setattr(token_files, "FEW_FILES", few)
    path, out = os.path.join(folder, "byte_bpe_50k.json"), new_folder(spark, "tokens")
    token_files.write_tokens(table(spark), out, path, 0)
    rows = sorted(token_files.read_tokens(spark, out).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = array("I", row.ids).tolist()
        assert ids == [*library_ids(path, text), 0] and row.start == start
        start += len(ids)


def test_token_files_of_an_empty_table(spark, folder):
    out = new_folder(spark, "tokens")
    token_files.write_tokens(table(spark, []), out, os.path.join(folder, "byte_bpe_50k.json"), 0)
    assert token_files.read_tokens(spark, out).count() == 0


def test_packing_keeps_all_pieces_and_overlaps_none(spark, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    placed = packing.pack(packing.token_pieces(table(spark), path, 0, 64), 64, group=40).collect()
    texts, sequences = {}, {}
    for row in sorted(placed):
        texts.setdefault(row.doc_id, []).extend(array("I", row.ids).tolist())
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert texts == {i: [*library_ids(path, t), 0] for i, t in enumerate(TEXTS)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(packing.token_pieces(table(spark, []), path, 0, 64), 64).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_no_packing_beats_the_bound(lengths):
    found = packing.best_fit(np.array(lengths), 20)
    assert packing.lower_bound(np.array(lengths), 20) <= len(found[2])
    assert -(-sum(lengths) // 20) <= packing.lower_bound(np.array(lengths), 20)


def test_groups_exchange_pieces_until_few_sequences_have_gaps(spark):
    rng = np.random.default_rng(5)
    lengths = rng.exponential(300, 3000).clip(1, 1000).astype(int).tolist()
    pieces = spark.createDataFrame([(n, 0) for n in lengths], "length long, offset int")
    placed = packing.pack(pieces, 1000, group=300)
    assert placed.count() == 3000
    assert placed.select("sequence_id").distinct().count() <= packing.lower_bound(np.array(lengths), 1000) + 3


def test_groups_that_all_miss_their_bound_exchange_pieces(spark):
    lengths = np.random.default_rng(5).integers(200, 600, 600).tolist()
    placed = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long").coalesce(1), 1000, group=20)
    assert placed.count() == 600
    assert placed.select("sequence_id").distinct().count() <= packing.lower_bound(np.array(lengths), 1000) + 17
