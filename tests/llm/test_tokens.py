"""Encoding, counting and packing against the tokenizer library itself."""

import os
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postflow.llm import tokenizing
from postflow.llm.byte_pairs import TextCodec, decode, encode
from postflow.llm.packing import combine, pack
from postflow.llm.token_counts import TokenCounter, count_tokens
from postflow.llm.tokenizing import WordEncoder, tokenizer_file

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

PIECES = ["a", "the ", "search", "'re", "'", "=", "é", "漢", "😀", " ", "  ", "\n", " ", "\x1c", "́", "Σ", "12", "<|endoftext|>", "<|endo", "aaaaaaaaaaaaaa", "-----"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=300).map("".join)
ROWS = [(1, "Some plain text, twice.", 1), (1, "Some plain text, twice.", 1), (2, None, 2), (3, "", 3), (None, "no id", 4), (4, "ab" * 3000 + "漢字" * 500, 5), (5, "long text with words " * 400, 6)]


@pytest.fixture(scope="module")
def byte_level():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, ids int")


def _ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.integers(1, 200))
def test_joined_pieces_equal_the_whole_text(text, size):
    path = tokenizer_file("byte_bpe_50k.json")
    codec = _CODEC.setdefault(path, TextCodec(path))
    pieces = codec.encode([text[i : i + size] for i in range(0, len(text), size)] or [""])
    whole = codec.join_all(pieces)
    assert whole.tolist() == codec.words.tokenizer.encode(text, add_special_tokens=False).ids
    assert codec.decode(whole) == text


_CODEC: dict = {}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_library_ids(name):
    encoder = WordEncoder(tokenizer_file(name))

    @settings(max_examples=150, deadline=None)
    @given(TEXTS)
    def check(text):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids

    check()


def test_words_that_differ_in_case_and_punctuation_are_encoded_once(monkeypatch):
    path = tokenizer_file("word_bpe_49k.json")
    encoder, encoded = WordEncoder(path), []

    class Recording:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    library = encoder.tokenizer
    monkeypatch.setattr(encoder, "tokenizer", Recording())
    encoder.encode([" señorío , !? straße"])
    encoded.clear()
    text = "Señorío, SEÑORÍO!?\nseñorío,  Straße!? STRAßE"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == _ids(path, text)
    assert encoded == []


def test_letters_and_punctuation_give_the_library_ids():
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from([*"aZéÉßÿµª×²İΣ_'’.,<|>\x1c\x00 \n", "'s", "endoftext", "</w>", "́"]), max_size=40).map("".join))
    def check(text):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids

    check()


def test_counts_equal_the_library(byte_level):
    counter, tokenizer = TokenCounter(byte_level), Tokenizer.from_file(byte_level)

    @settings(max_examples=150, deadline=None)
    @given(TEXTS)
    def check(text):
        assert counter.count([text]) == [len(tokenizer.encode(text, add_special_tokens=False).ids)]

    check()


def test_documents_round_trip_in_short_pieces(docs, byte_level):
    found = decode(encode(docs, byte_level, piece_chars=100), byte_level).collect()
    expected = [(i, _ids(byte_level, t), t or "") for i, t, _ in ROWS]
    assert sorted(map(str, ((r.doc_id, r.ids, r.decoded) for r in found))) == sorted(map(str, expected))


def test_document_counts(docs, byte_level):
    found = count_tokens(docs, byte_level, limit=100).collect()
    expected = [(i, len((t or "").encode()), n := len(_ids(byte_level, t)), n > 100) for i, t, _ in ROWS]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_packing_covers_every_token_once_without_gaps(docs):
    path, size = tokenizer_file("word_bpe_49k.json"), 64
    found = pack(docs, path, size).collect()
    expected = []
    for doc_id, text, _ in ROWS:
        ids = [*_ids(path, text), 0]
        for piece, start in enumerate(range(0, len(ids), size)):
            part = np.array(ids[start : start + size], dtype="<u4")
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, expected))
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= size
    assert len(filled) <= -(-sum(filled.values()) // size) + 1


def test_exact_fills_are_found_where_plain_best_fit_misses_them():
    counts = np.zeros(11, dtype=np.int64)
    counts[[5, 4, 3, 2]] = 1000, 2000, 1000, 2000  # best fit pairs 5 with 4 and needs half as many again
    made = combine(counts, 10)
    assert sum(n for _, n in made) == 2000 and all(sum(lengths) == 10 for lengths, _ in made)


def test_empty_tables(docs, byte_level):
    nothing = docs.limit(0)
    assert encode(nothing, byte_level).count() == count_tokens(nothing, byte_level).count() == 0
    assert pack(nothing, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_idle_workers_forget_words_and_learn_them_again(byte_level, monkeypatch):
    monkeypatch.setattr(tokenizing, "_IDLE_SECONDS", 0.2)
    encoder, text = WordEncoder(byte_level), "some words " + "x" * 1000
    first = encoder.encode([text])
    assert encoder.recent and max(map(len, encoder.recent)) < 100
    time.sleep(1)
    assert not encoder.recent and encoder.encode([text]) == first
