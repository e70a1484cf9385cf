"""Encoding, decoding and packed token files against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.llm import bpe, token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _texts():
    rng = random.Random(3)
    letters = "abeinrstABC'<|>!., \nńéßΣİ0９"
    odd = ["", " ", "<|endoftext|>a <|EndOfText|>.", "İstanbul ΣΑΣ.", "'s DON'T. 12345 ½", "\x0b\x0c a\x1cb\x85c", "日本語 \U0001f600"]
    return odd + ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(3000)]


def test_words_encode_and_decode_as_in_the_library(library):
    texts = _texts()
    encoder = bpe.TextEncoder(PATH)
    for text, (ids, decoded) in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert decoded.decode() == library.decode(expected, skip_special_tokens=False)


def test_pieces_that_keep_coming_are_encoded_once(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 50)
    encoder, split = bpe.TextEncoder(PATH), []
    monkeypatch.setattr(encoder, "_split", lambda piece: split.append(piece) or [piece.decode()])
    for k in range(20):
        found = list(encoder.encode([b"the same words " + b" ".join(b"w" + bytes([97 + k, 97 + i]) for i in range(26))]))
        assert len(found) == 1
    assert split.count(b"same") == 1 and len(split) == 3 + 20 * 26


def test_pieces_encode_as_in_the_library(library):
    texts = _texts()
    ids, sizes = token_files.PieceEncoder(PATH).encode([t.encode() for t in texts])
    for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert own.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packing_round_trip_with_escapes():
    rng = np.random.default_rng(0)
    for bits in (1, 5, 16, 33, 60, 64):
        sizes = rng.integers(1, 300, 40)
        ids = rng.integers(0, 2**63, sizes.sum(), dtype=np.uint64) * np.uint64(2) >> rng.integers(64 - bits, 64, sizes.sum()).astype(np.uint64)
        words, per_block = token_files.pack(ids, sizes)
        assert (token_files.unpack(words, per_block, sizes) == ids).all()


def test_token_files_hold_every_document_in_order(docs, library):
    from zlib import crc32
    got = sorted(docs.sparkSession.createDataFrame(token_files.token_rows(docs, PATH, 2).toPandas()).collect(), key=lambda r: r.start)
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    at = 0
    for row, (doc, text) in zip(got, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (None if row.doc_id != row.doc_id else row.doc_id) == doc
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_empty_tables(empty):
    assert token_files.token_rows(empty, PATH, 2).count() == 0
    assert empty.select(bpe.bpe_encode(F.col("text"), PATH)).count() == 0


def test_null_text_has_no_ids(docs):
    row = docs.where("doc_id = 3").select(bpe.bpe_encode(F.col("text"), PATH).alias("x")).first()
    assert bytes(row.x.ids) == b"" and bytes(row.x.decoded) == b""


def test_ids_alone_are_the_same(docs):
    both = docs.select(bpe.bpe_encode(F.col("text"), PATH)["ids"].alias("a"), bpe.bpe_ids(F.col("text"), PATH).alias("b"))
    assert all(bytes(r.a) == bytes(r.b) for r in both.collect())
