"""Encoding, decoding and packing of tokens, against the tokenizers library and exact round trips."""

import hashlib
import os
import struct
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from commentlens.llm import bpe, packing

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")

TEXTS = [
    None, "", " ", "a", "aaaaaaaaaaaaaaaaaaaaaaa", "Hello world, it's 12345 o'clock!  \n\n\t x", "naïve café 北京 😀 ́",
    "<|endoftext|> in a text", "the the the the", "x" * 5000, "word " * 4000, "\x00\x7f ", "Hello world, it's 12345 o'clock!  \n\n\t x",
]
SCHEMA = "doc_id long, text string, ids string, key string"


@pytest.fixture(scope="module")
def library():
    """The tokenizers library with the same file, as the standard to match."""
    own = Tokenizer.from_file(bpe.default_tokenizer())
    own.no_truncation()
    own.no_padding()
    return own


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], SCHEMA)


def test_digests_match_the_tokenizers_library(docs, library):
    rows = {r["doc_id"]: r for r in bpe.round_trip_digests(docs, bpe.default_tokenizer()).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_real_texts_match_the_tokenizers_library(spark, small, library):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in bpe.encode(docs, bpe.default_tokenizer()).collect():
        assert row["ids"] == library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids


def test_decoding_gives_the_text_back(docs):
    decoded = bpe.decode(bpe.encode(docs, bpe.default_tokenizer()), bpe.default_tokenizer())
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_emptying_the_cache_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 3)
    own = bpe.PairIndexCodec(bpe.default_tokenizer())
    for text in [t for t in TEXTS if t] * 2:
        assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once_and_in_place(docs, library):
    rows = packing.pack(docs, bpe.default_tokenizer()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        whole = b"".join(bytes(r["ids"]) for r in pieces)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert list(struct.unpack(f"<{len(ids)}I", whole)) == ids
        assert [r["start"] for r in pieces] == [sum(x["length"] for x in pieces[:k]) for k in range(len(pieces))]
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048 and end & (end - 1) == 0  # full, or a power of two: nothing is padded


def test_lengthy_documents_are_dealt_out_by_cost():
    pieces = packing.assign(np.array([1000, 1000, 500, 500, 24, 24]), 1524)
    load = defaultdict(list)
    for doc, _, length, sequence, _ in pieces:
        load[sequence].append(length)
    assert sorted(map(sorted, load.values())) == [[24, 500, 1000], [24, 500, 1000]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.round_trip_digests(none, bpe.default_tokenizer()).count() == 0
    assert packing.pack(none, bpe.default_tokenizer()).count() == 0
