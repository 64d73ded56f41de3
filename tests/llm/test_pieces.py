"""Piece coding: exact round trips, and ids against those of the library."""

from __future__ import annotations

import random
import struct

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from reelflow.llm.pieces import PieceCoder, encode_documents, vocabulary_file

TEXTS = ["Hello  world", "", " ", "\n\n a\n", "x" * 3000, "▁ and ▁▁", "日本語 😀 é́", "The end. ", "tab\tand\r\n", "a" * 15 + " " * 40 + "b"]


@pytest.fixture(scope="module")
def coder():
    return PieceCoder(vocabulary_file())


def field(number, value):
    """One field of a model file: text or bytes, a float or a whole number."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    value = value.encode() if isinstance(value, str) else value
    return bytes([number << 3 | 2, len(value)]) + value


def write_likely_pieces(path):
    """A model with made-up log-probabilities for its pieces."""
    rng = random.Random(5)
    pieces = [("<unk>", 0.0, 2), *((p, rng.uniform(-8, -1), 1) for p in (
        "▁", "a", "b", "c", "ab", "abc", "bc", "ca", "▁a", "▁ab", "cab", "▁ca", "bb", "aab", "cc"))]
    written = b"".join(field(1, field(1, p) + field(2, score) + field(3, kind)) for p, score, kind in pieces)
    path.write_bytes(written + field(2, field(3, 1)) + field(3, field(1, "identity")))
    return str(path)


@pytest.mark.parametrize("text", TEXTS)
def test_round_trip(coder, text):
    assert coder.decode(coder.encode(text)) == text
    assert coder.decode(list(coder.stream([" ", *text]))) == text


def test_ids_are_those_of_the_merge_ranked_model(coder, sf001):
    model = SentencePieceProcessor(model_file=vocabulary_file())
    texts = [t for t in pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].to_pylist() if t]
    rng = random.Random(2)
    texts += ["".join(rng.choices("thequickandero ns", k=n)) for n in (5, 100, 700)]
    texts += ["aaaaaaaaaaaaaaaaaaaa", "======-----====", "x    y", "日本語 😀 é"]
    for text, ids in zip(texts, model.encode(texts, num_threads=1), strict=True):
        assert list(coder.encode(text)) == ids
    assert [list(coder.stream([" ", *t])) for t in texts[-7:]] == model.encode(texts[-7:], num_threads=1)


def test_ids_are_the_likeliest_of_a_model_with_probabilities(tmp_path):
    file = write_likely_pieces(tmp_path / "likely.model")
    model, own = SentencePieceProcessor(model_file=file), PieceCoder(file)
    rng = random.Random(4)
    for n in (1, 9, 400):
        text = " ".join("".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(n))
        assert list(own.encode(text)) == list(own.stream([" ", text])) == model.encode(text)


def test_columns_on_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "two words", None), (3, "long " * 50000, "z")],
                               "doc_id long, text string, piece_ids string")
    rows = encode_documents(df).collect()
    assert [r.decodes for r in rows] == [None, True, True, True]
    assert rows[0].piece_ids is None and rows[1].piece_ids == [] and len(rows[3].piece_ids) >= 50000
    assert encode_documents(df.limit(0)).count() == 0
