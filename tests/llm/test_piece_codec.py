"""Piece encoding against the library itself. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tabulark.llm import piece_codec

ALPHABET = [*"abcdeABtT0123.,'!  \n\t", "the ", " of", "é", "́", "ﬁ", "①", "Å", "日本", "ｶﾞ", "한", "　", "😀", "</s>", "<0x0A>", "\r\n", "​", "𝒳", "é"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["", " ", "  \n ", *("".join(rng.choices(ALPHABET, k=rng.randint(1, 60))) for _ in range(n))]


def with_rules(model: bytes, rule: str) -> bytes:
    """The model with the library's own character map of that name."""
    proto = ModelProto.FromString(model)
    proto.normalizer_spec.CopyFrom(ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto()).normalizer_spec)
    return proto.SerializeToString()


@pytest.mark.parametrize("rule", [None, "nfkc", "nmt_nfkc_cf"])
def test_ids_equal_the_librarys_and_spans_cover_the_text(model, rule):
    changed = with_rules(model, rule) if rule else model
    own, library = piece_codec.PieceCodec(changed), SentencePieceProcessor(model_proto=changed)
    for text in texts(1_500):
        shown, starts, ends = own.rewritten(text)
        assert shown == library.normalize(text)
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == library.encode(text)
        assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all() and (ends[1:] >= ends[:-1]).all()
        if not rule and text:
            raw = text.encode()
            assert b"".join(raw[a:b] for a, b in zip(starts, ends, strict=True)) == raw


def test_spans_follow_replacements(model):
    own = piece_codec.PieceCodec(with_rules(model, "nfkc"))
    text = "x ﬁve é"
    _, starts, ends = own.encode(text)
    spans = {text.encode()[a:b].decode() for a, b in zip(starts, ends, strict=True)}
    assert " ﬁve" in spans or "ﬁve" in spans or "ﬁ" in spans
    assert any("é" in s for s in spans)


def test_jobs_keep_rows_and_undo_each_other(spark, model):
    rows = [(1, None, "a"), (2, "", "b"), (3, "Two  words\nand 日本", "c"), (3, "Two  words\nand 日本", "c"), (4, "x" * 100_000, "d"), (None, " ▁ </s>", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = piece_codec.encode(docs, model)
    library = SentencePieceProcessor(model_proto=model)
    want = sorted(((i or 0, library.encode(t or "")) for i, t, _ in rows))
    assert sorted((r.doc_id or 0, r.ids) for r in encoded.collect()) == want
    assert sorted((r.doc_id or 0, r.text) for r in piece_codec.decode(encoded, model).collect()) == sorted((i or 0, library.decode(library.encode(t or ""))) for i, t, _ in rows)
    for r in piece_codec.round_trips(docs.where("doc_id is not null"), model, 2).collect():
        text = next(t or "" for i, t, _ in rows if i == r.doc_id)
        ids = [*library.encode(text), 2]
        assert (r.n_tokens, r.covered_bytes) == (len(ids), len(text.encode()))
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_codec.encode(docs.limit(0), model).count() == 0
