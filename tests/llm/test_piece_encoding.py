import hashlib
import os
import random

import pytest
import sentencepiece

from inmuebla.llm import piece_encoding, queries
from tests.llm.rows import documents, odd_texts, prose

SIGNS = ["ﬁ", "Ⅷ", "½", "\t", "\r\n", "Ａ", "　", "é", "é", "​", "한", "ᄒ", "\x00", "▁", "🙂", "ｶﾞ", "…", "﻿", "a", "b", " ", "  "]

#: Later fields override earlier ones: squeeze white space, or put no space before a text.
SQUEEZED, NO_PREFIX = b"\x1a\x02\x20\x01", b"\x1a\x02\x18\x00"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_spans_and_round_trip_equal_the_library(spark, model):
    rng = random.Random(1)
    texts = odd_texts(rng) + ["".join(rng.choices(SIGNS, k=rng.randint(1, 60))) for _ in range(300)] + [" ", "\n", "x" * 50_000]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = piece_encoding.decode(piece_encoding.encode(documents(spark, texts), model), model)
    assert found.columns == [*documents(spark, []).columns, "ids", "starts", "ends", "decoded"]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        body = text.encode()
        assert r.ids == library.encode(text)
        assert r.decoded == library.decode(r.ids)
        # Pieces follow each other without gaps and cover the whole text.
        assert [0, *r.ends] == [*r.starts, len(body)] if r.ids else not body
        if len(text) < 1000 and r.ids:
            for (start, end), a, b, i in zip(library.encode_as_offset_mapping(text)["offsets"], r.starts, r.ends, r.ids):
                if not library.is_byte(i):
                    assert body[a:b].decode() == text[start:end]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("setting", [b"", SQUEEZED, NO_PREFIX])
def test_compiled_character_maps(model, rule, setting):
    rng = random.Random(rule)
    spec = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    own = piece_encoding.PieceModel(model + spec + setting)
    for text in ["", " ", "▁", *("".join(rng.choices(SIGNS, k=rng.randint(1, 40))) for _ in range(800))]:
        normal, starts, ends = own.normalize(text.encode())
        assert normal.decode() == own.library.normalize(text)
        assert len(starts) >= len(normal) and all(starts[:-1] <= starts[1:]) and all(starts <= ends)
        assert own.encode(text.encode())[0].tolist() == own.library.encode(text)


def test_replaced_characters_keep_their_source_bytes(model):
    own = piece_encoding.PieceModel(model + sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    text = "x Ⅷ ｗｏｒｄ".encode()
    ids, starts, ends = own.encode(text)
    sources = {own.library.id_to_piece(int(i)): text[a:b].decode() for i, a, b in zip(ids, starts, ends)}
    assert sources["▁word"] == " ｗｏｒｄ"
    assert sources["▁VIII"] == " Ⅷ"


def test_damaged_texts_are_encoded_as_the_library_does(spark, model):
    # Texts damaged for this test: single, cut-off, overlong and surrogate bytes among whole characters.
    parts = [b"\xff", b"\x80", b"\xc3", b"\xf0\x9f", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", "é▁🙂\ufffd".encode(), b"a", b" "]
    rng = random.Random(3)
    texts = parts + [b"".join(rng.choices(parts, k=rng.randint(2, 12))) for _ in range(200)]
    docs = spark.createDataFrame([(i, bytearray(text)) for i, text in enumerate(texts)], "doc_id bigint, text binary")
    docs = docs.selectExpr("doc_id", "cast(text as string) text")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = piece_encoding.decode(piece_encoding.encode(docs, model).drop("text"), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id]) and r.decoded == library.decode(r.ids)
        assert r.ends[-1] == len(texts[r.doc_id])


def test_texts_without_pieces_keep_their_row(spark, scratch):
    documents(spark, [None, "", "two words"]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in queries.encoded_pieces(spark, scratch).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows[0][1:] == rows[1][1:] == (0, nothing, nothing, 0)
    assert rows[2].n_tokens > 0 and rows[2].n_bytes == 9


def test_empty_table_and_refused_models(spark, model):
    assert piece_encoding.encode(documents(spark, []), model).count() == 0
    own_symbol = b"\x0a\x07\x0a\x03<x>\x18\x04"
    with pytest.raises(ValueError):
        piece_encoding.PieceModel(model + own_symbol)


def test_long_texts_leave_in_short_batches(spark, model, monkeypatch):
    texts = [prose(random.Random(i), 200) for i in range(30)]
    monkeypatch.setattr(piece_encoding, "BATCH_PIECES", 1000)
    rows = piece_encoding.encode(documents(spark, texts), model).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in rows) and len(rows) == 30
