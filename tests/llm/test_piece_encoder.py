"""The encoder gives the ids of the SentencePiece library, on words and on texts made up for the tests."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_pulse.llm.piece_encoder import PieceEncoder, encode_documents, encoder_of

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LETTERS = "aeinorst .,'\n\t0▁éßж中ｱ\U0001f600\x00"


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(LETTERS, max_size=60), st.text("ab ", max_size=60)))
def test_ids_equal_those_of_the_library(text):
    encoder = encoder_of(MODEL)
    assert list(encoder.encode(text)) == encoder.model.encode(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(3, 31_999), min_size=1, max_size=8))
def test_joined_pieces_are_cut_as_the_library_does(ids):
    encoder = encoder_of(MODEL)
    text = "".join(map(encoder.model.id_to_piece, ids))
    assert list(encoder.encode(text)) == encoder.model.encode(text)


def test_documents_with_null_repeated_and_very_long_rows(spark):
    texts = [(1, "Ein Satz, two words"), (1, "Ein Satz, two words"), (None, None), (2, ""), (None, "x" * 50_000), (3, "the cat " * 40_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS decoded")
    found = encode_documents(docs.repartition(3), MODEL).collect()
    encoder = encoder_of(MODEL)
    want = [(key, encoder.model.encode(text or ""), text or "") for key, text in texts]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert encode_documents(docs.limit(0), MODEL).isEmpty()


def test_models_without_bytes_are_refused(tmp_path, monkeypatch):
    monkeypatch.setattr("sentencepiece.SentencePieceProcessor.is_byte", lambda self, i: False)
    with pytest.raises(ValueError, match="single bytes"):
        PieceEncoder(MODEL)
