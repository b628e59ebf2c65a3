"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from scorewise.llm.pieces import MergeEncoder, chunks_of, encode_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer folder")


def _texts():
    rng = random.Random(1)
    parts = ["the", "The", " ", "  ", "   ", "\n", "\t", ",", "2024", "é", "ß", "日本", "▁", "\x00", "🙂", "ing", "aaaa", " ", "###"]
    return ["", " ", "  ", "▁", "a  b", None, "x" * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]


def test_equal_to_library_on_whole_texts(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in encode_pieces(docs, MODEL).collect()}
    for i, text in rows:
        ids = library.encode(text or "")
        assert (got[i].ids, got[i].n_tokens, got[i].decoded) == (ids, len(ids), library.decode(ids)), repr(text)


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []


def test_chunks_join_to_the_text():
    for text in _texts():
        text = (text or "").replace("▁", " ")
        assert "".join(" " + c for c in chunks_of(text))[1:] == text


def test_both_agendas_agree():
    encoder = MergeEncoder(sentencepiece.SentencePieceProcessor(model_file=MODEL))
    for text in _texts()[7:]:
        assert encoder._merged(text) == encoder._merged_long(text)


def test_wrong_merges_are_reported():
    encoder = MergeEncoder(sentencepiece.SentencePieceProcessor(model_file=MODEL))
    del encoder.costs[encoder.library.id_to_piece(encoder.library.encode("the")[0])]
    with pytest.raises(ValueError, match="sentencepiece library"):
        encoder.encode_checked(["the", "other"])
