"""Piece ids, source spans and decoded texts against the SentencePiece library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from reelsift.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["hello", " ", "  ", "▁", "é", "é", "ﬁ", "Ａ", "①", "\n", "　", "の", "\U0001F9FF", "word", "ﾊﾟ",
         "​", "\0", "a", "İ", "ß", "…", "�", "\x7f"]


def with_map(rules: str, trims: bool) -> bytes:
    """The model with another compiled character map."""
    with open(PIECES, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    if rules:
        made = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        other = sentencepiece_model_pb2.ModelProto.FromString(made).normalizer_spec
        model.normalizer_spec.precompiled_charsmap = other.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trims
    return model.SerializeToString()


@pytest.mark.parametrize(("rules", "trims"), [("", False), ("", True), ("nmt_nfkc", False), ("nmt_nfkc_cf", True)])
def test_spans_follow_every_character_map(rules, trims):
    model, rng = with_map(rules, trims), random.Random(3)
    library, own = SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    for _ in range(1500):
        text = "".join(rng.choices(PARTS, k=rng.randrange(12)))
        want = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(*(a.tolist() for a in own.encode(text)))) == want, text


def test_texts_round_trip(docs, no_docs, texts):
    library = SentencePieceProcessor(model_file=PIECES)
    encoded = encode_pieces(docs, PIECES)
    found = decode_pieces(encoded.withColumn("row", F.col("ids")), PIECES).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.row, r.text, len(r.starts)) == (ids, library.decode(ids) if ids else "", len(ids)), r.doc_id
    assert decode_pieces(encode_pieces(no_docs, PIECES), PIECES).count() == 0
