"""Token counts and stored ids against the libraries themselves; exact round trips."""

import os
import random

import numpy as np
import pytest

from reelsift.llm.range_coder import decode_block, encode_block
from reelsift.llm.token_counts import count_tokens
from reelsift.llm.token_ids import WordIds, encode_token_ids, read_token_ids

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts(docs, no_docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, PIECES).collect()}
    for i, text in texts.items():
        n = len(model.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096), i
    assert count_tokens(no_docs, PIECES).count() == 0


def test_ids_are_stored_in_order(spark, docs, no_docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path, start = str(tmp_path / "ids"), 0
    encode_token_ids(docs, WORDS, end_id=1).write.parquet(path)
    got = {r.doc_id: r for r in read_token_ids(spark, path).collect()}
    for i, text in sorted(texts.items()):
        ids = Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        start += len(ids)
    encode_token_ids(docs.withColumn("doc_id", docs.doc_id.cast("int")), WORDS, end_id=1).write.parquet(path + "-int")
    assert {r.doc_id: r.ids for r in read_token_ids(spark, path + "-int").collect()} == {i: r.ids for i, r in got.items()}
    encode_token_ids(no_docs, WORDS, end_id=1).write.parquet(path + "-none")
    assert read_token_ids(spark, path + "-none").count() == 0


def test_words_with_signs_have_the_library_s_ids():
    from tokenizers import Tokenizer

    rng, library = random.Random(1), Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as f:
        words = WordIds(f.read(), 1000)
    parts = ["it", "film", "\u00e9t\u00e9", "\u00aa", "\u00b5", "\u00df", "I\u0307", "'s", "'", "!!", ".", ",", "$", "_", "7", " ", "\u0301", "<|", "|>"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(7)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_full_caches_forget_only_rare_words():
    with open(WORDS, encoding="utf-8") as f:
        definition = f.read()
    small, large = WordIds(definition, 3), WordIds(definition, 1000)
    text = "One two, three four. five ONE six's two 77 ... one"
    assert [small.encode(text) for _ in range(3)] == [large.encode(text)] * 3
    assert len(small) <= 4


@pytest.mark.parametrize("n", [0, 1, 2, 255, 257, 5000, 70_000])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 49408, n), np.zeros(n, int), rng.integers(0, 3, n).cumsum() % 11):
        block = encode_block(ids, 49408)
        assert decode_block(block).tolist() == ids.tolist()
    assert len(block) < 4 * n + 40


def test_damaged_block_fails():
    block = bytearray(encode_block(np.arange(3000) % 700, 49408))
    block[len(block) // 2] ^= 255
    with pytest.raises((ValueError, IndexError)):
        decode_block(bytes(block))
