"""Token counts and piece ids against the tokenizer libraries."""

import os
import random

import pytest

from kilowatch.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from kilowatch.llm.token_counts import CHUNK, count_tokens

TEXTS = [
    "", " ", "  Two  spaces ", "Don't it'S we''re 12 3４", "a<|endoftext|>b <|endoftext|> <|endoftext", "ΑΣ ΟΔΟΣ",
    "İstanbul é ́x ﬁ ǅ ẞß", "x" * (3 * CHUNK + 5) + " ab" * 400 + "ab" * 3000, "\x1c\x1d a\x00b\x85c​d",
    "日本語テキスト 🎉🎉 ½²　c", "'s''s 's ’s", "﻿a᠎b\r\n\t", "the cat " * 3000,
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    letters = "thetionsreand éüñ.,'!\n19"
    return TEXTS + ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(200)] + [None]


def test_counts_equal_the_library(documents, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: tuple(r)[1:] for r in count_tokens(documents(texts), path, limit=2048).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 2048)
    assert count_tokens(documents(["a"]).limit(0), path).count() == 0


def test_ids_equal_the_library_and_decode(documents, texts):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(documents(texts), path)
    got = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text or "")
        assert got[i].n_tokens == len(got[i].ids) and got[i].round_trip
    assert {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()} == {
        i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(documents(["a"]).limit(0), path).count() == 0


def test_ids_are_final_before_the_text_ends():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = PieceCodec(file.read())
    read = []

    def symbols():
        for symbol in "▁the▁cat" * 100:
            read.append(symbol)
            yield symbol

    next(codec.stream(symbols()))
    assert len(read) < 100
