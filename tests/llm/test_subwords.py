"""Ids of texts cut into parts, against those of the whole texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from querylens.llm import subwords
from querylens.llm.tables import tokenizer_file

# Made-up texts with white space, accents and other scripts where parts begin and end.
TEXTS = [" ".join(f"word{i} né{i} 查询{i}\t(x{i}) " for i in range(3000)), "", None, "  a \n\n b c é  d\r\n", "<|endoftext|> it's 12 345", "x"]


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **how):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **how)


@pytest.mark.parametrize("changes_texts", [False, True])
def test_parts_have_the_ids_of_the_whole(monkeypatch, changes_texts):
    coder = subwords.Encoder(tokenizer_file("byte_bpe_50k.json"))
    whole = coder._encode([t or "" for t in TEXTS])
    coder.tokenizer = Counting(coder.tokenizer)
    if changes_texts:
        coder.token_bytes[:] = 3  # as if ids didn't add up to the text's bytes
    monkeypatch.setattr(subwords, "encoder", lambda path: coder)
    assert list(subwords.encode_texts(pa.array(TEXTS), "")) == whole
    if not changes_texts:
        assert coder.tokenizer.texts < len(coder.known) / 2  # most parts are encoded together


def test_runs_go_straight_to_the_model(monkeypatch):
    coder = subwords.Encoder(tokenizer_file("byte_bpe_50k.json"))
    texts = ["The élan, of 12 words:\nagain (words)", "words, words. 12words"]
    whole = coder._encode(texts)
    coder.tokenizer = Counting(coder.tokenizer)
    monkeypatch.setattr(subwords, "encoder", lambda path: coder)
    assert list(subwords.encode_texts(pa.array(texts), "")) == whole
    assert coder.tokenizer.texts == 0
    assert " words" in coder.known and " words," not in coder.known  # punctuation makes no new words


def test_cuts_never_part_a_match():
    """Made-up texts of characters that the pattern treats differently, in random order."""
    pieces = [*"abstvremldST'' \n\t\r01,.-!é×÷É查́²ª\0\x1c\x85\xa0٠_", "<|endoftext|>", "'ll", "'s", "\n\n", "  "]
    chance = random.Random(5)
    texts = ["".join(chance.choices(pieces, k=chance.randrange(40))) for _ in range(20_000)]
    path = tokenizer_file("byte_bpe_50k.json")
    assert list(subwords.encode_texts(pa.array(texts), path)) == subwords.encoder(path)._encode(texts)
