"""Token ids against the tokenizer libraries themselves, on whole texts, and exact round trips."""

from __future__ import annotations

import os
import struct

import plain
import pyarrow as pa

from querylens.llm import byte_bpe, subwords
from querylens.llm.tables import tokenizer_file


def test_ids_are_those_of_whole_texts(docs, rows, monkeypatch):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(encoded) == len(rows)
    for r in encoded:
        ids = byte_bpe.load_ranks(ranks).encode_ordinary(texts[r.doc_id])
        assert bytes(r.ids) == struct.pack(f"<{len(ids)}I", *ids) and r.n_tokens == len(ids)
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_long_texts_are_cut_at_safe_places(rows):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    for text in [r[1] for r in rows if r[1]] + ["a \n\n b  c'll    d　e \r\n\r\n!! x" * 50, "<|endoftext|> " * 30]:
        whole = byte_bpe.encode_text(text, ranks)
        assert all(byte_bpe.encode_text(text, ranks, size) == whole for size in (40, 997))


def test_white_space_of_any_length(rows):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = ["a" + space * n + after for space in (" ", "\n", "\t ", "\u3000", " \x1c") for n in (1, 2, 3, 9, 200) for after in ("", "b", "'s", "\x1c", "9 ", "!  x")]
    for text in texts + [r[1] for r in rows if r[1]]:
        assert byte_bpe.encode_text(text, ranks, long=2) == byte_bpe.encode_text(text, ranks)
    for text in ("x" + " " * 2_000_000 + "y", "\n" * 2_000_000, "z" * 300_000):
        ids = byte_bpe.encode_text(text, ranks)
        assert byte_bpe.load_ranks(ranks).decode(list(struct.unpack(f"<{len(ids) // 4}I", ids))) == text


def test_word_by_word_encoding_matches_the_library(rows):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [r[1] for r in rows] + ["a \n\n b  c'll    d　e \r\n\r\n!! x é è\tü", "<|endoftext|> x", "é", " é", "à à b"]
    tokenizer = subwords.encoder(path).tokenizer
    expected = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert list(subwords.encode_texts(pa.array(texts), path)) == expected


def test_rows_with_nulls_and_no_rows(null_docs, no_docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert sorted(r.n_tokens for r in byte_bpe.encode_documents(null_docs, ranks).collect()) == [0, 0, 0, 6]
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0
    assert os.path.exists(ranks) and plain.words(None) == []
