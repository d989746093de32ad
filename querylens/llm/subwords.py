"""Subword ids of many texts at once, from a ``tokenizers`` file.

Byte-level BPE first splits a text by a pattern: runs of letters, of digits and of
other visible characters, each with the space before it, and white space.  A text
can therefore be cut wherever a match must end, and its parts encoded on their own,
with the same ids in the end.  Most parts are words that occur again and again:
each distinct one is encoded once per batch, and the commonest stay in the worker's
memory.  A part that is a single match goes straight to the tokenizer's model.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from querylens.llm.words import passes, text_bytes

#: Bytes of text whose distinct parts are encoded together.
BATCH_BYTES = 1 << 22
#: Encoded parts that a worker remembers; it starts afresh beyond that.
REMEMBERED = 600_000
#: Parts that are encoded as one text.
TOGETHER = 1_000

_SPACES = tuple(" \t\n\v\f\r")
_OTHER, _LETTER, _DIGIT, _MARK, _QUOTE, _SPACE, _BREAK = range(7)
#: What each byte value stands for; white space but the space is a break, and no cut is made beside others.
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[0x21:0x7F] = _MARK
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[ord("'")], _KINDS[ord(" ")], _KINDS[0x09:0x0E] = _QUOTE, _SPACE, _BREAK
_VISIBLE = [_LETTER, _DIGIT, _MARK, _QUOTE]
#: Whether a text can be cut between two kinds, by ``8 * first + second``: before white space with any pattern.
_BEFORE_SPACE = np.zeros((8, 8), bool)
_BEFORE_SPACE[np.ix_(_VISIBLE, [_SPACE, _BREAK])] = True
#: With the usual pattern also between runs; a quote can belong to the letters after it, as in "it's".
_BETWEEN_RUNS = _BEFORE_SPACE.copy()
_BETWEEN_RUNS[[_LETTER, _LETTER, _LETTER, _DIGIT, _DIGIT, _DIGIT, _MARK, _MARK, _QUOTE], [_DIGIT, _MARK, _QUOTE, _LETTER, _MARK, _QUOTE, _LETTER, _DIGIT, _DIGIT]] = True
_LATIN_LEAD = 0xC3  # first byte of U+00C0 to U+00FF, all letters but two
_ONE_RUN = re.compile(r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+|[0-9]+|[!-/:-@\[-`{-~]+)|[\t-\r ]").fullmatch


def _byte_characters() -> str:
    """The character by which a byte-level vocabulary writes each byte value."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


class Encoder:
    """Encodes texts with one tokenizer file; special tokens' strings count as ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        words = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size() + 1, np.int64)
        self.token_bytes[list(words.values())] = list(map(len, words))  # one character of a token stands for one byte
        split, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        usual = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and self.tokenizer.normalizer is None
        self.by_runs = usual and all(token.special for token in added)
        self.model, self.characters = self.tokenizer.model, _byte_characters()

    def _encode(self, parts: list[str]) -> list[bytes]:
        """Encode each part on its own."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _encode_together(self, parts: list[str]) -> list[bytes]:
        """Encode parts that could follow one another in a text as one text, and tell their ids apart by their bytes."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(parts)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.r_[0, np.cumsum(self.token_bytes[ids])]
        bounds = np.r_[0, np.cumsum(pc.binary_length(pa.array(parts, pa.string())).to_numpy())]
        at = np.searchsorted(ends, bounds)
        if at[-1] != len(ids) or (ends[at] != bounds).any():  # a tokenizer that changes texts first
            return self._encode(parts)
        data, at = ids.tobytes(), (4 * at).tolist()
        return [data[a:b] for a, b in zip(at, at[1:])]

    def _encode_runs(self, parts: list[str]) -> Iterator[bytes]:
        """Encode parts that the pattern leaves whole, without looking for its matches."""
        tokenize = self.model.tokenize
        written = charmap_decode("\0".join(parts).encode(), "strict", self.characters)[0]
        for part in written.split(self.characters[0]) if parts else ():
            yield array("I", [token.id for token in tokenize(part)]).tobytes()

    def _ids(self, parts: list[str]) -> list[bytes]:
        """Ids of each part as little-endian 32-bit integers."""
        known = self.known
        ids = list(map(known.get, parts))
        new = [p for p, x in zip(parts, ids) if x is None]
        if not new:
            return ids
        if len(known) + len(new) > REMEMBERED:
            known = self.known = {}
            new = parts
        if self.by_runs:
            runs = list(filter(_ONE_RUN, new))
            known.update(zip(runs, self._encode_runs(runs)))
            new = [p for p in new if p not in known]
        joint = [p for p in new if p[:1] in _SPACES and ("!" <= p[-1:] <= "~" or "\u00c0" <= p[-1:] <= "\u00ff")]
        for i in range(0, len(joint), TOGETHER):
            group = joint[i : i + TOGETHER]
            known.update(zip(group, self._encode_together(group)))
        alone = [p for p in new if p not in known]
        for i in range(0, len(alone), 20_000):
            group = alone[i : i + 20_000]
            known.update(zip(group, self._encode(group)))
        return [known[p] for p in parts]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """Ids of each text ``data[offsets[i]:offsets[i + 1]]`` as little-endian 32-bit integers."""
        at = self._cuts(data, offsets)
        parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data)))
        coded = parts.dictionary_encode()
        ids = pa.array(self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
        _, ends, tokens = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[np.searchsorted(at, offsets)].tolist()
        tokens = memoryview(tokens or b"")
        for a, b in zip(bounds, bounds[1:]):
            yield bytes(tokens[a:b])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts begin, end, or can be cut."""
        cut = np.zeros(len(data) + 1, bool)
        kinds = _KINDS[data]
        lead = np.flatnonzero(data[:-1] == _LATIN_LEAD)
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kinds[lead] = kinds[lead + 1] = _LETTER
        cut[1:-1] = (_BETWEEN_RUNS if self.by_runs else _BEFORE_SPACE).ravel()[kinds[:-1] * 8 + kinds[1:]]
        cut[offsets] = True
        if self.by_runs:  # a single break is a match of its own
            breaks = np.flatnonzero(kinds[:-1] == _BREAK)
            breaks = breaks[cut[breaks] & np.isin(kinds[breaks + 1], _VISIBLE)]
            cut[breaks + 1] = True
        return np.flatnonzero(cut).astype(np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def encode_texts(texts: pa.Array, path: str) -> Iterator[bytes]:
    """Ids of each text of an Arrow array as little-endian 32-bit integers; a null text has none."""
    data, offsets = text_bytes(texts)
    for a, b in passes(offsets, BATCH_BYTES):
        yield from encoder(path).encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
