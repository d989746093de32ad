"""Vectorised words of many texts at once.

Words are runs of bytes other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  UTF-8 never uses those byte
values inside a longer character, so words can be found on the bytes of a whole
Arrow batch: a few numpy passes replace a Python loop over words.

Words are compared by 64-bit fingerprints, sequences of words by pairs of
independent 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one numpy pass; bounds memory, whatever a batch holds.
PASS_BYTES = 1 << 18
_TOGETHER = 1 << 15

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Every ASCII character but letters and digits, for texts whose letters are all small.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of consecutive texts: where each lies, its fingerprint, and the texts' first words."""

    data: np.ndarray  # bytes of the texts, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    codes: np.ndarray  # 64-bit fingerprint of each word
    first: np.ndarray  # index of each text's first word, and at the end the number of words


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)]) for b in (_BASE, _BASE_INVERSE))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary array; null texts are empty."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    kind = np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64) if offsets else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def passes(offsets: np.ndarray, limit: int = PASS_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes each; a longer text stands alone."""
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield begin, end
        begin = end


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about ``PASS_BYTES`` of a string or binary column each."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        for a, b in passes(offsets):
            yield batch.slice(a, b - a)


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``lower`` folds A-Z first.

    ``gaps`` says of each byte value whether it stands between words.
    """
    data = _LOWER[data] if lower else data
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~gaps[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.r_[False, inside[:-1]] & ~edge[:-1]
    after = np.r_[inside[1:], False] & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    size = max(PASS_BYTES, 1 << int(n - 1).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:n], out=sums[1:])
    codes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(data, starts, ends, codes, np.searchsorted(starts, offsets))


def sequence_codes(codes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Fingerprints of the ``length`` words starting at each word, ignoring where texts end."""
    n = max(0, len(codes) - length + 1)
    weights = np.random.default_rng([seed, length]).integers(0, 2**63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros(n, np.uint64)
    for a in range(0, n, _TOGETHER):  # small pieces stay in the processor's cache
        b = min(a + _TOGETHER, n)
        for i, weight in enumerate(weights):
            out[a:b] += mix_light(codes[a + i : b + i], seed) * weight
        out[a:b] = mix(out[a:b])
    return out


def mix_light(codes: np.ndarray, seed: int) -> np.ndarray:
    """A cheap seed-dependent scramble, so that sequence fingerprints of two seeds are independent."""
    if not seed:
        return codes
    x = codes ^ np.uint64(0xD6E8FEB86659FD93 * seed % 2**64)
    return x ^ (x >> np.uint64(32))


def starts_in_text(first: np.ndarray, length: int) -> np.ndarray:
    """Words at which a sequence of ``length`` words starts that stays within its text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    skipped = np.repeat(first[:-1] - np.r_[0, np.cumsum(counts)[:-1]], counts)
    return np.arange(counts.sum()) + skipped
