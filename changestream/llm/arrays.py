"""Vectorised text kernels shared by the corpus jobs.

Jobs that need every word or byte of every document receive Arrow batches and
work on the documents' UTF-8 bytes with numpy, a few megabytes at a time, so
that a task's memory does not depend on the number of documents it reads.
One document is always handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.
BLOCK_BYTES = 1 << 20

#: ASCII white space: space and the control characters tab to carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_PIECE = 1 << 13
_PRIME = (1 << 61) - 1
_P = np.uint64(_PRIME)
_BASE = 0x1D3F84B3C2A5971B % _PRIME
_INVERSE = pow(_BASE, -1, _PRIME)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def byte_class(members: bytes, inside: bool = True) -> np.ndarray:
    """A 256-entry table that is true for ``members`` (or for all others)."""
    table = np.full(256, not inside)
    table[list(members)] = inside
    return table


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batches`` with their text bytes and each row's offsets.

    A slice holds at most ``most`` bytes of text unless one row alone has
    more.  Null texts are empty."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        content = texts.buffers()[2]
        data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
        begin = 0
        while begin < len(texts):
            end = int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1
            end = min(max(end, begin + 1), len(texts))
            yield (
                batch.slice(begin, end - begin),
                data[offsets[begin] : offsets[end]],
                offsets[begin : end + 1] - offsets[begin],
            )
            begin = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's offsets into them.

    A word is a run of bytes for which ``in_word`` is true; it never crosses
    a row's border."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return starts, ends, np.searchsorted(starts, offsets)


def _reduced(values: np.ndarray) -> np.ndarray:
    """64-bit values modulo 2^61 - 1."""
    out = (values & _P) + (values >> np.uint64(61))
    return np.minimum(out, out - _P)  # of the two, the one that did not wrap is less


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a * b modulo 2^61 - 1, both less than that, from products of their halves.
    Long arrays are taken in pieces that fit the processor's cache."""
    if a.size > _PIECE:
        out = np.empty(len(a), np.uint64)
        for i in range(0, len(a), _PIECE):
            out[i : i + _PIECE] = _product(a[i : i + _PIECE], b[i : i + _PIECE] if b.ndim else b)
        return out
    half, rest = np.uint64(32), np.uint64(29)
    a_high, a_low, b_high, b_low = a >> half, a & _LOW, b >> half, b & _LOW
    middle = a_high * b_low
    middle += a_low * b_high
    a_low *= b_low
    a_high *= b_high
    a_high <<= np.uint64(3)
    a_high += middle >> rest
    middle &= np.uint64((1 << 29) - 1)
    middle <<= half
    a_high += middle
    a_high += a_low & _P
    a_high += a_low >> np.uint64(61)
    return _reduced(a_high)


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers at least; those known are kept and added to."""
    out = _known_powers.get(base, np.ones(1, np.uint64))
    while len(out) < n:
        out = np.concatenate([out, _product(out, np.uint64(pow(base, len(out), _PRIME)))])
    _known_powers[base] = out
    return out


@lru_cache(maxsize=8)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, _PRIME, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit values with every input bit spread over all output bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class SpanHashes:
    """64-bit hashes of any span of a sequence, each in constant time.

    Equal spans have equal hashes wherever they start.  ``items`` are bytes or
    64-bit values; ``seed`` selects an independent hash of bytes.  The hashes are
    polynomials modulo a prime, so no pattern makes different spans alike."""

    def __init__(self, items: np.ndarray, seed: int = 7):
        items = _byte_values(seed)[items] if items.dtype == np.uint8 else _reduced(items)
        powers, self._inverse = _powers(_BASE, len(items) + 1), _powers(_INVERSE, len(items) + 1)
        self._sums = np.zeros(len(items) + 1, np.uint64)
        total = np.uint64(0)
        for i in range(0, len(items), _PIECE):
            terms = items[i : i + _PIECE]
            terms = _product(terms, powers[i : i + len(terms)])
            # the sums of both halves can't overflow within a piece
            high, low = np.cumsum(terms >> np.uint64(32)), np.cumsum(terms & _LOW)
            low += (high >> np.uint64(29)) + total
            high &= np.uint64((1 << 29) - 1)
            high <<= np.uint64(32)
            sums = self._sums[i + 1 : i + 1 + _PIECE]
            sums[:] = _reduced(high + low)
            total = sums[-1]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed(_product(_reduced(self._sums[ends] + (_P - self._sums[starts])), self._inverse[starts]))

    def grams(self, n: int) -> np.ndarray:
        """Hashes of the n items from every position that has so many."""
        sums = self._sums
        count = max(0, len(sums) - n)
        return mixed(_product(_reduced(sums[n:] + (_P - sums[:count])), self._inverse[:count]))


_ODD = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64


@lru_cache(maxsize=4)
def _odd_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _letter_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def rough_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes, faster than ``SpanHashes``.  Some patterns of
    hundreds of letters share a hash, so these only choose and sort words; they never
    tell whether two are equal."""
    size = 1 << max(16, int(len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letter_values()[data] * _odd_powers(_ODD, size)[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _odd_powers(pow(_ODD, -1, 1 << 64), size)[starts])


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` consecutive hashes, the position of its
    smallest one (the last of equals, so equal windows choose alike)."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.int64)
    keys = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[: len(hashes)] = (hashes & _HIGH) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    rows = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    return (_LOW - (least & _LOW)).astype(np.int64)


def window_rows(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and row number of every window of ``length`` items inside a row."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(rows)) - first[rows] + offsets[:-1][rows], rows


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs of ``sizes`` from ``starts`` on, one run after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``size`` positions inside any [start, end)."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of true flags of each row."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
