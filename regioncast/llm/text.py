"""Words and shingles of Arrow text columns as 64-bit hashes, computed on whole buffers.

Words are maximal runs of bytes other than space and the control characters 9 to 13.  All of
these are ASCII, so the split works on UTF-8 bytes.  Texts are processed in slices of bounded size,
and a single long text in blocks cut at white space, so memory does not grow with a text's length
beyond eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: White space, punctuation and other ASCII signs: what is left are words of letters and digits.
SIGNS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer block comes."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(n, _BASE)
            back = np.full(n, _BASE_INVERSE)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up, self.down


_powers = _Powers()


def _block_words(
    data: np.ndarray, cuts: np.ndarray, fold: bool, gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words of ``data``; no word crosses an offset in ``cuts``."""
    inside = ~gaps[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _powers.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _blocks(data: np.ndarray, gaps: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in blocks of about ``SLICE_BYTES``, cut at gaps only."""
    at = 0
    while len(data) - at > 2 * SLICE_BYTES:
        end = at + SLICE_BYTES
        while end < len(data):
            cuts = np.flatnonzero(gaps[data[end : end + SLICE_BYTES]])
            if len(cuts):
                end += int(cuts[0])
                break
            end = min(end + SLICE_BYTES, len(data))
        yield data[at:end]
        at = end
    if at < len(data):
        yield data[at:]


def hash_words(
    data: np.ndarray, offsets: np.ndarray, fold: bool, gaps: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts and, for each text, the offset of its first word.

    ``offsets`` are the texts' byte offsets in ``data``, with the end as last entry; ``fold`` takes
    A-Z as a-z, and ``gaps`` marks the bytes between words.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    if len(offsets) == 2:
        words = np.concatenate([_block_words(b, np.zeros(0, dtype=np.int64), fold, gaps)[0] for b in _blocks(data, gaps)])
        return words, np.array([0, len(words)])
    words, starts = _block_words(data, offsets, fold, gaps)
    return words, np.searchsorted(starts, offsets)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A text column as (first row, rows, bytes, byte offsets) slices; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        own = offsets[row : end + 1]
        yield row, end - row, data[own[0] : own[-1]], own - own[0]
        row = end


def text_words(
    column: pa.Array, fold: bool, gaps: np.ndarray = SPACE
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, word hashes, word offsets) for each slice of a text column."""
    for row, rows, data, offsets in text_slices(column):
        yield row, rows, *hash_words(data, offsets, fold, gaps)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words; a shorter text is one run by itself."""
    if not len(words):
        return words
    take = min(size, len(words))
    total = np.zeros(len(words) - take + 1, dtype=np.uint64)
    for k in range(take):
        total += words[k : len(words) - take + 1 + k] * np.uint64(pow(_STEP, k + 1, 2**64))
    return mix(total + np.uint64(take))


def word_spans(data: np.ndarray, gaps: np.ndarray = SPACE) -> np.ndarray:
    """Start and end of each word of one UTF-8 text, in code points."""
    inside = np.concatenate(([False], ~gaps[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return points[edges]
