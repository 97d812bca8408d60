"""Whole Arrow batches of text as flat NumPy arrays: words, word hashes and shingle sets.

Nothing here loops over characters or words in Python. A batch is cut into runs of whole
documents of a few megabytes, so the temporary arrays stay small; one document longer
than that forms a run of its own and is still read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20

_U = np.uint64
_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def odd_multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit factors; the same on every machine."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=_U) + _U(seed << 20)) * _U(_GOLDEN)) | _U(1)


_BYTE_CODES = odd_multipliers(256, 1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLDED_CODES = _BYTE_CODES[_FOLD]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True


class _Powers:
    """Powers of the rolling-hash base and of its inverse, grown to the longest run seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, _U)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, RUN_BYTES * 2)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, _U)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        empty = b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else ""
        column = column.fill_null(empty)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def runs(data: np.ndarray, offsets: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into (first row, end row, bytes, offsets) runs of about ``size`` bytes."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Rolling-hash prefix sums; ``span_hashes`` turns two of them into a substring's hash."""
    _POWERS.reach(len(data) + 1)
    out = np.zeros(len(data) + 1, _U)
    np.cumsum(codes[data] * _POWERS.up[:len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes anywhere."""
    return mix((prefix[end] - prefix[start]) * _POWERS.down[start])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) and each row's first word."""
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[1:] = space[:-1]
    before[:1] = True
    after = np.empty(len(data), bool)
    after[:-1] = space[1:]
    after[-1:] = True
    start = np.flatnonzero(~space & (before | edge[:-1]))
    end = np.flatnonzero(~space & (after | edge[1:])) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with A-Z lower-cased, and the offsets of each row's words."""
    start, end, first = word_spans(data, offsets)
    return span_hashes(prefix_hashes(data, _FOLDED_CODES), start, end), first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct ``width``-word shingles as sorted hashes, and the rows' offsets.

    A row with fewer words has its whole word sequence as its one shingle; a row without
    words has none.
    """
    words, first = word_hashes(data, offsets)
    factors = odd_multipliers(width, 2)
    count = np.diff(first)
    sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    at = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=at[1:])
    padded = np.concatenate([words, np.zeros(width, _U)])
    total = np.zeros(len(words), _U)
    for j in range(width):
        total += padded[j:j + len(words)] * factors[j]
    for row in np.flatnonzero((count > 0) & (count < width)):
        own = words[first[row]:first[row + 1]]
        total[first[row]] = (own * factors[:len(own)]).sum(dtype=_U) + _U(len(own))
    source = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], sizes)
    shingles = mix(total[source])
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a > 1:
            shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[at[:-1][sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return shingles[fresh], kept[at]
