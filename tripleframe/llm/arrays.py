"""Text columns as flat numpy arrays.

Arrow hands a task its texts as one byte buffer plus offsets. The helpers here
find words, hash them and reduce them to one value per text on that buffer, so
no Python string is made per word. Short texts are taken together, up to about
``SPAN_BYTES`` at a time; a longer one is taken alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN_BYTES = 1 << 18
LONG_SPAN = 256

# Words of plain prose: anything between ASCII white space (space, \t..\r).
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
SAME = np.arange(256, dtype=np.uint8)

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into runs of rows of about ``SPAN_BYTES`` bytes.

    Yields (first row, bytes, offsets); text i of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``. A longer text forms a run of its own.
    A null text counts as an empty one.
    """
    column = pc.fill_null(column, b"" if pa.types.is_large_binary(column.type) else "")
    if not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + SPAN_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin and end."""
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold: np.ndarray = SAME) -> np.ndarray:
    """64-bit hash of each byte span (spans in order, not overlapping).

    Equal spans hash equally wherever they stand: a span's hash is a difference
    of prefix sums of ``code(byte) * base ** position``, moved to position 0. Such sums
    can be equal for different spans of a thousand bytes with a regular pattern, so
    spans above ``LONG_SPAN`` bytes are hashed one by one.
    """
    out = np.zeros(len(starts), np.uint64)
    codes, (powers, inverse) = _BYTE_CODES[fold], _powers()
    long = np.flatnonzero(ends - starts > LONG_SPAN)
    at, bounds = 0, [*long.tolist(), len(starts)]
    for bound in bounds:
        while at < bound:
            last = min(max(int(np.searchsorted(ends, starts[at] + SPAN_BYTES, "right")), at + 1), bound)
            first = int(starts[at])
            s, e = starts[at:last] - first, ends[at:last] - first
            sums = np.zeros(int(e[-1]) + 1, np.uint64)
            np.cumsum(codes[data[first:first + int(e[-1])]] * powers[:int(e[-1])], out=sums[1:])
            out[at:last] = (sums[e] - sums[s]) * inverse[s]
            at = last
        if at < len(starts):
            span = fold[data[starts[at]:ends[at]]]
            out[at] = int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little")
            at += 1
    return mix(out)


_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    if not _POWERS:
        for base in (_BASE, _INVERSE):
            steps = np.full(SPAN_BYTES + 1, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes (order matters)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total += words[k:k + count] * np.uint64(pow(_BASE, k + 1, 2**64))
    return mix(total)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; empty ranges give 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
