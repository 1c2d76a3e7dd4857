"""Vectorised text kernels: hashes of bytes, words and lines straight from Arrow string buffers.

A hash of any stretch of a sequence comes from two prefix sums of a polynomial
modulo 2**64, so all windows of a text cost a few array operations, whatever
their width.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Text bytes handled at once, which bounds the working memory of a task.
SLICE_BYTES = 1 << 20
#: Longest word or line that the polynomial alone tells from all others.
PLAIN_BYTES = 256

_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWERED = np.arange(256)
LOWERED[65:91] += 32
LOWERED_CODES = BYTE_CODES[LOWERED]
IS_SPACE = np.isin(np.arange(256), SPACES)


def _powers_of(name: str, base: int, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= 8 * SLICE_BYTES:
            _powers[name] = known
    return known[:n]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` reads the hash of any stretch."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of("up", BASE, len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end): equal for equal contents wherever they stand."""
    down = _powers_of("down", INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = np.minimum(values[: max(0, len(values) - step)], values[step:])
        done += step
    return values


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its texts; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes each; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: bytes between white space or text ends."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=solid[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (edge | ~solid[:-1]))
    ends = np.flatnonzero(solid[:-1] & (edge | ~solid[1:]))
    return starts, ends, np.searchsorted(offsets[1:], starts, "right")


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """One 64-bit hash per word or line.

    A polynomial modulo 2**64 gives the same value to some long regular strings,
    such as Thue-Morse sequences, so long words get a digest instead.
    """
    hashes = span_hashes(prefix_hashes(codes[data]), starts, ends)
    long = np.flatnonzero(ends - starts > PLAIN_BYTES)
    if len(long):
        same = np.unique(codes, return_inverse=True)[1].astype(np.uint8)[data]
        digests = [blake2b(same[a:b], digest_size=8).digest() for a, b in zip(starts[long].tolist(), ends[long].tolist())]
        hashes[long] = np.frombuffer(b"".join(digests), np.uint64)
    return hashes


def joined(parts: list[np.ndarray], dtype: type = np.uint64) -> np.ndarray:
    """Concatenation that also takes no parts."""
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def positions(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def smallest(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys with the smallest and the largest value of each."""
    if not len(keys):
        return keys, values, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)
