"""Merging of sorted, front-coded runs of byte strings with a loser tree.

Every string in the tree carries the length of the prefix that it is known to
share with the last string given out. Two strings with different lengths are
ordered by them alone; only equal lengths need a look at bytes, and then only
behind the known prefix. So no byte is compared twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Number of leading bytes that two strings share, given that ``known`` are equal."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Sorted strings as the bytes that differ from the one before, prefix lengths and the ends of the parts."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(strings, strings[1:]))][: len(strings)]
    rests = [s[k:] for s, k in zip(strings, shared)]
    return b"".join(rests), np.array(shared, np.int32), np.cumsum([len(r) for r in rests], dtype=np.int64)


def decode(rests: bytes, shared: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Strings of a front-coded run, each with the prefix length shared with the one before."""
    last, start = b"", 0
    for k, end in zip(shared.tolist(), ends.tolist()):
        last = last[:k] + rests[start:end]
        start = end
        yield k, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """All strings in order: run number, prefix length shared with the string before, string."""
    k = max(1, len(runs))
    runs = [iter(run) for run in runs]
    done = (0, None)
    heads = [next(run, done) for run in runs]
    known, strings = [0] * k, [s for _, s in heads]
    losers = [-1] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser keeps the prefix length that it shares with the winner."""
        x, y = strings[a], strings[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        p, q = known[a], known[b]
        if p != q:
            return (a, b) if p > q else (b, a)
        n = common_prefix(x, y, p)
        if n == len(x) or n < len(y) and x[n] < y[n]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k > 1 else 0
    while runs and strings[best] is not None:
        yield best, known[best], strings[best]
        known[best], strings[best] = next(runs[best], done)
        node = (best + k) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
