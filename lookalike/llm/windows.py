"""Windows of consecutive items grouped at synchronisation points.

A point is the smallest hash of a small group of items within a window, so
equal windows choose equal points, wherever they stand. Windows that chose the
same place form a run. Two windows can only be equal if their points are, which
leaves text that nobody shares out of every later step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lookalike.llm.text import mix, prefix_hashes, sliding_minimum, span_hashes

#: Bits that hold an item's place beside the leading bits of a hash.
PLACE = np.uint64(2**28 - 1)


@dataclass
class Runs:
    """Runs of windows in a slice of texts."""

    sums: np.ndarray
    text: np.ndarray  # of each run
    anchor: np.ndarray
    first: np.ndarray  # window, inclusive
    last: np.ndarray  # exclusive

    def paths(self, window: int) -> np.ndarray:
        """Hash of all items that a run's windows cover."""
        return span_hashes(self.sums, self.first, self.last + (window - 1))

    def edges(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, run and hash of each single window."""
        sizes = self.last - self.first
        run = np.repeat(np.arange(len(sizes)), sizes)
        start = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.first[run]
        return start, run, span_hashes(self.sums, start, start + window)

    def where(self, kept: np.ndarray) -> Runs:
        return Runs(self.sums, self.text[kept], self.anchor[kept], self.first[kept], self.last[kept])


def find_runs(codes: np.ndarray, text: np.ndarray, window: int, group: int) -> Runs:
    """Runs over items with the given codes; ``text`` numbers the text of each item."""
    sums = prefix_hashes(codes)
    n = len(codes) - window + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return Runs(sums, none, none.astype(np.uint64), none, none)
    at = np.arange(len(codes) - group + 1)
    groups = mix(span_hashes(sums, at, at + group))
    place = (sliding_minimum(groups & ~PLACE | at.astype(np.uint64), window - group + 1)[:n] & PLACE).astype(np.int64)
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:n] != text[: n - 1]) | (text[window:][: n - 1] != text[window - 1 :][: n - 1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n)
    runs = Runs(sums, text[first], groups[place[first]], first, last)
    return runs.where(text[first] == text[first + (window - 1)])
