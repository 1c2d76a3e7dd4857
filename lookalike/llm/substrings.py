"""Removal of long byte strings that occur more than once, by merging sorted suffixes.

The suffixes that matter begin where a run of windows begins (see
``windows``), and end with its last window. Each shard of documents sorts its
suffixes under their synchronisation points, codes each by what differs from
the one before, and sends these runs to the tasks that merge them. The merge
gives out neighbours with the length of their common prefix: equal neighbours
are repeated text. Suffixes that part behind the same point come out together,
and only their windows are compared one by one, right there.

A phrase that stands in many different texts puts all their suffixes behind one
point. Points with more suffixes than a task should hold are left out of the
merge: the hashes of their windows are compared instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lookalike.llm import exchange
from lookalike.llm.merge import decode, front_code, merge_runs
from lookalike.llm.text import BYTE_CODES, SLICE_BYTES, buffers, joined, positions, prefix_hashes, slices, span_hashes
from lookalike.llm.windows import Runs, find_runs

#: Bytes whose hash marks a synchronisation point.
GROUP = 32
#: Bytes of different suffixes behind one point, above which their windows are spread.
POINT_BYTES = 2 << 20
SUFFIXES = 1
WINDOWS = 2
RUNS = "bucket int, shard int, rests binary, shared binary, ends binary, keys binary, often binary"


def repeated_windows(strings: list[bytes], weights: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """String number and range [a, b) of windows that the distinct strings, which occur ``weights`` times, have more than once."""
    sizes = np.array([len(x) for x in strings])
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    of = np.repeat(np.arange(len(strings)), counts)
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = begins[of] + place
    sums = prefix_hashes(BYTE_CODES[np.frombuffer(b"".join(strings), np.uint8)])
    _, back = np.unique(span_hashes(sums, start, start + length), return_inverse=True)
    often = np.bincount(back, np.array(weights)[of])[back] > 1
    edge = np.append(True, of[1:] != of[:-1])
    first = np.flatnonzero(often & (edge | ~np.append(False, often[:-1])))
    last = np.flatnonzero(often & (np.append(edge[1:], True) | ~np.append(often[1:], False)))
    yield from zip(of[first].tolist(), place[first].tolist(), (place[last] + 1).tolist())


def merge_suffixes(length: int) -> Callable[[pa.Table], pa.Table]:
    """Tell each shard which windows of its suffixes are repeated, as ranges."""

    def merge(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return exchange.find_shared(table.select(["shard", "keys", "often"]).rename_columns(["shard", "keys", "owners"]), kind=WINDOWS)
        column = lambda name: [value.as_buffer() for value in table.column(name)]
        runs = [
            decode(rests.to_pybytes(), np.frombuffer(shared, np.int32), np.frombuffer(ends, np.int64))
            for rests, shared, ends in zip(column("rests"), column("shared"), column("ends"))
        ]
        keys = exchange.unpack(table.column("keys"))
        often = exchange.unpack(table.column("often"), np.bool_)
        told: list[list[tuple[int, int]]] = [[] for _ in runs]
        at = [0] * len(runs)
        # Distinct strings without their points, who has them, and how often they occur.
        point: list[tuple[bytes, list[tuple[int, int]], int]] = []
        parted: list[tuple[bytes, list[tuple[int, int]], int]] = []

        def tell(owners: list[tuple[int, int]], a: int, b: int) -> None:
            for run, place in owners:
                told[run].append((int(keys[run][place]), a << 32 | b))

        def compare() -> None:
            for i, a, b in repeated_windows([x[0] for x in parted], [x[2] for x in parted], length) if parted else ():
                tell(parted[i][1], a, b)
            parted.clear()

        def close() -> None:
            if len(point) > 1:
                parted.extend(point)
            elif point and point[0][2] > 1:
                tell(point[0][1], 0, len(point[0][0]) - length + 1)
            point.clear()

        size = 0
        for run, known, string in merge_runs(runs):
            if known < 8:
                close()
                if size > SLICE_BYTES:
                    compare()
                    size = 0
            place, count = (run, at[run]), 1 + int(often[run][at[run]])
            at[run] += 1
            if point and known == len(string) == len(point[-1][0]) + 8:
                same, owners, before = point[-1]
                owners.append(place)
                point[-1] = (same, owners, before + count)
            else:
                point.append((string[8:], [place], count))
                size += len(string)
        close()
        compare()
        parts = []
        for found in told:
            found.sort()
            parts.append((np.array([k for k, _ in found], np.uint64), np.array([r for _, r in found], np.int64), np.zeros(0, bool)))
        return exchange.replies(SUFFIXES, table.column("shard").to_pylist(), parts)

    return merge


def remove_repeated_substrings(
    documents: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; a NULL text is empty. Strings never cross documents,
    may overlap, count in the same document too, and are judged on the input,
    not on what is left. Returns one row per input row with the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining
    bytes, which may break a character where a string ends within one.
    """
    dealt, buckets = exchange.deal(documents.select(id_col, text_col), id_col, text_col)

    bound = POINT_BYTES

    def each(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, Runs]]:
        data, offsets = buffers(exchange.field(table, text_col))
        for a, b in slices(offsets):
            part = data[offsets[a] : offsets[b]]
            text = np.repeat(np.arange(b - a, dtype=np.int32), np.diff(offsets[a : b + 1]))
            yield part, offsets[a : b + 1] - offsets[a], find_runs(BYTE_CODES[part], text, length, GROUP)

    def split(table: pa.Table, told: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, Runs, Runs]]:
        """Runs at shared points: those to merge, and those whose windows are spread."""
        common, _, heavy = exchange.answers(told, 0)
        for part, offsets, runs in each(table):
            at, known = positions(common, runs.anchor)
            spread = known & heavy[at] if len(heavy) else known
            yield part, offsets, runs.where(known & ~spread), runs.where(spread)

    def points(table: pa.Table) -> pa.Table:
        found = [(runs.anchor, runs.paths(length), runs.last - runs.first + (length - 1)) for *_, runs in each(table)]
        anchors, paths, sizes = joined([x[0] for x in found]), joined([x[1] for x in found]), joined([x[2] for x in found], np.int64)
        keys, of, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        _, once = np.unique(paths, return_index=True)
        weights = np.bincount(of[once], sizes[once], len(keys)).astype(np.int64)
        return exchange.packets(table.column("shard")[0].as_py(), buckets, keys, counts > 1, weights)

    def suffixes(table: pa.Table, told: pa.Table) -> pa.Table:
        counts: dict[bytes, int] = {}
        keys: dict[bytes, int] = {}
        windows = []
        for part, _, runs, spread in split(table, told):
            windows.append(spread.edges(length)[2])
            raw, paths = part.tobytes(), runs.paths(length)
            for path, point, a, b in zip(paths.tolist(), runs.anchor.astype(">u8"), runs.first.tolist(), runs.last.tolist()):
                string = point.tobytes() + raw[a : b + length - 1]
                counts[string] = counts.get(string, 0) + 1
                keys[string] = path
        strings = sorted(counts)
        bounds = [0]
        rows: dict[str, list] = {name.split()[0]: [] for name in RUNS.split(", ")}
        tops = np.array([int.from_bytes(s[:8]) for s in strings], np.uint64)
        bounds += np.searchsorted(tops, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)).tolist()
        for i, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(strings)])):
            if b > a:
                rests, shared, ends = front_code(strings[a:b])
                values = (i, table.column("shard")[0].as_py(), rests, shared.tobytes(), ends.tobytes(),
                          np.array([keys[s] for s in strings[a:b]], np.uint64).tobytes(),
                          np.array([counts[s] > 1 for s in strings[a:b]]).tobytes())
                for name, value in zip(rows, values):
                    rows[name].append(value)
        # Negative buckets compare windows; there is one per shard, as all text may lie behind such points.
        hashes, often = np.unique(joined(windows), return_counts=True)
        packed = exchange.packets(table.column("shard")[0].as_py(), buckets * exchange.SHARDS_PER_BUCKET, hashes, often > 1)
        for row in packed.to_pylist():
            for name, value in zip(rows, (~row["bucket"], row["shard"], b"", b"", b"", row["keys"], row["owners"])):
                rows[name].append(value)
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(rows.items(), kinds)})

    def rewrite(table: pa.Table, told: pa.Table) -> pa.Table:
        known, ranges, _ = exchange.answers(told, SUFFIXES)
        repeated = exchange.answers(told, WINDOWS)[0]
        rows: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for part, offsets, runs, spread in split(table, told):
            cover = np.zeros(len(part) + 1, np.int64)
            paths = runs.paths(length)
            lowest, counts = np.searchsorted(known, paths), np.searchsorted(known, paths, "right")
            counts -= lowest
            run = np.repeat(np.arange(len(paths)), counts)
            found = ranges[np.arange(len(run)) + np.repeat(lowest - np.cumsum(counts) + counts, counts)]
            np.add.at(cover, runs.first[run] + (found >> 32), 1)
            np.add.at(cover, runs.first[run] + (found & 0xFFFFFFFF) + (length - 1), -1)
            start, _, hashes = spread.edges(length)
            start = start[positions(repeated, hashes)[1]]
            cover[start] += 1
            cover[start + length] -= 1
            gone = np.cumsum(cover)[:-1] > 0
            edge = np.zeros(len(part) + 1, bool)
            edge[offsets] = True
            begins = gone & (edge[:-1] | ~np.append(False, gone[:-1]))
            removed, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(begins))
            left = part[~gone].tobytes()
            ends = offsets - removed[offsets]
            rows["n_bytes"].append(np.diff(offsets))
            rows["n_removed"].append(np.diff(removed[offsets]))
            rows["n_spans"].append(np.diff(spans[offsets]))
            rows["kept"] += [left[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        counts = {name: pa.array(joined(rows[name], np.int64)) for name in ("n_bytes", "n_removed", "n_spans")}
        return pa.table({id_col: exchange.field(table, id_col)} | counts | {"kept": pa.array(rows["kept"], pa.binary())})

    shards = dealt.groupBy("shard")
    with_told = lambda told: shards.cogroup(told.groupBy("shard"))
    told = shards.applyInArrow(points, exchange.PACKETS).groupBy("bucket").applyInArrow(
        lambda table: exchange.find_shared(table, bound=bound), exchange.REPLIES
    )
    told = told.union(with_told(told).applyInArrow(suffixes, RUNS).groupBy("bucket").applyInArrow(merge_suffixes(length), exchange.REPLIES))
    id_type = documents.schema[id_col].dataType.simpleString()
    return with_told(told).applyInArrow(rewrite, f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
