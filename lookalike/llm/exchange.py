"""Finding equal content across documents by exchanging packed hashes instead of texts.

Documents are dealt into shards of bounded size by a hash of their id. A shard
sends each distinct hash it holds once, packed into one row per destination, so
a passage that stands in a third of all documents costs one entry per shard.
Replies come back to the shard that asked. The text itself moves once: all
passes over the shards share one shuffle of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.llm.text import joined

#: Text bytes of one shard, the unit that a task holds in memory.
SHARD_BYTES = 8 << 20
#: Shards whose hashes meet in one group when hashes are compared.
SHARDS_PER_BUCKET = 4
#: What a shard sends: sorted keys and, for each, the values that go with it.
PACKETS = "bucket int, shard int, keys binary, paths binary, owners binary"
REPLIES = "shard int, kind int, keys binary, owners binary, forks binary"
NO_OWNER = np.int64(2**63 - 1)
NOTHING = (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def deal(documents: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Rows as a struct ``document`` beside their ``shard``, and the number of buckets for hashes."""
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    number = F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int")
    return documents.select(number.alias("shard"), F.struct("*").alias("document")), shards // SHARDS_PER_BUCKET + 1


def field(table: pa.Table, name: str) -> pa.Array:
    """One column of the documents in a shard."""
    column = table.column("document").combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column.field(name) if not column.offset else pa.StructArray.field(column, name)


def owners(table: pa.Table, id_col: str) -> np.ndarray:
    """Document ids as numbers; NULL comes after all others."""
    return field(table, id_col).cast(pa.int64()).fill_null(int(NO_OWNER)).to_numpy(zero_copy_only=False)


def packets(shard: int, buckets: int, keys: np.ndarray, values: np.ndarray, paths: np.ndarray | None = None) -> pa.Table:
    """Rows that carry the sorted ``keys`` of a shard to the buckets of their value ranges."""
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    full = [i for i in range(buckets) if edges[i + 1] > edges[i]]
    cut = lambda column: pa.array([column[edges[i] : edges[i + 1]].tobytes() for i in full], pa.binary())
    return pa.table({
        "bucket": pa.array(full, pa.int32()),
        "shard": pa.array([shard] * len(full), pa.int32()),
        "keys": cut(keys),
        "paths": cut(keys[:0] if paths is None else paths),
        "owners": cut(values),
    })


def unpack(column: pa.ChunkedArray, dtype: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]


def replies(kind: int, shards: list[int], parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    """One row per shard that gets an answer: keys, their owners, and whether the way forks there."""
    full = [i for i, part in enumerate(parts) if len(part[0])]
    cut = lambda k: pa.array([parts[i][k].tobytes() for i in full], pa.binary())
    return pa.table({
        "shard": pa.array([shards[i] for i in full], pa.int32()),
        "kind": pa.array([kind] * len(full), pa.int32()),
        "keys": cut(0), "owners": cut(1), "forks": cut(2),
    })


def find_shared(table: pa.Table, *, kind: int = 0, bound: int = 0) -> pa.Table:
    """Tell each shard which of its keys stand in other shards too, or more than once in one.

    Keys may bring weights as their paths; those that weigh more than ``bound``
    in all shards together are marked as forks.
    """
    parts, often = unpack(table.column("keys")), unpack(table.column("owners"), np.bool_)
    keys, often = joined(parts), joined(often, np.bool_)
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sizes = np.diff(np.append(firsts, len(keys)))
    shared = np.empty(len(keys), bool)
    shared[order] = np.repeat((sizes > 1) | np.logical_or.reduceat(often[order], firsts), sizes)
    ends = np.cumsum([0, *map(len, parts)])
    heavy = np.zeros(0, bool)
    if "paths" in table.column_names and len(weights := joined(unpack(table.column("paths"), np.int64), np.int64)):
        heavy = np.empty(len(keys), bool)
        heavy[order] = np.repeat(np.add.reduceat(weights[order], firsts) > bound, sizes)
    kept = [(part[shared[a:b]], keys[:0], heavy[a:b][shared[a:b]] if len(heavy) else heavy) for part, a, b in zip(parts, ends, ends[1:])]
    return replies(kind, table.column("shard").to_pylist(), kept)


def find_owners(kind: int) -> Callable[[pa.Table], pa.Table]:
    """Tell each shard the smallest owner of its paths, and the keys at which several paths part.

    Without paths the keys themselves are owned. Nothing is sent back for
    entries whose smallest owner is the one that the shard named and that
    don't fork.
    """

    def compare(table: pa.Table) -> pa.Table:
        anchors, paths = unpack(table.column("keys")), unpack(table.column("paths"))
        parts = [path if len(path) else anchor for path, anchor in zip(paths, anchors)]
        own = joined(unpack(table.column("owners"), np.int64), np.int64)
        keys, anchors = joined(parts), joined(anchors)
        order = np.lexsort((keys, anchors))
        sorted_keys, sorted_anchors = keys[order], anchors[order]
        changed = np.append(True, (sorted_keys[1:] != sorted_keys[:-1]) | (sorted_anchors[1:] != sorted_anchors[:-1]))
        firsts = np.flatnonzero(changed)
        sizes = np.diff(np.append(firsts, len(keys)))
        least = np.repeat(np.minimum.reduceat(own[order], firsts), sizes)
        starts = np.flatnonzero(np.append(True, sorted_anchors[1:] != sorted_anchors[:-1]))
        ways = np.add.reduceat(changed.astype(np.int64), starts)
        forks = np.repeat(ways > 1, np.diff(np.append(starts, len(keys))))
        found, forked = np.empty_like(own), np.empty(len(keys), bool)
        found[order], forked[order] = least, forks
        told = forked | (found < own)
        ends = np.cumsum([0, *map(len, parts)])
        kept = [
            (part[told[a:b]], found[a:b][told[a:b]], forked[a:b][told[a:b]])
            for part, a, b in zip(parts, ends, ends[1:])
        ]
        return replies(kind, table.column("shard").to_pylist(), kept)

    return compare


def answers(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of one kind of reply, with owners and forks."""
    rows = table.filter(pa.compute.equal(table.column("kind"), kind))
    keys = joined(unpack(rows.column("keys")))
    found = joined(unpack(rows.column("owners"), np.int64), np.int64)
    forks = joined(unpack(rows.column("forks"), np.bool_), np.bool_)
    order = np.argsort(keys, kind="stable")
    return keys[order], found[order] if len(found) else found, forks[order] if len(forks) else forks


def shard_of(table: pa.Table) -> int:
    return table.column("shard")[0].as_py()


def rebuilt(table: pa.Table, text_col: str, texts: pa.Array, changed: dict[int, str], **counts: np.ndarray) -> pa.Table:
    """The documents of a shard with some texts exchanged, and one column per count."""
    values = texts
    if changed:
        parts, at = [], 0
        for i in sorted(changed):
            parts += [texts.slice(at, i - at), pa.array([changed[i]], texts.type)]
            at = i + 1
        values = pa.concat_arrays([*parts, texts.slice(at)])
    kind = table.schema.field("document").type
    fields = [values if name.name == text_col else field(table, name.name) for name in kind]
    document = pa.StructArray.from_arrays(fields, fields=list(kind))
    return pa.table({"document": document} | {name: pa.array(value, pa.int64()) for name, value in counts.items()})
