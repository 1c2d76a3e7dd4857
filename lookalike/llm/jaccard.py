"""Exact similarity join of documents on their word shingles.

A size-aware join. Small sets meet where they share a pair of rare shingles:
all pairs among the rarest few are enumerated. Large sets, which have too many
pairs, meet on the lists of the single rare shingles. The boundary is the size
up to which enumerating costs less than reading the lists. Documents that meet
are compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookalike.llm import exchange
from lookalike.operators.components import connected_components, cut_lineage
from lookalike.llm.text import LOWERED_CODES, buffers, joined, mix, positions, prefix_hashes, slices, span_hashes, word_hashes, word_spans

#: Documents that one task compares with as many others.
BLOCK = 1000
COUNTS = "bucket int, shard int, width int, keys binary, counts binary"
COMMON = "shard int, width int, keys binary, ranks binary"
SETS = "doc_id long, n_shingles int, signature long, linkable boolean, shingles binary, rare binary, scan long"


def narrow(keys: np.ndarray, width: int) -> bytes:
    """The leading ``width`` bytes of sorted keys, as the gaps between them.

    Gaps are small, so with equal places of all gaps side by side, the leading
    ones are zeros that vanish when Spark compresses what it shuffles.
    """
    gaps = np.diff(keys >> np.uint64(64 - 8 * width), prepend=np.uint64(0))
    return gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def widen(data: pa.Buffer, width: int) -> np.ndarray:
    """The keys that :func:`narrow` packed, with zeros in place of the bytes left out."""
    part = np.frombuffer(data, np.uint8).reshape(width, -1)
    whole = np.zeros((part.shape[1], 8), np.uint8)
    whole[:, :width] = part.T
    return np.cumsum(whole.view("<u8").ravel(), dtype=np.uint64) << np.uint64(64 - 8 * width)


def count_documents(table: pa.Table) -> pa.Table:
    """Tell each shard which of its shingles are in several documents, and how many by powers of two."""
    width = table.column("width")[0].as_py()
    parts = [widen(keys.as_buffer(), width) for keys in table.column("keys")]
    keys, counts = joined(parts), joined(exchange.unpack(table.column("counts"), np.uint8), np.uint8)
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    total = np.add.reduceat(counts[order].astype(np.int64), firsts)
    ranks = np.empty(len(keys), np.uint8)
    ranks[order] = np.repeat(np.ceil(np.log2(total)).astype(np.uint8), np.diff(np.append(firsts, len(keys))))
    rows, start = [], 0
    for shard, part in zip(table.column("shard").to_pylist(), parts):
        rank = ranks[start : start + len(part)]
        start += len(part)
        if rank.any():
            rows.append({"shard": shard, "width": width, "keys": narrow(part[rank > 0], width), "ranks": rank[rank > 0].tobytes()})
    return pa.Table.from_pylist(rows, pa.schema([("shard", pa.int32()), ("width", pa.int32()), ("keys", pa.binary()), ("ranks", pa.binary())]))


def link_jaccard(
    documents: DataFrame, similarity: float = 0.75, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A document's set has its distinct shingles of ``words`` words, or all its
    words as one if it has fewer; without words, or with a NULL text, it is
    empty and linked with nothing. Two documents link when their sets share at
    least ``similarity`` of their union, which is found exactly. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links, for each input row. Ids are whole numbers; rows with a NULL id are
    left out, since nothing could refer to them.
    """
    percent = round(similarity * 10_000)
    documents = documents.where(F.col(id_col).isNotNull()).select(id_col, text_col)
    dealt, buckets = exchange.deal(documents, id_col, text_col)
    width = min(8, ceil(((buckets * exchange.SHARDS_PER_BUCKET * exchange.SHARD_BYTES).bit_length() + 8) / 8))
    spare = lambda size: size - -(-size * percent // 10_000)

    def sets(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row, owners and shingles of slices of documents, without repeats and in order."""
        data, offsets = buffers(exchange.field(table, text_col))
        for a, b in slices(offsets):
            part = data[offsets[a] : offsets[b]]
            starts, ends, text = word_spans(part, offsets[a : b + 1] - offsets[a])
            sums = prefix_hashes(word_hashes(part, starts, ends, LOWERED_CODES))
            bounds = np.searchsorted(text, np.arange(b - a + 1))
            at = np.arange(max(0, len(text) - words + 1))
            at = at[text[at] == text[at + (words - 1)]]
            few = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < words))
            keys = np.append(span_hashes(sums, at, at + words), span_hashes(sums, bounds[few], bounds[few + 1]))
            owner = np.append(text[at], few)
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
            yield a, b, owner[new], keys[new]

    def counts(table: pa.Table) -> pa.Table:
        cut = np.uint64(64 - 8 * width)
        keys, found = np.unique(joined([keys >> cut for *_, keys in sets(table)]) << cut, return_counts=True)
        packed = exchange.packets(table.column("shard")[0].as_py(), buckets, keys, np.minimum(found, 255).astype(np.uint8))
        short = [narrow(np.frombuffer(x.as_buffer(), np.uint64), width) for x in packed.column("keys")]
        return pa.table({
            "bucket": packed.column("bucket"), "shard": packed.column("shard"),
            "width": pa.array([width] * len(packed), pa.int32()),
            "keys": pa.array(short, pa.binary()), "counts": packed.column("owners"),
        })

    def describe(table: pa.Table, told: pa.Table) -> pa.Table:
        """Each document's set size and signature; the set itself where it can have a partner."""
        known = joined([widen(x.as_buffer(), width) for x in told.column("keys")])
        ranks = joined(exchange.unpack(told.column("ranks"), np.uint8), np.uint8)
        order = np.argsort(known, kind="stable")
        known, ranks = known[order], ranks[order]
        cut = np.uint64(64 - 8 * width)
        ids = exchange.field(table, id_col).cast(pa.int64()).to_pylist()
        rows, seen = [], set()
        for a, b, owner, keys in sets(table):
            at, there = positions(known, keys >> cut << cut)
            rank = np.where(there, ranks[at], 0) if len(known) else np.zeros(len(keys), np.uint8)
            bounds = np.searchsorted(owner, np.arange(b - a + 1))
            common = np.append(0, np.cumsum(there))
            sums = np.append(np.uint64(0), np.cumsum(mix(keys), dtype=np.uint64))
            signatures = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64).tolist()
            for i, (lo, hi) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                size = hi - lo
                signature = signatures[i]
                linkable = size > 0 and common[hi] - common[lo] >= size - spare(size)
                row = {"doc_id": ids[a + i], "n_shingles": size, "signature": signature, "linkable": bool(linkable)}
                if linkable and (signature, size) not in seen:
                    seen.add((signature, size))
                    own, own_rank = keys[lo:hi], rank[lo:hi]
                    rare = np.lexsort((own, own_rank))[: spare(size) + 2]
                    row |= {"shingles": own.tobytes(), "rare": own[rare].tobytes(), "scan": int((1 << own_rank[rare].astype(np.int64)).sum())}
                rows.append(row)
        kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
        return pa.Table.from_pylist(rows, pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in SETS.split(", ")]))

    shards = dealt.groupBy("shard")
    told = shards.applyInArrow(counts, COUNTS).groupBy("bucket").applyInArrow(count_documents, COMMON)
    described = cut_lineage(shards.cogroup(told.groupBy("shard")).applyInArrow(describe, SETS))
    # Equal sets are one vertex, named by their smallest document.
    named = described.where("linkable").groupBy("signature", "n_shingles").agg(F.min("doc_id").alias("vertex"))
    distinct = (
        described.where("shingles is not null").groupBy("signature", "n_shingles")
        .agg(F.min_by(F.struct("shingles", "rare", "scan"), "doc_id").alias("x"))
        .join(named, ["signature", "n_shingles"]).select("vertex", F.col("n_shingles").alias("size"), "x.*")
    )
    distinct = cut_lineage(distinct)
    links = connected_components(_compare(distinct, _meet(distinct, percent), percent))
    group = named.join(links, "vertex", "left").select("signature", "n_shingles", F.coalesce("component", "vertex").alias("component"))
    return (
        described.select("doc_id", "n_shingles", "signature")
        .join(group, ["signature", "n_shingles"], "left")
        .select(F.col("doc_id").alias(id_col), F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def _meet(sets: DataFrame, percent: int) -> DataFrame:
    """Clusters of sets that may link, as ``vertex`` and ``component``."""
    pairs = F.expr("(size - ceil(size * {0} / 10000) + 2) * (size - ceil(size * {0} / 10000) + 1) / 2".format(percent))
    cheap = sets.groupBy("size").agg(F.avg(pairs).alias("pairs"), F.avg("scan").alias("scan"))
    boundary = cheap.where("pairs > scan").agg(F.min("size")).first()[0] or 2**31 - 1

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for vertex, size, rare in zip(*(batch.column(k).to_pylist() for k in range(3))):
                rare = np.frombuffer(rare, np.uint64)
                if size * percent <= boundary * 10_000:
                    a, b = np.triu_indices(len(rare), 1)
                    found.append(mix(np.minimum(rare[a], rare[b])) + np.maximum(rare[a], rare[b]))
                if size >= boundary:
                    found.append(rare[:-1])
                owner.append(np.full(sum(map(len, found)) - sum(map(len, owner)), vertex))
            yield pa.record_batch({"key": joined(found).astype(np.int64), "vertex": joined(owner, np.int64)})

    postings = sets.select("vertex", "size", "rare").mapInArrow(keys, "key long, vertex long")
    first = postings.groupBy("key").agg(F.min("vertex").alias("b"), F.max("vertex").alias("most")).where("b < most")
    return connected_components(postings.withColumnRenamed("vertex", "a").join(first.select("key", "b"), "key").select("a", "b"))


def _compare(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of a cluster, enough to connect whatever is connected."""
    clusters = clusters.withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        sets.select("vertex", "shingles").join(clusters, "vertex").join(sizes, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("vertex"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "vertex", "shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("vertex").to_numpy()
        parts = exchange.unpack(table.column("shingles"))
        sizes = np.array([len(x) for x in parts])
        keys, column, df = np.unique(joined(parts), return_inverse=True, return_counts=True)
        use = np.flatnonzero(df > 1)
        place = np.full(len(keys), -1)
        place[use] = np.arange(len(use))
        row, column = np.repeat(np.arange(len(ids)), sizes), place[column]
        row, column = row[column >= 0], column[column >= 0]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        step = max(1, 8_000_000 // len(ids))
        for lo in range(0, len(use), step):
            a, b = np.searchsorted(column, (lo, lo + step))
            lists = np.zeros((len(ids), min(step, len(use) - lo)), np.float32)
            lists[row[a:b], column[a:b] - lo] = 1
            shared += lists @ lists.T
        label, links = np.arange(len(ids)), []
        for i in range(len(ids)):
            union = sizes[i] + sizes[:i] - shared[i, :i]
            near = np.flatnonzero(shared[i, :i].astype(np.int64) * 10_000 >= percent * union.astype(np.int64))
            for other in np.unique(label[near]):
                links.append((ids[i], ids[other]))
                label[label == other] = label[i]
        return pa.table({"a": pa.array([int(x) for x, _ in links], pa.int64()), "b": pa.array([int(y) for _, y in links], pa.int64())})

    return placed.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")
