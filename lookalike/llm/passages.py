"""Removal of word passages that an earlier document already has.

Each run of ``window`` consecutive words is an edge of a De Bruijn graph, from
its first to its last ``window - 1`` words. Edges between two synchronisation
points of a text (the smallest word-group hash within a window, so equal texts
choose equal points) form a path without branches in that text. Such paths are
compacted to one entry each, and joins of the entries across documents tell
which paths are shared, who has them first, and where several paths part. Only
there, single edges are compared. Finally each document's own coordinates give
the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lookalike.llm import exchange
from lookalike.llm.text import (
    buffers, joined, positions, slices, smallest, word_hashes, word_spans,
)
from lookalike.llm.windows import Runs, find_runs

#: Words whose hash marks a synchronisation point.
GROUP = 3
PATHS, EDGES = 1, 2


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each word in a ``window``-word passage that also starts in a document with a smaller id.

    Words are runs of anything but ASCII white space, taken as they are.
    Passages are judged on the input, never on what is left of it. Returns all
    rows with the remaining words, joined by one space, as the text, and the
    columns ``n_words`` and ``n_removed``; input columns of these names are
    replaced. A NULL text has no words and stays NULL; a text from which
    nothing is removed stays as it is. Rows with equal ids don't count as
    earlier than each other, and a NULL id comes last.
    """
    documents = documents.drop("n_words", "n_removed")
    dealt, buckets = exchange.deal(documents, id_col, text_col)

    def each(table: pa.Table, shared: np.ndarray | None = None) -> Iterator[tuple[int, int, tuple, Runs]]:
        data, offsets = buffers(exchange.field(table, text_col))
        for a, b in slices(offsets):
            part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            starts, stops, text = word_spans(part, ends)
            runs = find_runs(word_hashes(part, starts, stops), text, window, GROUP)
            if shared is not None:
                runs = runs.where(positions(shared, runs.anchor)[1])
            yield a, b, (part, starts, stops, text), runs

    def own_paths(table: pa.Table, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Paths of a shard at shared points, their points and first owners."""
        ids = exchange.owners(table, id_col)
        found = [(runs.anchor, runs.paths(window), ids[a:b][runs.text]) for a, b, _, runs in each(table, shared)]
        anchors, keys, docs = joined([x[0] for x in found]), joined([x[1] for x in found]), joined([x[2] for x in found], np.int64)
        order = np.lexsort((docs, keys, anchors))
        anchors, keys, docs = anchors[order], keys[order], docs[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (anchors[1:] != anchors[:-1])
        return anchors[new], keys[new], docs[new]

    def own_edges(table: pa.Table, shared: np.ndarray, forked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Single windows of a shard where paths part, with their first owners."""
        ids, keys, docs = exchange.owners(table, id_col), [], []
        for a, b, _, runs in each(table, shared):
            runs = runs.where(positions(forked, runs.paths(window))[1])
            _, run, key = runs.edges(window)
            keys.append(key)
            docs.append(ids[a:b][runs.text[run]])
        return smallest(joined(keys), joined(docs, np.int64))[:2]

    def points(table: pa.Table) -> pa.Table:
        ids = exchange.owners(table, id_col)
        found = [(runs.anchor, ids[a:b][runs.text]) for a, b, _, runs in each(table)]
        keys, least, most = smallest(joined([x[0] for x in found]), joined([x[1] for x in found], np.int64))
        return exchange.packets(exchange.shard_of(table), buckets, keys, least != most)

    def paths(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return exchange.packets(0, buckets, *exchange.NOTHING)
        anchors, keys, docs = own_paths(table, exchange.answers(told, 0)[0])
        return exchange.packets(exchange.shard_of(table), buckets, anchors, docs, keys)

    def edges(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return exchange.packets(0, buckets, *exchange.NOTHING)
        known, _, forks = exchange.answers(told, PATHS)
        keys, docs = own_edges(table, exchange.answers(told, 0)[0], known[forks])
        return exchange.packets(exchange.shard_of(table), buckets, keys, docs)

    def rewrite(table: pa.Table, told: pa.Table) -> pa.Table:
        shared = exchange.answers(told, 0)[0]
        known, owner, forks = exchange.answers(told, PATHS)
        _, own_keys, own_docs = own_paths(table, shared)
        own_keys, own_docs, _ = smallest(own_keys, own_docs)
        edge_keys, edge_docs = own_edges(table, shared, known[forks])
        elsewhere, edge_owner, _ = exchange.answers(told, EDGES)
        ids, texts, counts, removed = exchange.owners(table, id_col), exchange.field(table, text_col), [], []
        changed: dict[int, str] = {}
        for a, b, (part, starts, stops, text), runs in each(table, shared):
            cover = np.zeros(len(starts) + 1, np.int64)
            keys, docs = runs.paths(window), ids[a:b][runs.text]
            at, there = positions(known, keys)
            fork = there & forks[at] if len(known) else there
            first = own_docs[positions(own_keys, keys)[0]] if len(own_keys) else docs
            first = np.minimum(first, np.where(there, owner[at], exchange.NO_OWNER)) if len(known) else first
            whole = ~fork & (first < docs)
            np.add.at(cover, runs.first[whole], 1)
            np.add.at(cover, runs.last[whole] + (window - 1), -1)
            parted = runs.where(fork)
            start, run, key = parted.edges(window)
            if len(key):
                first = edge_docs[positions(edge_keys, key)[0]]
                at, there = positions(elsewhere, key)
                first = np.minimum(first, np.where(there, edge_owner[at], exchange.NO_OWNER)) if len(elsewhere) else first
                start = start[first < ids[a:b][parted.text[run]]]
                np.add.at(cover, start, 1)
                np.add.at(cover, start + window, -1)
            gone = np.cumsum(cover)[:-1] > 0
            counts.append(np.bincount(text, minlength=b - a))
            removed.append(np.bincount(text[gone], minlength=b - a))
            bounds = np.searchsorted(text, np.arange(b - a + 1))
            for i in np.flatnonzero(removed[-1]):
                words = np.arange(bounds[i], bounds[i + 1])[~gone[bounds[i] : bounds[i + 1]]]
                raw = part.data
                changed[a + int(i)] = b" ".join([raw[s:e] for s, e in zip(starts[words].tolist(), stops[words].tolist())]).decode()
        return exchange.rebuilt(table, text_col, texts, changed, n_words=joined(counts, np.int64), n_removed=joined(removed, np.int64))

    shards = dealt.groupBy("shard")
    ask = lambda rows, answer: rows.groupBy("bucket").applyInArrow(answer, exchange.REPLIES)
    told = ask(shards.applyInArrow(points, exchange.PACKETS), exchange.find_shared)
    with_told = lambda told: shards.cogroup(told.groupBy("shard"))
    told = told.union(ask(with_told(told).applyInArrow(paths, exchange.PACKETS), exchange.find_owners(PATHS)))
    told = told.union(ask(with_told(told).applyInArrow(edges, exchange.PACKETS), exchange.find_owners(EDGES)))
    schema = StructType([dealt.schema["document"], StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return with_told(told).applyInArrow(rewrite, schema).select("document.*", "n_words", "n_removed")
