"""Removal of lines that repeat an earlier stretch of three lines.

Every three consecutive lines are hashed as one window. The exchange of hashes
names the document that has a window first; each later occurrence is removed,
and overlapping windows merge into one removed stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from lookalike.llm import exchange
from lookalike.llm.text import IS_SPACE, buffers, joined, positions, prefix_hashes, slices, smallest, span_hashes, word_hashes


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every line; an empty text has one empty line."""
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets[1:], breaks, "right")
    every = np.arange(len(offsets) - 1)
    starts, owners = np.append(offsets[:-1], breaks + 1), np.append(every, text)
    order = np.lexsort((starts, owners))
    ends = np.append(breaks, offsets[1:])
    return starts[order], ends[np.lexsort((ends, np.append(text, every)))], owners[order]


def remove_repeated_lines(
    documents: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove later occurrences of every stretch of ``window`` consecutive lines.

    The first occurrence, in the document with the smallest id and there at
    the top, stays. Lines are compared exactly; a stretch without anything but
    white space counts as layout and stays. Stretches are judged on the input.
    Returns all rows with the remaining lines as the text, and the columns
    ``n_lines`` and ``n_removed``; input columns of these names are replaced. A
    NULL text has no lines and stays NULL; texts of fewer lines than ``window``
    stay as they are. Rows with equal ids don't count as earlier than each
    other, and a NULL id comes last.
    """
    documents = documents.drop("n_lines", "n_removed")
    dealt, buckets = exchange.deal(documents, id_col, text_col)

    def each(table: pa.Table) -> Iterator[tuple]:
        """Lines of slices of texts, and text, hash and place of their windows."""
        data, offsets = buffers(exchange.field(table, text_col))
        for a, b in slices(offsets):
            part = data[offsets[a] : offsets[b]]
            starts, ends, text = line_spans(part, offsets[a : b + 1] - offsets[a])
            lines = prefix_hashes(word_hashes(part, starts, ends))
            at = np.arange(max(0, len(text) - window + 1))
            solid = np.append(0, np.cumsum(~IS_SPACE[part]))
            last = at + (window - 1)
            at = at[(text[at] == text[last]) & (solid[ends[last]] > solid[starts[at]])]
            yield a, b, part, starts, ends, text, at, span_hashes(lines, at, at + window)

    def own(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = exchange.owners(table, id_col)
        found = [(keys, ids[a:b][text[at]]) for a, b, _, _, _, text, at, keys in each(table)]
        return smallest(joined([x for x, _ in found]), joined([x for _, x in found], np.int64))[:2]

    def keys(table: pa.Table) -> pa.Table:
        return exchange.packets(exchange.shard_of(table), buckets, *own(table))

    def rewrite(table: pa.Table, told: pa.Table) -> pa.Table:
        known, first = own(table)
        elsewhere, owner, _ = exchange.answers(told, 1)
        ids, counts, removed, changed = exchange.owners(table, id_col), [], [], {}
        for a, b, part, starts, ends, text, at, key in each(table):
            least = first[positions(known, key)[0]] if len(key) else ids[:0]
            place, there = positions(elsewhere, key)
            least = np.minimum(least, np.where(there, owner[place], exchange.NO_OWNER)) if len(elsewhere) else least
            order = np.lexsort((at, text[at], key))
            again = np.zeros(len(at), bool)
            again[order[1:]] = (key[order][1:] == key[order][:-1]) & (text[at][order][1:] == text[at][order][:-1])
            later = at[again | (least < ids[a:b][text[at]])]
            cover = np.zeros(len(text) + 1, np.int64)
            np.add.at(cover, later, 1)
            np.add.at(cover, later + window, -1)
            gone = np.cumsum(cover)[:-1] > 0
            counts.append(np.bincount(text, minlength=b - a))
            removed.append(np.bincount(text[gone], minlength=b - a))
            bounds = np.searchsorted(text, np.arange(b - a + 1))
            for i in np.flatnonzero(removed[-1]):
                kept = np.arange(bounds[i], bounds[i + 1])[~gone[bounds[i] : bounds[i + 1]]]
                changed[a + int(i)] = b"\n".join([part[s:e].tobytes() for s, e in zip(starts[kept], ends[kept])]).decode()
        texts = exchange.field(table, text_col)
        counted = joined(counts, np.int64) * texts.is_valid().to_numpy(zero_copy_only=False)
        return exchange.rebuilt(table, text_col, texts, changed, n_lines=counted, n_removed=joined(removed, np.int64))

    shards = dealt.groupBy("shard")
    told = shards.applyInArrow(keys, exchange.PACKETS).groupBy("bucket").applyInArrow(exchange.find_owners(1), exchange.REPLIES)
    schema = StructType([dealt.schema["document"], StructField("n_lines", LongType()), StructField("n_removed", LongType())])
    return shards.cogroup(told.groupBy("shard")).applyInArrow(rewrite, schema).select("document.*", "n_lines", "n_removed")
