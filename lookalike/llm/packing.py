"""Packing of tokenised documents into training sequences of one length.

Harmonic packing: pieces are sorted into classes by how many of them a sequence
holds, and each class fills its own sequences with that fixed number of pieces.
Every task packs the documents it has, without any other. Cutting documents
into parts of the sequence's length, its half, quarter and so on makes the
classes of long pieces fill up exactly; only the short rests of documents leave
a few places of a sequence empty.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.llm.text import IS_SPACE, buffers, slices, word_hashes

#: Splits a text into the stretches that byte-level encoding merges within.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Leading bytes of white space beyond ASCII, and the second bytes that follow them.
WIDE_SPACES = {0xC2: (0x85, 0xA0), 0xE1: (0x9A,), 0xE2: (0x80, 0x81), 0xE3: (0x80,)}
#: Stretches whose ids a task remembers.
REMEMBERED = 600_000
#: Tokens below which the rest of a document isn't cut further.
SHORT = 64


class Encoder:
    """Byte-level BPE ids of whole texts; each distinct stretch between white space is encoded once."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in own]
        alphabet = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}
        special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
        ranks = {bytes(alphabet[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
        encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.encode, self.encode_whole = encoding.encode_ordinary, partial(encoding.encode, allowed_special="all")
        self.special = [token.encode() for token in special]
        self.known: dict[int, np.ndarray] = {}

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text's ids."""
        space = IS_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        edge = edge[:-1]
        before = np.append(False, space[:-1]) & ~edge
        word = ~space & before
        cut = edge | space & ~before
        cut[np.flatnonzero(word) - 1] = True
        cut |= word & np.append(False, data[:-1] != 32)
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, first, back = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known = {}
        words = []
        for key, a, b in zip(keys.tolist(), starts[first].tolist(), ends[first].tolist()):
            ids = self.known.get(key)
            if ids is None:
                ids = self.known[key] = np.array(self.encode(data[a:b].tobytes().decode()), np.uint32)
            words.append(ids)
        lengths = np.array([len(ids) for ids in words], np.int64)
        pool = np.concatenate(words) if words else np.zeros(0, np.uint32)
        sizes = lengths[back]
        total = np.append(0, np.cumsum(sizes))
        at = np.arange(total[-1]) + np.repeat((np.cumsum(lengths) - lengths)[back] - total[:-1], sizes)
        return pool[at], total[np.searchsorted(starts, offsets)]

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text."""
        data, offsets = buffers(column)
        for a, b in slices(offsets):
            part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            odd = (part >= 0x1C) & (part <= 0x1F)
            for lead, seconds in WIDE_SPACES.items():
                odd[:-1] |= (part[:-1] == lead) & np.isin(part[1:], seconds)
            for token in self.special:
                odd[[found.start() for found in re.finditer(re.escape(token), part.data)]] = True
            odd = np.append(0, np.cumsum(odd))[ends]
            ids, bounds = self.ids(part, ends)
            for i in range(b - a):
                if odd[i + 1] > odd[i]:
                    yield np.array(self.encode_whole(part[ends[i] : ends[i + 1]].tobytes().decode()), np.uint32)
                else:
                    yield ids[bounds[i] : bounds[i + 1]]


_encoders: dict[str, Encoder] = {}


def pack_documents(
    documents: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    A document is its text's ids, none for NULL, and ``end_id``. The vocabulary's
    special tokens are recognised in the text. Rows with equal ids are documents
    of their own. Returns one row
    per piece: the document's id, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, where pieces
    stand without gaps, and ``ids`` as little-endian 32-bit numbers. ``length``
    is a power of two. ``vocabulary`` is the path of a byte-level BPE file in
    JSON that every executor can read.
    """
    if length < SHORT or length & (length - 1):
        raise ValueError(f"length must be a power of two of at least {SHORT}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(vocabulary) or _encoders.setdefault(vocabulary, Encoder(vocabulary))
        sequence = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[tuple]] = {}
        rows: list[tuple] = []
        size = 0

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence, size
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence, offset))
                offset += len(piece[2]) // 4
            size += 4 * offset
            sequence += 1

        def place(piece: tuple, fits: int) -> None:
            queue = waiting.setdefault(fits, [])
            queue.append(piece)
            if len(queue) == fits:
                close(waiting.pop(fits))

        def halves(document: int | None, start: int, ids: bytes, total: int, least: int) -> tuple:
            """Place parts of the sequence's length, half, quarter and so on; what is left is shorter than ``least``."""
            part = length
            while part >= least:
                while len(ids) >= 4 * part:
                    place((document, start, ids[: 4 * part], total), length // part)
                    start, ids = start + part, ids[4 * part :]
                part //= 2
            return document, start, ids, total

        def flush() -> pa.RecordBatch:
            nonlocal size
            document, start, ids, total, sequences, offset = zip(*rows) if rows else [[]] * 6
            out = pa.record_batch({
                id_col: pa.array(document, kind), "start": pa.array(start, pa.int64()),
                "length": pa.array([len(x) // 4 for x in ids], pa.int64()), "doc_tokens": pa.array(total, pa.int64()),
                "sequence_id": pa.array(sequences, pa.int64()), "offset": pa.array(offset, pa.int64()), "ids": pa.array(ids, pa.binary()),
            })
            rows.clear()
            size = 0
            return out

        kind = pa.int64()
        for batch in batches:
            kind = batch.column(id_col).type
            for document, ids in zip(batch.column(id_col).to_pylist(), encoder.texts(batch.column(text_col))):
                whole = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                rest = halves(document, 0, whole, len(whole) // 4, SHORT)
                if rest[2]:
                    # Short rests have classes of their own, apart from exact parts of the same number.
                    fits = 4 * length // len(rest[2])
                    queue = waiting.setdefault(-fits, [])
                    queue.append(rest)
                    if len(queue) == fits:
                        close(waiting.pop(-fits))
                if size > 1 << 22:
                    yield flush()
        for fits in [k for k in waiting if k < 0]:
            for rest in waiting.pop(fits):
                halves(*rest, 1)
        for queue in waiting.values():
            # A power of two of equal parts needs no padding.
            while queue:
                count = 1 << (len(queue).bit_length() - 1)
                close(queue[:count])
                del queue[:count]
        yield flush()

    id_type = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return documents.select(id_col, F.col(text_col)).mapInArrow(pack, schema)
