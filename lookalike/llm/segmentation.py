"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding.

A forward Viterbi pass gives the best score of every prefix. Going back from
the end, these scores are exact estimates of what is still to come, so an A*
search gives out segmentations in order of their score. Pieces never reach
across the start of a word, so the best segmentations of a text follow from
those of its words: the pass covers all distinct words of a slice at once, and
the search runs for the words where another choice costs least.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.llm.text import BYTE_CODES, buffers, positions, prefix_hashes, slices, span_hashes, word_hashes

#: How much worse than the worst piece a byte of an unknown character is.
BYTE_PENALTY = 10.0
#: Scores below this mark pieces that a model never forms by itself.
NEVER = -1e8
#: Bytes of a word up to which words are searched together.
WIDEST = 48
#: Bytes of results that a task gathers before it passes them on.
BATCH_BYTES = 1 << 22
LAST_BITS = np.uint64((1 << 20) - 1)
ENCODED = "rank int, score double, n_pieces long, ids binary"


def _processor(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


def spellings(model: str) -> list[bytes]:
    """The bytes that each id stands for; control pieces stand for none."""
    processor = _processor(model)

    def spelling(i: int) -> bytes:
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if processor.is_control(i) or processor.is_unknown(i) else piece.replace("▁", " ").encode()

    return [spelling(i) for i in range(processor.get_piece_size())]


class Pieces:
    """Pieces of a model as bytes, with a space in place of the model's word mark."""

    def __init__(self, model: str):
        self.scores: dict[bytes, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        processor = _processor(model)
        for i, content in enumerate(spellings(model)):
            if processor.is_byte(i):
                self.bytes[content[0]] = i
            elif content and b" " not in content.lstrip(b" "):
                self.scores[content] = (i, processor.get_score(i))
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes, so not every text could be encoded")
        #: Finds all pieces within a word, in order of their ends.
        self.matcher = ahocorasick.Automaton()
        for content, (i, score) in self.scores.items():
            text = content.decode()
            self.matcher.add_word(text, (len(text), score, (i,)))
        self.matcher.make_automaton()
        self.characters = {text for text in self.matcher.keys() if len(text) == 1}
        self.unknown = min((score for _, score in self.scores.values() if score > NEVER), default=0.0) - BYTE_PENALTY
        # The same pieces by hash; a one-byte character that the model lacks counts as a piece too.
        table = {bytes([x]): (self.bytes[x], self.unknown) for x in range(128)} | self.scores
        text = np.frombuffer(b"".join(table), np.uint8)
        ends = np.cumsum([len(content) for content in table])
        hashes = span_hashes(prefix_hashes(BYTE_CODES[text]), np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids, self.weights = (np.array(column)[order] for column in zip(*table.values()))
        self.longest = min(WIDEST, max(len(content) for content in table))
        #: Whether any piece has these last bits of a hash, which settles most lookups.
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.hashes & LAST_BITS] = True

    def segment(self, word: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations with their scores, best first; ties in a fixed order."""
        text = word.decode("utf-8", "surrogateescape")
        matches = self.matcher.iter(text)
        lacking = set(text) - self.characters
        if lacking:
            spelled = {c: c.encode("utf-8", "surrogateescape") for c in lacking}
            bytewise = [(i, (1, self.unknown * len(spelled[c]), tuple(self.bytes[x] for x in spelled[c]))) for i, c in enumerate(text) if c in lacking]
            matches = sorted([*matches, *bytewise], key=itemgetter(0))
        #: Best score up to each place, and the pieces that end there: their length, score and ids.
        best = [0.0] + [-np.inf] * len(text)
        into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in best]
        for last, piece in matches:
            b = last + 1
            into[b].append(piece)
            score = best[b - piece[0]] + piece[1]
            if score > best[b]:
                best[b] = score
        heap, results, count = [(-best[-1], 0, len(text), 0.0, ())], [], 0
        while heap and len(results) < n:
            estimate, _, at, behind, tail = heapq.heappop(heap)
            # The best way on keeps the estimate, so it would come out next: follow it, and queue only the others.
            while at:
                ways = into[at]
                way = ways[0]
                if len(ways) > 1:
                    totals = [best[at - size] + score for size, score, _ in ways]
                    chosen = totals.index(max(totals))
                    way = ways[chosen]
                    for i, (size, score, ids) in enumerate(ways):
                        if i != chosen:
                            count += 1
                            heapq.heappush(heap, (-(totals[i] + behind), count, at - size, score + behind, (ids, tail)))
                at -= way[0]
                behind += way[1]
                tail = (way[2], tail)
            found = []
            while tail:
                found += tail[0]
                tail = tail[1]
            results.append((-estimate, tuple(found)))
        return results

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes belong to pieces, and to which."""
        where = np.flatnonzero(self.likely[hashes & LAST_BITS])
        at, known = positions(self.hashes, hashes[where])
        return where[known], at[known]

    def best(self, part: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best segmentation of many words at once.

        Gives each word's score, what its second best loses against it, and how
        many ids it has, followed by the ids of all words.
        """
        sums, widths = prefix_hashes(BYTE_CODES[part]), stops - starts
        # Words that are very long or hold a longer character that the model lacks are searched one by one.
        leads = np.flatnonzero(part >= 0xC0)
        chars = leads + 2 + (part[leads] >= 0xE0) + (part[leads] >= 0xF0)
        fits = chars <= len(part)
        lacking = np.zeros(len(part) + 1, np.int64)
        lacking[leads + 1] = 1
        lacking[leads[fits][self._find(span_hashes(sums, leads[fits], chars[fits]))[0]] + 1] = 0
        lacking = np.cumsum(lacking)
        alone = (widths > WIDEST) | (lacking[stops] > lacking[starts])
        order = np.flatnonzero(~alone)
        order = order[np.argsort(-widths[order], kind="stable")]
        begin, width = starts[order], widths[order]
        widest = int(width[0]) if len(width) else 0
        first = np.full((widest + 1, len(order)), -np.inf)
        first[0] = 0
        second, piece, back = np.full_like(first, -np.inf), np.zeros(first.shape, np.int32), np.zeros(first.shape, np.uint8)
        for end in range(1, widest + 1):
            reach = begin[: np.searchsorted(-width, -end, "right")] + end
            for size in range(1, min(end, self.longest) + 1):
                i, at = self._find(span_hashes(sums, reach - size, reach))
                score, other = first[end - size, i] + self.weights[at], second[end - size, i] + self.weights[at]
                so_far = first[end, i]
                second[end, i] = np.maximum(np.maximum(second[end, i], other), np.minimum(so_far, score))
                better = score > so_far
                i, at = i[better], at[better]
                first[end, i], piece[end, i], back[end, i] = score[better], self.ids[at], size
        top, loss, sizes = np.zeros(len(starts)), np.full(len(starts), np.inf), np.zeros(len(starts), np.int64)
        every = np.arange(len(order))
        top[order] = first[width, every]
        loss[order] = top[order] - second[width, every]
        at, steps = width.copy(), []
        while len(every):
            steps.append((order[every], piece[at[every], every]))
            sizes[order[every]] += 1
            at[every] -= back[at[every], every]
            every = every[at[every] > 0]
        single = {}
        for i in np.flatnonzero(alone).tolist():
            found = self.segment(part[starts[i] : stops[i]].tobytes(), 2)
            top[i], single[i], sizes[i] = *found[0], len(found[0][1])
            if len(found) > 1:
                loss[i] = top[i] - found[1][0]
        ends = np.cumsum(sizes)
        ids = np.zeros(int(sizes.sum()), np.uint32)
        for k, (words, chosen) in enumerate(steps, 1):
            ids[ends[words] - k] = chosen
        for i, chosen in single.items():
            ids[ends[i] - sizes[i] : ends[i]] = chosen
        return top, loss, sizes, ids

    def texts(self, column: pa.Array, n: int) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The ``n`` best segmentations of each text."""
        data, offsets = buffers(column)
        for a, b in slices(offsets):
            part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            # The model wants a space before the first word; an empty text stays empty.
            full = np.diff(ends) > 0
            part = np.insert(part, ends[:-1][full], 32)
            ends = ends + np.append(0, np.cumsum(full))
            space, edge = part == 32, np.zeros(len(part) + 1, bool)
            edge[ends] = True
            starts = np.flatnonzero(edge[:-1] | space & ~np.append(False, space[:-1]))
            stops = np.append(starts[1:], len(part))[: len(starts)]
            _, first, back = np.unique(word_hashes(part, starts, stops), return_index=True, return_inverse=True)
            top, loss, sizes, pool = self.best(part, starts[first], stops[first])
            top, loss = top[back], loss[back]
            total = np.append(0, np.cumsum(sizes[back]))
            ids = pool[np.arange(total[-1]) + np.repeat((np.cumsum(sizes) - sizes)[back] - total[:-1], sizes[back])]
            bounds = np.searchsorted(starts, ends)
            for lo, hi in zip(bounds.tolist(), bounds[1:].tolist()):
                own, score, results = ids[total[lo] : total[hi]], float(top[lo:hi].sum()), []
                # The next best segmentations differ from the best in the words where that costs least.
                where = np.argpartition(loss[lo:hi], n - 2)[: n - 1] if hi - lo >= n > 1 else np.arange(hi - lo if n > 1 else 0)
                where = lo + np.sort(where[np.isfinite(loss[lo:hi][where])])
                words = {i: self.segment(part[starts[i] : stops[i]].tobytes(), n) for i in where.tolist()}
                for cost, chosen in self._choices(words, n):
                    parts, at = [], 0
                    for i, ids_of_word in chosen:
                        parts += [own[at : total[i] - total[lo]], np.array(ids_of_word, np.uint32)]
                        at = total[i + 1] - total[lo]
                    results.append((score - cost, np.concatenate([*parts, own[at:]])))
                yield results

    @staticmethod
    def _choices(words: dict[int, list[tuple[float, tuple[int, ...]]]], n: int) -> list[tuple[float, tuple[tuple[int, tuple[int, ...]], ...]]]:
        """The ``n`` cheapest ways to choose one segmentation for each of the words, and what they cost."""
        choices: list[tuple[float, tuple[tuple[int, tuple[int, ...]], ...]]] = [(0.0, ())]
        for i, found in words.items():
            more = [(cost + found[0][0] - score, (*chosen, (i, ids))) for cost, chosen in choices for score, ids in found]
            choices = heapq.nsmallest(n, more, key=itemgetter(0))
        return choices


_models: dict[str, Pieces] = {}


def _pieces(model: str) -> Pieces:
    return _models.get(model) or _models.setdefault(model, Pieces(model))


def encode_pieces(documents: DataFrame, model: str, n: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``n`` best segmentations of each text: id, ``rank`` from 1, ``score``, ``n_pieces`` and ``ids``.

    ``ids`` are little-endian 32-bit numbers. The score is the sum of the
    pieces' scores in the model. Texts are taken as they are, without any
    normalisation, so decoding gives back every byte; characters that the model
    lacks become pieces of single bytes. A NULL or empty text has one
    segmentation without pieces. ``model`` is a path that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            size = 0

            def flush() -> pa.RecordBatch:
                own, rank, score, ids = zip(*rows) if rows else [[]] * 4
                return pa.record_batch({
                    id_col: batch.column(id_col).take(pa.array(own, pa.int64())), "rank": pa.array(rank, pa.int32()),
                    "score": pa.array(score, pa.float64()), "n_pieces": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary()),
                })

            for i, found in enumerate(_pieces(model).texts(batch.column(text_col), n)):
                for rank, (score, ids) in enumerate(found, 1):
                    rows.append((i, rank, score, ids.astype("<u4").tobytes()))
                    size += 4 * len(ids)
                if size > BATCH_BYTES:
                    yield flush()
                    rows, size = [], 0
            yield flush()

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, F.col(text_col)).mapInArrow(encode, f"`{id_col}` {kind}, {ENCODED}")


def decode_pieces(encoded: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Exchange the column of ids for the text that they spell; NULL ids give a NULL text."""
    kept = [name for name in encoded.columns if name not in (ids_col, text_col)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spellings(model)
        sizes = np.array([len(x) for x in spelled], np.int64)
        pool, begins = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(sizes) - sizes

        def rows(batch: pa.RecordBatch, first: int, texts: list[str | None]) -> pa.RecordBatch:
            part = batch.slice(first, len(texts))
            return pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), pa.array(texts, pa.string())], names=[*kept, text_col])

        for batch in batches:
            first, texts, held = 0, [], 0
            for value in batch.column(ids_col):
                ids = np.frombuffer(value.as_buffer(), "<u4") if value.is_valid else np.zeros(0, np.uint32)
                long = sizes[ids]
                at = np.arange(long.sum()) + np.repeat(begins[ids] - (np.cumsum(long) - long), long)
                texts.append(pool[at][1:].tobytes().decode() if value.is_valid else None)
                held += len(at)
                if held > BATCH_BYTES:
                    yield rows(batch, first, texts)
                    first, texts, held = first + len(texts), [], 0
            yield rows(batch, first, texts)

    return encoded.mapInArrow(decode, encoded.select(kept).schema.add(text_col, "string"))
