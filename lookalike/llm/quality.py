"""Quality classifier on learned subword embeddings.

Words, neighbouring words and character groups are hashed into a table of
learned vectors. A document is the average of its vectors, and a softmax layer
turns it into the probability of each label. Numpy stochastic gradient descent
fits vectors and layer on a bounded sample; scoring is one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.llm.text import BYTE_CODES, buffers, mix, prefix_hashes, slices, span_hashes, word_spans

#: Characters, as bytes, of a group.
GROUP = 4


def features(column: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Text number and table row of every feature, by slices of texts.

    Each text also has one feature of its own kind, so that an empty one has a
    score. Two equal neighbouring words give the same feature, whatever the word.
    """
    data, offsets = buffers(column)
    cut = np.uint64(64 - buckets.bit_length() + 1)
    for a, b in slices(offsets):
        part, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        sums = prefix_hashes(BYTE_CODES[part])
        starts, stops, text = word_spans(part, ends)
        words = span_hashes(sums, starts, stops)
        pairs = mix((words[1:] ^ words[:-1]) + np.uint64(1))[text[1:] == text[:-1]]
        at = np.arange(max(0, len(part) - GROUP + 1))
        of = np.repeat(np.arange(b - a), np.diff(ends))
        same = of[: len(at)] == of[GROUP - 1 :][: len(at)]
        groups = span_hashes(sums, at, at + GROUP)[same]
        hashed = np.concatenate([words, pairs, groups, mix(np.full(b - a, 7, np.uint64))])
        owner = np.concatenate([text, text[1:][text[1:] == text[:-1]], of[: len(at)][same], np.arange(b - a)])
        yield a, b, owner, (hashed >> cut).astype(np.int64)


@dataclass
class QualityModel:
    """Log odds of label 1 per table row: what a vector adds to the softmax layer."""

    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """All rows with the probability of label 1, from 0 to 1, for any text, NULL and empty ones too."""
        weights, bias = self.weights, self.bias
        schema = documents.drop(score_col).schema.add(score_col, "double")
        kept = schema.names[:-1]

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [np.zeros(0)]
                for a, b, owner, row in features(batch.column(text_col), len(weights)):
                    mean = np.bincount(owner, weights[row], b - a) / np.bincount(owner, minlength=b - a)
                    found.append(1 / (1 + np.exp(-(mean + bias))))
                columns = [batch.column(name) for name in kept] + [pa.array(np.concatenate(found))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, score_col])

        return documents.mapInArrow(scores, schema)


def fit_quality(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample: int = 4000, buckets: int = 2**16, dimensions: int = 8, epochs: int = 8, rate: float = 2.0, seed: int = 1,
) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has one 0 or 1 per document; rows with a NULL id, a NULL label or
    no document are left out. Without any label every score is one half.
    """
    chosen = labels.select(id_col, F.col(label_col).cast("int").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col, "label").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shares = [], []
            for a, b, owner, row in features(batch.column("text"), buckets):
                keys, counts = np.unique(owner * buckets + row, return_counts=True)
                bounds = np.searchsorted(keys, np.arange(b - a + 1) * buckets)
                for lo, hi in zip(bounds, bounds[1:]):
                    rows.append((keys[lo:hi] % buckets).astype(np.int32).tobytes())
                    shares.append((counts[lo:hi] / counts[lo:hi].sum()).astype(np.float32).tobytes())
            yield pa.record_batch({"label": batch.column("label"), "id": batch.column("id"), "rows": pa.array(rows, pa.binary()), "shares": pa.array(shares, pa.binary())})

    known = documents.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("label", F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = known.mapInArrow(count, known.drop("text").schema.add("rows", "binary").add("shares", "binary")).collect()
    examples = sorted(((x.id, x.label, x.rows, x.shares) for x in examples))
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / dimensions, 1 / dimensions, (buckets, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * max(1, len(examples)), 0
    for _ in range(epochs):
        for i in draw.permutation(len(examples)):
            _, label, rows, shares = examples[i]
            rows, shares = np.frombuffer(rows, np.int32), np.frombuffer(shares, np.float32)
            document = shares @ vectors[rows]
            odds = np.exp((odds := document @ layer + bias) - odds.max())
            error = odds / odds.sum()
            error[label] -= 1
            now = rate * (1 - step / steps)
            step += 1
            change = now * (layer @ error)
            layer -= now * 0.1 * np.outer(document, error)
            bias -= now * 0.01 * error
            # An average dilutes each vector's share of the step, which this makes up for.
            vectors[rows] -= np.outer(shares * min(100.0, len(rows)), change)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))
