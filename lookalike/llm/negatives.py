"""Mining hard negatives: items of other labels that resemble an anchor nearly as much as its own kind.

Vectors are laid along a Hilbert curve and written as Parquet blocks of
neighbours, each with its smallest and largest value per dimension. For an
anchor, interval arithmetic turns these zone maps into bounds on its scores
with a whole block, which tell the blocks that can hold anything in the range
of scores the anchor asks for. A first look at the anchor's own neighbourhood
narrows that range, then every other shelf of blocks is read only for the
anchors whose range it can reach. Bounds never exclude a result, so the mined
items are exactly those that a full comparison gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.sources.tables import job_dir

#: Vectors of one block, the unit that zone maps describe.
BLOCK_ROWS = 2048
#: Vectors of a shelf, the blocks that one task reads: a 64th of all, within these limits.
SHELF_ROWS = (4096, 262144)
#: Anchors that meet a shelf in one task, and those compared with a block at once.
ANCHORS_PER_TASK, ANCHORS_AT_ONCE = 100_000, 256
#: Zone maps of shelves that every task gets; with more shelves, neighbours share one.
ZONES = 4096
#: The curve runs through so many leading dimensions, in steps of so many bits.
CURVE_DIMS, CURVE_BITS = 20, 3
#: Largest scaled component, so that scores stay exact.
LIMIT = 1 << 20
NONE = np.int64(-(1 << 62))
BLOCKS = "shelf int, ids binary, labels binary, asked binary, vectors binary, lows binary, highs binary"
ASKS = "shelf int, anchor bigint, label bigint, vector binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of points with coordinates of ``bits`` bits.

    The curve's orientation in each cell is undone bit by bit, from the coarsest
    on, after which the coordinates' Gray code gives the place.
    """
    x = points.astype(np.int64).T.copy()
    for step in (1 << b for b in range(bits - 1, 0, -1)):
        for row in x:
            high = (row & step) != 0
            swapped = np.where(high, 0, (x[0] ^ row) & (step - 1))
            x[0] ^= np.where(high, step - 1, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for step in (1 << b for b in range(bits - 1, 0, -1)):
        turned ^= np.where(x[-1] & step, step - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally long lists as a matrix."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in parts] or [np.zeros(0)]).reshape(-1, width)


def _keyed(dim: int, largest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead = _matrix(batch.column("vector"), dim)[:, :CURVE_DIMS]
            cells = (lead + largest) * (1 << CURVE_BITS) // (2 * largest + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, CURVE_BITS))], [*batch.schema.names, "place"])

    return keyed


def _packed(dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of a shelf's rows, which come in the order of the curve."""

    def block(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("id")
        vectors = _matrix(table.column("vector"), dim).astype(np.int32)
        cells = [table.column(c).to_numpy().tobytes() for c in ("id", "label", "asked")]
        cells += [vectors.tobytes(), vectors.min(0).tobytes(), vectors.max(0).tobytes()]
        names = ["shelf", "ids", "labels", "asked", "vectors", "lows", "highs"]
        return pa.RecordBatch.from_arrays([table.column("shelf")[:1].combine_chunks(), *[pa.array([c], pa.binary()) for c in cells]], names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[pa.RecordBatch] = []
        for batch in batches:
            left.append(batch)
            while sum(map(len, left)) >= BLOCK_ROWS:
                table = pa.Table.from_batches(left)
                yield block(table[:BLOCK_ROWS])
                left = table[BLOCK_ROWS:].to_batches()
        if sum(map(len, left)):
            yield block(pa.Table.from_batches(left))

    return packed


def _asks(dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The anchors that stand in blocks, each with the shelf that it is from."""

    def asks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.flatnonzero(np.frombuffer(row["asked"], bool))
                vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, dim)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at), row["shelf"], np.int32)),
                    pa.array(np.frombuffer(row["ids"], np.int64)[at]),
                    pa.array(np.frombuffer(row["labels"], np.int64)[at]),
                    pa.array([vectors[i].tobytes() for i in at], pa.binary()),
                ], ["shelf", "anchor", "label", "vector"])

    return asks


def _bounds(vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest score that vectors can have with anything between ``lows`` and ``highs``."""
    up, down = np.maximum(vectors, 0.0), np.minimum(vectors, 0.0)
    return up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T


def _ranges(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The asked score ranges, one column per window; missing ones hold nothing."""
    lows, highs = rows.column("low").to_pylist(), rows.column("high").to_pylist()
    low = np.ones((len(lows), max(map(len, lows), default=0)), np.int64)
    high = np.zeros_like(low)
    for i, (a, b) in enumerate(zip(lows, highs)):
        low[i, : len(a)], high[i, : len(b)] = a, b
    return low, high


def _vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.int32).reshape(-1, dim).astype(np.float64)


def _reaching(zones: list[tuple[range, bytes, bytes]], dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each anchor once per shelf in which a score of its ranges is possible."""
    lows = np.array([np.frombuffer(zone[1], np.int32) for zone in zones], np.float64)
    highs = np.array([np.frombuffer(zone[2], np.int32) for zone in zones], np.float64)

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ANCHORS_AT_ONCE):
                batch = whole.slice(start, ANCHORS_AT_ONCE)
                least, most = _bounds(_vectors(batch, dim), lows, highs)
                low, high = _ranges(batch)
                possible = np.zeros(least.shape, bool)
                for w in range(low.shape[1]):
                    possible |= (low[:, w, None] <= high[:, w, None]) & (most >= low[:, w, None]) & (least <= high[:, w, None])
                for z, (shelves, _, _) in enumerate(zones):
                    rows = batch.take(pa.array(np.flatnonzero(possible[:, z])))
                    for shelf in shelves if len(rows) else ():
                        yield rows.set_column(0, "shelf", pa.array(np.full(len(rows), shelf, np.int32)))

    return reaching


def _best(same: bool, k: int, dim: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` highest scores per anchor and range among the rows of a shelf with the same or another label."""

    def compare(blocks: list[dict], asks: pa.Table) -> list[np.ndarray]:
        anchors, labels = asks.column("anchor").to_numpy(), asks.column("label").to_numpy()
        vectors, (low, high) = _vectors(asks, dim), _ranges(asks)
        scores = np.full((*low.shape, k), NONE)
        ids = np.zeros_like(scores)
        for block in blocks:
            least, most = _bounds(vectors, *(np.frombuffer(block[c], np.int32).astype(np.float64)[None] for c in ("lows", "highs")))
            rows = np.flatnonzero(((low <= high) & (most >= low) & (least <= high)).any(1))
            if not len(rows):
                continue
            known, kinds = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
            score = (vectors[rows] @ np.frombuffer(block["vectors"], np.int32).reshape(-1, dim).T.astype(np.float64)).astype(np.int64)
            fits = ((kinds == labels[rows, None]) == same) & (known != anchors[rows, None])
            # Rows of a block are in the order of their ids, so one number orders by score and id.
            ranked = score * BLOCK_ROWS + np.arange(BLOCK_ROWS - 1, BLOCK_ROWS - 1 - len(known), -1)
            for w in range(low.shape[1]):
                inside = np.where(fits & (score >= low[rows, w, None]) & (score <= high[rows, w, None]), ranked, NONE)
                inside = np.partition(inside, len(known) - k, axis=1)[:, -k:] if len(known) > k else inside
                there = inside != NONE
                found = np.where(there, inside // BLOCK_ROWS, NONE)
                names = np.where(there, known[(BLOCK_ROWS - 1 - inside % BLOCK_ROWS) * there], 0)
                found, names = np.hstack([scores[rows, w], found]), np.hstack([ids[rows, w], names])
                order = np.lexsort((names, -found), axis=1)[:, :k]
                scores[rows, w], ids[rows, w] = np.take_along_axis(found, order, 1), np.take_along_axis(names, order, 1)
                low[rows, w] = np.maximum(low[rows, w], scores[rows, w, -1])
        at, window, _ = np.nonzero(scores != NONE)
        return [anchors[at], window, ids[scores != NONE], scores[scores != NONE]]

    def best(shelf: pa.Table, asks: pa.Table) -> pa.Table:
        blocks = shelf.to_pylist() if len(asks) else []
        parts = [compare(blocks, asks.slice(i, ANCHORS_AT_ONCE)) for i in range(0, len(asks), ANCHORS_AT_ONCE)]
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["anchor", "window", "id", "score"], [pa.array(c.astype(np.int64)) for c in columns])))

    return best


def _search(blocks: DataFrame, zones: list, dim: int, asks: DataFrame, tasks: int, same: bool, k: int) -> DataFrame:
    """``(anchor, window, id, score, rank)``: the ``k`` highest scores within each of an anchor's ranges."""
    part = F.pmod(F.xxhash64("anchor"), F.lit(tasks)).cast("int")
    shelves = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).groupBy("shelf", "part")
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")

    def ranked(asks: DataFrame) -> DataFrame:
        met = shelves.cogroup(asks.withColumn("part", part).groupBy("shelf", "part"))
        found = met.applyInArrow(_best(same, k, dim), "anchor bigint, window bigint, id bigint, score bigint")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # What an anchor's own shelf gives is the least that others have to offer.
    near = ranked(asks).where(F.col("rank") == k).groupBy("anchor")
    near = near.agg(F.map_from_entries(F.collect_list(F.struct(F.col("window").cast("int"), "score"))).alias("least"))
    raised = F.transform("low", lambda low, w: F.greatest(low, F.coalesce(F.try_element_at("least", w), low)))
    asks = asks.join(near, "anchor", "left").select("shelf", "anchor", "label", "vector", F.when(F.col("least").isNull(), F.col("low")).otherwise(raised).alias("low"), "high")
    return ranked(asks.mapInArrow(_reaching(zones, dim), asks.schema))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest items of the same label, the nearest items of other labels that are clearly farther.

    Components are rounded down to whole numbers after multiplying by
    ``scale``; a score is the inner product of two such vectors. An anchor's
    positives are the ``positives`` other items of its label with the highest
    scores. Its negatives for a positive are the ``negatives`` items of other
    labels with the highest scores from ``low`` to ``high`` percent of the
    positive's score. Ties go to the smaller id. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Ids and labels are whole numbers. Rows with a NULL id, label or vector, or a
    NULL, non-finite or very large component (scaled, over a million) take no
    part, nor do vectors of another length than the longest. Of rows with equal
    ids, only the one with the smallest label and vector counts. An anchor
    without positives, or without anything in range, has no rows.
    """
    spark, vector = vectors.sparkSession, F.col(vector_col)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LIMIT, F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable & (F.size(vector) > 0))
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.struct(
        F.col(label_col).cast("bigint").alias("label"), scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).cast("tinyint").alias("asked")
    ).alias("row"))
    largest = F.greatest(F.abs(F.array_max("row.vector")), F.abs(F.array_min("row.vector")))
    known = rows.agg(F.max(F.size("row.vector")).alias("dim"), F.max(largest).alias("largest"), F.count("*").alias("n"), F.sum("row.asked").alias("asked")).first()
    dim, tasks = known["dim"] or 1, (known["asked"] or 0) // ANCHORS_PER_TASK + 1
    shelves = -(-known["n"] // min(max(known["n"] // 64, SHELF_ROWS[0]), SHELF_ROWS[1])) or 1

    rows = rows.where(F.size("row.vector") == dim).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    laid = rows.mapInArrow(_keyed(dim, known["largest"] or 1), "id bigint, label bigint, vector array<bigint>, asked tinyint, place bigint")
    # Equal vectors have one place, so their ids part them.
    laid = laid.repartitionByRange(shelves, "place", F.xxhash64("id")).sortWithinPartitions("place", "id")
    path = job_dir(spark, "vector_blocks", uuid4().hex)
    laid.withColumn("shelf", F.spark_partition_id()).mapInArrow(_packed(dim), BLOCKS).write.parquet(path)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    zones = _zones(blocks)

    asks = blocks.mapInArrow(_asks(dim), ASKS)
    everything = asks.withColumns({"low": F.array(F.lit(int(NONE))), "high": F.array(F.lit(-int(NONE)))})
    own = _search(blocks, zones, dim, everything, tasks, True, positives)
    own = own.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    own_path = f"{path}-positives"
    own.write.parquet(own_path)
    own = spark.read.schema(own.schema).parquet(own_path)

    down = lambda x: F.expr(f"({x} - pmod({x}, 100)) DIV 100")  # rounds towards minus infinity
    ranges = own.select("anchor", F.struct("place", down(f"({low} * positive_score + 99)").alias("low"), down(f"({high} * positive_score)").alias("high")).alias("range"))
    ranges = ranges.groupBy("anchor").agg(F.sort_array(F.collect_list("range")).alias("ranges")).select("anchor", F.col("ranges.low").alias("low"), F.col("ranges.high").alias("high"))
    others = _search(blocks, zones, dim, asks.join(ranges, "anchor").select("shelf", "anchor", "label", "vector", "low", "high"), tasks, False, negatives)
    others = others.withColumn("place", (F.col("window") + 1).cast("int"))
    return others.join(own, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _zones(blocks: DataFrame) -> list[tuple[range, bytes, bytes]]:
    """Zone maps of at most :data:`ZONES` runs of shelves."""
    shelves = (blocks.agg(F.max("shelf")).first()[0] or 0) + 1
    run = -(-shelves // ZONES)

    def joined(table: pa.Table) -> pa.Table:
        edge = lambda name, pick: pick(np.array([np.frombuffer(x, np.int32) for x in table.column(name).to_pylist()]), axis=0).tobytes()
        first = table.column("shelf")[0].as_py() // run * run
        return pa.table({"shelf": pa.array([first], pa.int32()), "lows": [edge("lows", np.min)], "highs": [edge("highs", np.max)]})

    maps = blocks.select("shelf", "lows", "highs").groupBy((F.col("shelf") / run).cast("int")).applyInArrow(joined, "shelf int, lows binary, highs binary")
    return [(range(row.shelf, min(row.shelf + run, shelves)), bytes(row.lows), bytes(row.highs)) for row in maps.collect()]
