"""Approximate nearest neighbours through a neighbour graph built by NN-descent.

The neighbours of a vector's neighbours are likely to be near it too. Starting
from random neighbours, each round joins the graph with itself, compares every
vector with those two steps away, and keeps the nearest. Queries then walk the
finished graph greedily. Vectors are dealt into shards of bounded size, each
with a graph of its own, and a query walks all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.components import cut_lineage
from lookalike.llm.graph_index import BATCH, CREW, SmallWorld, unit
from lookalike.llm.vectors import LEAST_SHARDS, SHARD_VECTORS, cosines, matrix, usable

#: Neighbours that a vector keeps, and rounds of the descent at most.
NEIGHBOURS = 20
ROUNDS = 10
#: Share of new neighbours in a round below which the descent has settled.
SETTLED = 0.01
#: Vectors whose neighbours one task refines, and queries that walk a graph in one task.
PLACES = 1 << 14
QUERIES = 1 << 16
#: Places from which each walk starts.
ENTRIES = 128
GRAPH = "length int, shard int, place int, near array<int>, fresh array<int>"
KEY = ["length", "shard"]


def _nearest(vectors: np.ndarray, place: np.ndarray, lists: pa.Array, first: int, last: int, count: int) -> np.ndarray:
    """For each vector from ``first`` to ``last`` the ``count`` nearest of those in its lists, nearest first; -1 where there are fewer.

    ``place`` names the vector to which each list belongs. Lists are spread out for few vectors at a time.
    """
    result = np.full((last - first, count), -1, np.int32)
    order = np.argsort(place, kind="stable")
    place, lists = place[order], lists.take(pa.array(order))
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    ends, values = np.append(0, np.cumsum(lengths)), lists.flatten().to_numpy(zero_copy_only=False)
    for start in range(first, last, BATCH):
        a, b = np.searchsorted(place, (start, min(start + BATCH, last)))
        code = np.unique(np.repeat(place[a:b].astype(np.int64), lengths[a:b]) * len(vectors) + values[ends[a] : ends[b]])
        own, far = code // len(vectors), code % len(vectors)
        own, far = own[own != far], far[own != far]
        near = np.empty(len(own), np.float32)
        for c in range(0, len(own), 1 << 17):
            part = slice(c, c + (1 << 17))
            near[part] = np.einsum("kd,kd->k", vectors[own[part]], vectors[far[part]])
        order = np.lexsort((-near, own))
        own, far = own[order], far[order]
        rank = np.arange(len(own)) - np.searchsorted(own, own)
        result[own[rank < count] - first, rank[rank < count]] = far[rank < count]
    return result


def _lists(rows: np.ndarray, use: np.ndarray) -> pa.Array:
    """The used places of each row as a list."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(use.sum(1))), pa.int32()), pa.array(rows[use], pa.int32()))


def _rows(table: pa.Table, first: int, near: np.ndarray, fresh: np.ndarray) -> pa.Table:
    """Neighbours from place ``first`` on, one row per vector, and which of them are ``fresh``."""
    whole = lambda name: pa.array(np.full(len(near), table.column(name)[0].as_py()), pa.int32())
    place = pa.array(np.arange(first, first + len(near)), pa.int32())
    return pa.table({"length": whole("length"), "shard": whole("shard"), "place": place, "near": _lists(near, near >= 0), "fresh": _lists(near, fresh)})


def _vectors(table: pa.Table) -> np.ndarray:
    return np.frombuffer(table.column("vectors")[0].as_buffer(), np.float64).reshape(-1, table.column("length")[0].as_py())


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def build_graph(packed: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """Neighbour lists of all vectors; ``packed`` has one row per shard with its ``vectors``.

    A round looks only along ways on which at least one neighbour is new, since
    all others were compared before. The descent ends when few lists change.
    """

    def start(table: pa.Table) -> pa.Table:
        vectors = unit(_vectors(table))
        n = len(vectors)
        draw = np.random.default_rng(table.column("shard")[0].as_py()).integers(0, n, (n, neighbours)).astype(np.int32)
        near = _nearest(vectors, np.arange(n), _lists(draw, draw >= 0), 0, n, neighbours)
        return _rows(table, 0, near, near >= 0)

    def refine(shard: pa.Table, met: pa.Table) -> pa.Table:
        vectors = np.frombuffer(shard.column("units")[0].as_buffer(), np.float32).reshape(-1, shard.column("length")[0].as_py())
        first = shard.column("block")[0].as_py() * PLACES
        last = min(first + PLACES, len(vectors))
        place, lists, own = met.column("place").to_numpy(), _one(met.column("near")), met.column("own").to_numpy()
        near = _nearest(vectors, place, lists, first, last, neighbours)
        before = _nearest(vectors, place[own], lists.filter(pa.array(own)), first, last, neighbours)
        fresh = near >= 0
        for a in range(0, len(near), BATCH):
            fresh[a : a + BATCH] &= (near[a : a + BATCH, :, None] != before[a : a + BATCH, None, :]).all(2)
        return _rows(shard, first, near, fresh)

    def units(table: pa.Table) -> pa.Table:
        """The vectors in single precision, once for each block of places."""
        vectors = unit(_vectors(table))
        blocks = range(-(-len(vectors) // PLACES))
        rows = {name: [table.column(name)[0].as_py()] * len(blocks) for name in KEY} | {"block": list(blocks), "units": [vectors.tobytes()] * len(blocks)}
        return pa.table(rows, pa.schema([("length", pa.int32()), ("shard", pa.int32()), ("block", pa.int32()), ("units", pa.binary())]))

    graph = cut_lineage(packed.groupBy(KEY).applyInArrow(start, GRAPH))
    blocks = packed.groupBy(KEY).applyInArrow(units, "length int, shard int, block int, units binary").groupBy(*KEY, "block")
    block = F.floor(F.col("place") / PLACES).cast("int").alias("block")
    for _ in range(rounds):
        ahead = graph.select(*KEY, "place", "fresh", F.posexplode("near").alias("rank", "next"))
        ahead = ahead.withColumn("new", F.array_contains("fresh", F.col("next"))).drop("fresh")
        # A vector that is near to many others looks only at those to which it is nearest.
        back = ahead.select(*KEY, F.col("next").alias("place"), "rank", F.col("place").alias("next"), "new")
        nearest = Window.partitionBy(*KEY, "place").orderBy("rank", "next")
        back = back.withColumn("row", F.row_number().over(nearest)).where(F.col("row") <= neighbours).drop("row")
        steps = ahead.union(back).drop("rank")
        around = steps.groupBy(*KEY, "place").agg(F.collect_list("next").alias("every"), F.collect_list(F.when(F.col("new"), F.col("next"))).alias("some"))
        beyond = steps.join(around.withColumnRenamed("place", "next"), [*KEY, "next"])
        beyond = beyond.select(*KEY, "place", F.when(F.col("new"), F.col("every")).otherwise(F.col("some")).alias("near")).where(F.size("near") > 0)
        met = beyond.union(around.select(*KEY, "place", "some")).withColumn("own", F.lit(False))
        met = met.union(graph.select(*KEY, "place", "near", F.lit(True))).select("*", block)
        graph = cut_lineage(blocks.cogroup(met.groupBy(*KEY, "block")).applyInArrow(refine, GRAPH))
        if graph.agg(F.sum(F.size("fresh")) <= SETTLED * F.sum(F.size("near"))).first()[0] is not False:
            break
    return graph


def _reach(graph: SmallWorld, queries: np.ndarray, width: int) -> np.ndarray:
    """Places of the ``width`` nearest vectors; a beam as wide as the graph compares all instead of walking."""
    if graph.beam < len(graph.vectors):
        return graph.search(queries)[0][:, :width]
    width = min(width, len(graph.vectors))
    parts = (queries[a : a + CREW] for a in range(0, len(queries), CREW))
    return np.concatenate([np.argpartition(-(part @ graph.vectors.T), width - 1, axis=1)[:, :width] for part in parts])


def nearest_vectors(
    embeddings: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors nearest by cosine to each row that ``is_query`` picks, the row itself left out.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    cosine of the original vectors in double precision; ties go to smaller ids.
    The search is approximate: each shard's beam is widened until a sample of
    its vectors finds the share ``recall`` of its true neighbours, or, if walks
    don't reach them, all its vectors are compared. Vectors that
    are NULL, zero or hold NULL or non-finite components take no part, and only
    vectors of one length are compared. Rows with a NULL id are left out.
    """
    rows = embeddings.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    queries = cut_lineage(rows.where("asks").select("id", "vector", F.size("vector").alias("length")))
    # Equal vectors are one vertex; no more than k + 1 of their ids can be in an answer.
    first = Window.partitionBy("vector").orderBy("id")
    distinct = rows.select("id", "vector").withColumn("row", F.row_number().over(first)).where(F.col("row") <= k + 1)
    distinct = cut_lineage(distinct.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(LEAST_SHARDS, distinct.count() // SHARD_VECTORS + 1)

    def pack(table: pa.Table) -> pa.Table:
        lists = table.column("ids").to_pylist()
        ids = np.array([x + [-1] * (k + 1 - len(x)) for x in lists], np.int64)
        return pa.table({
            "length": table.column("length")[:1], "shard": table.column("shard")[:1],
            "vectors": pa.array([matrix(table.column("vector")).tobytes()], pa.binary()), "ids": pa.array([ids.tobytes()], pa.binary()),
        })

    packed = distinct.select(F.size("vector").alias("length"), F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")
    packed = cut_lineage(packed.groupBy(KEY).applyInArrow(pack, "length int, shard int, vectors binary, ids binary"))

    def finish(shard: pa.Table, near: pa.Table) -> pa.Table:
        """The graph with the ways back, and a beam that a comparison with all vectors approves."""
        vectors = unit(_vectors(shard))
        lists = _one(near.column("near"))
        place = np.repeat(near.column("place").to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False))
        other = lists.flatten().to_numpy(zero_copy_only=False)
        draw = np.random.default_rng(1)
        entry = draw.choice(len(vectors), min(ENTRIES, len(vectors)), replace=False)
        ends = np.append(other, place)[:, None]
        links = _nearest(vectors, np.append(place, other), _lists(ends, ends >= 0), 0, len(vectors), 3 * NEIGHBOURS)
        graph = SmallWorld(vectors, [links], entry, 128)
        sample = draw.choice(len(vectors), min(200, len(vectors)), replace=False)
        true = np.argsort(-(vectors[sample] @ vectors.T), axis=1, kind="stable")[:, : k + 1]
        while graph.beam < len(vectors):
            found, _ = graph.search(vectors[sample])
            if np.mean([np.isin(a, b).mean() for a, b in zip(true, found)]) >= recall:
                break
            graph.beam *= 2
            if graph.beam * links.shape[1] >= len(vectors):  # as much work as comparing all
                graph.beam = len(vectors)
        return shard.append_column("graph", pa.array([graph.to_bytes()], pa.binary()))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return pa.table({"query_id": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        graph = SmallWorld.from_bytes(shard.column("graph")[0].as_py())
        others, ids = _vectors(shard), np.frombuffer(shard.column("ids")[0].as_buffer(), np.int64).reshape(-1, k + 1)
        vectors, own = matrix(asked.column("vector")), asked.column("id").to_numpy()
        results = []
        for a in range(0, len(own), BATCH):
            found = _reach(graph, unit(vectors[a : a + BATCH]), 2 * k + 2)
            row, column = np.nonzero(found >= 0)
            place = found[row, column]
            score = cosines(vectors[a + row], others[place])
            query, other, score = np.repeat(own[a + row], k + 1), ids[place].ravel(), np.repeat(score, k + 1)
            use = (other >= 0) & (other != query)
            results.append((query[use], other[use], score[use]))
        query, other, score = (np.concatenate(x) for x in zip(*results))
        order = np.lexsort((other, -score, query))
        query, other, score = query[order], other[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table({"query_id": query[best], "other": other[best], "score": score[best]})

    graphs = cut_lineage(packed.groupBy(KEY).cogroup(build_graph(packed).groupBy(KEY)).applyInArrow(
        finish, "length int, shard int, vectors binary, ids binary, graph binary"
    ))
    # A graph is copied once for every so many queries, not for every shard.
    blocks = queries.count() // QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    asked = queries.select("length", every(shards).alias("shard"), block, "id", "vector").groupBy(*KEY, "block")
    found = asked.cogroup(graphs.withColumn("block", every(blocks)).groupBy(*KEY, "block")).applyInArrow(search, "query_id long, other long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("other").alias(id_col), "score")
