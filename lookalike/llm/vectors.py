"""Near copies among embeddings, found through one small-world graph per shard of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.operators.components import connected_components, cut_lineage
from lookalike.llm.graph_index import BATCH, SmallWorld, unit

#: Vectors of one graph at most, on average, and graphs at least, so that they are built side by side.
SHARD_VECTORS = 100_000
LEAST_SHARDS = 4
#: Cosines in single precision that are nearer to the threshold are computed again in double precision.
MARGIN = 1e-5
#: Linked pairs that a search holds before it reduces them.
PAIRS = 1 << 20


def usable(vector: str) -> Column:
    """True for vectors with a direction: no NULL or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, scaled so that squares neither overflow nor vanish."""
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)
    return np.where((largest > 1e100) | (largest < 1e-100), rows / largest, rows)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision."""
    return np.einsum("kd,kd->k", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked places; ``root`` names the first place of each one's group."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (up := root[root])).any():
            root[:] = up


def link_vectors(embeddings: DataFrame, similarity: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``similarity``.

    All shards are searched, each pair of them once: the vectors of one walk the
    graph of the other, and a link counts for both its ends. A graph's beam is
    widened until an audit against all its vectors finds the links at the threshold.
    Close calls are decided by the cosine of the original vectors. Returns
    the id, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable) and ``kept`` for each row. Vectors that are NULL,
    zero or hold NULL or non-finite components link with nothing, nor do
    vectors of different lengths with each other. Rows with a NULL id are left out.
    """
    rows = embeddings.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    # Equal vectors are one vertex, named by the smallest id.
    distinct = cut_lineage(
        rows.where(usable("vector")).groupBy("vector").agg(F.min("id").alias("vertex"), F.count("*").alias("copies"))
        .withColumn("length", F.size("vector"))
    )
    shards = max(LEAST_SHARDS, distinct.count() // SHARD_VECTORS + 1)
    distinct = distinct.withColumn("own", F.pmod(F.xxhash64("vertex"), F.lit(shards)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        vectors = matrix(table.column("vector"))
        graph = SmallWorld.build(unit(vectors))
        graph.audit(similarity)
        return pa.table({
            "length": table.column("length")[:1], "shard": table.column("own")[:1], "graph": pa.array([graph.to_bytes()], pa.binary()),
            "vertices": pa.array([table.column("vertex").to_numpy().tobytes()], pa.binary()),
            "copies": pa.array([table.column("copies").to_numpy().tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
        })

    def search(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        """How many links each query and each vector of a shard have with the other side, and links enough to connect what is connected."""
        if not len(queries) or not len(graphs):
            return pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "links")})
        part = {name: graphs.column(name)[0].as_py() for name in graphs.column_names}
        graph = SmallWorld.from_bytes(part["graph"])
        others, copies = np.frombuffer(part["vertices"], np.int64), np.frombuffer(part["copies"], np.int64)
        theirs = np.frombuffer(part["vectors"], np.float64).reshape(len(others), -1)
        own, vectors = queries.column("vertex").to_numpy(), matrix(queries.column("vector"))
        repeats, alone = queries.column("copies").to_numpy(), queries.column("block")[0] == queries.column("shard")[0]
        # Of the linked pairs, only the groups that they form are kept.
        ends, links, back = np.concatenate([own, others]), np.zeros(len(own), np.int64), np.zeros(len(others), np.int64)
        root, pairs = np.arange(len(ends)), []
        for a in range(0, len(own), BATCH):
            for crew, place, near in graph.within(unit(vectors[a : a + BATCH]), similarity - MARGIN):
                query = np.arange(a, len(own))[:BATCH][crew]
                hit = near >= similarity + MARGIN
                row, column = np.nonzero(~hit & (near >= similarity - MARGIN))
                for b in range(0, len(row), 1 << 15):
                    i, j = row[b : b + (1 << 15)], column[b : b + (1 << 15)]
                    hit[i, j] = cosines(vectors[query[i]], theirs[place[j]]) >= similarity
                if alone:  # the shard itself, where each pair would turn up from both ends
                    hit &= own[query][:, None] < others[place]
                links[query] += hit @ copies[place]
                back[place] += repeats[query] @ hit
                row, column = np.nonzero(hit & (root[query][:, None] != root[place + len(own)]))
                pairs.append((query[row], place[column] + len(own)))
                if sum(len(x) for x, _ in pairs) > PAIRS:
                    unite(root, *map(np.concatenate, zip(*pairs)))
                    pairs.clear()
        if pairs:
            unite(root, *map(np.concatenate, zip(*pairs)))
        moved = ends != ends[root]
        a, b = np.concatenate([ends[moved], ends]), np.concatenate([ends[root][moved], ends])
        n = np.concatenate([np.zeros(moved.sum(), np.int64), links, back])
        return pa.table({"a": a, "b": b, "links": n})

    graphs = cut_lineage(distinct.groupBy("length", "own").applyInArrow(
        build, "length int, shard int, graph binary, vertices binary, copies binary, vectors binary"
    ))
    later, earlier = (F.explode(F.sequence(*ends)) for ends in ((F.col("own"), F.lit(shards - 1)), (F.lit(0), F.col("shard"))))
    asked = distinct.select("length", later.alias("shard"), F.col("own").alias("block"), "vertex", "copies", "vector").groupBy("length", "shard", "block")
    found = cut_lineage(asked.cogroup(graphs.withColumn("block", earlier).groupBy("length", "shard", "block")).applyInArrow(search, "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("vertex")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a != b").select("a", "b"))
    described = distinct.select("vector", "vertex", "copies").join(counts, "vertex").join(groups, "vertex", "left").select(
        "vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "vertex").alias("component")
    )
    # A vector without a direction finds no partner in this join.
    return rows.join(described, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
