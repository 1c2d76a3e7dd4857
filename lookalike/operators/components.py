"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.sources.tables import work_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, written to the folder that all executors share."""
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex, as ``vertex`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``. Each round links every vertex's
    larger neighbours, then its smaller ones, to the smallest vertex that it
    knows, until only stars are left. Rounds grow with the logarithm of a
    component's size, and a vertex with many neighbours is never gathered.
    A vertex without an edge to another one has no row.
    """
    a, b = F.col("a"), F.col("b")

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        ends = edges.union(edges.select("b", "a")) if larger else edges
        least = ends.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = ends.join(least, "a")
        moved = moved.where(b > a) if larger else moved
        moved = moved.select(b.alias("a"), F.col("least").alias("b"))
        return (moved if larger else moved.union(least)).where(a != b).distinct()

    edges = edges.where(a != b).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = cut_lineage(star(star(edges, True), False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    vertices = edges.select(a.alias("vertex"), b.alias("component"))
    return vertices.union(edges.select(b, b).distinct())
