"""Random-projection locality-sensitive hashing.

Table ``t`` hashes a vector ``x`` to ``floor(x . r_t / w)`` for a random unit
direction ``r_t`` and bucket width ``w``; there is no random offset. With
``projections > 1`` a table's bucket is the array of several such values
(a composite key), which prunes candidates more sharply.

Directions are a pure function of the seed, dimension and table count. They
are sized by the feature count and inlined as literals, so hashing is plain
column arithmetic inside code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookalike.functions.vectors import bucket_sql


def random_directions(dim: int, count: int, seed: int) -> list[list[float]]:
    """``count`` random unit vectors of length ``dim``, fixed by ``seed``."""
    rng = np.random.default_rng(seed)
    g = rng.standard_normal((count, dim))
    g /= np.linalg.norm(g, axis=1, keepdims=True)
    return [[float(v) for v in row] for row in g]


@dataclass(frozen=True)
class HashModel:
    """``directions[t][j]`` is projection ``j`` of table ``t``; ``bucket_length`` is ``w``."""

    directions: tuple[tuple[tuple[float, ...], ...], ...]
    bucket_length: float
    seed: int | None = None

    @classmethod
    def random(
        cls, dim: int, num_tables: int = 5, bucket_length: float = 2.0, seed: int = 42, projections: int = 1
    ) -> HashModel:
        flat = random_directions(dim, num_tables * projections, seed)
        tables = tuple(
            tuple(tuple(flat[t * projections + j]) for j in range(projections)) for t in range(num_tables)
        )
        return cls(tables, float(bucket_length), seed)

    @classmethod
    def single(cls, directions: list[list[float]], bucket_length: float = 2.0) -> HashModel:
        """One projection per table from a given list of unit directions."""
        return cls(tuple((tuple(d),) for d in directions), float(bucket_length))

    @property
    def num_tables(self) -> int:
        return len(self.directions)

    @property
    def projections(self) -> int:
        return len(self.directions[0])

    @property
    def dim(self) -> int:
        return len(self.directions[0][0])

    def table_bucket_sql(self, vec: str, t: int) -> list[str]:
        """SQL of the ``projections`` bucket values of table ``t`` for array column ``vec``."""
        return [bucket_sql(vec, d, self.bucket_length) for d in self.directions[t]]

    def table_buckets(self, vec: str, t: int) -> list[Column]:
        """The ``projections`` bucket values of table ``t``."""
        return [F.expr(b) for b in self.table_bucket_sql(vec, t)]

    def signature(self, vec: str) -> Column:
        """``array<bigint>`` with one bucket per table (first projection of each)."""
        firsts = [self.table_bucket_sql(vec, t)[0] for t in range(self.num_tables)]
        return F.expr(f"array({', '.join(firsts)})")

    def table_keys(self, vec: str) -> Column:
        """``array<array<bigint>>``: each table's composite bucket."""
        tables = [f"array({', '.join(self.table_bucket_sql(vec, t))})" for t in range(self.num_tables)]
        return F.expr(f"array({', '.join(tables)})")

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (t, j, list(d), self.bucket_length, self.seed)
            for t, table in enumerate(self.directions)
            for j, d in enumerate(table)
        ]
        schema = "table_no int, projection_no int, direction array<double>, bucket_length double, seed bigint"
        return spark.createDataFrame(rows, schema)


def save_hash_model(model: HashModel, spark: SparkSession, path: str) -> None:
    """Write directions and bucket length as one small Parquet table (replacing it)."""
    model.to_table(spark).coalesce(1).write.mode("overwrite").parquet(path)


def load_hash_model(spark: SparkSession, path: str) -> HashModel:
    rows = spark.read.parquet(path).orderBy("table_no", "projection_no").collect()
    n_tables = max(r.table_no for r in rows) + 1
    tables = [[] for _ in range(n_tables)]
    for r in rows:
        tables[r.table_no].append(tuple(float(v) for v in r.direction))
    return HashModel(tuple(tuple(t) for t in tables), float(rows[0].bucket_length), rows[0].seed)


def hash_signatures(encoded: DataFrame, model: HashModel, id_col: str, vec_col: str = "features") -> DataFrame:
    """``(id, hashes)``: one bucket per table for every encoded row."""
    return encoded.select(id_col, model.signature(vec_col).alias("hashes"))


def multi_projection_buckets(
    encoded: DataFrame, model: HashModel, id_col: str, vec_col: str = "features"
) -> DataFrame:
    """``(id, table_no, bucket array<bigint>)``: one row per encoded row and table."""
    keys = model.table_keys(vec_col)
    return encoded.select(id_col, F.posexplode(keys).alias("table_no", "bucket")).select(
        id_col, F.col("table_no").cast("int"), "bucket"
    )


def bucket_sizes(signatures: DataFrame) -> DataFrame:
    """``(table_no, bucket, n_rows, share)`` over hash signatures.

    The count aggregates partially per task before the shuffle; the share
    divides by the table's total, computed over the small aggregated result.
    """
    exploded = signatures.select(F.posexplode("hashes").alias("table_no", "bucket"))
    counts = exploded.groupBy("table_no", "bucket").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("table_no"))
    return counts.select(
        F.col("table_no").cast("int"), "bucket", "n_rows", (F.col("n_rows") / total).alias("share")
    )
