"""Quality audits of the similarity search.

* The hold-out audit matches a random corpus against a few held-out probes and
  compares reported with recomputed distances (a mean absolute percentage
  error). Reported distances are exact, so the error is 0 whenever a pair has
  a positive distance; it guards the distance arithmetic, not the recall.
* The recall audit measures what the hashing actually loses: how many exact
  radius pairs share a bucket, and how many of all pairs become candidates.
* Radius calibration counts exact matches below a series of radii.

Random choices hash the row id with a seed, so they repeat exactly for the
same seed and input regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.vectors import euclidean
from lookalike.operators.hashing import HashModel
from lookalike.operators.search import exact_radius_join, hashed_radius_join

_SCALE = 1 << 30


def _uniform(seed: int, id_col: str):
    """A repeatable pseudo-random number in [0, 1) per id."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.col(id_col)), F.lit(_SCALE)) / F.lit(float(_SCALE))


def holdout_split(encoded: DataFrame, id_col: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Every encoded row with ``in_corpus``: a disjoint random corpus / pool split."""
    return encoded.withColumn("in_corpus", _uniform(seed, id_col) < F.lit(float(fraction)))


def sample_probes(split: DataFrame, id_col: str, n: int = 5, seed: int = 42, vec_col: str = "features") -> DataFrame:
    """``min(n, pool size)`` pool rows chosen at random by ``seed``; deliveries of one id are told apart by their vectors."""
    pool = split.where(~F.col("in_corpus"))
    key = F.xxhash64(F.lit(int(seed) + 1), F.col(id_col))
    return pool.orderBy(key, F.col(id_col), F.col(vec_col)).limit(n).select(id_col, vec_col)


def percentage_error(pairs: DataFrame, dim: int, reported: str = "distance") -> DataFrame:
    """Add ``error = |(d - r) / d|``: ``d`` recomputed from ``vector_a`` and
    ``vector_b``, ``r`` the reported distance; NULL when ``d`` is 0."""
    d = euclidean("vector_a", "vector_b", dim)
    return pairs.withColumn("error", F.abs(F.try_divide(d - F.col(reported), d)))


def mean_percentage_error(errors: DataFrame) -> DataFrame:
    """One row: ``n_pairs`` and ``mape``, the mean of non-NULL errors (NULL if none)."""
    return errors.agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("error").alias("mape"))


def distance_audit(
    encoded: DataFrame,
    model: HashModel,
    id_col: str,
    radius: float = 0.05,
    fraction: float = 0.25,
    n_probes: int = 5,
    seed: int = 42,
) -> DataFrame:
    """``(n_pairs, mape)`` of a hashed radius join of a random corpus against held-out probes."""
    split = holdout_split(encoded, id_col, fraction, seed)
    corpus = split.where(F.col("in_corpus")).select(id_col, "features")
    probes = sample_probes(split, id_col, n_probes, seed).withColumnRenamed(id_col, "_probe_id")
    pairs = hashed_radius_join(
        corpus, probes, model, radius, id_col, "_probe_id", keep_vectors=True, right_bound=n_probes
    )
    return mean_percentage_error(percentage_error(pairs, model.dim))


def recall_audit(
    encoded: DataFrame, probes: DataFrame, model: HashModel, radius: float, id_col: str, probe_id: str
) -> DataFrame:
    """One row ``(n_exact, n_found, recall, candidate_share)`` over all (row, probe) pairs.

    ``n_exact`` comes from the lossless grid join, the candidates from the
    hashed join (each row pair once); ``candidate_share`` divides by the
    product of the two row counts, so no pair is ever enumerated beyond the
    candidates themselves.
    """
    dim = model.dim
    exact = exact_radius_join(encoded, probes, radius, dim, id_col, probe_id, distinct=False)
    cands = hashed_radius_join(encoded, probes, model, None, id_col, probe_id, distinct=False)

    def tagged(df: DataFrame, kind: int, distance=None) -> DataFrame:
        d = F.col("distance") if distance else F.lit(None).cast("double")
        return df.select(F.lit(kind).alias("kind"), d.alias("distance"))

    parts = (
        tagged(exact, 0)
        .unionByName(tagged(cands, 1, "distance"))
        .unionByName(tagged(encoded, 2))
        .unionByName(tagged(probes, 3))
    )
    kind = F.col("kind")
    counts = parts.agg(
        F.count_if(kind == 0).alias("n_exact"),
        F.count_if((kind == 1) & (F.col("distance") < F.lit(float(radius)))).alias("n_found"),
        F.count_if(kind == 1).alias("n_candidates"),
        F.count_if(kind == 2).alias("n_rows"),
        F.count_if(kind == 3).alias("n_probes"),
    )
    return counts.select(
        "n_exact",
        "n_found",
        F.try_divide(F.col("n_found").cast("double"), F.col("n_exact")).alias("recall"),
        F.try_divide(
            F.col("n_candidates").cast("double"), F.col("n_rows") * F.col("n_probes")
        ).alias("candidate_share"),
    )


def radius_calibration(pairs: DataFrame, radii: Sequence[float], id_col: str, pair_key: Sequence[str]) -> DataFrame:
    """``(radius, n_pairs, n_moments)`` from exact pairs found at the largest radius.

    Each pair is replicated once per radius it falls under (a handful), then
    counted per radius.
    """
    radii = sorted(float(r) for r in radii)
    per = pairs.select(
        *pair_key,
        id_col,
        "distance",
        F.explode(F.array(*[F.lit(r) for r in radii])).alias("radius"),
    ).where(F.col("distance") < F.col("radius"))
    counts = per.groupBy("radius").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct(id_col).alias("n_moments")
    )
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(r,) for r in radii], "radius double")
    return grid.join(counts, "radius", "left").select(
        "radius",
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce("n_moments", F.lit(0)).cast("bigint").alias("n_moments"),
    )


def metric_record(
    spark: SparkSession,
    measured_at: str,
    project: str,
    model: str,
    metric_id: int,
    metric_name: str,
    run_no: int,
    metric_value: float | None,
) -> DataFrame:
    """One metric-history row with the given values."""
    schema = (
        "measured_at string, project string, model string, metric_id int, metric_name string, "
        "run_no int, metric_value double"
    )
    row = (measured_at, project, model, int(metric_id), metric_name, int(run_no), metric_value)
    return spark.createDataFrame([row], schema)


#: What :func:`sweep_counts` gives for each setting.
SWEEP_COUNTS = "bucket_width double, projections bigint, radius double, n_pairs bigint, n_candidates bigint, n_exact bigint, n_found bigint"


def _dots(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Products of all vectors and directions, each summed from the first element on."""
    total = np.zeros((len(vectors), len(directions)))
    for i in range(vectors.shape[1]):
        total += vectors[:, i, None] * directions[None, :, i]
    return total


def sweep_counts(
    points: Sequence[Sequence[float]],
    dirs: Sequence[Sequence[Sequence[float]]],
    widths: Sequence[float],
    projections: Sequence[int],
    radii: Sequence[float],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count pairs of vectors and ``points`` for ``mapInArrow``: all, those that share a bucket, those within a radius, and both.

    One row per bucket width, number of projections and radius leaves a batch of
    vectors; the pairs themselves never do.
    """
    points, tables = np.array(points, float), len(dirs)
    directions = np.array([d for table in dirs for d in table[: max(projections)]], float)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _dots(points, directions)
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(-1, points.shape[1])
            for start in range(0, len(vectors), 1024):
                x = vectors[start : start + 1024]
                squares = sum((x[:, i, None] - points[None, :, i]) ** 2 for i in range(points.shape[1]))
                distance, near, rows = np.sqrt(squares), _dots(x, directions), []
                for width in widths:
                    same = np.floor(near / width)[:, None] == np.floor(places / width)[None]
                    same = same.reshape(len(x), len(points), tables, -1)
                    for m in projections:
                        shared = same[..., :m].all(3).any(2)
                        for radius in radii:
                            close = distance < radius
                            counts = [close.size, shared.sum(), close.sum(), (close & shared).sum()]
                            rows.append((float(width), m, float(radius), *map(int, counts)))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

    names = ["bucket_width", "projections", "radius", "n_pairs", "n_candidates", "n_exact", "n_found"]
    return compared
