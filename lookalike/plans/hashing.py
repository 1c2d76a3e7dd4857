"""Jobs over the random-projection hash model: signatures, buckets, round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators import hashing as hs
from lookalike.operators.hashing import HashModel
from lookalike.operators.search import hashed_radius_join
from lookalike.plans import sql_parts as sql
from lookalike.plans.common import BUCKET_LENGTH, NUM_TABLES, RADIUS, SEED, Inputs, fit_features, hash_model, run_dir, stored_hashes
from lookalike.sources import records as rec


def hash_signatures(
    spark: SparkSession, base_dir: str, num_tables: int = NUM_TABLES, bucket_length: float = BUCKET_LENGTH, seed: int = SEED,
    dirs: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """One bucket per hash table for every encoded session row."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    hashes = hash_model(model.dim, num_tables, bucket_length, seed, dirs)
    return hs.hash_signatures(model.encode(inputs.records()), hashes, rec.ID)


def multi_projection_hashing(
    spark: SparkSession,
    base_dir: str,
    num_tables: int = NUM_TABLES,
    projections: int = 1,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    dirs: Sequence[Sequence[Sequence[float]]] | None = None,
) -> DataFrame:
    """Composite bucket keys of ``projections`` projections per table (one by default).

    ``dirs`` gives each table's unit vectors, in place of random ones by ``seed``.
    """
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    if dirs is None:
        hashes = HashModel.random(model.dim, num_tables, bucket_length, seed, projections)
    else:
        hashes = HashModel(tuple(tuple(map(tuple, table)) for table in dirs), bucket_length)
    return hs.multi_projection_buckets(model.encode(inputs.records()), hashes, rec.ID)


def bucket_sizes(
    spark: SparkSession, base_dir: str, num_tables: int = NUM_TABLES, bucket_length: float = BUCKET_LENGTH, seed: int = SEED,
    dirs: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Rows per (table, bucket) and their share of the encoded rows."""
    return hs.bucket_sizes(hash_signatures(spark, base_dir, num_tables, bucket_length, seed, dirs))


def hash_model_roundtrip(
    spark: SparkSession,
    base_dir: str,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Save the directions as a table, reload them, and hash the encoded sessions."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    path = f"{run_dir(spark, 'hash_model_roundtrip', out_dir)}/hash_model"
    reloaded = stored_hashes(spark, model.dim, path, num_tables, bucket_length, seed)
    return hs.hash_signatures(model.encode(inputs.records()), reloaded, rec.ID)


def radius_join(
    spark: SparkSession,
    base_dir: str,
    radius: float = RADIUS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    dirs: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Hashed radius join of encoded sessions against the encoded reference points."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    hashes = hash_model(model.dim, num_tables, bucket_length, seed, dirs)
    moments = model.encode(inputs.records())
    points = model.encode(inputs.point_records(), id_col="point_id")
    pairs = hashed_radius_join(moments, points, hashes, radius, rec.ID, "point_id")
    return pairs.select(rec.ID, "point_id", F.col("distance"))


# -- Reference SQL (DuckDB over the input tables) ----------------------------


def _signature_sql(model: HashModel, vec: str) -> str:
    return "[" + ", ".join(
        sql.bucket(vec, model.directions[t][0], model.bucket_length) for t in range(model.num_tables)
    ) + "]"


def hash_signatures_sql(num_tables: int = NUM_TABLES, bucket_length: float = BUCKET_LENGTH, seed: int = SEED) -> str:
    model = HashModel.random(len(rec.FEATURES), num_tables, bucket_length, seed)
    return sql.with_ctes(*sql.ENCODING_CTES) + (
        f"SELECT moment_id, {_signature_sql(model, 'features')} AS hashes FROM encoded"
    )


def bucket_sizes_sql(num_tables: int = NUM_TABLES, bucket_length: float = BUCKET_LENGTH, seed: int = SEED) -> str:
    model = HashModel.random(len(rec.FEATURES), num_tables, bucket_length, seed)
    per_table = " UNION ALL ".join(
        f"SELECT {t} AS table_no, {sql.bucket('features', model.directions[t][0], bucket_length)} AS bucket FROM encoded"
        for t in range(num_tables)
    )
    return sql.with_ctes(*sql.ENCODING_CTES) + (
        "SELECT table_no, bucket, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY table_no) AS share FROM ("
        f"SELECT table_no, bucket, count(*) AS n_rows FROM ({per_table}) GROUP BY table_no, bucket)"
    )


def multi_projection_hashing_sql(
    num_tables: int = NUM_TABLES, projections: int = 1, bucket_length: float = BUCKET_LENGTH, seed: int = SEED
) -> str:
    model = HashModel.random(len(rec.FEATURES), num_tables, bucket_length, seed, projections)
    per_table = " UNION ALL ".join(
        f"SELECT moment_id, {t} AS table_no, ["
        + ", ".join(sql.bucket("features", d, bucket_length) for d in model.directions[t])
        + "] AS bucket FROM encoded"
        for t in range(num_tables)
    )
    return sql.with_ctes(*sql.ENCODING_CTES) + per_table


def radius_join_sql(
    radius: float = RADIUS, num_tables: int = NUM_TABLES, bucket_length: float = BUCKET_LENGTH, seed: int = SEED
) -> str:
    model = HashModel.random(len(rec.FEATURES), num_tables, bucket_length, seed)
    shared = " OR ".join(
        f"{sql.bucket('e.features', d[0], bucket_length)} = {sql.bucket('p.features', d[0], bucket_length)}"
        for d in model.directions
    )
    d = sql.distance("e.features", "p.features")
    return sql.with_ctes(
        *sql.ENCODING_CTES,
        sql.POINTS,
        sql.raw_cte("raw_points", "points", "point_id"),
        sql.encoded_cte("encoded_points", "raw_points", "point_id"),
    ) + (
        f"SELECT DISTINCT e.moment_id, p.point_id, {d} AS distance FROM encoded e CROSS JOIN encoded_points p "
        f"WHERE ({shared}) AND {d} < {sql.dbl(radius)}"
    )


HASH_SIGNATURES_SQL = hash_signatures_sql()
HASH_MODEL_ROUNDTRIP_SQL = HASH_SIGNATURES_SQL
BUCKET_SIZES_SQL = bucket_sizes_sql()
MULTI_PROJECTION_HASHING_SQL = multi_projection_hashing_sql()
RADIUS_JOIN_SQL = radius_join_sql()
