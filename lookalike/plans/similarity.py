"""Similarity and neighbour modes: sessions near given probes or one record.

Probes are the first sessions (by id, then load time) with a given status;
the query record is the analyst-given reference point with the smallest id.
Probe and query sides are tiny and are broadcast after a count; the session
table is scanned once and never shuffled before the pairs are found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookalike.operators import audit
from lookalike.operators import search
from lookalike.operators.features import FeatureModel
from lookalike.operators.hashing import HashModel
from lookalike.plans import sql_parts as sql
from lookalike.plans.common import (
    BUCKET_LENGTH,
    NEIGHBOURS,
    NUM_TABLES,
    PROBE_COUNT,
    PROBE_STATUS,
    RADIUS,
    SEED,
    Inputs,
    fit_features,
    hash_model,
    load_models,
    materialise,
    query_point,
    run_dir,
)
from lookalike.sources import records as rec
from lookalike.sources.sinks import overwrite_table

RECORD_COLUMNS = (rec.ID, *rec.FEATURES)


def _status_rows(inputs: Inputs, value: str) -> DataFrame:
    records = inputs.records(extra=("loaded_at",))
    return records.where(F.col("status") == F.lit(value))


def probe_filter(spark: SparkSession, base_dir: str, value: str = PROBE_STATUS) -> DataFrame:
    """Session records whose status equals ``value`` exactly (case, spaces, Unicode form)."""
    return _status_rows(Inputs(spark, base_dir), value).select(*RECORD_COLUMNS)


def _limited_probes(inputs: Inputs, value: str, n: int) -> DataFrame:
    order = [F.col(rec.ID).asc(), F.col("loaded_at").asc()]
    top = _status_rows(inputs, value).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def limit_probes(spark: SparkSession, base_dir: str, value: str = PROBE_STATUS, n: int = PROBE_COUNT) -> DataFrame:
    """The first ``n`` status-matched sessions by id then load time, ranked 1..n."""
    return _limited_probes(Inputs(spark, base_dir), value, n).select("rank", *RECORD_COLUMNS)


def _encoded_probes(inputs: Inputs, model: FeatureModel, value: str, n: int, out: str | None = None) -> DataFrame:
    """The capped probes, encoded; written to ``<out>/probes`` when ``out`` is given so
    the size check and the join read the few written rows instead of recomputing them."""
    probes = _limited_probes(inputs, value, n).select(*RECORD_COLUMNS)
    encoded = model.encode(probes).withColumnRenamed(rec.ID, "probe_id")
    return materialise(encoded, f"{out}/probes") if out else encoded


def _probe_pairs(
    inputs: Inputs,
    model: FeatureModel,
    hashes: HashModel,
    value: str,
    n: int,
    radius: float,
    out: str,
    keep_vectors: bool = False,
) -> DataFrame:
    encoded = model.encode(inputs.records())
    probes = _encoded_probes(inputs, model, value, n, out)
    return search.hashed_radius_join(encoded, probes, hashes, radius, rec.ID, "probe_id", keep_vectors=keep_vectors)


def match_probes(
    spark: SparkSession,
    base_dir: str,
    value: str = PROBE_STATUS,
    n: int = PROBE_COUNT,
    radius: float = RADIUS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Sessions within ``radius`` of each probe (hashed search); the pair table is replaced."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    hashes = HashModel.random(model.dim, num_tables, bucket_length, seed)
    out = run_dir(spark, "match_probes", out_dir)
    pairs = _probe_pairs(inputs, model, hashes, value, n, radius, out)
    return overwrite_table(pairs, f"{out}/pairs")


def similarity_run(
    spark: SparkSession,
    base_dir: str,
    model_dir: str | None = None,
    value: str = PROBE_STATUS,
    n: int = PROBE_COUNT,
    radius: float = RADIUS,
    out_dir: str | None = None,
) -> DataFrame:
    """Similarity mode with saved models: load, select and cap probes, match, write pairs.

    ``model_dir`` holds ``feature_model`` and ``hash_model`` as written by the
    training job; without it the training job's model step runs first.
    """
    inputs = Inputs(spark, base_dir)
    out = run_dir(spark, "similarity_run", out_dir)
    if model_dir is None:
        from lookalike.plans.training import train_models

        model_dir = f"{out}/models"
        train_models(inputs, model_dir)
    model, hashes = load_models(spark, model_dir)
    pairs = _probe_pairs(inputs, model, hashes, value, n, radius, out)
    return overwrite_table(pairs, f"{out}/pairs")


def percentage_error(
    spark: SparkSession,
    base_dir: str,
    value: str = PROBE_STATUS,
    n: int = PROBE_COUNT,
    radius: float = RADIUS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Relative error of every probe pair's reported distance against a recomputation."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    hashes = HashModel.random(model.dim, num_tables, bucket_length, seed)
    out = run_dir(spark, "percentage_error")
    pairs = _probe_pairs(inputs, model, hashes, value, n, radius, out, keep_vectors=True)
    return audit.percentage_error(pairs, model.dim).select(rec.ID, "probe_id", "error")


def mean_percentage_error(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Mean of the probe-pair errors with the pair count."""
    return audit.mean_percentage_error(percentage_error(spark, base_dir, **params))


def recall_audit(
    spark: SparkSession,
    base_dir: str,
    value: str = PROBE_STATUS,
    n: int = PROBE_COUNT,
    radius: float = RADIUS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    dirs: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """How many exact probe pairs the hashing finds, and its candidate share."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    hashes = hash_model(model.dim, num_tables, bucket_length, seed, dirs)
    encoded = model.encode(inputs.records())
    probes = _encoded_probes(inputs, model, value, n, run_dir(spark, "recall_audit"))
    return audit.recall_audit(encoded, probes, hashes, radius, rec.ID, "probe_id")


def _hashed_query(inputs: Inputs, num_tables: int, bucket_length: float, seed: int, model_dir: str | None, dirs: Sequence[Sequence[float]] | None):
    if model_dir is None:
        model = fit_features(inputs)
        hashes = hash_model(model.dim, num_tables, bucket_length, seed, dirs)
    else:
        model, hashes = load_models(inputs.spark, model_dir)
    point, point_hashes = query_point(model, inputs, hashes)
    return model, hashes, point, point_hashes


def nearest_neighbors(
    spark: SparkSession,
    base_dir: str,
    k: int = NEIGHBOURS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    model_dir: str | None = None,
    dirs: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """The ``k`` nearest sessions among those sharing a bucket with the query point.

    With ``model_dir``, the models saved there are used instead of fitting new ones.
    """
    inputs = Inputs(spark, base_dir)
    model, hashes, point, point_hashes = _hashed_query(inputs, num_tables, bucket_length, seed, model_dir, dirs)
    encoded = model.encode(inputs.records())
    return search.hashed_nearest(encoded, point, point_hashes, hashes, k, rec.ID)


def match_record(
    spark: SparkSession,
    base_dir: str,
    k: int = NEIGHBOURS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    out_dir: str | None = None,
    model_dir: str | None = None,
    dirs: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Neighbour mode: the ``k`` sessions nearest to the query point; the table is replaced."""
    result = nearest_neighbors(spark, base_dir, k, num_tables, bucket_length, seed, model_dir, dirs)
    return overwrite_table(result, f"{run_dir(spark, 'match_record', out_dir)}/neighbours")


def exact_nearest_neighbors(spark: SparkSession, base_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """The true ``k`` nearest sessions to the query point, ranked."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    point = query_point(model, inputs)
    return search.exact_nearest(model.encode(inputs.records()), point, k, rec.ID)


def pair_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distance from every encoded session to the query point."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    point = query_point(model, inputs)
    return search.pair_distances(model.encode(inputs.records()), point, rec.ID)


def neighbors_many_queries(
    spark: SparkSession,
    base_dir: str,
    k: int = NEIGHBOURS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    dirs: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """The ``k`` hashed nearest sessions for every encodable reference point at once.

    Of a point submitted more than once, the latest encodable row counts.
    """
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    hashes = hash_model(model.dim, num_tables, bucket_length, seed, dirs)
    points = model.encode(inputs.point_records(extra=("submitted_at",)), id_col="point_id", keep=("submitted_at",))
    latest = F.max(F.struct("submitted_at", "features"))["features"]
    queries = points.groupBy("point_id").agg(latest.alias("features"))
    queries = materialise(queries, f"{run_dir(spark, 'neighbors_many_queries')}/queries")
    encoded = model.encode(inputs.records())
    return search.hashed_nearest_many(encoded, queries, hashes, k, rec.ID, "point_id")


# -- Reference SQL (DuckDB over the input tables) ----------------------------

_RECORD_SQL_COLS = ", ".join(RECORD_COLUMNS)

PROBE_FILTER_SQL = sql.with_ctes(sql.RECORDS) + (
    f"SELECT {_RECORD_SQL_COLS} FROM records WHERE status = '{PROBE_STATUS}'"
)

LIMIT_PROBES_SQL = sql.with_ctes(sql.RECORDS) + (
    f"SELECT CAST(row_number() OVER (ORDER BY moment_id, loaded_at) AS INTEGER) AS rank, {_RECORD_SQL_COLS} "
    f"FROM records WHERE status = '{PROBE_STATUS}' ORDER BY moment_id, loaded_at LIMIT {PROBE_COUNT}"
)

_QUERY_CTES = (
    *sql.ENCODING_CTES,
    sql.POINTS,
    sql.raw_cte("raw_points", "points", "point_id"),
    sql.encoded_cte("encoded_points", "raw_points", "point_id"),
    "query AS (SELECT features AS q FROM encoded_points "
    "WHERE point_id = (SELECT min(point_id) FROM reference_points) LIMIT 1)",
)

PAIR_DISTANCES_SQL = sql.with_ctes(*_QUERY_CTES) + (
    f"SELECT e.moment_id, {sql.distance('e.features', 'q.q')} AS distance FROM encoded e CROSS JOIN query q"
)

EXACT_NEAREST_NEIGHBORS_SQL = sql.with_ctes(*_QUERY_CTES) + (
    "SELECT CAST(row_number() OVER (ORDER BY distance, moment_id) AS INTEGER) AS rank, moment_id, distance FROM ("
    f"SELECT e.moment_id, {sql.distance('e.features', 'q.q')} AS distance FROM encoded e CROSS JOIN query q) "
    f"ORDER BY distance, moment_id LIMIT {NEIGHBOURS}"
)


def _probe_ctes() -> tuple[str, ...]:
    return (
        *sql.ENCODING_CTES,
        f"probes AS (SELECT * FROM records WHERE status = '{PROBE_STATUS}' ORDER BY moment_id, loaded_at LIMIT {PROBE_COUNT})",
        sql.raw_cte("raw_probes", "probes", "moment_id"),
        sql.encoded_cte("encoded_probes", "raw_probes", "moment_id"),
    )


def _directions(num_tables: int = NUM_TABLES, bucket_length: float = BUCKET_LENGTH, seed: int = SEED):
    return [list(t[0]) for t in HashModel.random(len(rec.FEATURES), num_tables, bucket_length, seed).directions]


def _probe_pairs_sql(radius: float = RADIUS) -> str:
    d = sql.distance("e.features", "p.features")
    shared = sql.shares_bucket("e.features", "p.features", _directions(), BUCKET_LENGTH)
    return sql.with_ctes(*_probe_ctes()) + (
        f"SELECT DISTINCT e.moment_id, p.moment_id AS probe_id, {d} AS distance "
        f"FROM encoded e CROSS JOIN encoded_probes p WHERE {shared} AND {d} < {sql.dbl(radius)}"
    )


MATCH_PROBES_SQL = _probe_pairs_sql()

PERCENTAGE_ERROR_SQL = (
    "SELECT moment_id, probe_id, CASE WHEN distance = 0 THEN NULL ELSE abs((distance - distance) / distance) END "
    f"AS error FROM ({MATCH_PROBES_SQL})"
)

MEAN_PERCENTAGE_ERROR_SQL = f"SELECT count(*) AS n_pairs, avg(error) AS mape FROM ({PERCENTAGE_ERROR_SQL})"


def _recall_sql(radius: float = RADIUS) -> str:
    d = sql.distance("e.features", "p.features")
    shared = sql.shares_bucket("e.features", "p.features", _directions(), BUCKET_LENGTH)
    return sql.with_ctes(*_probe_ctes()) + (
        "SELECT n_exact, n_found, CASE WHEN n_exact = 0 THEN NULL ELSE n_found / n_exact END AS recall, "
        "n_candidates / n_all AS candidate_share FROM ("
        f"SELECT count(*) FILTER (WHERE {d} < {sql.dbl(radius)}) AS n_exact, "
        f"count(*) FILTER (WHERE {d} < {sql.dbl(radius)} AND {shared}) AS n_found, "
        f"count(*) FILTER (WHERE {shared}) AS n_candidates, count(*) AS n_all "
        "FROM encoded e CROSS JOIN encoded_probes p)"
    )


RECALL_AUDIT_SQL = _recall_sql()


def _nearest_sql(k: int = NEIGHBOURS) -> str:
    shared = sql.shares_bucket("e.features", "q.q", _directions(), BUCKET_LENGTH)
    return sql.with_ctes(*_QUERY_CTES) + (
        f"SELECT e.moment_id, {sql.distance('e.features', 'q.q')} AS distance FROM encoded e CROSS JOIN query q "
        f"WHERE {shared} ORDER BY distance, moment_id LIMIT {k}"
    )


NEAREST_NEIGHBORS_SQL = _nearest_sql()


def _many_sql(k: int = NEIGHBOURS) -> str:
    shared = sql.shares_bucket("e.features", "p.features", _directions(), BUCKET_LENGTH)
    d = sql.distance("e.features", "p.features")
    return sql.with_ctes(*_QUERY_CTES[:-1]) + (
        "SELECT point_id, rank, moment_id, distance FROM ("
        "SELECT p.point_id, CAST(row_number() OVER (PARTITION BY p.point_id ORDER BY "
        f"{d}, e.moment_id) AS INTEGER) AS rank, e.moment_id, {d} AS distance "
        "FROM encoded e CROSS JOIN (SELECT DISTINCT point_id, features FROM encoded_points) p "
        f"WHERE {shared}) WHERE rank <= {k}"
    )


NEIGHBORS_MANY_QUERIES_SQL = _many_sql()
