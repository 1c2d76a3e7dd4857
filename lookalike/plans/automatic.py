"""Automatic mode: which normal sessions resemble a typical anomaly?

Prototypes are built from the anomalous sessions of each cluster, encoded
with the feature model fitted on all sessions, and matched against the normal
sessions within a radius. The report widens every match with both records.

Plan shape: the prototype side is a handful of rows, written as a table and
broadcast after a count; the session side is scanned once, encoded through
broadcast vocabulary joins and hashed in the same stage, so the large table
never shuffles. Only the few matching pairs meet the session verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators import prototypes as proto
from lookalike.operators.audit import radius_calibration as calibrate
from lookalike.operators.features import FeatureModel
from lookalike.operators.hashing import HashModel
from lookalike.operators.report import attach_prototype as with_prototype
from lookalike.operators.report import attach_record as with_record
from lookalike.operators.report import comparison_report as wide_report
from lookalike.operators.search import exact_radius_join as exact_join
from lookalike.operators.search import hashed_radius_join
from lookalike.plans import sql_parts as sql
from lookalike.plans.common import (
    BUCKET_LENGTH,
    NUM_TABLES,
    RADIUS,
    SEED,
    Inputs,
    encoded_prototypes,
    fit_features,
    materialise,
    models_for,
    run_dir,
)
from lookalike.sources import records as rec
from lookalike.sources.sinks import overwrite_table, read_table

PAIR_COLUMNS = ("moment_id", "cluster_id", "prototype_no", "distance")


def current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest score row of every scored session."""
    return rec.current_scores(Inputs(spark, base_dir).scores)


def anomaly_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record rows of anomalous sessions with their cluster."""
    inputs = Inputs(spark, base_dir)
    return rec.anomaly_records(inputs.records(), inputs.scores)


def normal_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record rows of normal sessions."""
    inputs = Inputs(spark, base_dir)
    return rec.normal_records(inputs.records(), inputs.scores)


def category_tuple_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomalous rows per cluster and combination of product, device and status."""
    rows = anomaly_records(spark, base_dir)
    return proto.category_tuple_counts(rows, rec.CLUSTER, rec.CATEGORICAL)


def joint_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cluster's most frequent categorical tuples, every tie kept."""
    counts = category_tuple_counts(spark, base_dir)
    return proto.joint_mode(counts, rec.CLUSTER, rec.CATEGORICAL)


def _written_anomalies(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Anomaly records written once, since the median passes read them several times."""
    return materialise(anomaly_records(spark, base_dir), f"{run_dir(spark, job)}/anomaly_records")


def cluster_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact lower medians of the numeric features per anomaly cluster."""
    rows = _written_anomalies(spark, base_dir, "cluster_medians")
    return proto.cluster_medians(rows, rec.CLUSTER, rec.NUMERIC, exact=True)


def window_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every anomalous row with its cluster's approximate medians."""
    rows = _written_anomalies(spark, base_dir, "window_median")
    return proto.window_median(rows, rec.ID, rec.CLUSTER, rec.NUMERIC, exact=False)


def join_mode_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prototype records: each cluster's modal tuples joined with its exact medians."""
    rows = _written_anomalies(spark, base_dir, "join_mode_median")
    modes = proto.joint_mode(proto.category_tuple_counts(rows, rec.CLUSTER, rec.CATEGORICAL), rec.CLUSTER, rec.CATEGORICAL)
    medians = proto.cluster_medians(rows, rec.CLUSTER, rec.NUMERIC, exact=True)
    return proto.join_mode_median(modes, medians, rec.CLUSTER, rec.CATEGORICAL, rec.NUMERIC)


def build_prototypes(inputs: Inputs, out: str, exact: bool = True) -> DataFrame:
    """Prototype records of the anomaly clusters.

    The anomalous sessions (a session-table scan joined with the current
    verdicts) feed the modes and both median passes, so they are written once
    to ``<out>/anomaly_records`` and every pass reads that smaller table.
    """
    rows = materialise(rec.anomaly_records(inputs.records(), inputs.scores), f"{out}/anomaly_records")
    return proto.cluster_prototypes(rows, rec.CLUSTER, rec.CATEGORICAL, rec.NUMERIC, exact=exact)


def cluster_prototypes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the prototype table and write it in replace mode; return the written rows."""
    out = run_dir(spark, "cluster_prototypes", out_dir)
    return overwrite_table(build_prototypes(Inputs(spark, base_dir), out), f"{out}/prototypes")


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical record rows collapsed (NULL equals NULL, NaN equals NaN)."""
    return Inputs(spark, base_dir).records().distinct()


# -- matching -----------------------------------------------------------------


def _prototype_pairs(
    inputs: Inputs,
    model: FeatureModel,
    prototypes: DataFrame,
    radius: float,
    hashes: HashModel | None,
    keep_records: bool,
    out: str,
) -> DataFrame:
    """Pairs (normal moments row, prototype) below ``radius``, hashed or exact.

    The pairs are found first over every session row (the session table is
    scanned once and never shuffled) and written to ``<out>/candidate_pairs``.
    Only the scores of the paired sessions are then aggregated into verdicts:
    the score table is semi-joined with the few paired ids (broadcast), so it
    is filtered while scanned instead of shuffled whole.
    """
    keep = rec.FEATURES if keep_records else ()
    encoded = model.encode(inputs.records(), keep=keep)
    protos = encoded_prototypes(model, prototypes)
    args = dict(
        left_id=rec.ID,
        right_id="proto_key",
        left_keep=keep,
        right_keep=("cluster_id", "prototype_no"),
        distinct=False,
    )
    if hashes is None:
        pairs = exact_join(encoded, protos, radius, model.dim, **args)
    else:
        pairs = hashed_radius_join(encoded, protos, hashes, radius, **args)
    candidates = materialise(pairs.drop("proto_key"), f"{out}/candidate_pairs")
    paired = candidates.select(rec.ID).distinct()
    scores = inputs.scores.join(paired, rec.ID, "left_semi")
    normal = rec.session_verdicts(scores).where(F.col("is_anomaly") == 0).select(rec.ID)
    matched = candidates.join(normal, rec.ID, "inner")
    return matched.dropDuplicates(list(PAIR_COLUMNS)).select(*PAIR_COLUMNS, *keep)


def match_prototypes(
    spark: SparkSession,
    base_dir: str,
    radius: float = RADIUS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Normal sessions within ``radius`` of an anomaly-cluster prototype (hashed search).

    Fits and saves the feature and hash models, reloads them, matches, and
    writes the pair table in replace mode; returns the written pairs. With
    ``model_dir``, the models saved there by the training job are used instead.
    """
    inputs = Inputs(spark, base_dir)
    out = run_dir(spark, "match_prototypes", out_dir)
    model, hashes = models_for(inputs, out, model_dir, num_tables, bucket_length, seed)
    prototypes = materialise(build_prototypes(inputs, out), f"{out}/prototypes")
    pairs = _prototype_pairs(inputs, model, prototypes, radius, hashes, keep_records=False, out=out)
    return overwrite_table(pairs, f"{out}/pairs")


def exact_prototype_pairs(inputs: Inputs, radius: float, keep_records: bool, out: str) -> tuple[DataFrame, DataFrame]:
    model = fit_features(inputs)
    prototypes = materialise(build_prototypes(inputs, out, exact=True), f"{out}/prototypes")
    pairs = _prototype_pairs(inputs, model, prototypes, radius, None, keep_records, out)
    return pairs, prototypes


def exact_radius_join(spark: SparkSession, base_dir: str, radius: float = RADIUS, out_dir: str | None = None) -> DataFrame:
    """Every normal session strictly within ``radius`` of a prototype; none missed."""
    out = run_dir(spark, "exact_radius_join", out_dir)
    pairs, _ = exact_prototype_pairs(Inputs(spark, base_dir), radius, False, out)
    return pairs


def radius_calibration(
    spark: SparkSession,
    base_dir: str,
    radii: Sequence[float] = (0.05, 0.5, 1.0, 1.5, 2.0),
    out_dir: str | None = None,
) -> DataFrame:
    """Exact prototype-match counts below each radius, from one join at the largest."""
    out = run_dir(spark, "radius_calibration", out_dir)
    pairs, _ = exact_prototype_pairs(Inputs(spark, base_dir), max(radii), False, out)
    return calibrate(pairs, radii, rec.ID, ["cluster_id", "prototype_no"])


def prototype_coverage(spark: SparkSession, base_dir: str, radius: float = RADIUS, out_dir: str | None = None) -> DataFrame:
    """Per prototype: how many normal sessions lie strictly within ``radius`` and how far.

    Every prototype appears, with zero counts when nothing matches, so a
    dashboard can show which typical anomalies have look-alikes. Pairs come
    from the lossless join; the per-prototype aggregate is tiny.
    """
    out = run_dir(spark, "prototype_coverage", out_dir)
    pairs, prototypes = exact_prototype_pairs(Inputs(spark, base_dir), radius, False, out)
    stats = pairs.groupBy("cluster_id", "prototype_no").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("moment_id").alias("n_moments"),
        F.min("distance").alias("min_distance"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )
    keys = prototypes.select("cluster_id", "prototype_no")
    return keys.join(stats, ["cluster_id", "prototype_no"], "left").select(
        "cluster_id",
        "prototype_no",
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce("n_moments", F.lit(0)).cast("bigint").alias("n_moments"),
        "min_distance",
        "mean_distance",
        "max_distance",
    )


def attach_prototype(spark: SparkSession, base_dir: str, radius: float = RADIUS, out_dir: str | None = None) -> DataFrame:
    """Exact prototype pairs with the prototype's features suffixed ``_b``."""
    out = run_dir(spark, "attach_prototype", out_dir)
    pairs, prototypes = exact_prototype_pairs(Inputs(spark, base_dir), radius, False, out)
    return with_prototype(pairs, prototypes, rec.FEATURES)


def attach_record(spark: SparkSession, base_dir: str, radius: float = RADIUS, out_dir: str | None = None) -> DataFrame:
    """Exact prototype pairs with the matched delivery's own features."""
    out = run_dir(spark, "attach_record", out_dir)
    pairs, _ = exact_prototype_pairs(Inputs(spark, base_dir), radius, True, out)
    return with_record(pairs, rec.FEATURES)


def comparison_report(
    spark: SparkSession,
    base_dir: str,
    radius: float = RADIUS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run_folder: str | None = None,
) -> DataFrame:
    """One wide row per hashed prototype match, written in replace mode.

    ``run_folder`` names the folder of an earlier :func:`automatic_comparison_run`;
    the report then comes from the tables written there, without matching again.
    """
    if run_folder is None:
        return automatic_comparison_run(spark, base_dir, radius, num_tables, bucket_length, seed, out_dir, model_dir)
    pairs, prototypes = (read_table(spark, f"{run_folder}/{name}") for name in ("pairs_with_records", "prototypes"))
    return overwrite_table(wide_report(pairs, prototypes, rec.FEATURES), f"{run_dir(spark, 'comparison_report', out_dir)}/report")


def automatic_comparison_run(
    spark: SparkSession,
    base_dir: str,
    radius: float = RADIUS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Prototypes, pairs and report, each written as a table; returns the report.

    Every step continues from the table written by the step before it, so the
    three tables agree and a rerun replaces all of them. With ``model_dir``, the
    models saved there are used instead of fitting new ones.
    """
    inputs = Inputs(spark, base_dir)
    out = run_dir(spark, "automatic_comparison_run", out_dir)
    model, hashes = models_for(inputs, out, model_dir, num_tables, bucket_length, seed)
    prototypes = overwrite_table(build_prototypes(inputs, out), f"{out}/prototypes")
    pairs = _prototype_pairs(inputs, model, prototypes, radius, hashes, keep_records=True, out=out)
    pairs = overwrite_table(pairs, f"{out}/pairs_with_records")
    overwrite_table(pairs.select(*PAIR_COLUMNS), f"{out}/pairs")
    return overwrite_table(wide_report(pairs, prototypes, rec.FEATURES), f"{out}/report")


# -- Reference SQL (DuckDB over the input tables) ----------------------------

_NUM = ", ".join(rec.NUMERIC)
_FEATS = ", ".join(rec.FEATURES)
_RECORD_COLS = f"moment_id, {_FEATS}"

CURRENT_SCORES_SQL = sql.with_ctes(sql.CURRENT) + (
    "SELECT moment_id, is_anomaly, probability, cluster_id, model_version, scored_at FROM current"
)

ANOMALY_RECORDS_SQL = sql.with_ctes(sql.RECORDS, sql.CURRENT, sql.ANOMALIES) + f"SELECT {_RECORD_COLS}, cluster_id FROM anomalies"

NORMAL_RECORDS_SQL = sql.with_ctes(sql.RECORDS, sql.CURRENT, sql.NORMAL_IDS) + (
    f"SELECT {_RECORD_COLS} FROM records JOIN normal_ids USING (moment_id)"
)

CATEGORY_TUPLE_COUNTS_SQL = sql.with_ctes(sql.RECORDS, sql.CURRENT, sql.ANOMALIES, sql.MODES) + (
    "SELECT cluster_id, product, device, status, n_rows FROM tuple_counts"
)

JOINT_MODE_SQL = sql.with_ctes(sql.RECORDS, sql.CURRENT, sql.ANOMALIES, sql.MODES) + (
    "SELECT cluster_id, product, device, status, n_rows FROM modes"
)

CLUSTER_MEDIANS_SQL = sql.with_ctes(sql.RECORDS, sql.CURRENT, sql.ANOMALIES, sql.MEDIANS) + (
    f"SELECT cluster_id, {_NUM} FROM medians"
)

WINDOW_MEDIAN_SQL = sql.with_ctes(sql.RECORDS, sql.CURRENT, sql.ANOMALIES, sql.MEDIANS) + (
    f"SELECT a.moment_id, a.cluster_id, {', '.join('m.' + c for c in rec.NUMERIC)} "
    "FROM anomalies a JOIN medians m ON a.cluster_id IS NOT DISTINCT FROM m.cluster_id"
)

CLUSTER_PROTOTYPES_SQL = sql.with_ctes(sql.RECORDS, *sql.PROTOTYPE_CTES) + (
    f"SELECT cluster_id, prototype_no, {_FEATS} FROM prototypes"
)

JOIN_MODE_MEDIAN_SQL = CLUSTER_PROTOTYPES_SQL

_EXACT_BASE = (*sql.ENCODING_CTES, *sql.PROTOTYPE_CTES[:-1], sql.PROTOTYPES, *sql.ENCODED_PROTOTYPES, sql.NORMAL_IDS)


def exact_pairs_sql(radius: float = RADIUS) -> str:
    """Every (normal row, prototype) pair strictly within ``radius``, by brute force."""
    return sql.with_ctes(*_EXACT_BASE, sql.exact_pairs_cte(radius)) + (
        "SELECT moment_id, cluster_id, prototype_no, distance FROM exact_pairs"
    )


EXACT_RADIUS_JOIN_SQL = exact_pairs_sql(RADIUS)


def radius_calibration_sql(radii=(0.05, 0.5, 1.0, 1.5, 2.0)) -> str:
    grid = ", ".join(f"({sql.dbl(r)})" for r in sorted(radii))
    return sql.with_ctes(*_EXACT_BASE, sql.exact_pairs_cte(max(radii))) + (
        f"SELECT g.radius, CAST(count(p.moment_id) AS BIGINT) AS n_pairs, "
        f"CAST(count(DISTINCT p.moment_id) AS BIGINT) AS n_moments "
        f"FROM (VALUES {grid}) AS g(radius) LEFT JOIN exact_pairs p ON p.distance < g.radius "
        f"GROUP BY g.radius"
    )


RADIUS_CALIBRATION_SQL = radius_calibration_sql()


def attach_prototype_sql(radius: float = RADIUS) -> str:
    return sql.with_ctes(*_EXACT_BASE, sql.exact_pairs_cte(radius)) + (
        "SELECT e.moment_id, e.cluster_id, e.prototype_no, e.distance, "
        + ", ".join(f"p.{c} AS {c}_b" for c in rec.FEATURES)
        + " FROM exact_pairs e JOIN prototypes p ON p.cluster_id = e.cluster_id AND p.prototype_no = e.prototype_no"
    )


def attach_record_sql(radius: float = RADIUS) -> str:
    return sql.with_ctes(
        *sql.ENCODING_CTES[:4],
        sql.raw_cte("raw_kept", "records", "moment_id", keep=rec.FEATURES),
        sql.encoded_cte("encoded_kept", "raw_kept", "moment_id", keep=rec.FEATURES),
        *sql.PROTOTYPE_CTES,
        *sql.ENCODED_PROTOTYPES,
        sql.NORMAL_IDS,
        sql.exact_pairs_cte(radius, "encoded_kept", rec.FEATURES),
    ) + f"SELECT moment_id, cluster_id, prototype_no, distance, {_FEATS} FROM exact_pairs"


ATTACH_PROTOTYPE_SQL = attach_prototype_sql()
ATTACH_RECORD_SQL = attach_record_sql()

DISTINCT_ROWS_SQL = sql.with_ctes(sql.RECORDS) + f"SELECT DISTINCT {_RECORD_COLS} FROM records"


def _directions(num_tables: int, bucket_length: float, seed: int) -> list[list[float]]:
    model = HashModel.random(len(rec.FEATURES), num_tables, bucket_length, seed)
    return [list(t[0]) for t in model.directions]


def match_prototypes_sql(
    radius: float = RADIUS, num_tables: int = NUM_TABLES, bucket_length: float = BUCKET_LENGTH, seed: int = SEED
) -> str:
    """Hashed prototype pairs by brute force: exact pairs that share a bucket."""
    dirs = _directions(num_tables, bucket_length, seed)
    return sql.with_ctes(*_EXACT_BASE, sql.hashed_pairs_cte(radius, dirs, bucket_length)) + (
        "SELECT moment_id, cluster_id, prototype_no, distance FROM hashed_pairs"
    )


def comparison_report_sql(
    radius: float = RADIUS, num_tables: int = NUM_TABLES, bucket_length: float = BUCKET_LENGTH, seed: int = SEED
) -> str:
    dirs = _directions(num_tables, bucket_length, seed)
    return sql.with_ctes(
        *sql.ENCODING_CTES[:4],
        sql.raw_cte("raw_kept", "records", "moment_id", keep=rec.FEATURES),
        sql.encoded_cte("encoded_kept", "raw_kept", "moment_id", keep=rec.FEATURES),
        *sql.PROTOTYPE_CTES,
        *sql.ENCODED_PROTOTYPES,
        sql.NORMAL_IDS,
        sql.hashed_pairs_cte(radius, dirs, bucket_length, "encoded_kept", rec.FEATURES),
    ) + (
        "SELECT h.moment_id, h.cluster_id, h.prototype_no, h.distance, "
        + ", ".join(f"p.{c} AS {c}_b" for c in rec.FEATURES)
        + ", "
        + ", ".join(f"h.{c}" for c in rec.FEATURES)
        + " FROM hashed_pairs h JOIN prototypes p ON p.cluster_id = h.cluster_id AND p.prototype_no = h.prototype_no"
    )


MATCH_PROTOTYPES_SQL = match_prototypes_sql()
COMPARISON_REPORT_SQL = comparison_report_sql()


def prototype_coverage_sql(radius: float = RADIUS) -> str:
    return sql.with_ctes(*_EXACT_BASE, sql.exact_pairs_cte(radius)) + (
        "SELECT p.cluster_id, p.prototype_no, CAST(count(e.moment_id) AS BIGINT) AS n_pairs, "
        "CAST(count(DISTINCT e.moment_id) AS BIGINT) AS n_moments, min(e.distance) AS min_distance, "
        "avg(e.distance) AS mean_distance, max(e.distance) AS max_distance "
        "FROM prototypes p LEFT JOIN exact_pairs e ON e.cluster_id = p.cluster_id AND e.prototype_no = p.prototype_no "
        "GROUP BY p.cluster_id, p.prototype_no"
    )


PROTOTYPE_COVERAGE_SQL = prototype_coverage_sql()
