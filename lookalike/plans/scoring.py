"""Scoring jobs: membership parsing, cluster weights, anomaly scores, top anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators import scoring as sc
from lookalike.plans import sql_parts as sql
from lookalike.plans.common import Inputs, run_dir
from lookalike.sources import records as rec
from lookalike.sources.sinks import overwrite_table

TOP_N = 5


def anomaly_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score rows flagged anomalous."""
    return sc.anomaly_filter(Inputs(spark, base_dir).scores)


def membership_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every score row's probability text parsed into doubles."""
    return sc.membership_arrays(Inputs(spark, base_dir).scores)


def invalid_memberships(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score rows whose probability text cannot yield a score, written to a quarantine table."""
    bad = sc.invalid_memberships(Inputs(spark, base_dir).scores)
    return overwrite_table(bad, f"{run_dir(spark, 'invalid_memberships', out_dir)}/quarantine")


def cluster_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One over the number of score rows of each cluster."""
    return sc.cluster_weights(Inputs(spark, base_dir).scores)


def weighted_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomalous rows' probabilities weighted by their clusters' weights."""
    return sc.weighted_memberships(Inputs(spark, base_dir).scores)


def anomaly_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of weighted memberships of every anomalous score row."""
    return sc.anomaly_score(Inputs(spark, base_dir).scores)


def distinct_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One anomalous session per distinct score of 9 significant digits."""
    return sc.distinct_scores(sc.anomaly_score(Inputs(spark, base_dir).scores)).select("score", rec.ID)


def top_scores(spark: SparkSession, base_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` lowest distinct scores: the most typical anomalies first."""
    scored = sc.anomaly_score(Inputs(spark, base_dir).scores)
    return sc.top_scores(sc.distinct_scores(scored), n)


def top_anomalies(spark: SparkSession, base_dir: str, n: int = TOP_N, out_dir: str | None = None) -> DataFrame:
    """Session records of the ``n`` lowest-scoring anomalies; the comparison table is replaced.

    The ``n`` chosen sessions are a bounded side and are broadcast into the
    join with the session records.
    """
    inputs = Inputs(spark, base_dir)
    chosen = sc.top_anomaly_sessions(inputs.scores, inputs.moments, n)
    rows = inputs.records().join(F.broadcast(chosen), rec.ID, "inner")
    result = rows.select(rec.ID, "score", *rec.FEATURES)
    return overwrite_table(result, f"{run_dir(spark, 'top_anomalies', out_dir)}/comparison_points")


def scored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record rows of sessions that received a non-NULL anomaly score."""
    inputs = Inputs(spark, base_dir)
    return sc.scored_records(inputs.records(), inputs.scores)


# -- Reference SQL (DuckDB over the input tables) ----------------------------

_PARSED = f"""parsed AS (
  SELECT *, CASE WHEN probability IS NULL THEN NULL ELSE list_transform(
      string_split(regexp_replace(probability, '[\\[\\]]', '', 'g'), ','),
      lambda x: CASE WHEN regexp_full_match(trim(x), '{sql.DECIMAL_PATTERN}') THEN CAST(trim(x) AS DOUBLE)
                     WHEN trim(x) = 'NaN' THEN CAST('NaN' AS DOUBLE) END) END AS probs
  FROM moment_scores)"""

_WEIGHTS = """weights AS (
  SELECT cluster_id, count(*) AS n_rows, 1.0e0 / count(*) AS weight FROM moment_scores
  WHERE cluster_id IS NOT NULL GROUP BY cluster_id),
weight_map AS (SELECT map_from_entries(list((cluster_id, weight))) AS wm FROM weights)"""

_WEIGHTED = """weighted AS (
  SELECT p.moment_id, p.cluster_id,
         list_transform(p.probs, lambda x, i: x * coalesce(w.wm[CAST(i - 1 AS INTEGER)], 0.0e0)) AS weighted
  FROM parsed p CROSS JOIN weight_map w WHERE p.is_anomaly = 1)"""

_SCORED = "scored AS (SELECT moment_id, list_reduce(weighted, lambda a, b: a + b) AS score FROM weighted)"

_NINE_DIGITS = "CAST(printf('%.8e', score) AS DOUBLE)"
_DISTINCT = f"distinct_scores AS (SELECT {_NINE_DIGITS} AS score, min(moment_id) AS moment_id FROM scored GROUP BY {_NINE_DIGITS})"

ANOMALY_FILTER_SQL = "SELECT * FROM moment_scores WHERE is_anomaly = 1"

MEMBERSHIP_ARRAYS_SQL = sql.with_ctes(_PARSED) + "SELECT moment_id, cluster_id, probs FROM parsed"

CLUSTER_WEIGHTS_SQL = sql.with_ctes(_WEIGHTS) + "SELECT cluster_id, n_rows, weight FROM weights"

WEIGHTED_MEMBERSHIPS_SQL = sql.with_ctes(_PARSED, _WEIGHTS, _WEIGHTED) + "SELECT moment_id, cluster_id, weighted FROM weighted"

ANOMALY_SCORE_SQL = sql.with_ctes(_PARSED, _WEIGHTS, _WEIGHTED, _SCORED) + "SELECT moment_id, score FROM scored"

DISTINCT_SCORES_SQL = sql.with_ctes(_PARSED, _WEIGHTS, _WEIGHTED, _SCORED, _DISTINCT) + "SELECT score, moment_id FROM distinct_scores"

TOP_SCORES_SQL = sql.with_ctes(_PARSED, _WEIGHTS, _WEIGHTED, _SCORED, _DISTINCT) + (
    "SELECT CAST(row_number() OVER (ORDER BY score NULLS LAST, moment_id) AS INTEGER) AS rank, moment_id, score "
    f"FROM distinct_scores ORDER BY score NULLS LAST, moment_id LIMIT {TOP_N}"
)

INVALID_MEMBERSHIPS_SQL = sql.with_ctes(_PARSED) + (
    "SELECT * FROM (SELECT moment_id, is_anomaly, probability, cluster_id, model_version, scored_at, "
    "CASE WHEN probability IS NULL THEN 'null' "
    "WHEN list_bool_or(list_transform(probs, lambda x: x IS NULL OR isnan(x))) THEN 'bad_item' "
    "WHEN len(probs) <> (SELECT count(DISTINCT cluster_id) FROM moment_scores) THEN 'count' END AS reason "
    "FROM parsed) WHERE reason IS NOT NULL"
)

SCORED_RECORDS_SQL = sql.with_ctes(sql.RECORDS, _PARSED, _WEIGHTS, _WEIGHTED, _SCORED) + (
    f"SELECT moment_id, {', '.join(rec.FEATURES)} FROM records "
    "WHERE moment_id IN (SELECT moment_id FROM scored WHERE score IS NOT NULL)"
)

_PRESENT = """present AS (
  SELECT p.moment_id, CASE WHEN count(*) = count(p.probs[w.cluster_id + 1] * w.weight)
                           THEN sum(p.probs[w.cluster_id + 1] * w.weight) END AS score
  FROM (SELECT *, row_number() OVER () AS _row FROM parsed WHERE is_anomaly = 1) p CROSS JOIN weights w
  GROUP BY p._row, p.moment_id)"""

TOP_ANOMALIES_SQL = sql.with_ctes(sql.RECORDS, _PARSED, _WEIGHTS, _PRESENT) + (
    "SELECT r.moment_id, t.score, " + ", ".join(f"r.{c}" for c in rec.FEATURES) + " FROM records r JOIN ("
    "SELECT arg_min(score, moment_id) AS score, min(moment_id) AS moment_id FROM present "
    f"WHERE moment_id IN (SELECT moment_id FROM records) GROUP BY {_NINE_DIGITS} "
    f"ORDER BY {_NINE_DIGITS} NULLS LAST LIMIT {TOP_N}) t USING (moment_id)"
)
