"""Record tables: session rows in the shape the similarity jobs consume.

A record is an id plus 17 features: three categorical columns (product,
device, status) and fourteen numeric ones, among them the calendar parts of
the session start. Scores come from a separate anomaly model whose table may
hold repeats and re-scorings; the *current* score of a session is its latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.functions.calendar import calendar_columns

ID = "moment_id"
CATEGORICAL = ("product", "device", "status")
NUMERIC = (
    "n_trx",
    "n_retry",
    "n_failed",
    "amt_ok",
    "amt_failed",
    "amt_total",
    "start_hour",
    "start_day",
    "start_month",
    "start_year",
    "duration_min",
    "abandoned",
    "n_ok",
    "opportunity",
)
FEATURES = CATEGORICAL + NUMERIC
CLUSTER = "cluster_id"


def with_calendar(df: DataFrame, ts_col: str = "started_at") -> DataFrame:
    """Add start_hour, start_day, start_month, start_year (UTC) from ``ts_col``."""
    return df.withColumns(calendar_columns(F.col(ts_col)))


def record_rows(df: DataFrame, id_col: str = ID, extra: tuple[str, ...] = ()) -> DataFrame:
    """Id, the 17 features in record order, and any ``extra`` columns.

    Every input row is kept as delivered: no filtering, trimming or case change.
    """
    rows = with_calendar(df)
    return rows.select(id_col, *FEATURES, *extra)


def moment_records(moments: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The training record table: one row per moments row."""
    return record_rows(moments, ID, extra)


def reference_records(points: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Analyst-given comparison points in record shape, keyed by ``point_id``."""
    return record_rows(points, "point_id", extra)


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest score row of every session.

    Rows equal in (moment_id, scored_at) are copies, so taking the row with the
    maximum ``scored_at`` leaves no tie. ``max_by`` aggregates partially on the
    map side, so only one row per session and task crosses the shuffle.
    """
    payload = [c for c in scores.columns if c != ID]
    latest = F.max_by(F.struct(*payload), F.col("scored_at"))
    return scores.groupBy(ID).agg(latest.alias("_s")).select(ID, *[f"_s.{c}" for c in payload])


def session_verdicts(scores: DataFrame) -> DataFrame:
    """(moment_id, is_anomaly, cluster_id) of the current score of each session.

    Rows tied on (moment_id, scored_at) are copies, so each column can be taken
    at the latest ``scored_at`` on its own; fixed-width values keep the
    aggregation a hash aggregate with map-side partial results.
    """
    ts = F.col("scored_at")
    return scores.groupBy(ID).agg(
        F.max_by("is_anomaly", ts).alias("is_anomaly"), F.max_by(CLUSTER, ts).alias(CLUSTER)
    )


def anomaly_records(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Record rows of sessions whose current score flags them anomalous, with the cluster.

    Every delivery of such a session is kept; unscored sessions and NULL flags
    are neither normal nor anomalous.
    """
    verdicts = session_verdicts(scores).where(F.col("is_anomaly") == 1).drop("is_anomaly")
    return records.join(verdicts, ID, "inner")


def normal_records(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Record rows of sessions whose current score flags them normal."""
    verdicts = session_verdicts(scores).where(F.col("is_anomaly") == 0).select(ID)
    return records.join(verdicts, ID, "inner")


def normal_session_ids(scores: DataFrame) -> DataFrame:
    """Ids of sessions whose current score is normal, one row each."""
    return session_verdicts(scores).where(F.col("is_anomaly") == 0).select(ID)
