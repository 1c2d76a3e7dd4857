"""Screening sessions for their nearest anomaly prototype, and testing whether that tells anything.

The number of prototypes follows the number of anomaly clusters. They are
compared with each session inside its row, so sessions are neither copied nor
paired.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.calendar import utc_date
from lookalike.operators import prototypes as proto
from lookalike.operators.audit import SWEEP_COUNTS, sweep_counts
from lookalike.operators.features import FeatureModel, load_feature_model, save_feature_model
from lookalike.operators.hashing import HashModel
from lookalike.operators.report import attach_prototype
from lookalike.operators.search import nearest_of_few
from lookalike.plans import sql_parts as sql
from lookalike.plans.automatic import build_prototypes
from lookalike.plans.common import NUM_TABLES, RADIUS, SEED, Inputs, encoded_prototypes, fit_features, materialise, run_dir
from lookalike.plans.upkeep import CUTOFF, loaded_before
from lookalike.sources import records as rec
from lookalike.sources.sinks import overwrite_table

RADII = (0.05, 0.5, 1.0, 1.5, 2.0)
WIDTHS = (0.25, 0.5, 1.0, 2.0, 4.0)
PROJECTIONS = (1, 2, 3)
PROTOTYPE = ("cluster_id", "prototype_no")
#: Prototypes that one pass of the width sweep compares with all sessions.
POINTS_AT_ONCE = 4096


def train_screening(inputs: Inputs, model_dir: str, cutoff: datetime = CUTOFF) -> None:
    """Fit the feature model and build the prototypes on what was delivered before ``cutoff``; save both."""
    past = rec.moment_records(inputs.moments.where(loaded_before(cutoff)))
    save_feature_model(FeatureModel.fit(past, rec.ID), f"{model_dir}/feature_model")
    rows = materialise(rec.anomaly_records(past, inputs.scores), f"{model_dir}/anomaly_records")
    materialise(proto.cluster_prototypes(rows, rec.CLUSTER, rec.CATEGORICAL, rec.NUMERIC), f"{model_dir}/prototypes")


def screen_new_moments(
    spark: SparkSession,
    base_dir: str,
    cutoff: datetime = CUTOFF,
    radius: float = RADIUS,
    days: Sequence[date] | None = None,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The nearest anomaly prototype of every normal session row delivered since ``cutoff``.

    With ``model_dir``, what :func:`train_screening` saved there is used; without,
    it is trained first. ``days`` are the UTC days of delivery to screen, by
    default all since ``cutoff``. Each day has its own folder in
    ``<out_dir>/screening``, which a repeated day replaces. Matches within
    ``radius`` are written to ``<out_dir>/report`` with their prototypes.
    Returns the whole screening table.
    """
    inputs, out = Inputs(spark, base_dir), run_dir(spark, "screen_new_moments", out_dir)
    if model_dir is None:
        model_dir = f"{out}/models"
        train_screening(inputs, model_dir, cutoff)
    model, prototypes = load_feature_model(spark, f"{model_dir}/feature_model"), spark.read.parquet(f"{model_dir}/prototypes")
    day = utc_date(F.col("loaded_at"))
    new = inputs.moments.where(~loaded_before(cutoff))
    rows = rec.normal_records(rec.moment_records(new if days is None else new.where(day.isin(list(days))), ("loaded_at",)), inputs.scores)
    near = nearest_of_few(model.encode(rows, keep=("loaded_at",)), encoded_prototypes(model, prototypes), model.dim, PROTOTYPE)
    near = near.where(F.col("nearest").isNotNull()).groupBy("moment_id", "loaded_at").agg(F.min("nearest").alias("nearest"))
    screened = near.select(
        "moment_id", "loaded_at", *[f"nearest.{c}" for c in PROTOTYPE], "nearest.distance",
        (F.col("nearest.distance") < radius).alias("matched"), day.alias("loaded_day"),
    )
    screened = materialise(screened, f"{out}/latest")
    writer = screened.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("loaded_day").parquet(f"{out}/screening")
    found = {row[0] for row in screened.select("loaded_day").distinct().collect()}
    for empty in set(days or ()) - found:  # nothing is normal any more on such a day
        materialise(screened.limit(0).drop("loaded_day"), f"{out}/screening/loaded_day={empty}")
    table = spark.read.schema(screened.schema).parquet(f"{out}/screening").drop("loaded_day")
    overwrite_table(attach_prototype(table.where("matched"), prototypes, rec.FEATURES), f"{out}/report")
    return table


def lookalike_backtest(spark: SparkSession, base_dir: str, radii: Sequence[float] = RADII, out_dir: str | None = None) -> DataFrame:
    """Whether sessions first judged normal, but close to an anomaly prototype, are judged anomalous later more often than others.

    One row per radius: the sessions tested, those whose last verdict is
    anomalous, the same two counts for sessions within the radius of a prototype,
    the share of the latter that turned, and how many times the overall share that is.
    """
    inputs, out = Inputs(spark, base_dir), run_dir(spark, "lookalike_backtest", out_dir)
    at = F.col("scored_at")
    verdicts = inputs.scores.groupBy(rec.ID).agg(
        F.min_by("is_anomaly", at).alias("first"), F.min_by(rec.CLUSTER, at).alias(rec.CLUSTER), F.max_by("is_anomaly", at).alias("last")
    )
    model = fit_features(inputs)
    judged = inputs.records().join(verdicts, rec.ID)
    anomalies = materialise(judged.where("first = 1").drop("first", "last"), f"{out}/anomaly_records")
    prototypes = materialise(proto.cluster_prototypes(anomalies, rec.CLUSTER, rec.CATEGORICAL, rec.NUMERIC), f"{out}/prototypes")
    tested = nearest_of_few(model.encode(judged.where("first = 0"), keep=("last",)), encoded_prototypes(model, prototypes), model.dim, PROTOTYPE)
    turned = F.max(F.coalesce(F.col("last") == 1, F.lit(False))).alias("turned")
    sessions = tested.groupBy(rec.ID).agg(turned, F.min("nearest.distance").alias("distance"))
    close = [F.col("distance") < F.lit(float(r)) for r in radii]
    counts = sessions.agg(F.count("*").alias("n_sessions"), F.count_if("turned").alias("n_turned"), F.array(*[
        F.struct(F.lit(float(r)).alias("radius"), F.count_if(c).alias("n_close"), F.count_if(c & F.col("turned")).alias("n_close_turned"))
        for r, c in zip(radii, close)
    ]).alias("found")).select("n_sessions", "n_turned", F.explode("found").alias("f")).select("f.*", "n_sessions", "n_turned")
    hits = F.try_divide("n_close_turned", "n_close")
    return counts.select(
        "radius", "n_sessions", "n_turned", "n_close", "n_close_turned", hits.alias("hit_rate"),
        F.try_divide(hits, F.try_divide("n_turned", "n_sessions")).alias("lift"),
    )


def bucket_width_sweep(
    spark: SparkSession,
    base_dir: str,
    widths: Sequence[float] = WIDTHS,
    projections: Sequence[int] = PROJECTIONS,
    radii: Sequence[float] = RADII,
    num_tables: int = NUM_TABLES,
    seed: int = SEED,
    dirs: Sequence[Sequence[Sequence[float]]] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Share of pairs that hashing compares, and share of close pairs that it finds, for many bucket widths and projections.

    Normal sessions are compared with the anomaly prototypes once, for all
    settings together, and only counts leave a task. ``dirs`` gives the unit
    vectors of each table, random ones by ``seed`` otherwise; a table's first
    ``m`` serve every setting with ``m`` projections.
    """
    inputs, out = Inputs(spark, base_dir), run_dir(spark, "bucket_width_sweep", out_dir)
    model = fit_features(inputs)
    prototypes = materialise(build_prototypes(inputs, out), f"{out}/prototypes")
    if dirs is None:
        dirs = HashModel.random(model.dim, num_tables, 1.0, seed, max(projections)).directions
    rows = model.encode(rec.normal_records(inputs.records(), inputs.scores)).select("features")
    settings = [(float(w), m, float(r), 0, 0, 0, 0) for w in widths for m in projections for r in radii]
    counts = spark.createDataFrame(settings, SWEEP_COUNTS)
    # Tied modes can make many prototypes, so they are taken in slices; each slice is one pass.
    protos = encoded_prototypes(model, prototypes).select("features").toLocalIterator()
    while points := [row.features for row in islice(protos, POINTS_AT_ONCE)]:
        found = rows.mapInArrow(sweep_counts(points, dirs, widths, projections, radii), SWEEP_COUNTS)
        counts = counts.union(found)
    keys = ["bucket_width", "projections", "radius"]
    total = counts.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in counts.columns[3:]])
    return total.select(
        "bucket_width", F.col("projections").cast("int"), "radius", "n_pairs", F.try_divide("n_candidates", "n_pairs").alias("candidate_share"),
        "n_exact", "n_found", F.try_divide("n_found", "n_exact").alias("recall"),
    )


# -- Reference SQL (DuckDB over the input tables) ----------------------------


def screen_new_moments_sql(cutoff: datetime = CUTOFF, radius: float = RADIUS) -> str:
    past = f"epoch_us(loaded_at) < {int(cutoff.timestamp() * 1e6)}"
    return sql.with_ctes(
        sql.RECORDS.replace("records AS", "all_records AS"),
        f"records AS (SELECT * FROM all_records WHERE {past})",
        *sql.ENCODING_CTES[1:4],
        *sql.PROTOTYPE_CTES,
        *sql.ENCODED_PROTOTYPES,
        sql.NORMAL_IDS,
        f"fresh AS (SELECT * FROM all_records JOIN normal_ids USING (moment_id) WHERE NOT {past})",
        sql.raw_cte("raw_fresh", "fresh", "moment_id", keep=("loaded_at",)),
        sql.encoded_cte("encoded_fresh", "raw_fresh", "moment_id", keep=("loaded_at",)),
        f"near AS (SELECT DISTINCT e.moment_id, e.loaded_at, p.cluster_id, p.prototype_no, {sql.distance('e.features', 'p.features')} AS distance "
        "FROM encoded_fresh e CROSS JOIN encoded_prototypes p)",
    ) + (
        f"SELECT moment_id, loaded_at, cluster_id, prototype_no, distance, distance < {sql.dbl(radius)} AS matched FROM near "
        "QUALIFY row_number() OVER (PARTITION BY moment_id, loaded_at ORDER BY round(distance, 9), cluster_id, prototype_no) = 1"
    )


def lookalike_backtest_sql(radii: Sequence[float] = RADII) -> str:
    grid = ", ".join(f"({sql.dbl(r)})" for r in radii)
    first = sql.CURRENT.replace("current AS", "first_scores AS").replace("scored_at DESC", "scored_at")
    return sql.with_ctes(
        *sql.ENCODING_CTES,
        sql.CURRENT,
        first,
        sql.ANOMALIES.replace("JOIN current", "JOIN first_scores"),
        sql.MODES,
        sql.MEDIANS,
        sql.PROTOTYPES,
        *sql.ENCODED_PROTOTYPES,
        f"tested AS (SELECT e.moment_id, any_value(l.is_anomaly IS NOT DISTINCT FROM 1) AS turned, min({sql.distance('e.features', 'p.features')}) AS distance "
        "FROM encoded e JOIN first_scores f ON f.moment_id = e.moment_id AND f.is_anomaly = 0 JOIN current l ON l.moment_id = e.moment_id "
        "LEFT JOIN encoded_prototypes p ON true GROUP BY e.moment_id)",
        f"counts AS (SELECT g.radius, count(t.moment_id) AS n_sessions, count(*) FILTER (turned) AS n_turned, count(*) FILTER (distance < g.radius) AS n_close, "
        f"count(*) FILTER (distance < g.radius AND turned) AS n_close_turned FROM (VALUES {grid}) g(radius) LEFT JOIN tested t ON true GROUP BY g.radius)",
    ) + (
        "SELECT *, n_close_turned / nullif(n_close, 0) AS hit_rate, "
        "(n_close_turned / nullif(n_close, 0)) / nullif(n_turned / nullif(n_sessions, 0), 0) AS lift FROM counts"
    )


def bucket_width_sweep_sql(
    widths: Sequence[float] = WIDTHS, projections: Sequence[int] = PROJECTIONS, radii: Sequence[float] = RADII, num_tables: int = NUM_TABLES, seed: int = SEED
) -> str:
    tables = HashModel.random(len(rec.FEATURES), num_tables, 1.0, seed, max(projections)).directions
    places = lambda vec: "[" + ", ".join(sql.dot(vec, d) for table in tables for d in table) + "]"
    top = max(projections)

    def shared(width: float, m: int) -> str:
        same = lambda i: f"floor(x[{i}] / {sql.dbl(width)}) = floor(y[{i}] / {sql.dbl(width)})"
        return " OR ".join("(" + " AND ".join(same(t * top + j + 1) for j in range(m)) + ")" for t in range(num_tables))

    settings = " UNION ALL ".join(
        f"SELECT {sql.dbl(w)} AS bucket_width, {m} AS projections, distance, ({shared(w, m)}) AS shared FROM pairs" for w in widths for m in projections
    )
    grid = ", ".join(f"({sql.dbl(r)})" for r in radii)
    return sql.with_ctes(
        *sql.ENCODING_CTES, *sql.PROTOTYPE_CTES, *sql.ENCODED_PROTOTYPES, sql.NORMAL_IDS,
        f"pairs AS (SELECT {sql.distance('e.features', 'p.features')} AS distance, {places('e.features')} AS x, {places('p.features')} AS y "
        "FROM encoded e JOIN normal_ids USING (moment_id) CROSS JOIN encoded_prototypes p)",
    ) + (
        "SELECT bucket_width, projections, radius, count(*) AS n_pairs, count(*) FILTER (shared) / count(*) AS candidate_share, "
        "count(*) FILTER (distance < radius) AS n_exact, count(*) FILTER (shared AND distance < radius) AS n_found, "
        "count(*) FILTER (shared AND distance < radius) / nullif(count(*) FILTER (distance < radius), 0) AS recall "
        f"FROM ({settings}) CROSS JOIN (VALUES {grid}) g(radius) GROUP BY ALL"
    )


SCREEN_NEW_MOMENTS_SQL = screen_new_moments_sql()
LOOKALIKE_BACKTEST_SQL = lookalike_backtest_sql()
BUCKET_WIDTH_SWEEP_SQL = bucket_width_sweep_sql()
