"""Lists for staff who follow up anomalies: customers to watch, and cases of alike anomalies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators.components import connected_components
from lookalike.operators.search import exact_radius_join, nearest_of_few
from lookalike.plans import sql_parts as sql
from lookalike.plans.automatic import build_prototypes
from lookalike.plans.common import RADIUS, Inputs, encoded_prototypes, fit_features, materialise, run_dir
from lookalike.sources import records as rec

CASE_RADIUS = 0.5
CUSTOMER = "customer_id"


def customer_watchlist(spark: SparkSession, base_dir: str, radius: float = RADIUS, out_dir: str | None = None) -> DataFrame:
    """Per customer: sessions, anomalous ones, normal ones within ``radius`` of an anomaly prototype, and the closest of these.

    Every customer has a row. The nearest distance and its cluster cover all
    normal sessions, whatever the radius, and are NULL where none can be encoded.
    Sessions are compared with the prototypes while they are scanned; only
    narrow rows are exchanged, by session and then by customer.
    """
    inputs, out = Inputs(spark, base_dir), run_dir(spark, "customer_watchlist", out_dir)
    model = fit_features(inputs)
    prototypes = materialise(build_prototypes(inputs, out), f"{out}/prototypes")
    near = nearest_of_few(
        model.encode(inputs.records((CUSTOMER,)), keep=(CUSTOMER,)), encoded_prototypes(model, prototypes), model.dim, (rec.CLUSTER, "prototype_no")
    ).select(rec.ID, CUSTOMER, "nearest")
    # Rows that can't be encoded count as sessions too.
    every = inputs.moments.select(rec.ID, CUSTOMER, F.lit(None).cast(near.schema["nearest"].dataType).alias("nearest"))
    sessions = near.union(every).groupBy(rec.ID, CUSTOMER).agg(F.min("nearest").alias("nearest"))
    judged = sessions.join(rec.session_verdicts(inputs.scores).select(rec.ID, "is_anomaly"), rec.ID, "left")
    normal = F.col("is_anomaly") == 0
    customers = judged.groupBy(CUSTOMER).agg(
        F.count("*").alias("n_sessions"),
        F.count_if(F.col("is_anomaly") == 1).alias("n_anomalous"),
        F.count_if(normal & (F.col("nearest.distance") < F.lit(float(radius)))).alias("n_lookalike"),
        F.min(F.when(normal, F.col("nearest"))).alias("nearest"),
    )
    return customers.select(
        CUSTOMER, "n_sessions", "n_anomalous", "n_lookalike", F.col("nearest.distance").alias("nearest_distance"), F.col("nearest.cluster_id").alias("nearest_cluster")
    )


def anomaly_cases(spark: SparkSession, base_dir: str, radius: float = CASE_RADIUS, out_dir: str | None = None) -> DataFrame:
    """Anomalous sessions grouped into cases, with the sessions and customers of each case.

    Sessions closer than ``radius`` share a case, directly or through others. The
    case is named by its smallest session id. A session that resembles no
    other, or can't be encoded, is a case of its own.

    A wave can hold very many alike sessions, so its pairs are never listed:
    sessions in one cell of a grid whose diagonal is below the radius belong
    together anyway, and only links between cells are searched.
    """
    inputs, out = Inputs(spark, base_dir), run_dir(spark, "anomaly_cases", out_dir)
    model = fit_features(inputs)
    verdicts = rec.session_verdicts(inputs.scores).where("is_anomaly = 1").select(rec.ID)
    rows = inputs.records((CUSTOMER, "loaded_at")).join(verdicts, rec.ID)
    latest = rows.groupBy(rec.ID).agg(F.max_by(F.struct(*rec.FEATURES, CUSTOMER), "loaded_at").alias("row")).select(rec.ID, "row.*")
    sessions = materialise(latest, f"{out}/sessions")
    encoded = model.encode(sessions)
    if radius > 0:
        side = F.lit(radius / math.sqrt(model.dim) * (1 - 1e-9))
        encoded = encoded.withColumn("cell", F.transform("features", lambda x: F.floor(x / side)))
    else:
        encoded = encoded.withColumn("cell", F.array(rec.ID))
    named = encoded.groupBy("cell").agg(F.min(rec.ID).alias("a"))
    members = materialise(encoded.join(named, "cell").select(rec.ID, "features", "a"), f"{out}/members")
    points = materialise(members.select("features", "a").distinct(), f"{out}/points")
    links = exact_radius_join(points, points.withColumnRenamed("a", "b"), radius, model.dim, "a", "b", distinct=False)
    groups = connected_components(materialise(links.where("a < b").select("a", "b").distinct(), f"{out}/links"))
    grouped = members.join(groups, F.col("a") == F.col("vertex"), "left").select(rec.ID, F.coalesce("component", "a").alias("case_id"))
    cases = materialise(
        sessions.select(rec.ID, CUSTOMER).join(grouped, rec.ID, "left").select(rec.ID, CUSTOMER, F.coalesce("case_id", rec.ID).alias("case_id")), f"{out}/cases"
    )
    sizes = cases.groupBy("case_id").agg(F.count("*").alias("n_sessions"), F.count_distinct(CUSTOMER).alias("n_customers"))
    return cases.join(sizes, "case_id").select(rec.ID, CUSTOMER, "case_id", "n_sessions", "n_customers")


# -- Reference SQL (DuckDB over the input tables) ----------------------------


def customer_watchlist_sql(radius: float = RADIUS) -> str:
    records = sql.RECORDS.replace("loaded_at", "customer_id", 1)
    return sql.with_ctes(
        records,
        sql.VOCAB,
        sql.raw_cte("raw_records", "records", "moment_id", keep=("customer_id",)),
        sql.stats_cte("raw_records"),
        sql.encoded_cte("encoded", "raw_records", "moment_id", keep=("customer_id",)),
        sql.CURRENT,
        sql.ANOMALIES.replace("EXCLUDE (loaded_at)", "EXCLUDE (customer_id)"),
        sql.MODES,
        sql.MEDIANS,
        sql.PROTOTYPES,
        *sql.ENCODED_PROTOTYPES,
        sql.NORMAL_IDS,
        f"near AS (SELECT e.moment_id, e.customer_id, p.cluster_id, {sql.distance('e.features', 'p.features')} AS distance "
        "FROM encoded e JOIN normal_ids USING (moment_id) CROSS JOIN encoded_prototypes p)",
        f"alike AS (SELECT customer_id, count(DISTINCT moment_id) FILTER (distance < {sql.dbl(radius)}) AS n_lookalike, min(distance) AS nearest_distance FROM near GROUP BY customer_id)",
        "closest AS (SELECT customer_id, cluster_id FROM near QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 9), cluster_id) = 1)",
        "sessions AS (SELECT DISTINCT customer_id, moment_id FROM moments)",
        "counts AS (SELECT s.customer_id, count(*) AS n_sessions, count(*) FILTER (c.is_anomaly = 1) AS n_anomalous "
        "FROM sessions s LEFT JOIN current c USING (moment_id) GROUP BY s.customer_id)",
    ) + (
        "SELECT customer_id, n_sessions, n_anomalous, coalesce(n_lookalike, 0) AS n_lookalike, nearest_distance, cluster_id AS nearest_cluster "
        "FROM counts LEFT JOIN alike USING (customer_id) LEFT JOIN closest USING (customer_id)"
    )


def anomaly_cases_sql(radius: float = CASE_RADIUS) -> str:
    latest = "SELECT * FROM records JOIN (SELECT moment_id FROM current WHERE is_anomaly = 1) USING (moment_id) QUALIFY row_number() OVER (PARTITION BY moment_id ORDER BY loaded_at DESC) = 1"
    return sql.with_ctes(
        *sql.ENCODING_CTES,
        sql.CURRENT,
        f"taken AS ({latest})",
        "owners AS (SELECT DISTINCT t.moment_id, m.customer_id FROM taken t JOIN moments m ON m.moment_id = t.moment_id AND m.loaded_at = t.loaded_at)",
        sql.raw_cte("raw_taken", "taken", "moment_id"),
        sql.encoded_cte("encoded_taken", "raw_taken", "moment_id"),
        "links AS MATERIALIZED (SELECT x.moment_id AS a, y.moment_id AS b FROM encoded_taken x CROSS JOIN encoded_taken y "
        f"WHERE {sql.distance('x.features', 'y.features')} < {sql.dbl(radius)})",
        "reached AS (SELECT moment_id AS a, moment_id AS b FROM taken UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)",
        "cases AS (SELECT a AS moment_id, min(b) AS case_id FROM reached GROUP BY a)",
        "sizes AS (SELECT case_id, count(*) AS n_sessions, count(DISTINCT customer_id) AS n_customers FROM cases JOIN owners USING (moment_id) GROUP BY case_id)",
    ).replace("WITH ", "WITH RECURSIVE ", 1) + "SELECT moment_id, customer_id, case_id, n_sessions, n_customers FROM cases JOIN owners USING (moment_id) JOIN sizes USING (case_id)"


CUSTOMER_WATCHLIST_SQL = customer_watchlist_sql()
ANOMALY_CASES_SQL = anomaly_cases_sql()
