"""Similarity search over any tables: two SELECTs define the records and the probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookalike.operators.features import FeatureModel
from lookalike.operators.search import exact_radius_join
from lookalike.plans.common import RADIUS, materialise, run_dir
from lookalike.sources.sinks import overwrite_table
from lookalike.sources.tables import sql_source

ORDERS = """
SELECT o_orderkey, o_orderstatus, o_orderpriority, o_totalprice, hour(o_orderdate) AS order_hour,
       day(o_orderdate) AS order_day, month(o_orderdate) AS order_month, year(o_orderdate) AS order_year
FROM orders"""
FINISHED_ORDERS = f"{ORDERS} WHERE o_orderstatus = 'F'"


def sql_similarity_run(
    spark: SparkSession,
    base_dir: str,
    records: str = ORDERS,
    probes: str = FINISHED_ORDERS,
    id_col: str = "o_orderkey",
    radius: float = RADIUS,
    tables: tuple[str, ...] = ("orders",),
    out_dir: str | None = None,
) -> DataFrame:
    """Every record strictly within ``radius`` of a probe; the pair table is replaced.

    ``tables`` of the data folder can be named in both SELECTs. Text columns of
    the result are categories and all others numbers; the id is never a
    feature. Columns are taken by name, so their order does not matter. The
    encoding is fitted on the records and applied unchanged to the probes.
    """
    out = run_dir(spark, "sql_similarity_run", out_dir)
    rows = sql_source(spark, records, base_dir, tables)
    rows = rows.select(id_col, *sorted(set(rows.columns) - {id_col}))
    model = FeatureModel.fit(rows, id_col)
    left = model.encode(rows).withColumnRenamed(id_col, "id_a")
    # The join counts the probes before it reads them, so they are encoded once.
    right = materialise(model.encode(sql_source(spark, probes)).withColumnRenamed(id_col, "id_b"), f"{out}/probes")
    return overwrite_table(exact_radius_join(left, right, radius, model.dim, "id_a", "id_b"), f"{out}/pairs")
