"""Anomaly-cluster prototypes: a representative record per cluster.

A prototype combines the cluster's most frequent *tuple* of categorical values
(every tied tuple is kept; per-column modes could describe a record that never
occurs) with the lower median of each numeric column.

Exact lower medians are computed without gathering a cluster into one task,
even when one cluster holds a large share of all rows:

1. one grouped pass computes approximate quantiles a little below and a
   little above the median (Greenwald-Khanna sketches, merged map-side);
2. a second pass counts the values below the lower bound and the distinct
   values inside the band, aggregated partially before the shuffle;
3. a running count over the band alone picks the exact value.

The band holds about ``8 / accuracy`` of a cluster's values, so the only
ordered step is bounded by the sketch accuracy, not by the cluster size.
Small clusters (fewer rows than the accuracy) use their whole range as band.
NaN sorts above every number, NULL is ignored, and the column type is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookalike.operators.sizing import maybe_broadcast
from lookalike.sources.tables import work_root


INF = float("inf")
EXACT_ACCURACY = 100_000
APPROX_ACCURACY = 20_000


def category_tuple_counts(rows: DataFrame, cluster_col: str, cats: Sequence[str]) -> DataFrame:
    """Rows per cluster and combination of all categoricals; NULL is a value."""
    return rows.groupBy(cluster_col, *cats).agg(F.count(F.lit(1)).alias("n_rows"))


def joint_mode(counts: DataFrame, cluster_col: str, cats: Sequence[str]) -> DataFrame:
    """Every tuple whose count equals its cluster's maximum (ties kept).

    The rank filter plans as a partial group limit before the shuffle.
    """
    order = Window.partitionBy(cluster_col).orderBy(F.col("n_rows").desc())
    return (
        counts.withColumn("_rank", F.rank().over(order))
        .where(F.col("_rank") == 1)
        .select(cluster_col, *cats, "n_rows")
    )


def _is_float(rows: DataFrame, c: str) -> bool:
    return isinstance(rows.schema[c].dataType, (T.FloatType, T.DoubleType))


def _sortable(rows: DataFrame, c: str) -> Column:
    """The value as double with NaN mapped to +inf, so sketches order it last."""
    x = F.col(c).cast("double")
    if _is_float(rows, c):
        x = F.when(F.isnan(F.col(c)), F.lit(INF)).otherwise(x)
    return x


def _null_safe_join(rows: DataFrame, table: DataFrame, cluster_col: str) -> DataFrame:
    """Join per-cluster values back to rows (NULL cluster matches NULL).

    ``table`` is an aggregate with one row per cluster. It is written once and
    counted, so that a few clusters are broadcast and their many rows stay put.
    """
    work_root(rows.sparkSession)
    t = maybe_broadcast(table.withColumnRenamed(cluster_col, "_cl").checkpoint(), 64 * len(table.columns))
    return rows.join(t, rows[cluster_col].eqNullSafe(t["_cl"]), "inner").drop("_cl")


def _cast_back(rows: DataFrame, cluster_col: str, columns: Sequence[str], medians: DataFrame) -> DataFrame:
    return medians.select(
        cluster_col, *[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in columns]
    )


def approximate_medians(
    rows: DataFrame, cluster_col: str, columns: Sequence[str], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Per cluster, each column's approximate lower median (rank error at most n / accuracy)."""
    aggs = []
    for j, c in enumerate(columns):
        aggs.append(F.percentile_approx(_sortable(rows, c), 0.5, accuracy).alias(f"_m{j}"))
        if _is_float(rows, c):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"_nan{j}"))
            aggs.append(F.count_if(F.col(c) == F.lit(INF)).alias(f"_inf{j}"))
    agg = rows.groupBy(cluster_col).agg(*aggs)
    out = []
    for j, c in enumerate(columns):
        m = F.col(f"_m{j}")
        if _is_float(rows, c):
            m = F.when(
                (m == F.lit(INF)) & (F.col(f"_nan{j}") > 0) & (F.col(f"_inf{j}") == 0), F.lit(float("nan"))
            ).otherwise(m)
        out.append(m.alias(c))
    return _cast_back(rows, cluster_col, columns, agg.select(cluster_col, *out))


def exact_medians(
    rows: DataFrame, cluster_col: str, columns: Sequence[str], accuracy: int = EXACT_ACCURACY
) -> DataFrame:
    """Per cluster, each column's exact lower median: the smallest value v such
    that at least half of the non-NULL values are <= v."""
    delta = 4.0 / accuracy
    aggs = []
    for j, c in enumerate(columns):
        x = _sortable(rows, c)
        n = F.count(F.col(c))
        band = F.percentile_approx(x, [0.5 - delta, 0.5 + delta], accuracy)
        aggs.append(n.alias(f"_n{j}"))
        big = n >= F.lit(accuracy)
        aggs.append(F.when(big, band.getItem(0)).otherwise(F.lit(-INF)).alias(f"_lo{j}"))
        aggs.append(F.when(big, band.getItem(1)).otherwise(F.lit(INF)).alias(f"_hi{j}"))
    bounds = rows.groupBy(cluster_col).agg(*aggs)

    needed = rows.select(cluster_col, *columns)
    joined = _null_safe_join(needed, bounds, cluster_col)
    items = []
    for j, c in enumerate(columns):
        items.append(
            F.struct(
                F.lit(j).alias("j"),
                F.col(c).cast("double").alias("v"),
                _sortable(rows, c).alias("s"),
                F.col(f"_lo{j}").alias("lo"),
                F.col(f"_hi{j}").alias("hi"),
                F.col(f"_n{j}").alias("n"),
            )
        )
    long = joined.select(cluster_col, F.explode(F.array(*items)).alias("e")).select(cluster_col, "e.*")
    long = long.where(F.col("v").isNotNull() & (F.col("s") <= F.col("hi")))
    below = F.col("s") < F.col("lo")
    grouped = long.groupBy(
        cluster_col, "j", "n", below.alias("below"), F.when(~below, F.col("v")).alias("v")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    order = Window.partitionBy(cluster_col, "j").orderBy(F.col("below").desc(), F.col("v").asc())
    cum = F.sum("cnt").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    k = F.ceil(F.col("n") / F.lit(2.0))
    picked = grouped.withColumn("cum", cum).where((F.col("cum") >= k) & (F.col("cum") - F.col("cnt") < k))
    wide = picked.groupBy(cluster_col).agg(
        *[F.max(F.when(F.col("j") == j, F.col("v"))).alias(c) for j, c in enumerate(columns)]
    )
    clusters = bounds.select(F.col(cluster_col).alias("_cl"))
    full = clusters.join(wide, clusters["_cl"].eqNullSafe(wide[cluster_col]), "left").select(
        F.col("_cl").alias(cluster_col), *columns
    )
    return _cast_back(rows, cluster_col, columns, full)


def cluster_medians(
    rows: DataFrame, cluster_col: str, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """One row of lower medians per cluster (NULL is one cluster)."""
    if exact:
        return exact_medians(rows, cluster_col, columns)
    return approximate_medians(rows, cluster_col, columns)


def window_median(
    rows: DataFrame, id_col: str, cluster_col: str, columns: Sequence[str], exact: bool = False
) -> DataFrame:
    """Every row with its numeric columns replaced by its cluster's median.

    Medians are aggregated per cluster and joined back (broadcast when the
    cluster count allows), instead of a window that would gather a cluster's
    rows in one task.
    """
    medians = cluster_medians(rows, cluster_col, columns, exact=exact)
    base = rows.select(id_col, cluster_col)
    return _null_safe_join(base, medians, cluster_col).select(id_col, cluster_col, *columns)


def join_mode_median(
    modes: DataFrame, medians: DataFrame, cluster_col: str, cats: Sequence[str], nums: Sequence[str]
) -> DataFrame:
    """Prototype records: each modal tuple with its cluster's medians.

    NULL clusters never join. ``prototype_no`` numbers a cluster's tuples from
    1 in ascending tuple order, NULL first.
    """
    joined = modes.select(cluster_col, *cats).join(medians, cluster_col, "inner")
    order = Window.partitionBy(cluster_col).orderBy(*[F.col(c).asc_nulls_first() for c in cats])
    return joined.select(
        cluster_col,
        F.row_number().over(order).cast("int").alias("prototype_no"),
        *cats,
        *nums,
    )


def cluster_prototypes(
    anomalies: DataFrame, cluster_col: str, cats: Sequence[str], nums: Sequence[str], exact: bool = True
) -> DataFrame:
    """One or more prototype records per anomaly cluster (NULL clusters dropped)."""
    rows = anomalies.where(F.col(cluster_col).isNotNull())
    modes = joint_mode(category_tuple_counts(rows, cluster_col, cats), cluster_col, cats)
    medians = cluster_medians(rows, cluster_col, nums, exact=exact)
    return join_mode_median(modes, medians, cluster_col, cats, nums)
