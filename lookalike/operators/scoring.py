"""Anomaly scoring from cluster-membership probabilities.

The anomaly model gives every scored session a membership vector (as text)
and a cluster. Each cluster weighs one over its number of score rows, so a
membership in a large cluster contributes little; a session's score is the
sum of its weighted memberships. Low scores therefore mark the most *typical*
anomalies, which make good comparison points.

Cluster weights are a statistic sized by the number of clusters, the length of
one membership vector. One grouped count yields them as a single row, which is
broadcast to the score rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.functions.memberships import parse_probabilities

ID = "moment_id"
CLUSTER = "cluster_id"


def anomaly_filter(scores: DataFrame) -> DataFrame:
    """Score rows flagged anomalous; NULL flags drop out, repeats stay."""
    return scores.where(F.col("is_anomaly") == 1)


def membership_arrays(scores: DataFrame) -> DataFrame:
    """``(moment_id, cluster_id, probs)`` with the probability text parsed."""
    return scores.select(ID, CLUSTER, parse_probabilities(F.col("probability")).alias("probs"))


def cluster_weights(scores: DataFrame) -> DataFrame:
    """``(cluster_id, n_rows, weight = 1 / n_rows)`` over all score rows, any flag."""
    return (
        scores.where(F.col(CLUSTER).isNotNull())
        .groupBy(CLUSTER)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(CLUSTER, "n_rows", (F.lit(1.0) / F.col("n_rows")).alias("weight"))
    )


def _with_weights(scores: DataFrame) -> DataFrame:
    """Anomalous rows with the weights of all clusters, in cluster order, as ``_weights``."""
    pair = F.struct(F.col(CLUSTER).cast("int").alias("cluster"), F.col("weight").alias("weight"))
    weights = cluster_weights(scores).agg(F.sort_array(F.collect_list(pair)).alias("_weights"))
    return anomaly_filter(scores).crossJoin(F.broadcast(weights))


def weighted_memberships(scores: DataFrame) -> DataFrame:
    """``weighted[i] = probs[i] * w_i`` for anomalous rows; absent clusters weigh 0."""
    weights = F.map_from_entries("_weights")
    weighted = F.transform(
        parse_probabilities(F.col("probability")),
        lambda x, i: x * F.coalesce(F.try_element_at(weights, i.cast("int")), F.lit(0.0)),
    )
    return _with_weights(scores).select(ID, CLUSTER, weighted.alias("weighted"))


def anomaly_score(scores: DataFrame) -> DataFrame:
    """``(moment_id, score)``: sum of the weighted memberships; one NULL item makes it NULL."""
    total = F.aggregate(F.col("weighted"), F.lit(0.0), lambda acc, x: acc + x)
    return weighted_memberships(scores).select(ID, total.alias("score"))


def nine_digits(score: Column) -> Column:
    """``score`` rounded to 9 significant digits, so that only rounding noise is merged however small scores are."""
    return F.when(score.isNotNull(), F.format_string("%.8e", score).cast("double"))


def distinct_scores(scored: DataFrame) -> DataFrame:
    """One session per score of 9 significant digits (all NULLs are one group, all NaNs another), the smallest id."""
    return scored.groupBy(nine_digits(F.col("score")).alias("score")).agg(F.min(ID).alias(ID))


def top_scores(distinct: DataFrame, n: int = 5) -> DataFrame:
    """``(rank, moment_id, score)``: the ``n`` lowest scores, NULL last, ties by id."""
    order = [F.col("score").asc_nulls_last(), F.col(ID).asc()]
    top = distinct.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), ID, "score")


def present_cluster_score(scores: DataFrame) -> DataFrame:
    """``(moment_id, score)`` for anomalous rows, summing ``probs[c] * w_c`` over the
    clusters ``c`` that have score rows; a NULL or missing item makes it NULL."""
    weighted = _with_weights(scores).select(ID, "_weights", parse_probabilities(F.col("probability")).alias("_probs"))
    total = F.aggregate("_weights", F.lit(0.0), lambda acc, w: acc + F.get(F.col("_probs"), w["cluster"]) * w["weight"])
    return weighted.select(ID, F.when(F.size("_weights") > 0, total).alias("score"))


def top_anomaly_sessions(scores: DataFrame, sessions: DataFrame, n: int = 5) -> DataFrame:
    """``(moment_id, score)`` of the ``n`` lowest distinct scores among ``sessions``, one session per score.

    Scores are told apart by 9 significant digits and returned unrounded. NaN
    comes after all numbers and NULL last.
    """
    scored = present_cluster_score(scores).join(sessions.select(ID), ID, "left_semi")
    groups = scored.groupBy(nine_digits(F.col("score")).alias("_group")).agg(F.min(F.struct(ID, "score")).alias("_first"))
    return groups.orderBy(F.col("_group").asc_nulls_last()).limit(n).select("_first.*")


def invalid_memberships(scores: DataFrame) -> DataFrame:
    """Score rows whose probability text cannot yield a score, with a reason.

    ``null`` (no text), ``bad_item`` (an item is NULL or NaN) or ``count`` (the
    item count differs from the number of clusters), first reason first.
    """
    k = scores.where(F.col(CLUSTER).isNotNull()).select(CLUSTER).distinct().count()
    probs = parse_probabilities(F.col("probability"))
    bad_item = F.exists(probs, lambda x: x.isNull() | F.isnan(x))
    reason = (
        F.when(F.col("probability").isNull(), F.lit("null"))
        .when(bad_item, F.lit("bad_item"))
        .when(F.size(probs) != F.lit(k), F.lit("count"))
    )
    return scores.withColumn("reason", reason).where(F.col("reason").isNotNull())


def scored_records(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Record rows of sessions with at least one non-NULL anomaly score (semi-join)."""
    ids = anomaly_score(scores).where(F.col("score").isNotNull()).select(ID)
    return records.join(ids, ID, "left_semi")
