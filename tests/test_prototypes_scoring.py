"""Prototypes, medians, scores and audits on small hand-made tables (made up for the tests)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lookalike.operators import audit
from lookalike.operators.prototypes import cluster_prototypes, exact_medians, window_median
from lookalike.operators.scoring import (
    anomaly_score,
    distinct_scores,
    invalid_memberships,
    membership_arrays,
    top_anomaly_sessions,
    top_scores,
)

PROTO_SCHEMA = "cluster_id int, c1 string, c2 string, v int"


def test_prototypes_use_the_joint_mode_keep_ties_and_the_lower_median(spark):
    rows = [
        (0, "a", "x", 1), (0, "a", "y", 2), (0, "a", "z", 3), (0, "b", "w", 4), (0, "b", "w", 100),
        (1, "c", "x", 10), (1, "d", "y", 20),
        (2, None, "x", None),
        (None, "e", "x", 7),
    ]
    df = spark.createDataFrame(rows, PROTO_SCHEMA)
    got = sorted(
        (r.cluster_id, r.prototype_no, r.c1, r.c2, r.v)
        for r in cluster_prototypes(df, "cluster_id", ["c1", "c2"], ["v"]).collect()
    )
    assert got == [(0, 1, "b", "w", 3), (1, 1, "c", "x", 10), (1, 2, "d", "y", 10), (2, 1, None, "x", None)]


def test_median_of_one_to_four_is_two_and_keeps_the_type(spark):
    df = spark.createDataFrame([(0, 1), (0, 2), (0, 3), (0, 4), (0, None)], "g int, v int")
    row = exact_medians(df, "g", ["v"]).collect()[0]
    assert row.v == 2 and isinstance(row.v, int)
    approx = window_median(df.withColumn("id", df.v), "id", "g", ["v"]).collect()
    assert {r.v for r in approx} == {2}


def _lower_median(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    vals.sort(key=lambda v: (math.isnan(v), v))
    return vals[math.ceil(len(vals) / 2) - 1]


@pytest.mark.parametrize("accuracy", [50, 100_000])
def test_exact_medians_equal_brute_force_with_nan_null_and_a_hot_cluster(spark, accuracy):
    rng = np.random.default_rng(21)
    rows = []
    for g, n in [(0, 3000), (1, 40), (2, 7), (3, 1)]:
        for _ in range(n):
            u = rng.random()
            if u < 0.03:
                v = None
            elif u < 0.06:
                v = float("nan")
            else:
                v = float(rng.integers(0, 50)) if g != 1 else float(rng.normal())
            rows.append((g, v))
    rows += [(4, float("nan")), (4, 5.0), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.v for r in exact_medians(df, "g", ["v"], accuracy=accuracy).collect()}
    for g in {r[0] for r in rows}:
        expected = _lower_median([v for gg, v in rows if gg == g])
        if isinstance(expected, float) and math.isnan(expected):
            assert math.isnan(got[g])
        else:
            assert got[g] == expected, g


SCORE_ROWS = [
    ("a", 1, "[0.75,0.25]", 0),
    ("b", 1, "[0.75,0.25]", 0),
    ("c", 0, "[1.0,0.0]", 0),
    ("d", 1, "[1.0, 0.0]", 0),
    ("e", 1, "[0.25,0.75]", 1),
    ("f", 0, "[0.0,1.0]", 1),
]
SCORE_SCHEMA = "moment_id string, is_anomaly int, probability string, cluster_id int"


def test_scores_weight_by_inverse_cluster_size_and_keep_one_session_per_score(spark):
    scores = spark.createDataFrame(SCORE_ROWS, SCORE_SCHEMA)
    got = {r.moment_id: r.score for r in anomaly_score(scores).collect()}
    assert got == pytest.approx({"a": 0.3125, "b": 0.3125, "d": 0.25, "e": 0.4375})
    kept = {r.moment_id for r in distinct_scores(anomaly_score(scores)).collect()}
    assert kept == {"a", "d", "e"}
    top = top_scores(distinct_scores(anomaly_score(scores)), 2).collect()
    assert [(r.rank, r.moment_id) for r in top] == [(1, "d"), (2, "a")]
    assert [r.moment_id for r in top_anomaly_sessions(scores, scores, 2).collect()] == ["d", "a"]


def test_probability_text_parsing(spark):
    rows = [
        ("p1", "[0.2, 0.8]"),
        ("p2", "[1.5E-01,8.5e-1]"),
        ("p3", "[0.2,,0.8]"),
        ("p4", "NaN"),
        ("p5", "0.5;0.5"),
        ("p6", "[]"),
        ("p7", None),
    ]
    df = spark.createDataFrame([(i, 1, t, 0) for i, t in rows], SCORE_SCHEMA)
    got = {r.moment_id: r.probs for r in membership_arrays(df).collect()}
    assert got["p1"] == [0.2, 0.8]
    assert got["p2"] == [0.15, 0.85]
    assert got["p3"] == [0.2, None, 0.8]
    assert math.isnan(got["p4"][0]) and len(got["p4"]) == 1
    assert got["p5"] == [None]
    assert got["p6"] == [None]
    assert got["p7"] is None
    reasons = {r.moment_id: r.reason for r in invalid_memberships(df).collect()}
    assert reasons == {"p1": "count", "p2": "count", "p3": "bad_item", "p4": "bad_item", "p5": "bad_item", "p6": "bad_item", "p7": "null"}


def test_percentage_error_and_its_mean(spark):
    pairs = spark.createDataFrame(
        [([0.0], [2.0], 1.0), ([0.0], [4.0], 4.0), ([1.0], [1.0], 0.0)],
        "vector_a array<double>, vector_b array<double>, distance double",
    )
    errors = audit.percentage_error(pairs, 1)
    assert sorted((r.error is None, r.error) for r in errors.collect()) == [(False, 0.0), (False, 0.5), (True, None)]
    row = audit.mean_percentage_error(errors).collect()[0]
    assert (row.n_pairs, row.mape) == (3, 0.25)


def test_holdout_split_is_repeatable_and_independent_of_partitioning(spark):
    df = spark.range(20000).selectExpr("concat('m', id) AS moment_id", "array(CAST(id AS DOUBLE)) AS features")
    a = audit.holdout_split(df, "moment_id", 0.25, 7)
    b = audit.holdout_split(df.repartition(13), "moment_id", 0.25, 7)
    sa = {r.moment_id: r.in_corpus for r in a.collect()}
    sb = {r.moment_id: r.in_corpus for r in b.collect()}
    assert sa == sb
    share = sum(sa.values()) / len(sa)
    assert abs(share - 0.25) < 0.01
    probes = audit.sample_probes(a, "moment_id", 5, 7).collect()
    assert len({r.moment_id for r in probes}) == 5
    assert not any(sa[r.moment_id] for r in probes)


def test_top_anomalies_tell_apart_scores_by_nine_digits_among_known_sessions(spark):
    # Six rows share cluster 0, so a probability p scores p / 6.
    rows = [
        ("m1", 1, "[0.60000006]", 0), ("m2", 1, "[0.60000000]", 0), ("m3", 1, "[0.6000000000006]", 0),
        ("m0", 1, "[0.1]", 0), ("m4", 1, "[NaN]", 0), ("m5", 1, "[]", 0),
    ]
    scores = spark.createDataFrame(rows, "moment_id string, is_anomaly int, probability string, cluster_id int")
    sessions = spark.createDataFrame([(f"m{i}",) for i in range(1, 6)], "moment_id string")  # m0 was never delivered
    found = [(r.moment_id, r.score) for r in top_anomaly_sessions(scores, sessions, 5).collect()]
    assert [m for m, _ in found] == ["m2", "m1", "m4", "m5"]
    assert found[0][1] == 0.6 * (1 / 6) and found[1][1] == 0.60000006 * (1 / 6)
    assert found[2][1] != found[2][1] and found[3][1] is None
    assert [r.moment_id for r in top_anomaly_sessions(scores, sessions, 2).collect()] == ["m2", "m1"]
