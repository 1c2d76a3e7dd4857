"""Audits are unmoved by repeated deliveries and by the order of their input."""

from __future__ import annotations

from lookalike.operators.audit import distance_audit, holdout_split, sample_probes
from lookalike.operators.hashing import HashModel


def _encoded(spark, rows):
    return spark.createDataFrame(rows, "moment_id string, features array<double>")


def test_the_distance_audit_counts_a_repeated_pair_once(spark):
    rows = [(f"m{i}", [float(i % 5), float(i % 3)]) for i in range(60)]
    model = HashModel.random(2, num_tables=3, bucket_length=4.0, seed=1)
    once = distance_audit(_encoded(spark, rows), model, "moment_id", radius=2.5).first()
    corpus_only = {r.moment_id for r in holdout_split(_encoded(spark, rows), "moment_id").where("in_corpus").collect()}
    again = rows + [r for r in rows if r[0] in corpus_only] * 2
    repeated = distance_audit(_encoded(spark, again), model, "moment_id", radius=2.5).first()
    assert once.n_pairs > 0
    assert repeated == once
    assert once.mape == 0.0


def test_sampled_probes_do_not_depend_on_the_order_of_the_input(spark):
    rows = [(f"m{i // 2}", [float(i)]) for i in range(40)]
    picked = []
    for order in (rows, rows[::-1], rows[7:] + rows[:7]):
        split = holdout_split(_encoded(spark, order).coalesce(1), "moment_id")
        picked.append([tuple(r) for r in sample_probes(split, "moment_id", n=5).collect()])
    assert len(picked[0]) == 5
    assert picked[0] == picked[1] == picked[2]


def test_fitting_a_table_without_an_encodable_row_gives_no_vectors(spark):
    from lookalike.operators.features import FeatureModel

    records = spark.createDataFrame([("a", None, 1.0), ("b", "x", None)], "id string, kind string, size double")
    assert FeatureModel.fit(records, "id").encode(records).count() == 0


def test_only_a_long_vocabulary_is_joined_by_shuffling(spark, monkeypatch):
    from lookalike.operators import features

    records = spark.createDataFrame([(str(i), f"{i:04d}" * 50, "ab"[i % 2], float(i)) for i in range(40)], "id string, code string, kind string, size double")
    model = features.FeatureModel.fit(records, "id")
    monkeypatch.setattr(features, "BROADCAST_BYTES", 1000)
    assert model.vocab_bytes["code"] > 1000 > model.vocab_bytes["kind"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = model.encode(records)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
