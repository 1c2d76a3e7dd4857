"""Feature encoding on small hand-made tables (all values are made up for the tests)."""

from __future__ import annotations

import math

import pytest

from lookalike.operators.features import (
    FeatureModel,
    category_vocabulary,
    load_feature_model,
    save_feature_model,
    select_features,
)


def test_vocabulary_orders_by_count_then_label(spark):
    df = spark.createDataFrame([("1", "b"), ("2", "b"), ("3", "z"), ("4", "a"), ("5", None)], "id string, c string")
    vocab = {(r.label, r.idx) for r in category_vocabulary(df, ["c"]).collect()}
    assert vocab == {("b", 0), ("a", 1), ("z", 2)}


def test_unseen_and_null_labels_are_dropped(spark):
    train = spark.createDataFrame([("1", "b", 1.0), ("2", "b", 2.0), ("3", "z", 3.0), ("4", "a", 4.0)], "id string, c string, x double")
    model = FeatureModel.fit(train, "id")
    later = spark.createDataFrame([("p", "b", 1.0), ("q", "q", 1.0), ("r", None, 1.0)], "id string, c string, x double")
    assert [r.id for r in model.encode(later).collect()] == ["p"]
    reasons = {r.record_id: r.reason for r in model.rejected(later).collect()}
    assert reasons == {"q": "unseen:c", "r": "null:c"}


def test_null_and_nan_rows_are_dropped_and_statistics_are_sample_based(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [("a", 1.0, 7), ("b", 2.0, 7), ("c", 3.0, 7), ("d", None, 7), ("e", nan, 7)], "id string, x double, y int"
    )
    model = FeatureModel.fit(df, "id")
    assert model.assemble(df).count() == 3
    x, y = model.stats
    assert (x.mean, x.std, x.constant) == (2.0, 1.0, False)
    assert (y.mean, y.constant) == (7.0, True)
    later = spark.createDataFrame([("n", 4.0, 99)], "id string, x double, y int")
    assert model.encode(later).collect()[0].features == [2.0, 0.0]
    reasons = {r.record_id: r.reason for r in model.rejected(df).collect()}
    assert reasons == {"d": "null:x", "e": "nan:x"}


def test_feature_roles_put_categoricals_first(spark):
    df = spark.createDataFrame([(1, 2.0, "u", True, "v")], "id long, a double, b string, c boolean, d string")
    specs = select_features(df, "id")
    assert [(s.column_name, s.role) for s in specs] == [
        ("b", "categorical"),
        ("d", "categorical"),
        ("a", "numeric"),
        ("c", "numeric"),
    ]


def test_unsupported_feature_type_is_rejected(spark):
    df = spark.createDataFrame([(1, [1.0])], "id long, a array<double>")
    with pytest.raises(TypeError):
        select_features(df, "id")


def test_saved_model_encodes_identically(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a", "x", 1.0), ("b", "y", 5.0), ("c", "x", 2.5), ("d", "x", -1.0)], "id string, c string, v double"
    )
    model = FeatureModel.fit(df, "id")
    save_feature_model(model, f"{scratch_dir}/model")
    loaded = load_feature_model(spark, f"{scratch_dir}/model")
    before = sorted((r.id, tuple(r.features)) for r in model.encode(df).collect())
    after = sorted((r.id, tuple(r.features)) for r in loaded.encode(df).collect())
    assert before == after
    assert all(math.isfinite(v) for _, f in after for v in f)
