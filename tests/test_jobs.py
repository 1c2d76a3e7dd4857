"""End-to-end jobs on the smallest data folder: properties that hold whatever the data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lookalike.operators.search import exact_radius_join as exact_join
from lookalike.operators.features import FeatureModel
from lookalike.operators.hashing import HashModel
from lookalike.plans import automatic, hashing, similarity, tables, training
from lookalike.plans.common import Inputs, fit_features
from lookalike.sources.sinks import overwrite_table, read_table
from lookalike.sources.tables import load

KEY = ["moment_id", "cluster_id", "prototype_no", "distance"]


def _keys(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def _rounded(pairs):
    return {(a, b, round(d, 9)) for a, b, d in pairs}


def test_hashed_prototype_matches_are_exact_pairs_with_high_recall(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    hashed = _keys(automatic.match_prototypes(spark, base, radius=2.0, out_dir=f"{scratch_dir}/h"), KEY)
    exact = _keys(automatic.exact_radius_join(spark, base, radius=2.0, out_dir=f"{scratch_dir}/e"), KEY)
    assert exact, "radius 2.0 should match something"
    assert hashed <= exact
    assert len(hashed) >= 0.95 * len(exact)


def test_automatic_run_writes_three_agreeing_tables_and_reruns_cleanly(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    out = f"{scratch_dir}/auto"
    first = automatic.automatic_comparison_run(spark, base, radius=2.0, out_dir=out).collect()
    report = automatic.automatic_comparison_run(spark, base, radius=2.0, out_dir=out)
    assert sorted(map(tuple, first)) == sorted(map(tuple, report.collect()))
    pairs = read_table(spark, f"{out}/pairs")
    protos = read_table(spark, f"{out}/prototypes")
    assert report.count() == pairs.count() == len(_keys(pairs, KEY)) > 0
    assert _keys(report, KEY) == _keys(pairs, KEY)
    assert _keys(pairs, ["cluster_id", "prototype_no"]) <= _keys(protos, ["cluster_id", "prototype_no"])
    assert report.where(F.col("product_b").isNull() & F.col("device_b").isNull()).count() == 0


def test_similarity_run_with_saved_models_is_a_subset_of_exact_probe_pairs(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    inputs = Inputs(spark, base)
    model_dir = f"{scratch_dir}/models"
    training.train_models(inputs, model_dir)
    radius = 1.0
    found = _keys(similarity.similarity_run(spark, base, model_dir=model_dir, radius=radius, out_dir=f"{scratch_dir}/s"),
                  ["moment_id", "probe_id", "distance"])
    model = fit_features(inputs)
    probes = similarity._encoded_probes(inputs, model, similarity.PROBE_STATUS, similarity.PROBE_COUNT)
    exact = _keys(
        exact_join(model.encode(inputs.records()), probes, radius, model.dim, "moment_id", "probe_id"),
        ["moment_id", "probe_id", "distance"],
    )
    assert _rounded(found) <= _rounded(exact)
    assert len(found) >= 0.95 * len(exact)


def test_neighbour_search_is_close_to_the_true_neighbours(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    hashed = [r.distance for r in similarity.nearest_neighbors(spark, base, k=50).collect()]
    exact = [r.distance for r in similarity.exact_nearest_neighbors(spark, base, k=50).collect()]
    assert len(hashed) <= 50 and hashed == sorted(hashed)
    assert all(h >= e - 1e-12 for h, e in zip(hashed, exact))
    matched = sum(1 for d in exact if any(abs(d - h) < 1e-9 for h in hashed))
    assert matched >= 0.8 * len(exact)


def test_training_appends_one_metric_row(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    history = f"{scratch_dir}/history"
    earlier = load(spark, base, "model_metrics")
    earlier.write.parquet(history)
    row = training.train_index(spark, base, history, run_no=7, model_dir=f"{scratch_dir}/models").collect()
    assert len(row) == 1 and row[0].metric_id == 10 and row[0].metric_name == "MAPE" and row[0].run_no == 7
    after = spark.read.parquet(history)
    assert after.count() == earlier.count() + 1
    assert sorted(map(tuple, after.exceptAll(spark.createDataFrame(row, after.schema)).collect())) == sorted(
        map(tuple, earlier.collect())
    )


def test_jobs_continue_from_saved_models_and_tables(spark, data_dir, scratch_dir, monkeypatch):
    base, models = f"{data_dir}/sf0.001", f"{scratch_dir}/models"
    training.train_models(Inputs(spark, base), models)
    fitted = _keys(automatic.match_prototypes(spark, base, radius=2.0), KEY)
    neighbours = similarity.match_record(spark, base).collect()

    def refit(*_):
        raise AssertionError("saved models must not be fitted again")

    monkeypatch.setattr(FeatureModel, "fit", refit)
    assert _keys(automatic.match_prototypes(spark, base, radius=2.0, model_dir=models), KEY) == fitted
    assert similarity.match_record(spark, base, model_dir=models).collect() == neighbours
    run = automatic.automatic_comparison_run(spark, base, radius=2.0, model_dir=models, out_dir=f"{scratch_dir}/run")
    monkeypatch.setattr(automatic, "_prototype_pairs", refit)
    report = automatic.comparison_report(spark, base, run_folder=f"{scratch_dir}/run")
    assert report.columns == run.columns and report.count() > 0
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, run.collect()))


def test_a_point_submitted_again_counts_with_its_latest_values(spark, data_dir, scratch_dir):
    # Made up: the first point is submitted again a day later with the values of another one.
    base = f"{data_dir}/sf0.001"
    points = load(spark, base, "reference_points")
    model = fit_features(Inputs(spark, base))
    good = model.encode(Inputs(spark, base).point_records(), id_col="point_id").orderBy("point_id").collect()
    first, other = good[0].point_id, good[-1].point_id
    later = F.lit("2030-01-01").cast(points.schema["submitted_at"].dataType)
    again = points.where(F.col("point_id") == other).withColumns({"point_id": F.lit(first), "submitted_at": later})
    points.where(F.col("point_id").isin(first, other)).unionByName(again).write.parquet(f"{scratch_dir}/reference_points.parquet")
    load(spark, base, "moments").write.parquet(f"{scratch_dir}/moments.parquet")
    found = {}
    for r in similarity.neighbors_many_queries(spark, scratch_dir, k=5).orderBy("point_id", "rank").collect():
        found.setdefault(r.point_id, []).append((r.moment_id, r.distance))
    assert found[first] == found[other]
    nearest = similarity.match_record(spark, scratch_dir, k=5).orderBy("distance", "moment_id").collect()
    assert [r.moment_id for r in nearest] == [i for i, _ in found[first]]
    assert [r.distance for r in nearest] == pytest.approx([d for _, d in found[first]])


def test_similarity_of_any_select_finds_every_pair(spark, data_dir):
    base, radius = f"{data_dir}/sf0.001", 0.3
    found = tables.sql_similarity_run(spark, base, radius=radius).collect()
    turned = "SELECT order_year, o_totalprice, order_day, o_orderkey, order_month, o_orderpriority, order_hour, o_orderstatus FROM ({})"
    same = tables.sql_similarity_run(spark, base, turned.format(tables.ORDERS), turned.format(tables.FINISHED_ORDERS), radius=radius).collect()
    assert sorted(found) == sorted(same)
    rows = spark.sql(tables.ORDERS)
    encoded = FeatureModel.fit(rows, "o_orderkey").encode(rows).join(rows.select("o_orderkey", "o_orderstatus"), "o_orderkey").collect()
    ids, x = np.array([r.o_orderkey for r in encoded]), np.array([r.features for r in encoded])
    probes = np.flatnonzero([r.o_orderstatus == "F" for r in encoded])
    near = np.sqrt(((x[:, None] - x[None, probes]) ** 2).sum(2)) < radius
    expected = {(int(ids[a]), int(ids[probes[b]])) for a, b in zip(*np.nonzero(near))}
    assert len(expected) > len(probes)
    assert {(r.id_a, r.id_b) for r in found} == expected


def test_a_stopped_write_leaves_the_earlier_rows(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    assert overwrite_table(spark.range(5), path).count() == 5
    # Made up: the second write fails in one of its tasks.
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        overwrite_table(broken, path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [0, 1, 2, 3, 4]
    assert overwrite_table(spark.range(2), path).count() == read_table(spark, path).count() == 2


def test_given_directions_take_the_place_of_random_ones(spark, data_dir):
    base = f"{data_dir}/odd"
    dirs = [t[0] for t in HashModel.random(17, 3, seed=5).directions]
    given = hashing.hash_signatures(spark, base, dirs=dirs).collect()
    assert sorted(given) == sorted(hashing.hash_signatures(spark, base, num_tables=3, seed=5).collect())
    assert similarity.nearest_neighbors(spark, base, dirs=dirs).collect() == similarity.nearest_neighbors(spark, base, num_tables=3, seed=5).collect()
