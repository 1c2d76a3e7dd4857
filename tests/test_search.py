"""Radius joins and neighbour searches against brute force (inputs made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest

from lookalike.operators import search
from lookalike.operators.hashing import HashModel
from lookalike.operators.search import (
    exact_nearest,
    exact_radius_join,
    hashed_nearest,
    hashed_nearest_many,
    hashed_radius_join,
)

POINTS_1D = [(1, 0.5), (2, 1.5), (3, -0.01), (4, 9.0)]


def _points(spark, rows, id_name):
    return spark.createDataFrame([(i, [float(x)]) for i, x in rows], f"{id_name} long, features array<double>")


@pytest.mark.parametrize(
    "radius, expected",
    [
        (1.0, {(1, 1), (2, 2), (3, 3), (4, 4)}),
        (1.01, {(1, 1), (2, 2), (3, 3), (4, 4), (1, 2), (2, 1)}),
    ],
)
def test_hashed_join_on_one_dimension(spark, radius, expected):
    model = HashModel.single([[1.0]], bucket_length=2.0)
    a, b = _points(spark, POINTS_1D, "a"), _points(spark, POINTS_1D, "b")
    pairs = hashed_radius_join(a, b, model, radius, "a", "b")
    assert {(r.a, r.b) for r in pairs.collect()} == expected


def test_hashed_nearest_misses_across_the_origin(spark):
    model = HashModel.single([[1.0]], bucket_length=2.0)
    corpus = _points(spark, POINTS_1D, "id")
    rows = hashed_nearest(corpus, [0.01], [0], model, 4, "id").collect()
    assert [(r.id, round(r.distance, 6)) for r in rows] == [(1, 0.49), (2, 1.49)]


def _random_vectors(rng, n, dim, scale=1.0):
    vecs = rng.normal(size=(n, dim)) * scale
    vecs[1] = vecs[0]  # a repeated vector
    vecs[2] = vecs[0] + 0.0
    return vecs


def _brute_pairs(left, right, radius):
    out = set()
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            d = float(np.sqrt(np.sum((x - y) ** 2)))
            if d < radius:
                out.add((i, j))
    return out


@pytest.mark.parametrize("radius", [0.3, 1.0, 2.5])
def test_exact_join_equals_brute_force(spark, radius):
    rng = np.random.default_rng(3)
    left = _random_vectors(rng, 300, 5)
    right = np.vstack([left[:3], rng.normal(size=(7, 5))])
    ldf = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(left)], "l long, features array<double>")
    rdf = spark.createDataFrame([(j, [float(v) for v in y]) for j, y in enumerate(right)], "r long, features array<double>")
    got = {(r.l, r.r) for r in exact_radius_join(ldf, rdf, radius, 5, "l", "r").collect()}
    assert got == _brute_pairs(left, right, radius)


def test_hashed_join_is_a_subset_and_wide_buckets_find_everything(spark):
    rng = np.random.default_rng(5)
    left = _random_vectors(rng, 200, 4)
    right = rng.normal(size=(6, 4))
    ldf = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(left)], "l long, features array<double>")
    rdf = spark.createDataFrame([(j, [float(v) for v in y]) for j, y in enumerate(right)], "r long, features array<double>")
    exact = _brute_pairs(left, right, 1.5)
    narrow = HashModel.random(4, num_tables=3, bucket_length=0.5, seed=1)
    got = {(r.l, r.r) for r in hashed_radius_join(ldf, rdf, narrow, 1.5, "l", "r").collect()}
    assert got <= exact
    # Buckets have no offset, so the origin is always a boundary: shift the
    # points away from it so one huge bucket holds every point.
    shifted_l = ldf.selectExpr("l", "transform(features, x -> x + 100.0D) AS features")
    shifted_r = rdf.selectExpr("r", "transform(features, x -> x + 100.0D) AS features")
    wide = HashModel.single([[0.5, 0.5, 0.5, 0.5]], bucket_length=1e6)
    got_all = {(r.l, r.r) for r in hashed_radius_join(shifted_l, shifted_r, wide, 1.5, "l", "r").collect()}
    assert got_all == exact


def test_more_tables_never_lose_pairs(spark):
    rng = np.random.default_rng(9)
    left = rng.normal(size=(200, 4))
    right = rng.normal(size=(5, 4))
    ldf = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(left)], "l long, features array<double>")
    rdf = spark.createDataFrame([(j, [float(v) for v in y]) for j, y in enumerate(right)], "r long, features array<double>")
    three = HashModel.random(4, num_tables=3, bucket_length=1.0, seed=2)
    five = HashModel(three.directions + HashModel.random(4, 2, 1.0, seed=8).directions, 1.0)
    a = {(r.l, r.r) for r in hashed_radius_join(ldf, rdf, three, 2.0, "l", "r").collect()}
    b = {(r.l, r.r) for r in hashed_radius_join(ldf, rdf, five, 2.0, "l", "r").collect()}
    assert a <= b


def test_exact_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    vecs = rng.normal(size=(120, 3))
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(vecs)], "id long, features array<double>")
    q = [0.1, -0.2, 0.3]
    d = np.sqrt(((vecs - np.array(q)) ** 2).sum(axis=1))
    expected = sorted(range(len(vecs)), key=lambda i: (d[i], i))[:10]
    got = exact_nearest(df, q, 10, "id").collect()
    assert [r.id for r in got] == expected
    assert [r.rank for r in got] == list(range(1, 11))


def test_many_queries_equal_one_query_at_a_time(spark):
    rng = np.random.default_rng(13)
    vecs = rng.normal(size=(150, 3))
    queries = rng.normal(size=(4, 3))
    model = HashModel.random(3, num_tables=3, bucket_length=1.0, seed=4)
    corpus = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(vecs)], "id long, features array<double>")
    qdf = spark.createDataFrame([(f"q{j}", [float(v) for v in y]) for j, y in enumerate(queries)], "qid string, features array<double>")
    many = hashed_nearest_many(corpus, qdf, model, 5, "id", "qid").collect()
    sig = {r.qid: list(r.hashes) for r in qdf.select("qid", model.signature("features").alias("hashes")).collect()}
    for j, y in enumerate(queries):
        single = hashed_nearest(corpus, [float(v) for v in y], sig[f"q{j}"], model, 5, "id").collect()
        mine = sorted((r for r in many if r.qid == f"q{j}"), key=lambda r: r.rank)
        assert [r.id for r in mine] == [r.id for r in single]


def test_exact_join_without_broadcast_still_finds_every_pair(spark, monkeypatch):
    from lookalike.operators import search

    monkeypatch.setattr(search, "small_enough", lambda *args, **kwargs: False)
    rng = np.random.default_rng(17)
    left = _random_vectors(rng, 150, 4)
    right = np.vstack([left[:3], rng.normal(size=(20, 4))])
    ldf = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(left)], "l long, features array<double>")
    rdf = spark.createDataFrame([(j, [float(v) for v in y]) for j, y in enumerate(right)], "r long, features array<double>")
    joined = exact_radius_join(ldf, rdf, 1.2, 4, "l", "r")
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "_key" in plan and "Broadcast" not in plan
    assert {(r.l, r.r) for r in joined.collect()} == _brute_pairs(left, right, 1.2)
    hashed = HashModel.random(4, num_tables=3, bucket_length=1.0, seed=3)
    found = {(r.l, r.r) for r in hashed_radius_join(ldf, rdf, hashed, 1.2, "l", "r").collect()}
    assert found <= _brute_pairs(left, right, 1.2)


def test_two_large_sides_meet_in_keys_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_PAIRS", 2500)
    monkeypatch.setattr(search, "_fits", lambda *_: False)
    rng = np.random.default_rng(11)
    left, right = rng.normal(size=(900, 4)), rng.normal(size=(700, 4))
    left[:300], right[:250] = 0.5, 0.5 + rng.normal(size=(250, 4)) * 0.01  # a third of all rows in one place
    ldf = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(left)], "l long, features array<double>")
    rdf = spark.createDataFrame([(j, [float(v) for v in y]) for j, y in enumerate(right)], "r long, features array<double>")
    for radius in (0.4, 3.0):
        got = [(r.l, r.r) for r in exact_radius_join(ldf, rdf, radius, 4, "l", "r", distinct=False).collect()]
        assert len(got) == len(set(got)) and set(got) == _brute_pairs(left, right, radius)
        sides = [search._prefixed(df, name, "features", (), side) for df, name, side in ((ldf, "l", "l"), (rdf, "r", "r"))]
        keyed_l, keyed_r, tasks = search.split_cells(*sides, search.grid_model(4, radius, search.SPLIT_TO))
        counts = keyed_l.groupBy("_key").count().withColumnRenamed("count", "n").join(keyed_r.groupBy("_key").count(), "_key")
        pairs = [r.n * r["count"] for r in counts.collect()]
        # Blocks are dealt by hash, so their sizes vary a little around the bound.
        assert max(pairs) <= 2 * 2500 and sum(pairs) <= 2500 * tasks


def test_gaps_between_values_part_rows_without_copies(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_PAIRS", 5000)
    monkeypatch.setattr(search, "MAX_ROWS", 50)
    monkeypatch.setattr(search, "_fits", lambda *_: False)
    points = np.random.default_rng(5).integers(0, 6, size=(1200, 3)) * 0.7
    rows = [(i, [float(v) for v in x]) for i, x in enumerate(points)]
    ldf, rdf = (spark.createDataFrame(rows, f"{name} long, features array<double>") for name in "lr")
    sides = search._prefixed(ldf, "l", "features", (), "l"), search._prefixed(rdf, "r", "features", (), "r")
    _, keyed, tasks = search.split_cells(*sides, search.grid_model(3, 0.5, search.SPLIT_TO))
    assert keyed.count() == 1200 and tasks >= 2400 // 50
    got = [(r.l, r.r) for r in exact_radius_join(ldf, rdf, 0.5, 3, "l", "r").collect()]
    assert len(got) == len(set(got)) and set(got) == _brute_pairs(points, points, 0.5)


@pytest.mark.parametrize("few_keys", [True, False])
def test_no_key_of_two_large_sides_gathers_rows_without_a_partner(spark, monkeypatch, few_keys):
    monkeypatch.setattr(search, "MAX_ROWS", 100)
    monkeypatch.setattr(search, "_fits", lambda *_: False)
    monkeypatch.setattr(search, "small_enough", lambda *_: few_keys)
    # The first feature is a category; one of its values has most of the left rows and no right row,
    # another has a single right row among many left ones.
    rng = np.random.default_rng(8)
    left = np.column_stack([np.repeat([0.0, 5.0, 9.0], [600, 250, 50]), rng.normal(size=(900, 3))])
    right = np.vstack([left[[700]], left[850:] + 0.01])
    ldf = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(left)], "l long, features array<double>")
    rdf = spark.createDataFrame([(j, [float(v) for v in y]) for j, y in enumerate(right)], "r long, features array<double>")
    sides = search._prefixed(ldf, "l", "features", (), "l"), search._prefixed(rdf, "r", "features", (), "r")
    for side in search.split_cells(*sides, search.grid_model(4, 0.5, search.SPLIT_TO))[:2]:
        assert max(r["count"] for r in side.groupBy("_key").count().collect()) <= 100
    got = [(r.l, r.r) for r in exact_radius_join(ldf, rdf, 0.5, 4, "l", "r").collect()]
    assert len(got) == len(set(got)) and set(got) == _brute_pairs(left, right, 0.5)


def test_neighbours_of_many_queries_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(12)
    corpus, queries = rng.normal(size=(3000, 4)), rng.normal(size=(9, 4))
    corpus[:, 3], queries[:, 3] = rng.integers(0, 3, 3000) * 2, rng.integers(0, 3, 9) * 2  # a feature with few values
    corpus[:1000] = corpus[0]
    model = HashModel.random(4, num_tables=3, bucket_length=0.5, seed=2)
    directions = np.array([t[0] for t in model.directions])
    cells, near = np.floor(corpus @ directions.T / 0.5), np.floor(queries @ directions.T / 0.5)
    cdf = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(corpus)], "id long, features array<double>")
    qdf = spark.createDataFrame([(j, [float(v) for v in y]) for j, y in enumerate(queries)], "q long, features array<double>")
    expected = set()
    for j, y in enumerate(queries):
        distance = np.sqrt(((corpus - y) ** 2).sum(1))
        shared = np.flatnonzero((cells == near[j]).any(1))
        top = sorted(shared, key=lambda i: (round(distance[i], 9), i))[:20]
        expected |= {(j, rank + 1, int(i)) for rank, i in enumerate(top)}
    for small in (True, False):
        monkeypatch.setattr(search, "small_enough", lambda *_: small)
        got = {(r.q, r["rank"], r.id) for r in hashed_nearest_many(cdf, qdf, model, 20, "id", "q").collect()}
        assert got == expected
    sides = [search._prefixed(df, name, "features", (), side) for df, name, side in ((cdf, "id", "l"), (qdf, "q", "r"))]
    assert 3 in search.few_valued(sides[0], "_l_vec", 4)
    monkeypatch.setattr(search, "small_enough", lambda *_: True)
    met = search.reachable_pairs(sides[0], sides[1].selectExpr("*", "1.0D AS _reach"), model, [3]).count()
    assert met == (corpus[:, None, 3] == queries[None, :, 3]).sum() < 0.5 * len(corpus) * len(queries)
