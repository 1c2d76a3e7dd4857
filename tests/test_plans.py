"""Physical plans of the search jobs: no Cartesian products, no Python UDFs,
pruned scans and no shuffle of the session table before matching."""

from __future__ import annotations

import pytest

from lookalike.operators.hashing import HashModel
from lookalike.operators.search import exact_radius_join, hashed_radius_join
from lookalike.plans import automatic, similarity
from lookalike.plans.common import Inputs, encoded_prototypes, fit_features

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pairs(spark, data_dir, scratch_dir, exact: bool):
    inputs = Inputs(spark, f"{data_dir}/sf0.001")
    model = fit_features(inputs)
    protos = encoded_prototypes(model, automatic.build_prototypes(inputs, scratch_dir)).cache()
    protos.count()
    encoded = model.encode(inputs.records())
    if exact:
        return exact_radius_join(encoded, protos, 2.0, model.dim, "moment_id", "proto_key")
    hashes = HashModel.random(model.dim, 5, 2.0, 42)
    return hashed_radius_join(encoded, protos, hashes, 2.0, "moment_id", "proto_key")


@pytest.mark.parametrize("exact", [False, True])
def test_radius_joins_are_broadcast_equi_joins(spark, data_dir, scratch_dir, exact):
    plan = _pairs(spark, data_dir, scratch_dir, exact)
    text = _plan(plan)
    assert not any(op in text for op in FORBIDDEN), text
    assert "BroadcastHashJoin" in text
    scans = [line for line in text.splitlines() if "FileScan" in line and "moments.parquet" in line]
    assert scans and not any("loaded_at" in line or "customer_id" in line for line in scans), scans


def test_neighbour_searches_have_no_cartesian_product(spark, data_dir):
    for df in (
        similarity.nearest_neighbors(spark, f"{data_dir}/sf0.001", k=5),
        similarity.neighbors_many_queries(spark, f"{data_dir}/sf0.001", k=5),
    ):
        text = _plan(df)
        assert not any(op in text for op in FORBIDDEN), text
