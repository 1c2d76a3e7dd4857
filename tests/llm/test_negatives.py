"""Hard negatives against a full comparison (vectors are made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lookalike.llm import negatives
from lookalike.llm.negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, every, scale=256):
    kept = [(i, l, np.floor(np.array(v, np.float32).astype(float) * scale).astype(int)) for i, v, l in rows]
    found = set()
    for a, label, x in kept:
        if a % every:
            continue
        scored = sorted((-int(x @ y), i, l) for i, l, y in kept if i != a)
        for s, p, _ in [t for t in scored if t[2] == label][:5]:
            inside = [t for t in scored if t[2] != label and 30 * -s <= 100 * -t[0] <= 90 * -s]
            found |= {(a, p, r + 1, i, -s, -t) for r, (t, i, _) in enumerate(inside[:10])}
    return found


def test_the_curve_visits_every_cell_and_moves_to_a_neighbour():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert sorted(hilbert_keys(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_mined_rows_equal_a_full_comparison(spark, monkeypatch, spread):
    for name, value in {"BLOCK_ROWS": 32, "SHELF_ROWS": (100, 100), "ANCHORS_PER_TASK": 20, "ANCHORS_AT_ONCE": 7, "ZONES": 5}.items():
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 6))
    x = centres[rng.integers(0, 8, 900)] + rng.normal(size=(900, 6)) * spread
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[200:500] = x[200]  # a third of all rows are copies
    rows = [(int(i), [float(c) for c in v], int(l)) for i, (v, l) in enumerate(zip(x, rng.integers(0, 4, 900)))]
    odd = [(None, rows[0][1], 1), (901, None, 1), (902, rows[0][1], None), (903, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (904, [float("nan")] * 6, 1),
           (905, [float("inf")] * 6, 1), (906, [1.0], 1), (907, [], 1), (908, [1e9] * 6, 1), rows[0], rows[7]]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS id", "'x' AS shelf")
    found = mine_hard_negatives(table, F.col("vec_id") % 30 == 0).collect()
    assert len(found) == len(set(found)) and len(found) > 300
    assert {tuple(r) for r in found} == plain(rows, 30)


def test_anchors_without_partners_and_empty_tables_give_nothing(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 2), (2, [-1.0, 0.0], 1)], SCHEMA)
    assert mine_hard_negatives(few, F.col("vec_id") == 0).collect() == []
    assert mine_hard_negatives(few.limit(0), F.lit(True)).collect() == []
