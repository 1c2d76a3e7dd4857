"""Customer watchlists and anomaly cases against brute force, and at radii that group much or nothing."""

from __future__ import annotations

import pytest

from lookalike.plans import review
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("radius", [0.05, 2.0])
def test_watchlist_matches_reference_sql(spark, data_dir, folder, radius):
    base = f"{data_dir}/{folder}"
    result = review.customer_watchlist(spark, base, radius=radius)
    columns, expected = duck_rows(base, review.customer_watchlist_sql(radius))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("radius", [0.5, 1.5])
def test_cases_match_reference_sql(spark, data_dir, folder, radius):
    base = f"{data_dir}/{folder}"
    result = review.anomaly_cases(spark, base, radius=radius)
    columns, expected = duck_rows(base, review.anomaly_cases_sql(radius))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    assert radius < 1 or any(row[3] > 1 for row in expected)


def test_without_a_radius_every_anomalous_session_is_a_case(spark, data_dir):
    cases = review.anomaly_cases(spark, f"{data_dir}/sf0.001", radius=0.0)
    assert cases.count() == cases.where("case_id = moment_id AND n_sessions = 1 AND n_customers = 1").count() > 0
