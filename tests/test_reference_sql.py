"""Every query with a reference statement returns exactly its rows.

The reference statements compute the same results in DuckDB by brute force;
they run on the smallest data folder and on the folder of odd rows (NULLs,
NaNs, repeats, unseen labels, malformed probability text).
"""

from __future__ import annotations

import pytest

from lookalike.plans import automatic, features, hashing, scoring, screening, similarity, upkeep
from lookalike.streaming import sessions
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "moment_records": (features.moment_records, features.MOMENT_RECORDS_SQL),
    "calendar_features": (features.calendar_features, features.CALENDAR_FEATURES_SQL),
    "select_features": (features.select_features, features.SELECT_FEATURES_SQL),
    "category_vocabulary": (features.category_vocabulary, features.CATEGORY_VOCABULARY_SQL),
    "encode_categories": (features.encode_categories, features.ENCODE_CATEGORIES_SQL),
    "assemble_vectors": (features.assemble_vectors, features.ASSEMBLE_VECTORS_SQL),
    "feature_statistics": (features.feature_statistics, features.FEATURE_STATISTICS_SQL),
    "feature_encoding": (features.feature_encoding, features.FEATURE_ENCODING_SQL),
    "standardize": (features.standardize, features.STANDARDIZE_SQL),
    "feature_model_roundtrip": (features.feature_model_roundtrip, features.STANDARDIZE_SQL),
    "rejected_rows": (features.rejected_rows, features.REJECTED_ROWS_SQL),
    "overwrite_result_table": (features.overwrite_result_table, features.MOMENT_RECORDS_SQL),
    "distinct_rows": (automatic.distinct_rows, automatic.DISTINCT_ROWS_SQL),
    "current_scores": (automatic.current_scores, automatic.CURRENT_SCORES_SQL),
    "anomaly_records": (automatic.anomaly_records, automatic.ANOMALY_RECORDS_SQL),
    "normal_records": (automatic.normal_records, automatic.NORMAL_RECORDS_SQL),
    "category_tuple_counts": (automatic.category_tuple_counts, automatic.CATEGORY_TUPLE_COUNTS_SQL),
    "joint_mode": (automatic.joint_mode, automatic.JOINT_MODE_SQL),
    "cluster_medians": (automatic.cluster_medians, automatic.CLUSTER_MEDIANS_SQL),
    "join_mode_median": (automatic.join_mode_median, automatic.JOIN_MODE_MEDIAN_SQL),
    "cluster_prototypes": (automatic.cluster_prototypes, automatic.CLUSTER_PROTOTYPES_SQL),
    "exact_radius_join": (automatic.exact_radius_join, automatic.EXACT_RADIUS_JOIN_SQL),
    "radius_calibration": (automatic.radius_calibration, automatic.RADIUS_CALIBRATION_SQL),
    "prototype_coverage": (automatic.prototype_coverage, automatic.PROTOTYPE_COVERAGE_SQL),
    "attach_prototype": (automatic.attach_prototype, automatic.ATTACH_PROTOTYPE_SQL),
    "attach_record": (automatic.attach_record, automatic.ATTACH_RECORD_SQL),
    "hash_signatures": (hashing.hash_signatures, hashing.HASH_SIGNATURES_SQL),
    "hash_model_roundtrip": (hashing.hash_model_roundtrip, hashing.HASH_MODEL_ROUNDTRIP_SQL),
    "bucket_sizes": (hashing.bucket_sizes, hashing.BUCKET_SIZES_SQL),
    "multi_projection_hashing": (hashing.multi_projection_hashing, hashing.MULTI_PROJECTION_HASHING_SQL),
    "radius_join": (hashing.radius_join, hashing.RADIUS_JOIN_SQL),
    "probe_filter": (similarity.probe_filter, similarity.PROBE_FILTER_SQL),
    "limit_probes": (similarity.limit_probes, similarity.LIMIT_PROBES_SQL),
    "pair_distances": (similarity.pair_distances, similarity.PAIR_DISTANCES_SQL),
    "exact_nearest_neighbors": (similarity.exact_nearest_neighbors, similarity.EXACT_NEAREST_NEIGHBORS_SQL),
    "anomaly_filter": (scoring.anomaly_filter, scoring.ANOMALY_FILTER_SQL),
    "membership_arrays": (scoring.membership_arrays, scoring.MEMBERSHIP_ARRAYS_SQL),
    "invalid_memberships": (scoring.invalid_memberships, scoring.INVALID_MEMBERSHIPS_SQL),
    "cluster_weights": (scoring.cluster_weights, scoring.CLUSTER_WEIGHTS_SQL),
    "weighted_memberships": (scoring.weighted_memberships, scoring.WEIGHTED_MEMBERSHIPS_SQL),
    "anomaly_score": (scoring.anomaly_score, scoring.ANOMALY_SCORE_SQL),
    "distinct_scores": (scoring.distinct_scores, scoring.DISTINCT_SCORES_SQL),
    "top_scores": (scoring.top_scores, scoring.TOP_SCORES_SQL),
    "top_anomalies": (scoring.top_anomalies, scoring.TOP_ANOMALIES_SQL),
    "scored_records": (scoring.scored_records, scoring.SCORED_RECORDS_SQL),
    "window_median": (automatic.window_median, automatic.WINDOW_MEDIAN_SQL),
    "match_prototypes": (automatic.match_prototypes, automatic.MATCH_PROTOTYPES_SQL),
    "comparison_report": (automatic.comparison_report, automatic.COMPARISON_REPORT_SQL),
    "match_probes": (similarity.match_probes, similarity.MATCH_PROBES_SQL),
    "similarity_run": (similarity.similarity_run, similarity.MATCH_PROBES_SQL),
    "percentage_error": (similarity.percentage_error, similarity.PERCENTAGE_ERROR_SQL),
    "mean_percentage_error": (similarity.mean_percentage_error, similarity.MEAN_PERCENTAGE_ERROR_SQL),
    "recall_audit": (similarity.recall_audit, similarity.RECALL_AUDIT_SQL),
    "nearest_neighbors": (similarity.nearest_neighbors, similarity.NEAREST_NEIGHBORS_SQL),
    "match_record": (similarity.match_record, similarity.NEAREST_NEIGHBORS_SQL),
    "neighbors_many_queries": (similarity.neighbors_many_queries, similarity.NEIGHBORS_MANY_QUERIES_SQL),
    "update_feature_model": (upkeep.update_feature_model, upkeep.UPDATE_FEATURE_MODEL_SQL),
    "feature_drift": (upkeep.feature_drift, upkeep.FEATURE_DRIFT_SQL),
    "screen_new_moments": (screening.screen_new_moments, screening.SCREEN_NEW_MOMENTS_SQL),
    "lookalike_backtest": (screening.lookalike_backtest, screening.LOOKALIKE_BACKTEST_SQL),
    "bucket_width_sweep": (screening.bucket_width_sweep, screening.BUCKET_WIDTH_SWEEP_SQL),
    "stream_encode_moments": (sessions.stream_encode_moments, features.FEATURE_ENCODING_SQL),
    "stream_rejected_rows": (sessions.stream_rejected_rows, features.STREAM_REJECTED_ROWS_SQL),
    "stream_match_prototypes": (sessions.stream_match_prototypes, automatic.MATCH_PROTOTYPES_SQL),
}

WIDE = 2.0
WIDE_CASES = {
    "match_prototypes": (
        lambda spark, base: automatic.match_prototypes(spark, base, radius=WIDE),
        automatic.match_prototypes_sql(WIDE),
    ),
    "comparison_report": (
        lambda spark, base: automatic.comparison_report(spark, base, radius=WIDE),
        automatic.comparison_report_sql(WIDE),
    ),
    "exact_radius_join": (
        lambda spark, base: automatic.exact_radius_join(spark, base, radius=WIDE),
        automatic.exact_pairs_sql(WIDE),
    ),
    "attach_prototype": (
        lambda spark, base: automatic.attach_prototype(spark, base, radius=WIDE),
        automatic.attach_prototype_sql(WIDE),
    ),
    "attach_record": (
        lambda spark, base: automatic.attach_record(spark, base, radius=WIDE),
        automatic.attach_record_sql(WIDE),
    ),
    "radius_join": (
        lambda spark, base: hashing.radius_join(spark, base, radius=WIDE),
        hashing.radius_join_sql(WIDE),
    ),
    "match_probes": (
        lambda spark, base: similarity.match_probes(spark, base, radius=WIDE),
        similarity._probe_pairs_sql(WIDE),
    ),
    "recall_audit": (
        lambda spark, base: similarity.recall_audit(spark, base, radius=WIDE),
        similarity._recall_sql(WIDE),
    ),
    "prototype_coverage": (
        lambda spark, base: automatic.prototype_coverage(spark, base, radius=WIDE),
        automatic.prototype_coverage_sql(WIDE),
    ),
    "multi_projection_hashing": (
        lambda spark, base: hashing.multi_projection_hashing(spark, base, projections=3),
        hashing.multi_projection_hashing_sql(projections=3),
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    query, statement = CASES[name]
    base = f"{data_dir}/{folder}"
    result = query(spark, base)
    columns, expected = duck_rows(base, statement)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(WIDE_CASES))
def test_pair_queries_match_reference_sql_at_a_wide_radius(spark, data_dir, name, folder):
    query, statement = WIDE_CASES[name]
    base = f"{data_dir}/{folder}"
    result = query(spark, base)
    columns, expected = duck_rows(base, statement)
    assert result.columns == columns
    assert len(expected) > 0
    assert_same_rows(result.collect(), expected)
