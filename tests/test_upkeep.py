"""Models that are kept current and used on new sessions, as daily and monthly runs do."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from lookalike.functions.calendar import utc_date
from lookalike.operators.features import load_feature_model
from lookalike.plans import screening, upkeep
from lookalike.plans.common import Inputs, fit_features
from lookalike.sources.sinks import read_table
from lookalike.sources.tables import load


def rows(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in df.collect())


def test_months_in_any_order_and_twice_give_the_fully_fitted_model(spark, data_dir, scratch_dir):
    inputs = Inputs(spark, f"{data_dir}/odd")
    months = upkeep.delivery_months(inputs)
    for added in ([months[-1]], months[:2], months[1:]):
        history = upkeep.update_feature_model(spark, inputs.base_dir, added, out_dir=scratch_dir)
    assert rows(history.select("loaded_month", "column_name", "n_rows")) == rows(
        upkeep.update_feature_model(spark, inputs.base_dir).select("loaded_month", "column_name", "n_rows")
    )
    kept, full = load_feature_model(spark, f"{scratch_dir}/feature_model"), fit_features(inputs)
    assert rows(kept.vocabulary) == rows(full.vocabulary)
    for a, b in zip(kept.stats, full.stats):
        assert (a.column_name, a.constant) == (b.column_name, b.constant)
        assert (a.mean, a.std) == pytest.approx((b.mean, b.std), rel=1e-9)


def test_drift_counts_unseen_labels_and_leaves_out_months_without_rows(spark, data_dir, scratch_dir):
    moments = load(spark, f"{data_dir}/sf0.001", "moments")
    late = F.lit(datetime(2026, 9, 10, tzinfo=timezone.utc)).cast(moments.schema["loaded_at"].dataType)
    # Made up: three deliveries two months after all others, from a device that training has never seen.
    new = moments.where("device IS NOT NULL").limit(3).withColumns({"loaded_at": late, "device": F.lit("reloj")})
    moments.unionByName(new).write.parquet(f"{scratch_dir}/moments.parquet")
    drift = upkeep.feature_drift(spark, scratch_dir).where("loaded_month > '2026-07-31'").collect()
    assert {(r.loaded_month, r.n_rows) for r in drift} == {(date(2026, 9, 1), 3)} and len(drift) == 17
    assert {r.column_name: r.n_unseen for r in drift if r.n_unseen} == {"device": 3}
    assert all(r.mean_shift is None and r.deviation is None for r in drift)


def test_screening_day_by_day_equals_screening_all_at_once(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    inputs = Inputs(spark, base)
    screening.train_screening(inputs, f"{scratch_dir}/models")
    given = dict(radius=3.5, model_dir=f"{scratch_dir}/models")
    once = rows(screening.screen_new_moments(spark, base, **given))
    new = inputs.moments.where(~upkeep.loaded_before(upkeep.CUTOFF))
    days = sorted(r[0] for r in new.select(utc_date(F.col("loaded_at"))).distinct().collect())
    for some in (days[10:], days[:12]):
        table = screening.screen_new_moments(spark, base, days=some, out_dir=f"{scratch_dir}/run", **given)
    assert rows(table) == once and any(r[-1] for r in once)
    report = read_table(spark, f"{scratch_dir}/run/report")
    assert report.count() == sum(r[-1] for r in once) and "product_b" in report.columns
