"""Training job: fit and save both models, audit distances, log the metric.

The metric history is an append-only table: a training run adds one row and
never rewrites earlier ones.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from lookalike.operators import audit
from lookalike.operators.features import FeatureModel, load_feature_model, save_feature_model
from lookalike.operators.hashing import HashModel, load_hash_model, save_hash_model
from lookalike.plans.common import BUCKET_LENGTH, NUM_TABLES, RADIUS, SEED, Inputs, fit_features, run_dir
from lookalike.sources import records as rec
from lookalike.sources.sinks import append_table

PROJECT = "similitud-sesiones"
MODEL = "LSH"
FRACTION = 0.25
AUDIT_PROBES = 5


def train_models(
    inputs: Inputs,
    model_dir: str,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
) -> tuple[FeatureModel, HashModel]:
    """Fit the feature model on all sessions and draw the hash directions; save
    both below ``model_dir`` (replacing earlier ones) and return the reloaded models."""
    spark = inputs.spark
    model = fit_features(inputs)
    save_feature_model(model, f"{model_dir}/feature_model")
    save_hash_model(HashModel.random(model.dim, num_tables, bucket_length, seed), spark, f"{model_dir}/hash_model")
    return load_feature_model(spark, f"{model_dir}/feature_model"), load_hash_model(spark, f"{model_dir}/hash_model")


def run_time() -> str:
    """The current UTC time as ``yyyy/MM/dd HH:mm:ss`` with the calendar year."""
    return datetime.now(timezone.utc).strftime("%Y/%m/%d %H:%M:%S")


def copied_history(inputs: Inputs, job: str) -> str:
    """Copy the data folder's ``model_metrics`` into a fresh folder of ``job``, to which rows can be appended."""
    path = f"{run_dir(inputs.spark, job)}/model_metrics"
    inputs.table("model_metrics").write.parquet(path)
    return path


def append_metric(
    spark: SparkSession,
    history_path: str,
    measured_at: str,
    project: str,
    model: str,
    metric_id: int,
    metric_name: str,
    run_no: int,
    metric_value: float | None,
) -> DataFrame:
    """Append one metric row to the history table; return the whole history."""
    row = audit.metric_record(spark, measured_at, project, model, metric_id, metric_name, run_no, metric_value)
    return append_table(row, history_path)


def append_metric_history(
    spark: SparkSession,
    base_dir: str,
    measured_at: str | None = None,
    project: str = PROJECT,
    model: str = MODEL,
    metric_id: int = 10,
    metric_name: str = "MAPE",
    run_no: int = 1,
    metric_value: float | None = 0.0,
    history_path: str | None = None,
) -> DataFrame:
    """Append one metric row, measured now unless ``measured_at`` is given; return the whole history.

    Without ``history_path``, the history is a copy of the data folder's ``model_metrics``.
    """
    history_path = history_path or copied_history(Inputs(spark, base_dir), "append_metric_history")
    return append_metric(spark, history_path, measured_at or run_time(), project, model, metric_id, metric_name, run_no, metric_value)


def train_index(
    spark: SparkSession,
    base_dir: str,
    history_path: str | None = None,
    project: str = PROJECT,
    model: str = MODEL,
    run_no: int = 1,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    radius: float = RADIUS,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save the models, run the distance audit, append its MAPE to the
    metric history at ``history_path``; return the appended row.

    Without ``history_path``, the history continues the data folder's
    ``model_metrics`` in the run's own folder, since input tables are never written.
    """
    inputs = Inputs(spark, base_dir)
    history_path = history_path or copied_history(inputs, "train_index")
    model_dir = model_dir or f"{run_dir(spark, 'train_index')}/models"
    features, hashes = train_models(inputs, model_dir, num_tables, bucket_length, seed)
    encoded = features.encode(inputs.records())
    result = audit.distance_audit(encoded, hashes, rec.ID, radius, FRACTION, AUDIT_PROBES, seed)
    mape = result.collect()[0]["mape"]
    row = audit.metric_record(spark, run_time(), project, model, 10, "MAPE", run_no, mape)
    append_table(row, history_path)
    return row


def distance_audit(
    spark: SparkSession,
    base_dir: str,
    seed: int = SEED,
    radius: float = RADIUS,
    fraction: float = FRACTION,
    n_probes: int = AUDIT_PROBES,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
) -> DataFrame:
    """Hashed matches of a random corpus against held-out probes, with the distance MAPE."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    hashes = HashModel.random(model.dim, num_tables, bucket_length, seed)
    return audit.distance_audit(model.encode(inputs.records()), hashes, rec.ID, radius, fraction, n_probes, seed)


def holdout_split(spark: SparkSession, base_dir: str, fraction: float = FRACTION, seed: int = SEED) -> DataFrame:
    """Every encoded session with its side of a repeatable random split."""
    inputs = Inputs(spark, base_dir)
    encoded = fit_features(inputs).encode(inputs.records())
    return audit.holdout_split(encoded, rec.ID, fraction, seed).select(rec.ID, "in_corpus")


def sample_probes(spark: SparkSession, base_dir: str, n: int = AUDIT_PROBES, fraction: float = FRACTION, seed: int = SEED) -> DataFrame:
    """``n`` random rows of the pool side of the split, with their vectors."""
    inputs = Inputs(spark, base_dir)
    encoded = fit_features(inputs).encode(inputs.records())
    return audit.sample_probes(audit.holdout_split(encoded, rec.ID, fraction, seed), rec.ID, n, seed)
