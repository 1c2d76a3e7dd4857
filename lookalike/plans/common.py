"""Shared steps of the jobs: loading inputs, fitting and storing models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators.features import FeatureModel, load_feature_model, save_feature_model
from lookalike.operators.hashing import HashModel, load_hash_model, save_hash_model
from lookalike.sources import records as rec
from lookalike.sources.tables import job_dir, load

# Defaults of the similarity search.
RADIUS = 0.05
NUM_TABLES = 5
BUCKET_LENGTH = 2.0
SEED = 42
NEIGHBOURS = 50
PROBE_STATUS = "Técnicamente Exitosa"
PROBE_COUNT = 10


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a fresh folder for this run below the shared work root."""
    return out_dir.rstrip("/") if out_dir else job_dir(spark, job, uuid.uuid4().hex)


@dataclass
class Inputs:
    """The input tables of one data folder."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.base_dir, name)

    @property
    def moments(self) -> DataFrame:
        return self.table("moments")

    @property
    def scores(self) -> DataFrame:
        return self.table("moment_scores")

    @property
    def points(self) -> DataFrame:
        return self.table("reference_points")

    def records(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return rec.moment_records(self.moments, extra)

    def point_records(self, extra: tuple[str, ...] = ()) -> DataFrame:
        return rec.reference_records(self.points, extra)


def fit_features(inputs: Inputs) -> FeatureModel:
    """Feature model fitted on every moments row."""
    return FeatureModel.fit(inputs.records(), rec.ID)


def stored_features(inputs: Inputs, path: str) -> FeatureModel:
    """Fit the feature model, save it as tables at ``path`` and load it back."""
    save_feature_model(fit_features(inputs), path)
    return load_feature_model(inputs.spark, path)


def stored_hashes(
    spark: SparkSession,
    dim: int,
    path: str,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
) -> HashModel:
    """Draw random directions, save them as a table at ``path`` and load them back."""
    save_hash_model(HashModel.random(dim, num_tables, bucket_length, seed), spark, path)
    return load_hash_model(spark, path)


def hash_model(
    dim: int,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    dirs: Sequence[Sequence[float]] | None = None,
) -> HashModel:
    """One projection per table: the unit vectors ``dirs``, or ``num_tables`` random ones by ``seed``."""
    return HashModel.random(dim, num_tables, bucket_length, seed) if dirs is None else HashModel.single(dirs, bucket_length)


def load_models(spark: SparkSession, model_dir: str) -> tuple[FeatureModel, HashModel]:
    """The ``feature_model`` and ``hash_model`` that a training job saved below ``model_dir``."""
    return load_feature_model(spark, f"{model_dir}/feature_model"), load_hash_model(spark, f"{model_dir}/hash_model")


def models_for(
    inputs: Inputs, out: str, model_dir: str | None, num_tables: int, bucket_length: float, seed: int
) -> tuple[FeatureModel, HashModel]:
    """Saved models if ``model_dir`` is given; else both are fitted, saved below ``out`` and loaded back."""
    if model_dir is not None:
        return load_models(inputs.spark, model_dir)
    model = stored_features(inputs, f"{out}/feature_model")
    return model, stored_hashes(inputs.spark, model.dim, f"{out}/hash_model", num_tables, bucket_length, seed)


def encoded_prototypes(model: FeatureModel, prototypes: DataFrame) -> DataFrame:
    """``(proto_key, features, cluster_id, prototype_no)`` of the encodable prototypes."""
    keyed = prototypes.withColumn(
        "proto_key", F.concat_ws(":", F.col("cluster_id").cast("string"), F.col("prototype_no").cast("string"))
    )
    return model.encode(keyed, id_col="proto_key", keep=("cluster_id", "prototype_no"))


def query_point(model: FeatureModel, inputs: Inputs, hashes: HashModel | None = None):
    """The encoded reference point with the smallest ``point_id`` (features and buckets).

    Of a point submitted more than once, the latest encodable row counts. Only this one row, sized by the feature count, reaches the driver.
    """
    points = inputs.point_records(extra=("submitted_at",))
    first_id = points.agg(F.min("point_id")).collect()[0][0]
    if first_id is None:
        raise ValueError("reference_points is empty: there is no query point")
    enc = model.encode(points.where(F.col("point_id") == F.lit(first_id)), id_col="point_id", keep=("submitted_at",))
    cols = [F.col("features")]
    if hashes is not None:
        cols.append(hashes.signature("features").alias("hashes"))
    row = enc.orderBy(F.col("submitted_at").desc_nulls_last(), F.col("features").desc()).select(*cols).limit(1).collect()
    if not row:
        raise ValueError(f"query point {first_id} cannot be encoded (NULL, NaN or unseen value)")
    feats = list(row[0]["features"])
    return (feats, list(row[0]["hashes"])) if hashes is not None else feats


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as an intermediate table of a run and continue from the written copy (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
