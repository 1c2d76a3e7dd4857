"""Structured Streaming jobs over arriving session rows.

The models (feature encoding, hash directions, prototypes) are fixed before a
stream starts; each micro-batch is encoded and matched with the same code as
the batch jobs. Progress lives in a checkpoint folder, so a restarted query
resumes after the last committed batch.

Exactly-once output: the rejected-row stream uses Spark's file sink, whose
commit log hides files of unfinished batches. The ``foreachBatch`` jobs write
each batch into its own ``batch=<id>`` folder in replace mode, so a batch
replayed after a failure overwrites its own earlier attempt instead of
adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators.features import FeatureModel, load_feature_model
from lookalike.operators.hashing import HashModel, load_hash_model
from lookalike.operators.search import hashed_radius_join
from lookalike.plans.common import (
    BUCKET_LENGTH,
    NUM_TABLES,
    RADIUS,
    SEED,
    Inputs,
    encoded_prototypes,
    materialise,
    run_dir,
    stored_features,
    stored_hashes,
)
from lookalike.plans.automatic import PAIR_COLUMNS, build_prototypes
from lookalike.sources import records as rec
from lookalike.sources.tables import exists, table_path


def session_stream(
    spark: SparkSession, source: str, schema, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files below ``source``, or ``source`` itself if it is a file, read as a stream.

    Files are looked up recursively, so a table of many part files works, and
    each arriving batch may land as its own sub-folder. ``pattern`` narrows them
    down by file name.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows below ``path`` with their ``batch``; none before the first batch."""
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def _feature_model(inputs: Inputs, out: str, model_dir: str | None) -> FeatureModel:
    if model_dir:
        return load_feature_model(inputs.spark, f"{model_dir}/feature_model")
    return stored_features(inputs, f"{out}/models/feature_model")


def stream_encode_moments(
    spark: SparkSession,
    base_dir: str,
    source_dir: str | None = None,
    pattern: str | None = None,
    model_dir: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Encode arriving sessions with a saved feature model; quarantine the rest.

    The model is fitted on the session table of ``base_dir`` (or loaded from
    ``model_dir``). Returns every encoded row written so far.
    """
    inputs = Inputs(spark, base_dir)
    out = run_dir(spark, "stream_encode_moments", out_dir)
    model = _feature_model(inputs, out, model_dir)
    source = source_dir or table_path(base_dir, "moments")

    def encode_batch(batch: DataFrame, batch_id: int) -> None:
        records = rec.moment_records(batch)
        model.encode(records).write.mode("overwrite").parquet(f"{out}/encoded/batch={batch_id}")
        rejected = model.rejected(records).select(F.lit("moments").alias("source"), "record_id", "reason")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    stream = session_stream(spark, source, inputs.moments.schema, pattern, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(encode_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return _read_batches(spark, f"{out}/encoded", "moment_id string, features array<double>").drop("batch")


def stream_rejected_rows(
    spark: SparkSession,
    base_dir: str,
    source_dir: str | None = None,
    pattern: str | None = None,
    model_dir: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append arriving sessions that the saved model cannot encode to a quarantine table."""
    inputs = Inputs(spark, base_dir)
    out = run_dir(spark, "stream_rejected_rows", out_dir)
    model = _feature_model(inputs, out, model_dir)
    source = source_dir or table_path(base_dir, "moments")
    stream = session_stream(spark, source, inputs.moments.schema, pattern, max_files_per_trigger)
    rejected = model.rejected(rec.moment_records(stream)).select(
        F.lit("moments").alias("source"), "record_id", "reason"
    )
    query = (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{out}/quarantine")
    )
    _run_available(query)
    return spark.read.schema(rejected.schema).parquet(f"{out}/quarantine")


def stream_match_prototypes(
    spark: SparkSession,
    base_dir: str,
    source_dir: str | None = None,
    pattern: str | None = None,
    radius: float = RADIUS,
    num_tables: int = NUM_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Match arriving sessions against fixed prototypes; append new pairs.

    Prototypes, models and the normal-session list are written as tables
    before the stream starts (a rerun with the same ``out_dir`` reuses them).
    Pairs already written are remembered in the stream's state store, so a
    session delivered twice, or late, still yields each pair exactly once, and a
    batch takes no longer the more batches came before it.
    """
    inputs = Inputs(spark, base_dir)
    out = run_dir(spark, "stream_match_prototypes", out_dir)
    fixed = f"{out}/fixed"
    # The normal sessions are written last, so their commit marks a complete set.
    if exists(spark, f"{fixed}/normal_sessions/_SUCCESS"):
        model = load_feature_model(spark, f"{fixed}/feature_model")
        hashes = load_hash_model(spark, f"{fixed}/hash_model")
        protos = spark.read.parquet(f"{fixed}/prototypes_encoded")
        normal = spark.read.parquet(f"{fixed}/normal_sessions")
    else:
        model = stored_features(inputs, f"{fixed}/feature_model")
        hashes = stored_hashes(spark, model.dim, f"{fixed}/hash_model", num_tables, bucket_length, seed)
        prototypes = materialise(build_prototypes(inputs, fixed), f"{fixed}/prototypes")
        protos = materialise(encoded_prototypes(model, prototypes), f"{fixed}/prototypes_encoded")
        normal = materialise(rec.normal_session_ids(inputs.scores), f"{fixed}/normal_sessions")
    source = source_dir or table_path(base_dir, "moments")
    pairs_path = f"{out}/pairs"
    stream = session_stream(spark, source, inputs.moments.schema, pattern, max_files_per_trigger)
    pairs = hashed_radius_join(
        model.encode(rec.moment_records(stream)), protos, hashes, radius, rec.ID, "proto_key",
        right_keep=("cluster_id", "prototype_no"), distinct=False,
    )
    pairs = pairs.join(normal, rec.ID).select(*PAIR_COLUMNS).dropDuplicates(list(PAIR_COLUMNS))
    query = (
        pairs.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(pairs_path)
    )
    _run_available(query)
    return spark.read.schema(pairs.schema).parquet(pairs_path)
