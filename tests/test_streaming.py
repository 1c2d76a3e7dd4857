"""Streaming jobs give the batch results exactly once across batches and restarts.

The session table is split into several files that arrive in two waves; the
second run reuses the first run's checkpoint, as a restart after a stop would.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lookalike.plans import automatic, features
from lookalike.plans.common import Inputs, stored_features
from lookalike.streaming import sessions
from lookalike.sources.tables import load


def _split_source(spark, base, folder, parts=3):
    moments = load(spark, base, "moments").withColumn("_part", F.abs(F.xxhash64("moment_id", "loaded_at")) % parts)
    names = []
    for p in range(parts):
        path = f"{folder}/staging/{p}"
        moments.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def _arrive(spark, staging_path, source_dir, name):
    spark.read.parquet(staging_path).coalesce(1).write.mode("overwrite").parquet(f"{source_dir}/{name}")


def _multiset(df, cols):
    return Counter(tuple(r[c] if not isinstance(r[c], list) else tuple(round(x, 12) for x in r[c]) for c in cols) for r in df.collect())


def test_stream_encoding_and_quarantine_survive_a_restart(spark, data_dir, scratch_dir):
    base = f"{data_dir}/odd"
    staging = _split_source(spark, base, scratch_dir)
    source = f"{scratch_dir}/source"
    out = f"{scratch_dir}/out"
    model_dir = f"{scratch_dir}/models"
    stored_features(Inputs(spark, base), f"{model_dir}/feature_model")
    for i in (0, 1):
        _arrive(spark, staging[i], source, f"wave{i}")
    kwargs = dict(source_dir=source, pattern="*.parquet", model_dir=model_dir, max_files_per_trigger=1)
    sessions.stream_encode_moments(spark, base, out_dir=out, **kwargs)
    _arrive(spark, staging[2], source, "wave2")
    encoded = sessions.stream_encode_moments(spark, base, out_dir=out, **kwargs)
    expected = features.feature_encoding(spark, base)
    assert _multiset(encoded, ["moment_id", "features"]) == _multiset(expected, ["moment_id", "features"])

    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch")
    rejected = features.rejected_rows(spark, base, out_dir=f"{scratch_dir}/rej").where("source = 'moments'")
    assert _multiset(quarantine, ["record_id", "reason"]) == _multiset(rejected, ["record_id", "reason"])

    streamed = sessions.stream_rejected_rows(spark, base, out_dir=f"{scratch_dir}/rq", **kwargs)
    assert _multiset(streamed, ["record_id", "reason"]) == _multiset(rejected, ["record_id", "reason"])


def test_stream_matching_equals_batch_matching_after_a_restart(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    staging = _split_source(spark, base, scratch_dir)
    source = f"{scratch_dir}/source"
    out = f"{scratch_dir}/out"
    kwargs = dict(source_dir=source, pattern="*.parquet", radius=2.0, max_files_per_trigger=1)
    _arrive(spark, staging[0], source, "wave0")
    sessions.stream_match_prototypes(spark, base, out_dir=out, **kwargs)
    _arrive(spark, staging[1], source, "wave1")
    _arrive(spark, staging[2], source, "wave2")
    # A late copy of already-seen rows must not produce a second pair.
    _arrive(spark, staging[0], source, "wave0_again")
    streamed = sessions.stream_match_prototypes(spark, base, out_dir=out, **kwargs)
    cols = ["moment_id", "cluster_id", "prototype_no", "distance"]
    batch = automatic.match_prototypes(spark, base, radius=2.0, out_dir=f"{scratch_dir}/batch")
    got, expected = _multiset(streamed, cols), _multiset(batch, cols)
    assert got == expected and sum(got.values()) > 0


def test_a_batch_replayed_after_a_crash_replaces_its_partial_output(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.001"
    staging = _split_source(spark, base, scratch_dir, parts=2)
    source = f"{scratch_dir}/source"
    out = f"{scratch_dir}/out"
    model_dir = f"{scratch_dir}/models"
    stored_features(Inputs(spark, base), f"{model_dir}/feature_model")
    kwargs = dict(source_dir=source, pattern="*.parquet", model_dir=model_dir, max_files_per_trigger=1)
    _arrive(spark, staging[0], source, "wave0")
    first = sessions.stream_encode_moments(spark, base, out_dir=out, **kwargs).count()
    # Made up for the test: rows a crashed attempt of the next batch left
    # behind before its commit was recorded.
    leftover = spark.createDataFrame([("crashed-attempt", [0.0] * 17)], "moment_id string, features array<double>")
    leftover.write.parquet(f"{out}/encoded/batch=1")
    _arrive(spark, staging[1], source, "wave1")
    encoded = sessions.stream_encode_moments(spark, base, out_dir=out, **kwargs)
    assert encoded.where("moment_id = 'crashed-attempt'").count() == 0
    expected = features.feature_encoding(spark, base)
    assert _multiset(encoded, ["moment_id", "features"]) == _multiset(expected, ["moment_id", "features"])
    assert 0 < first < encoded.count()


def test_streams_read_a_table_stored_as_a_folder_of_part_files(spark, data_dir, scratch_dir):
    base = f"{scratch_dir}/tables"
    for name in ("moments", "moment_scores", "reference_points"):
        load(spark, f"{data_dir}/odd", name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    encoded = sessions.stream_encode_moments(spark, base)
    expected = features.feature_encoding(spark, base)
    assert encoded.count() > 0
    assert _multiset(encoded, ["moment_id", "features"]) == _multiset(expected, ["moment_id", "features"])
    rejected = features.rejected_rows(spark, base, out_dir=f"{scratch_dir}/rej").where("source = 'moments'")
    streamed = sessions.stream_rejected_rows(spark, base)
    assert streamed.count() > 0
    assert _multiset(streamed, ["record_id", "reason"]) == _multiset(rejected, ["record_id", "reason"])
    cols = ["moment_id", "cluster_id", "prototype_no", "distance"]
    pairs = sessions.stream_match_prototypes(spark, base, radius=2.0)
    assert pairs.count() > 0
    assert _multiset(pairs, cols) == _multiset(automatic.match_prototypes(spark, base, radius=2.0), cols)
