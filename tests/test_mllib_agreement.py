"""Differential checks against Spark's own ML feature transformers."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lookalike.operators.features import FeatureModel
from lookalike.sources.records import moment_records
from lookalike.sources.tables import load, sql_source


def test_encoding_equals_string_indexer_assembler_and_scaler(spark, data_dir):
    # Rows with a NULL label would make the sequential indexers count
    # differently from per-column vocabularies, so compare on complete rows.
    records = moment_records(load(spark, f"{data_dir}/sf0.001", "moments")).dropna(subset=["product", "device", "status"])
    model = FeatureModel.fit(records, "moment_id")
    ours = sorted((r.moment_id, r.features) for r in model.encode(records).collect())

    cats = ["product", "device", "status"]
    indexed = records
    for c in cats:
        indexer = StringIndexer(inputCol=c, outputCol=f"{c}Index", stringOrderType="frequencyDesc", handleInvalid="skip")
        indexed = indexer.fit(indexed).transform(indexed)
    cols = [f"{c}Index" for c in cats] + [f.column_name for f in model.stats if f.role == "numeric"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="skip").transform(indexed)
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True).fit(assembled)
    theirs = sorted(
        (r.moment_id, r.scaled)
        for r in scaler.transform(assembled).select("moment_id", vector_to_array("scaled").alias("scaled")).collect()
    )
    # A session delivered again with corrected values repeats its id, so rows
    # are compared in (id, vector) order rather than by id alone.
    assert [k for k, _ in ours] == [k for k, _ in theirs]
    for (key, a), (_, b) in zip(ours, theirs):
        for i, (x, y) in enumerate(zip(a, b)):
            if model.stats[i].constant:
                assert x == 0.0
            else:
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y)), (key, i, x, y)


def test_sql_source_reads_a_filtered_projection(spark, data_dir):
    df = sql_source(
        spark,
        "SELECT moment_id, status FROM moments WHERE status = 'Exitosa'",
        base_dir=f"{data_dir}/sf0.001",
        tables=("moments",),
    )
    assert df.columns == ["moment_id", "status"]
    assert df.where(F.col("status") != "Exitosa").count() == 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(status,Exitosa)" in plan
