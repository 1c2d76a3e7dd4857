"""From raw documents to packed training sequences.

Each stage gets what the one before kept. All but the last return the columns
of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import queries
from lookalike.llm.jaccard import link_jaccard
from lookalike.llm.lines import remove_repeated_lines
from lookalike.llm.packing import pack_documents
from lookalike.llm.passages import remove_repeated_passages
from lookalike.llm.quality import fit_quality
from lookalike.sources.tables import job_dir, table_path


def _with_text(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents after a removal, without those that it left empty, and with their new length."""
    left = after.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in before.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(before.schema["n_chars"].dataType))
    return left.select(before.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "labels")))
    scored = model.score(docs.select(F.struct("*").alias("document"), "text"))
    return scored.where(F.col("score") >= queries.QUALITY_THRESHOLD).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove stretches of three lines that an earlier document has."""
    return _with_text(docs, remove_repeated_lines(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = link_jaccard(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 13-word passages that an earlier document has."""
    return _with_text(docs, remove_repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, queries.vocabulary_path())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    folder = job_dir(spark, "corpus", uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
