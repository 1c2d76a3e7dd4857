"""Training-data jobs over the tables of a data folder.

Each job takes ``(spark, data_dir)``, applies one operator to a whole table with
its production settings, and returns one row per input row or piece, with
checksums in place of long texts.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm.archive import capture_histories, write_archives
from lookalike.llm.contamination import find_contamination
from lookalike.llm.jaccard import link_jaccard
from lookalike.llm.lines import remove_repeated_lines
from lookalike.llm.neighbours import nearest_vectors
from lookalike.llm.packing import pack_documents
from lookalike.llm.passages import remove_repeated_passages
from lookalike.llm.quality import fit_quality
from lookalike.llm.segmentation import decode_pieces, encode_pieces
from lookalike.llm.substrings import remove_repeated_substrings
from lookalike.llm.vectors import link_vectors
from lookalike.sources.tables import job_dir, table_path

#: Share of class 1 from which a document counts as good.
QUALITY_THRESHOLD = 0.7
#: Pages carry no time of their own, so all records of a crawl get one date.
CRAWL_DATE = "2026-01-01T00:00:00Z"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with a quarter of the ids held out from training."""
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(documents, labels.where(~held_out))
    scored = model.score(documents.select("doc_id", "text")).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    kept = remove_repeated_substrings(_read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of a document in training sequences of 2048 tokens."""
    pieces = pack_documents(_read(spark, data_dir, "documents"), vocabulary_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier stretch of three lines."""
    return remove_repeated_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return link_jaccard(_read(spark, data_dir, "documents"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages that an earlier one has."""
    kept = remove_repeated_passages(_read(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and return the captures that they hold."""
    folder = job_dir(spark, "archives", uuid4().hex)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    archives = write_archives(_read(spark, data_dir, "pages"), folder, CRAWL_DATE)
    return capture_histories(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each embedding belongs to."""
    return link_vectors(_read(spark, data_dir, "embeddings"))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document, and a checksum of the text that each decodes to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(_read(spark, data_dir, "documents"), model, n=3).withColumn("ids_crc32", F.crc32("ids"))
    return decode_pieces(encoded, model).withColumn("text_crc32", F.crc32("text")).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to each fiftieth one, searched among all."""
    return nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark, and the items behind them."""
    found = find_contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
