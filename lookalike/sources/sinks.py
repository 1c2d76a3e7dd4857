"""Result sinks: replace-mode and append-mode Parquet tables.

A replaced table is a folder with one sub-folder per version. Spark marks a
version as complete when its last file is written, and readers take the newest
complete one. So a table is never missing or half written, whatever stops the
job that replaces it. Earlier versions stay until someone removes them. Append
mode adds new files and never rewrites earlier ones.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lookalike.sources.tables import exists, folder_names

_VERSION = "version-"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions of a table, oldest first."""
    return sorted(name for name in folder_names(spark, path) if name.startswith(_VERSION))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``."""
    complete = (name for name in reversed(_versions(spark, path)) if exists(spark, f"{path}/{name}/_SUCCESS"))
    return next((f"{path}/{name}" for name in complete), None)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a table written by :func:`overwrite_table`."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(version)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new content of the table at ``path``; return the read-back."""
    spark = df.sparkSession
    earlier = _versions(spark, path)
    number = int(earlier[-1].split("-")[1]) + 1 if earlier else 1
    version = f"{path}/{_VERSION}{number:09d}-{uuid4().hex[:8]}"
    df.write.parquet(version)
    return spark.read.schema(df.schema).parquet(version)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path``; return the whole table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
