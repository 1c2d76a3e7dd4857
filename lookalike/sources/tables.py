"""Loading the input tables of a data folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name``, stored as the file or folder ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any file system that Spark reads; none if it does not exist."""
    if not exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [status.getPath().getName() for status in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)]


def work_root(spark: SparkSession) -> str:
    """Shared folder for result tables, models and stream checkpoints.

    Jobs write under the folder named by ``spark.checkpoint.dir`` so that every
    executor of a cluster sees the same files. The setting must be present.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        opt = sc._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        # A local-mode session has one machine, so a fresh local folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="lookalike-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below :func:`work_root` for one job's outputs."""
    return "/".join([work_root(spark), "lookalike", *parts])


def register_tables(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> None:
    """Register ``<base_dir>/<name>.parquet`` as temporary views named ``name``."""
    for name in names:
        spark.read.parquet(table_path(base_dir, name)).createOrReplaceTempView(name)


def sql_source(spark: SparkSession, query: str, base_dir: str | None = None, tables: tuple[str, ...] = ()) -> DataFrame:
    """An input defined by a SELECT over registered tables.

    With ``base_dir`` the named tables are registered as views first, so a
    query such as ``SELECT * FROM moments WHERE status = 'Exitosa'`` reads the
    data folder; filters and projections in the query reach the Parquet scan.
    """
    if base_dir is not None:
        register_tables(spark, base_dir, tables)
    return spark.sql(query)
