"""Stored Parquet tables, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping only ``columns`` if given.

    Selecting columns here lets the Parquet scan read only those columns.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def file_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Names of what lies in ``folder`` and fits ``pattern``; none if there is no such folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def stream_parquet(spark: SparkSession, reader: DataStreamReader, path: str) -> DataFrame:
    """Stream a Parquet table given as a folder or as a single file.

    The file source watches folders, so a single file is read through its
    folder with a file-name filter.
    """
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)
