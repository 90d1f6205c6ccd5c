"""Plain-text logs: one row per line, column ``value``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamfeeds.schemas import LINE
from streamfeeds.sources.tables import stream_parquet


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a text file or folder, one row per line, blank lines kept."""
    return spark.read.text(path)


def stream_lines(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Watch a log folder and read each newly landed file once.

    Files must land complete (written elsewhere, then moved in): lines appended
    to a file after it was read are not read again. A file's lines come out in
    one micro-batch; rows are never retracted. ``recursive`` also watches
    files in sub-folders.
    """
    reader = spark.readStream.schema(LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(folder)


def stream_line_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``value`` column of stored lines (Parquet file or folder)."""
    reader = spark.readStream.schema(LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_parquet(spark, reader, path)
