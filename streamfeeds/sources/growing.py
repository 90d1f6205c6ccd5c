"""A stream of log files that keep growing.

Spark's own file source reads a file once, when it first sees it. This source
remembers how many bytes of each file it has read, and goes on from there. The
folder has to be mounted at one path on the driver and all executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "growing_lines"
#: One task reads so many bytes of a file, and hands on lines in pieces of this size.
TASK_BYTES, PIECE_BYTES = 128_000_000, 4_000_000


@dataclass
class Stretch(InputPartition):
    """Bytes of a file; the lines that start among them are read whole."""

    path: str
    start: int
    end: int


def end_of_lines(path: str, size: int, start: int = 0) -> int:
    """Where the last complete line of the first ``size`` bytes ends, looking back no further than ``start``."""
    with open(path, "rb") as file:
        while size > start:
            at = max(start, size - PIECE_BYTES)
            file.seek(at)
            found = file.read(size - at).rfind(b"\n")
            if found >= 0:
                return at + found + 1
            size = at
    return start


class GrowingLines(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "value string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return GrowingLinesReader(self.options["path"])


class GrowingLinesReader(DataSourceStreamReader):
    def __init__(self, folder: str) -> None:
        self.folder = folder.removeprefix("file://")
        self.known: dict[str, tuple[int, int]] = {}  # size of a file, and where its last line ended then

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        for folder, _, names in os.walk(self.folder):
            for name in names:
                if name.startswith((".", "_")):
                    continue
                path = os.path.join(folder, name)
                size = os.path.getsize(path)
                before, end = self.known.get(path, (0, 0))
                if size != before:
                    self.known[path] = size, end_of_lines(path, size, end if size > before else 0)
        return {os.path.relpath(path, self.folder): end for path, (_, end) in sorted(self.known.items())}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        found = []
        for name, last in end.items():
            first = start.get(name, 0)
            if last < first:  # another file under the old name
                first = 0
            path = os.path.join(self.folder, name)
            found += [Stretch(path, at, min(at + TASK_BYTES, last)) for at in range(first, last, TASK_BYTES)]
        return found

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        with open(partition.path, "rb") as file:
            if partition.start:
                file.seek(partition.start - 1)
                file.readline()  # the rest of a line that the stretch before has
            at = file.tell()
            while at < partition.end:
                data = file.read(min(PIECE_BYTES, partition.end - at))
                data += b"" if data.endswith(b"\n") else file.readline()
                at += len(data)
                lines = data.removesuffix(b"\n").split(b"\n")
                texts = [line.removesuffix(b"\r").decode("utf-8", "replace") for line in lines]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["value"])


def stream_growing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete line of the files in a folder, once, however the files grow.

    Sub-folders are watched, too. A last line without a line break waits until
    it has one. A file that became shorter counts as a new one. The checkpoint
    holds one number for each file, so finished logs should leave the folder.
    """
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format(FORMAT).load(folder)
