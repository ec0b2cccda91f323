"""Lines of files whose names start with '_' or '.', which Spark's file sources skip.

A Python data source reads them, each file in splits of bounded size. A split
takes the lines that begin in it, so every line is read once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SPLIT_BYTES = 128 << 20
_CHUNK = 1 << 20


def hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[tuple[str, str, int]]:
    """Path, name and size of the top-level files that start with '_' or '.' and end with ``suffix``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not system.exists(path):
        return []
    found = [(f.getPath(), f.getLen()) for f in system.listStatus(path) if f.isFile()]
    return [(p.toString(), p.getName(), size) for p, size in found if p.getName()[0] in "_." and p.getName().endswith(suffix)]


def _open(path: str):
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6] != "/" else path)
    return system.open_input_file(name)


def lines_of_split(path: str, start: int, end: int) -> Iterator[str]:
    """The lines that begin at the bytes from ``start`` to before ``end``; only a line feed ends a line."""
    with _open(path) as file:
        file.seek(max(0, start - 1))
        rest, at = b"", max(0, start - 1)
        skip = start > 0  # up to the end of the line that an earlier split has
        while at < end:
            chunk = file.read(_CHUNK)
            *lines, rest = (rest + chunk).split(b"\n")
            if not chunk:
                if rest and not skip:
                    yield rest.decode("utf-8", "replace")
                return
            for line in lines:
                if at >= end:
                    return
                if not skip:
                    yield line.decode("utf-8", "replace")
                skip = False
                at += len(line) + 1


class _Split(InputPartition):
    def __init__(self, path: str, name: str, start: int, end: int):
        self.path, self.name, self.start, self.end = path, name, start, end


class _HiddenLinesReader(DataSourceReader):
    def __init__(self, files: list[tuple[str, str, int]], split_bytes: int):
        self.files, self.split_bytes = files, split_bytes

    def partitions(self) -> list[_Split]:
        return [
            _Split(path, name, start, min(start + self.split_bytes, size))
            for path, name, size in self.files
            for start in range(0, size, self.split_bytes)
        ]

    def read(self, split: _Split) -> Iterator[tuple]:
        for line in lines_of_split(split.path, split.start, split.end):
            yield split.name, split.start, line


class HiddenLines(DataSource):
    """``source_file``, ``block_start`` and ``line`` of the files in the option ``files``."""

    @classmethod
    def name(cls) -> str:
        return "hidden_lines"

    def schema(self) -> str:
        return "source_file string, block_start long, line string"

    def reader(self, schema) -> DataSourceReader:
        return _HiddenLinesReader(json.loads(self.options["files"]), int(self.options["splitBytes"]))


def read_hidden_lines(spark: SparkSession, files: list[tuple[str, str, int]], split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The lines of ``files`` as found by :func:`hidden_files`, with the split each begins in."""
    spark.dataSource.register(HiddenLines)
    return spark.read.format("hidden_lines").option("files", json.dumps(files)).option("splitBytes", str(split_bytes)).load()
