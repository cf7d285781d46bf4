"""Lines of text files and directory trees, large files split over many tasks.

Like Spark's text source, this cuts every file into byte ranges, and a range
gives the lines that begin in it.  Unlike that source, it reads names starting
with ``_`` or ``.``, drops a byte order mark, and fails with the file's name on
invalid UTF-8.  Lines end at CRLF, CR or LF.  Files are listed and opened with
``pyarrow.fs``, which takes paths and ``s3://``, ``gs://`` and ``hdfs://`` URIs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "name string, path string, text string"
PARTITION_BYTES = 32 << 20
LINES_PER_BATCH = 10_000
READ_AHEAD = 64 << 10
BREAK = re.compile(b"\r\n|\r|\n")
TEXT_BREAK = re.compile("\r\n|\r|\n")
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


@dataclass
class Range:
    name: str
    path: str
    start: int
    end: int


@dataclass
class Ranges(InputPartition):
    ranges: list[Range]


def cut_into_partitions(files: list[tuple[str, str, int]], size: int) -> list[Ranges]:
    """(name, path, bytes) of files as partitions of about ``size`` bytes:
    small files share one, large ones are cut."""
    partitions, held = [], 0
    for name, path, length in files:
        for start in range(0, length, size):
            end = min(start + size, length)
            if not partitions or held + end - start > size:
                partitions.append(Ranges([]))
                held = 0
            partitions[-1].ranges.append(Range(name, path, start, end))
            held += end - start
    return partitions


def lines_beginning_in(file, start: int, end: int) -> bytes:
    """The bytes of all lines of ``file`` that begin from ``start`` to before ``end``."""
    low = max(0, start - 1)  # the byte before tells whether a line begins at the start
    file.seek(low)
    data, complete = bytearray(file.read(end - low)), False

    def next_break(at: int) -> int:
        """Where the first line break from ``at`` on ends, reading on as needed."""
        nonlocal complete
        while True:
            found = BREAK.search(data, at)
            if found and (complete or found.end() < len(data) or found[0] != b"\r"):
                return found.end()
            if complete:
                return len(data)
            at = found.start() if found else len(data)
            more = file.read(READ_AHEAD)
            complete = not more
            data.extend(more)

    first = next_break(0) if start else 0
    if low + first >= end:
        return b""
    return bytes(data[first : next_break(end - 1 - low)])


class TextTreeReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.places = json.loads(options["places"])
        self.suffix = options["suffix"]
        self.size = int(options["partitionbytes"])

    def partitions(self) -> list[Ranges]:
        files = []
        for name, place in self.places.items():
            system, path = fs.FileSystem.from_uri(place)
            (info,) = system.get_file_info([path])
            infos = [info] if info.type == fs.FileType.File else system.get_file_info(fs.FileSelector(path, recursive=True))
            files += [(name, i.path, i.size) for i in infos if i.type == fs.FileType.File and i.path.endswith(self.suffix)]
        return cut_into_partitions(sorted(files), self.size) or [Ranges([])]

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        for part in partition.ranges:
            system, _ = fs.FileSystem.from_uri(self.places[part.name])
            with system.open_input_file(part.path) as file:
                data = lines_beginning_in(file, part.start, part.end)
            if part.start == 0:
                data = data.removeprefix(BYTE_ORDER_MARK)
            try:
                lines = TEXT_BREAK.split(data.decode("utf-8"))
            except UnicodeDecodeError as error:
                raise ValueError(f"invalid UTF-8 in file {part.path}") from error
            if not lines[-1]:
                lines.pop()
            for at in range(0, len(lines), LINES_PER_BATCH):
                some = lines[at : at + LINES_PER_BATCH]
                yield pa.RecordBatch.from_arrays([pa.array([v] * len(some)) for v in (part.name, part.path)] + [pa.array(some)], ["name", "path", "text"])


class TextTreeSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "wordloom_text_tree"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> TextTreeReader:
        return TextTreeReader(self.options)


def read_lines(spark: SparkSession, places: Mapping[str, str], suffix: str = "", partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """Every line below the given places: name (the key of the place), path, text.

    ``places`` maps names to directories, read at any depth, or single files.
    Only files ending in ``suffix`` are read.  A place that does not exist is an
    error that tells its name.
    """
    for name, place in places.items():
        system, path = fs.FileSystem.from_uri(place)
        if system.get_file_info([path])[0].type == fs.FileType.NotFound:
            raise FileNotFoundError(f"nothing there for {name}: {place}")
    spark.dataSource.register(TextTreeSource)
    reader = spark.read.format(TextTreeSource.name()).option("places", json.dumps(dict(places)))
    return reader.option("suffix", suffix).option("partitionBytes", str(partition_bytes)).load()
