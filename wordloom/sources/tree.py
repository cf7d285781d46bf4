"""A directory-tree source that sees every file, hidden-looking names too.

Spark's file sources leave out names starting with ``_`` or ``.`` (they are
reserved for job metadata such as ``_SUCCESS``), but a book tree may hold
ordinary books with such names.  This Python data source lists the tree on
the driver -- as Spark's own file index does -- with ``pyarrow.fs``, which
understands local paths and ``s3://``, ``gs://`` and ``hdfs://`` URIs, and
reads the files on the executors, a group of files per partition.

Rows have the shape of a stored-file table: lang_dir (first directory below
the root), rel_path (the rest of the path), content, size_bytes and
modified_at.  Files directly under the root have an empty lang_dir.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

SCHEMA = StructType(
    [
        StructField("lang_dir", StringType(), False),
        StructField("rel_path", StringType(), False),
        StructField("content", BinaryType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("modified_at", TimestampType(), True),
    ]
)

# Files are grouped into partitions of about this many bytes.
DEFAULT_PARTITION_BYTES = 64 << 20


@dataclass
class _Files(InputPartition):
    paths: list


def _split(base: str, path: str) -> tuple[str, str]:
    rel = path[len(base) :].lstrip("/")
    head, _, tail = rel.partition("/")
    return (head, tail) if tail else ("", head)


class _TreeReader(DataSourceReader):
    def __init__(self, options: dict):
        self.root = options["path"]
        self.suffix = options.get("suffix", "")
        self.partition_bytes = int(options.get("partitionBytes", DEFAULT_PARTITION_BYTES))

    def partitions(self):
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.root)
        infos = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
        files = sorted(
            (i.path, i.size or 0)
            for i in infos
            if i.type == fs.FileType.File and i.path.endswith(self.suffix)
        )
        groups, current, size = [], [], 0
        for path, n in files:
            current.append(path)
            size += n
            if size >= self.partition_bytes:
                groups.append(_Files(current))
                current, size = [], 0
        if current:
            groups.append(_Files(current))
        return groups or [_Files([])]

    def read(self, partition: _Files) -> Iterator[tuple]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.root)
        base = base.rstrip("/")
        for path in partition.paths:
            info = filesystem.get_file_info(path)
            with filesystem.open_input_stream(path) as stream:
                data = stream.readall()
            lang_dir, rel_path = _split(base, path)
            yield (lang_dir, rel_path, bytes(data), len(data), info.mtime)


class DirectoryTreeSource(DataSource):
    """``spark.read.format("wordloom_tree").load(root)``."""

    @classmethod
    def name(cls) -> str:
        return "wordloom_tree"

    def schema(self):
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _TreeReader(self.options)


def read_tree(spark: SparkSession, root: str, suffix: str = "", partition_bytes: int | None = None) -> DataFrame:
    """Every file below ``root`` whose name ends in ``suffix``, as a
    stored-file table, hidden-looking names included."""
    spark.dataSource.register(DirectoryTreeSource)
    reader = spark.read.format(DirectoryTreeSource.name()).option("suffix", suffix)
    if partition_bytes:
        reader = reader.option("partitionBytes", str(partition_bytes))
    return reader.load(root)
