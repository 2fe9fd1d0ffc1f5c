"""Folders of plain files as tables, one row per file, read and written whole.

Files are listed here rather than by Spark, whose own listing passes over files of zero bytes
and names that start with `_` or `.`, and are then dealt out to tasks by size. Writing puts
many files into one folder and shows them all at once.

Any file system that pyarrow can open will do: a local or mounted disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "path string, content binary, modified timestamp"
TASK_BYTES = 64 << 20  # a task reads about so much, counting every file as 4 KB at least
_BATCH_BYTES = 16 << 20
_SCHEMES = {"s3a": "s3", "s3n": "s3"}  # names that Hadoop has for what pyarrow calls s3


def qualified(spark: SparkSession, folder: str) -> str:
    """`folder` with the scheme that a plain path means in this session."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified folder, and the folder's path on it."""
    scheme, _, rest = folder.partition(":")
    if "/" in scheme or not rest:  # a plain path
        return fs.LocalFileSystem(), folder
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    host, _, path = rest.lstrip("/").partition("/")
    store, root = fs.FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}://{host}")
    return store, f"{root.rstrip('/')}/{path}"


@dataclass
class FileGroup(InputPartition):
    """Files of one task: each one's path below the folder and its time of modification."""

    files: list[tuple[str, int]]


class FolderReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[FileGroup]:
        store, root = open_folder(self.folder)
        found = sorted((f.path, f.size, f.mtime_ns // 1000) for f in store.get_file_info(fs.FileSelector(root, recursive=True))
                       if f.type == fs.FileType.File)
        groups, size = [FileGroup([])], 0
        for path, length, modified in found:
            if size > TASK_BYTES:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].files.append((path[len(root.rstrip("/")) + 1:], modified))
            size += max(length, 4096)
        return groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(self.folder)
        rows, size = [], 0
        for path, modified in partition.files:
            with store.open_input_stream(f"{root.rstrip('/')}/{path}", compression=None) as file:
                rows.append((path, file.read(), modified))
            size += len(rows[-1][1])
            if size > _BATCH_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.binary(), pa.timestamp("us", "UTC"))
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "content", "modified"])


class PlainFiles(DataSource):
    """Format `plain_files`: every file below the folder named by the option `path`."""

    @classmethod
    def name(cls) -> str:
        return "plain_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, content, modified: every file below `folder`, empty ones included.

    `path` is relative to the folder and spelt as on disk. A missing folder raises.
    """
    folder = qualified(spark, folder)
    store, root = open_folder(folder)
    if store.get_file_info(root).type != fs.FileType.Directory:
        raise AnalysisException(f"there is no folder {folder}")
    spark.dataSource.register(PlainFiles)
    return spark.read.format("plain_files").load(folder)


def _save(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        attempt = f"{root}/_{TaskContext.get().taskAttemptId()}"
        made = set()
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                parent = f"{root}/files/{path}".rpartition("/")[0]
                if parent not in made:
                    store.create_dir(parent)
                    made.add(parent)
                with store.open_output_stream(attempt, compression=None) as file:
                    file.write(content or b"")
                store.move(attempt, f"{root}/files/{path}")  # whole or not at all, also when a task is tried twice
            yield batch.select(["path"])

    return run


def write_files(files: DataFrame, folder: str) -> str:
    """Writes every row's `content` as a file at `path` below `<folder>/files`; returns that folder.

    Earlier output in `folder` is replaced. Tasks write next to it; once all are done, Spark
    overwrites `folder` with a table of the written paths and the files are moved in together, so
    that a run that stops half way shows none of them. Null content gives an empty file. Paths
    must differ; of rows with the same path one is kept.
    """
    spark = files.sparkSession
    folder = qualified(spark, folder).rstrip("/")
    staged = f"{folder}-{uuid4().hex}"
    paths = files.select("path", F.col("content").cast("binary").alias("content")).mapInArrow(_save(staged), "path string")
    paths.write.parquet(f"{staged}/paths")
    spark.read.parquet(f"{staged}/paths").write.mode("overwrite").parquet(folder)
    store, root = open_folder(staged)
    store.create_dir(f"{root}/files")
    store.move(f"{root}/files", f"{open_folder(folder)[1]}/files")
    store.delete_dir(root)
    return f"{folder}/files"
