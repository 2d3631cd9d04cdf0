"""File listings scanned from a folder tree.

A data source lists the tree in tasks: the driver sees only the names of the folders
directly below the root (one per subject), and each task walks some of them. Files are
never opened, and empty ones are listed too, as that is how a failed conversion often
shows. Any file system that pyarrow knows can be listed; a local or mounted one must be
mounted on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from brainframe.functions import paths as P

FOLDERS_PER_TASK = 32  # at least
# Starting a task costs as much as listing thousands of files, so a larger tree has larger tasks, not more.
TASKS_PER_CORE = 8
BATCH_FILES = 10_000
# Hadoop writes local paths as file:/x, which others do not read.
FILE_SCHEME = re.compile(r"^file:/+")
COLUMNS = pa.schema([("path", pa.string()), ("length", pa.int64()), ("mtime", pa.timestamp("us", tz="UTC"))])


class Folders(InputPartition):
    """Folders that one task walks, and folders of which it lists the direct files only."""

    def __init__(self, deep: list[str], flat: list[str]):
        super().__init__((deep, flat))


class FileTreeReader(DataSourceReader):
    def __init__(self, root: str, tasks: int):
        self.root, self.tasks = FILE_SCHEME.sub("/", root), tasks

    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root)

    def partitions(self) -> list[Folders]:
        system, root = self._opened()
        below = sorted(f.path for f in system.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.Directory)
        size = max(FOLDERS_PER_TASK, -(-len(below) // self.tasks))
        return [Folders([], [root]), *(Folders(below[i:i + size], []) for i in range(0, len(below), size))]

    def read(self, partition: Folders) -> Iterator[pa.RecordBatch]:
        system, _ = self._opened()
        deep, flat = partition.value
        waiting, files = [*deep, *flat], []
        while waiting:
            folder = waiting.pop()
            for found in system.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
                if found.is_file:
                    files.append((found.path, found.size, found.mtime))
                elif found.type == fs.FileType.Directory and folder not in flat:
                    waiting.append(found.path)
                if len(files) == BATCH_FILES:
                    yield self._batch(files)
                    files = []
        if files:
            yield self._batch(files)

    @staticmethod
    def _batch(files: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*files, strict=True), COLUMNS, strict=True)],
                                          schema=COLUMNS)


class FileTree(DataSource):
    """``spark.read.format("file_tree").option("tasks", n).load(root)``: ``(path, length, mtime)`` of every file,
    listed by about ``n`` tasks at most."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> str:
        return "path string, length long, mtime timestamp"

    def reader(self, schema) -> FileTreeReader:
        return FileTreeReader(self.options["path"], int(self.options["tasks"]))


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """(id, modal, name, path, length, mtime) for every file below ``root``:
    ``id`` is the folder two levels up (the subject), ``modal`` the file's folder."""
    spark.dataSource.register(FileTree)
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    files = spark.read.format("file_tree").option("tasks", tasks).load(root)
    return files.select(P.parent_segment("path", 2).alias("id"), P.parent_segment("path", 1).alias("modal"),
                        P.file_name("path").alias("name"), "path", "length", "mtime")
