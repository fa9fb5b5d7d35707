"""The staging tree of landed archives: one folder per day, one file per archive.

Files are written and listed by tasks, through the storage that the tree's address names (a
path or a ``file:``, ``hdfs:``, ``s3:`` or ``gs:`` address). All tasks must see the same storage.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def storage(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", root))


def write_files(archives: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path`` below ``root``; a null content gives an empty file.

    A file appears whole or not at all, and a task that runs again writes the same files.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = storage(root)
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                target = posixpath.normpath(f"{base}/{path.as_py()}")
                if not target.startswith(f"{posixpath.normpath(base)}/"):
                    raise ValueError(f"{path.as_py()} lies outside of the staging tree")
                folder, name = posixpath.split(target)
                files.create_dir(folder, recursive=True)
                # Other tasks never see the unfinished file as an archive: it lies one folder deeper.
                files.create_dir(f"{folder}/_unfinished")
                unfinished = f"{folder}/_unfinished/{name}"
                with files.open_output_stream(unfinished) as out:
                    out.write(content.as_buffer() if content.is_valid else b"")
                files.move(unfinished, target)
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], names=["n"])

    archives.select("path", "content").mapInArrow(run, "n long").agg({"n": "sum"}).collect()


def list_archives(spark: SparkSession, root: str, staging: str = "/tmp", suffix: str = ".rar") -> DataFrame:
    """``ds``, ``path`` and ``length`` of every archive file in the day folders of a staging tree.

    Files count if they lie directly in ``{root}{staging}/{ds}`` and end with ``suffix`` (case
    matters), hidden and empty ones too. Contents aren't read. Each day's folder is listed by a task.
    """
    files, base = storage(f"{root.rstrip('/')}{staging}")
    found = files.get_file_info(fs.FileSelector(base, allow_not_found=True))
    days = [(f.base_name,) for f in found if f.type == fs.FileType.Directory and DAY.fullmatch(f.base_name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = storage(f"{root.rstrip('/')}{staging}")
        for batch in batches:
            for ds in batch.column(0).to_pylist():
                own = [f for f in files.get_file_info(fs.FileSelector(f"{base}/{ds}")) if f.is_file and f.base_name.endswith(suffix)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([ds] * len(own), pa.string()), pa.array([f"{staging}/{ds}/{f.base_name}" for f in own], pa.string()),
                    pa.array([f.size for f in own], pa.int64())], names=["ds", "path", "length"])

    table = spark.createDataFrame(days, "ds string")
    tasks = max(1, min(len(days), 4 * spark.sparkContext.defaultParallelism))
    return table.repartition(tasks).mapInArrow(run, "ds string, path string, length long")
