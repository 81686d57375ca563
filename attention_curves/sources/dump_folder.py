"""Folders of real dump files, plain, gzip or XZ, as lines with file name and position.

Spark lists the files and spreads them over many tasks.  Each task picks the
decompressor by a file's extension and reads it once, and a large file is never
held whole in memory.  Spark's own text reader has no XZ codec and gives no line
numbers.  Files are opened with ``pyarrow.fs``: local, HDFS, S3 and other paths.
"""

from __future__ import annotations

import gzip
import io
import logging
import lzma
import shutil
import sys
import tempfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import glob_to_regex
from ..session import hadoop_fs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

YEAR_DUMPS = "2014/2014-*/pagecounts-2014*"
BATCH_LINES = 65_536
BUFFERED = 64 << 20  # decompressed bytes of a file that are kept in memory
TASKS_PER_CORE = 4
LINES_SCHEMA = "file_name string, line_no bigint, line string"
# Faults of a single file.  Others, such as a lost connection, fail the task, and Spark tries again.
DAMAGED = (EOFError, gzip.BadGzipFile, lzma.LZMAError, zlib.error, FileNotFoundError, PermissionError)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a qualified path, and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def open_dump(path: str):
    """A file's bytes, decompressed by its extension."""
    system, inner = file_system(path)
    raw = system.open_input_stream(inner, compression=None)
    if path.endswith(".gz"):
        return gzip.GzipFile(fileobj=raw)
    return lzma.LZMAFile(raw) if path.endswith(".xz") else raw


def _whole(path: str):
    """A file's bytes to read, decompressed; None if it can't be read to its end, so that none is taken in part.

    Compressed files are decompressed once, into a buffer that moves to the task's
    own scratch space when it grows, and goes with the task.
    """
    try:
        data = open_dump(path)
        if not path.endswith((".gz", ".xz")):
            return data
        buffer = tempfile.SpooledTemporaryFile(BUFFERED)
        with data:
            shutil.copyfileobj(data, buffer, 1 << 20)
        buffer.seek(0)
        return buffer
    except DAMAGED as fault:
        logging.getLogger("attention_curves.dump_folder").warning("left out %s, which cannot be read: %r", path, fault)
        return None


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in LINES_SCHEMA.split(", ")]
    for batch in batches:
        for path, name in zip(batch.column("path").to_pylist(), batch.column("file_name").to_pylist()):
            data = _whole(path)
            if data is None:
                continue
            done, lines = 0, []
            with data:
                for line in io.BufferedReader(data, 1 << 20):
                    lines.append(line.removesuffix(b"\n").decode("utf-8", errors="replace"))
                    if len(lines) == BATCH_LINES:
                        yield _batch(name, done, lines, names)
                        done, lines = done + len(lines), []
            yield _batch(name, done, lines, names)


def _batch(name: str, done: int, lines: list[str], names: list[str]) -> pa.RecordBatch:
    numbers = pa.array(range(done + 1, done + len(lines) + 1), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([name] * len(lines), pa.string()), numbers, pa.array(lines, pa.string())], names=names)


def read_dump_folder(spark: SparkSession, root: str, glob: str | None = YEAR_DUMPS,
                     tasks: int | None = None) -> DataFrame:
    """Lines of the files below ``root`` whose path there matches ``glob`` (None: all files).

    ``file_name`` is the path below ``root`` and ``line_no`` the line's 1-based
    position.  Empty lines count; ``*`` stays within one folder level.  A file
    that is damaged or gone is logged and left out whole.
    """
    system, path = hadoop_fs(spark, root)
    prefix = system.makeQualified(path).toString().rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", F.expr(f"substring(path, {len(prefix) + 1})").alias("file_name")))
    if glob is not None:
        files = files.where(F.col("file_name").rlike(glob_to_regex(glob)))
    # A given number of partitions, as adaptive execution would put a list this short into one task.
    tasks = tasks or TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return files.repartition(tasks, "path").mapInArrow(_lines, LINES_SCHEMA)
