"""Exactly-once storage of micro-batch outputs written from ``foreachBatch``.

Each micro-batch writes its tables into a staging folder and publishes it as
``batches/batch=NNNNNNNNNN`` with one rename.  A restarted stream may hand the
same batch id to ``foreachBatch`` again; its folder then exists and nothing is
written twice.  Readers see published folders only, so a crash in the middle of
a write leaves nothing visible.

So that small files don't pile up, every few batches are merged into one folder,
``batches/merged=FIRST-LAST``, and every few merged ones again.  Readers take the
widest folders.  Those that a merged folder covers are left in place: they tell
that the batch is done, and may still be read.  Their tables can be deleted once
no reader is older than the merge.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import hadoop_fs, path_exists, publish

FILE_BYTES = 128 << 20


class BatchStore:
    """Tables of a stream under ``root``, each sorted by its columns in ``order`` so that readers can skip parts of files."""

    def __init__(self, root: str, order: dict[str, list[str]] | None = None, merge_every: int = 16):
        self.root = root.rstrip("/")
        self.order = order or {}
        self.merge_every = merge_every

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batches/batch={batch_id:010d}"

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        return path_exists(spark, self.batch_path(batch_id))

    def write_batch(self, spark: SparkSession, batch_id: int, tables: dict[str, DataFrame]) -> bool:
        """Write the tables as one batch and merge what is due; False if the batch is already there."""
        if self.has_batch(spark, batch_id):
            return False
        written = self._write(spark, self.batch_path(batch_id), tables)
        while self._merge_last(spark):
            pass
        return written

    def _write(self, spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> bool:
        staging = f"{self.root}/_staging-{path.rsplit('/', 1)[1]}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            order = self.order.get(name)
            (df.sortWithinPartitions(*order) if order else df).write.mode("errorifexists").parquet(f"{staging}/{name}")
        return publish(spark, staging, path)

    def folders(self, spark: SparkSession) -> list[tuple[int, int, str]]:
        """First and last batch and path of the folders that together hold every batch once."""
        fs, p = hadoop_fs(spark, f"{self.root}/batches")
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        spans = [(int(m[1]), int(m[2] or m[1]), f"{self.root}/batches/{m[0]}") for m in (re.fullmatch(r"(?:batch|merged)=(\d+)(?:-(\d+))?", n) for n in names) if m]
        found: list[tuple[int, int, str]] = []
        for span in sorted(spans, key=lambda x: (x[0], -x[1])):
            if not found or span[0] > found[-1][1]:
                found.append(span)
        return found

    def _merge_last(self, spark: SparkSession) -> bool:
        """Merge the last folders if enough of them hold equally many batches."""
        last = self.folders(spark)[-self.merge_every:]
        if len(last) < self.merge_every or len({b - a for a, b, _ in last}) > 1:
            return False
        fs, p = hadoop_fs(spark, last[0][2])
        tables = {}
        for name in [st.getPath().getName() for st in fs.listStatus(p)]:
            paths = [f"{path}/{name}" for _, _, path in last]
            files = 1 + sum(fs.getContentSummary(hadoop_fs(spark, x)[1]).getLength() for x in paths) // FILE_BYTES
            df = spark.read.parquet(*paths)
            tables[name] = df.repartitionByRange(files, *self.order[name]) if name in self.order else df.repartition(files)
        return self._write(spark, f"{self.root}/batches/merged={last[0][0]:010d}-{last[-1][1]:010d}", tables)

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """One table across all published batches (empty with ``schema`` before the first)."""
        paths = [f"{path}/{table}" for _, _, path in self.folders(spark)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None):
    """Process everything the source holds now, then stop (restartable from ``checkpoint``)."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
