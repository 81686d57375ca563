"""Monthly hit totals kept current by merging batches of delivered dump files.

The table is stored in versions ``v000001, v000002, ...`` under one root.
Each version holds what one merge added: partial totals, and the ids of the
lines it counted, written together into a staging folder and published by one
rename.  A merge therefore either happens completely or not at all, costs what
its batch costs, and never counts a line twice, whether a batch is replayed or a
file arrives in parts.  Reading sums the partial totals up.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..operators import series
from ..session import hadoop_fs, publish
from ..sources import dumps

TOTALS_SCHEMA = "project string, page string, total bigint, lines bigint, month int"
IDS_SCHEMA = "file_name string, line_no bigint, month int"
_VERSION = re.compile(r"^v(\d{6})$")


class MonthTotalsTable:
    def __init__(self, spark: SparkSession, root: str, year: int = 2014):
        self.spark = spark
        self.root = root.rstrip("/")
        self.year = year

    def version(self) -> int:
        fs, p = hadoop_fs(self.spark, self.root)
        if not fs.exists(p):
            return 0
        found = [int(m.group(1)) for st in fs.listStatus(p)
                 if (m := _VERSION.match(st.getPath().getName()))]
        return max(found, default=0)

    def _path(self, v: int) -> str:
        return f"{self.root}/v{v:06d}"

    def _stored(self, part: str, schema: str) -> DataFrame:
        if self.version() == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/v[0-9]*/{part}")

    def read(self) -> DataFrame:
        return self._stored("totals", TOTALS_SCHEMA).groupBy(*KEY, "month").agg(
            F.sum("total").alias("total"), F.sum("lines").alias("lines"))

    def merge(self, batch_lines: DataFrame) -> bool:
        """Add a batch's accepted lines that were not merged before; True if it wrote."""
        v = self.version()
        selected = dumps.select_year_dumps(batch_lines, self.year)
        fresh = dumps.new_lines(selected, self._stored("ids", IDS_SCHEMA)).persist()
        try:
            if fresh.isEmpty():
                return False
            # A crashed merge leaves only its own staging folder, which readers ignore.
            staging = f"{self.root}/_staging-v{v + 1:06d}-{uuid.uuid4().hex[:12]}"
            series.month_totals(dumps.parse_lines(fresh)).write.parquet(f"{staging}/totals")
            (fresh.select("file_name", "line_no", "month").sortWithinPartitions("month", "file_name")
             .write.parquet(f"{staging}/ids"))
        finally:
            fresh.unpersist()
        if not publish(self.spark, staging, self._path(v + 1)):
            raise RuntimeError(f"version {v + 1} was published concurrently")
        return True


def delivery_batches(dump_lines: DataFrame, unit: str = "month") -> list:
    """Delivery periods (``date_trunc(unit, arrived_at)``) in order; one value per period."""
    period = F.date_trunc(unit, "arrived_at")
    return [r[0] for r in dump_lines.select(period.alias("p")).distinct().orderBy("p").collect()]


def backfill(table: MonthTotalsTable, dump_lines: DataFrame, unit: str = "month") -> int:
    """Merge the deliveries period by period in arrival order; returns the merges made."""
    period = F.date_trunc(unit, "arrived_at")
    done = 0
    for p in delivery_batches(dump_lines, unit):
        if table.merge(dump_lines.where(period == F.lit(p))):
            done += 1
    return done
