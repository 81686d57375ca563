"""Dump files ingested as they arrive: month series and hourly hits kept current.

The input is a stream of dump lines (``file_name, line_no, line,
arrived_at``), for example ``spark.readStream`` over a landing folder.  Every
micro-batch keeps only lines not seen before (a redelivered file may arrive
in a later batch), stores them with the ids of the lines it took, and then
updates the results:

* ``DumpIngest`` adds the batch's share of the month series and quarantines
  rejected lines with their reason; the shares are merged on reading.  No file is
  dropped for arriving late: a file that shows up weeks later simply adds to its month.
* ``HourlyHits`` adds per-batch partial sums of hits per project and covered
  hour.  A file is on time when it arrives at most a week after its hour
  ended; lines of other files go to a late table instead of the counts.

A batch costs what its own lines cost: of the lines seen before, it reads only
the ids in its months and range of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..functions import fields, paths, timefmt
from ..sources import dumps
from ..sources.dumps import ACCEPTED_LINES_SQL
from .batch_store import BatchStore

IDS_SCHEMA = "file_name string, line_no bigint, month int"
SHARES_SCHEMA = "project string, page string, seen array<struct<ts timestamp_ntz, hits bigint>>, month int"
REJECTS_SCHEMA = "file_name string, line_no bigint, reason string, month int"
FILES_SCHEMA = "file_name string, first_arrival timestamp_ntz"
PARTIAL_SCHEMA = "project string, hour_start timestamp, lines bigint, hits bigint"
ORDER = {"ids": ["month", "file_name", "line_no"], "shares": ["month", *KEY], "files": ["file_name"]}
LATE_SCHEMA = ("file_name string, line_no bigint, line string, arrived_at timestamp_ntz, "
               "hour_start timestamp_ntz")


def _new_lines(store: BatchStore, selected: DataFrame) -> DataFrame:
    """Distinct selected lines of the batch that no earlier batch stored."""
    return dumps.new_lines(selected, store.read(selected.sparkSession, "ids", IDS_SCHEMA))


def _ids(fresh: DataFrame) -> DataFrame:
    return fresh.select("file_name", "line_no", "month")


class DumpIngest:
    """Month series kept current from a stream of dump lines."""

    def __init__(self, root: str, year: int = 2014):
        self.year = year
        self.store = BatchStore(root, ORDER)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.store.has_batch(spark, batch_id):
            return
        fresh = _new_lines(self.store, dumps.select_year_dumps(batch, self.year)).persist()
        try:
            shares = dumps.parse_lines(fresh).groupBy(*KEY, "month").agg(
                F.collect_list(F.struct("ts", "hits")).alias("seen"))
            rejects = fresh.select("file_name", "line_no",
                                   fields.reject_reason(F.col("line")).alias("reason"), "month") \
                .where(F.col("reason").isNotNull())
            self.store.write_batch(spark, batch_id, {
                "ids": _ids(fresh), "shares": shares, "rejects": rejects})
        finally:
            fresh.unpersist()

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.store.read(spark, "rejects", REJECTS_SCHEMA)

    def month_series(self, spark: SparkSession) -> DataFrame:
        """``project, page, month, counts`` of all that has arrived.  A filter on ``month`` skips the others."""
        merged = self.store.read(spark, "shares", SHARES_SCHEMA).groupBy(*KEY, "month").agg(
            F.array_sort(F.flatten(F.collect_list("seen"))).alias("seen"))
        return merged.select(*KEY, "month", F.col("seen.hits").alias("counts"))


class HourlyHits:
    """Hits per project and covered hour from a stream of dump lines, late files apart."""

    def __init__(self, root: str, year: int = 2014, on_time_days: int = 7):
        self.root = root.rstrip("/")
        self.year = year
        self.on_time_days = on_time_days
        self.store = BatchStore(self.root, ORDER)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.store.has_batch(spark, batch_id):
            return
        batch = batch.withColumn("arrived_utc", timefmt.utc_wall_clock(batch, "arrived_at"))
        selected = dumps.select_year_dumps(batch, self.year, keep=["arrived_utc"])
        fresh = _new_lines(self.store, selected).persist()
        first = None
        try:
            hour = paths.covered_hour_start(F.col("ts")).cast("timestamp_ntz")
            # The earliest delivery of a file decides; copies of a file share it.
            known = self.store.read(spark, "files", FILES_SCHEMA).groupBy("file_name").agg(
                F.min("first_arrival").alias("known"))
            first = (fresh.groupBy("file_name").agg(F.min("arrived_utc").alias("first")).join(known, "file_name", "left")
                     .select("file_name", F.least("first", "known").alias("first_arrival"))).persist()
            # One row per file is little beside the files' lines, which then stay where they are.
            lines = fresh.join(F.broadcast(first), "file_name").withColumn("hour_start", hour)
            deadline = (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
                        + F.make_dt_interval(F.lit(self.on_time_days)))
            on_time = F.col("first_arrival") <= deadline
            obs = dumps.parse_lines(lines.where(on_time))
            partial = obs.groupBy("project", timefmt.ntz_as_utc(
                paths.covered_hour_start(F.col("ts")).cast("timestamp_ntz")).alias("hour_start")
            ).agg(F.count(F.lit(1)).alias("lines"), F.sum("hits").alias("hits"))
            late = lines.where(~on_time).select(
                "file_name", "line_no", "line", F.col("arrived_utc").alias("arrived_at"),
                "hour_start")
            self.store.write_batch(spark, batch_id, {
                "ids": _ids(fresh),
                "files": first,
                "partial": partial,
                "late": late,
            })
        finally:
            if first is not None:
                first.unpersist()
            fresh.unpersist()

    def counts(self, spark: SparkSession) -> DataFrame:
        return (self.store.read(spark, "partial", PARTIAL_SCHEMA)
                .groupBy("project", "hour_start")
                .agg(F.sum("lines").alias("lines"), F.sum("hits").alias("hits")))

    def late(self, spark: SparkSession) -> DataFrame:
        return self.store.read(spark, "late", LATE_SCHEMA)


# DuckDB statement of the hourly counts once every file has arrived.

HOURLY_HITS_SQL = ACCEPTED_LINES_SQL + """
, arrival AS (SELECT file_name, min(arrived_at) AS first_arrival FROM dump_lines GROUP BY file_name)
SELECT project, date_trunc('hour', ts) - INTERVAL 1 HOUR AS hour_start,
       count(*) AS lines, sum(hits)::BIGINT AS hits
FROM accepted JOIN arrival USING (file_name)
WHERE first_arrival <= date_trunc('hour', ts) + INTERVAL 7 DAY
GROUP BY 1, 2
"""
