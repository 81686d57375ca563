"""Daily request counts per requested page, kept current from the request stream.

Each micro-batch is counted on its own and stored as one published batch folder;
the current table is the sum over all of them.  A batch costs what its requests
cost, whatever the history, and nothing is kept in memory between batches.  A
batch that is replayed after a restart finds its folder and is not counted twice.
Null projects or pages form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timefmt
from ..sources.export_csv import LABELLED_ROWS_SQL
from .batch_store import BatchStore, run_available

COUNTS_SCHEMA = "day date, project string, page string, requests bigint"


def daily_counts(requests: DataFrame) -> DataFrame:
    """Counts per UTC day and exact requested key."""
    day = timefmt.utc_wall_clock(requests, "requested_at").cast("date")
    return requests.groupBy(day.alias("day"), "project", "page").agg(
        F.count(F.lit(1)).alias("requests"))


class RequestCounts:
    def __init__(self, root: str):
        self.store = BatchStore(root)

    def handle(self, requests: DataFrame, batch_id: int) -> None:
        self.store.write_batch(requests.sparkSession, batch_id, {"counts": daily_counts(requests)})

    def start(self, requests: DataFrame, checkpoint: str):
        """Run over what the source holds now, then stop; restartable from ``checkpoint``."""
        return run_available(requests, self.handle, checkpoint)

    def current(self, spark: SparkSession, exported_keys: DataFrame) -> DataFrame:
        """Requests of every key so far, flagged when the export holds the page."""
        latest = self.store.read(spark, "counts", COUNTS_SCHEMA).groupBy("day", "project", "page").agg(
            F.sum("requests").alias("requests"))
        found = exported_keys.select("project", "page").distinct().withColumn(
            "exported", F.lit(True))
        return latest.join(found, ["project", "page"], "left").select(
            "day", "project", "page", "requests",
            F.coalesce("exported", F.lit(False)).alias("exported"))


# DuckDB statement of the final counts.

REQUEST_COUNTS_SQL = LABELLED_ROWS_SQL + """
SELECT CAST(requested_at AS DATE) AS day, project, page, count(*) AS requests,
       coalesce(bool_or(EXISTS (SELECT 1 FROM labelled l WHERE l.project_name = r.project
                                                         AND l.page_name = r.page)), false)
         AS exported
FROM lookup_requests r GROUP BY 1, 2, 3
"""
