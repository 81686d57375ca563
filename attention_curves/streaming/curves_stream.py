"""Curves labelled with a fixed model as their CSV lines arrive.

A stateless stream: each line is parsed, members (12 numeric values) are
labelled with their nearest centroid under DTW, and the rows are appended to
a Parquet table by Spark's file sink, whose commit log makes the output
exactly-once across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clustering
from ..sources import curves_csv

LABELLED_SCHEMA = ("file_name string, project string, page string, curve array<double>, "
                   "cluster_id int, distance double")


def labelled_stream(curve_lines: DataFrame, centroids: list[list[float]]) -> DataFrame:
    return clustering.assign(curves_csv.members(curve_lines, len(centroids[0])), centroids, "dtw")


def run_labelling(curve_lines: DataFrame, centroids: list[list[float]], table: str,
                  checkpoint: str):
    """Append labelled members to ``table`` for everything available now, then stop."""
    q = (labelled_stream(curve_lines, centroids).writeStream.format("parquet")
         .option("path", table).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_labelled(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LABELLED_SCHEMA).parquet(table)
