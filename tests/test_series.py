"""Series, thresholds at their real defaults, and ordering."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from attention_curves.operators import series
from attention_curves.sources import dumps

HOURS = 8760

# project, page, rule for the hours with a line, hits rule; made-up pages for the test
RULES = {
    ("en", "Keep"): ("h % 2 = 0 OR h < 242", "1"),
    ("en", "Edge"): ("h % 2 = 0 OR h < 240", "1"),
    ("en.mw", "Suffix"): ("true", "1"),
    ("en.mwx", "Infix"): ("true", "1"),
    ("en.m", "Near"): ("true", "1"),
    ("en", "NoDec"): ("h < 8016", "1"),
    ("en", "Total30"): ("true", "CASE WHEN h < 30 THEN 1 ELSE 0 END"),
    ("en", "Total31"): ("true", "CASE WHEN h < 31 THEN 1 ELSE 0 END"),
}


def _year_of_lines(spark, rules=RULES):
    """One dump line per rule and hour, in the file of the hour that ends after ``h``."""
    frames = []
    for (project, page), (keep, hits) in rules.items():
        frames.append(spark.range(HOURS).withColumnRenamed("id", "h").where(keep).select(
            F.col("h"), F.lit(project).alias("project"), F.lit(page).alias("page"),
            F.expr(hits).alias("hits")))
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    start = F.expr("TIMESTAMP_NTZ'2014-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.col("h").cast("int"))
    end = start + F.expr("INTERVAL 1 HOUR")
    name = F.concat(F.date_format(start, "yyyy/yyyy-MM/"), F.lit("pagecounts-"),
                    F.date_format(end, "yyyyMMdd-HHmmss"))
    return df.select(
        name.alias("file_name"),
        F.row_number().over(Window.partitionBy(name).orderBy("project", "page")).cast("bigint")
        .alias("line_no"),
        F.concat_ws(" ", "project", "page", F.col("hits").cast("string"), F.lit("0"))
        .alias("line"),
        F.lit(datetime(2015, 1, 1)).cast("timestamp_ntz").alias("arrived_at"))


def test_series_order_by_time_then_hits(spark):
    # made-up observations of one page, fed out of order
    rows = [("f1", 1, "en", "P", 1, 10, datetime(2014, 10, 1)),
            ("f2", 1, "en", "P", 4, 2, datetime(2014, 2, 2)),
            ("f3", 1, "en", "P", 9, 2, datetime(2014, 2, 1)),
            ("f3", 2, "en", "P", 7, 2, datetime(2014, 2, 1))]
    obs = spark.createDataFrame(rows, "file_name string, line_no bigint, project string, "
                                      "page string, hits bigint, month int, ts timestamp_ntz")
    year = series.year_series(series.month_series(obs)).first()
    assert year["counts"] == [7, 9, 4, 1]
    curve = series.monthly_curves(series.month_totals(obs)).first()
    assert curve["months"] == [2, 10] and curve["curve"] == [20, 1]


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/dump_lines.parquet")
    a = sorted(map(tuple, series.month_totals(dumps.accepted_observations(lines)).collect()))
    b = sorted(map(tuple, series.month_totals(
        dumps.accepted_observations(lines.repartition(13))).collect()))
    assert a == b
