"""Nothing is lost or altered: titles in CSV files, files that arrive in parts, emptied months, time zones."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from attention_curves.functions import fields, paths
from attention_curves.operators import reports
from attention_curves.plans.incremental import MonthTotalsTable
from attention_curves.sources import export_csv
from attention_curves.streaming.dumps_stream import HourlyHits

FILE = "2014/2014-03/pagecounts-20140305-170000.gz"
SCHEMA = "file_name string, line_no bigint, line string, arrived_at timestamp_ntz"


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_titles_keep_edge_spaces(spark, tmp_path):
    row = (1, "en", " Lead trail ", *range(12))
    path = str(tmp_path / "csv")
    export_csv.write_labelled_csv(spark.createDataFrame([row], export_csv.SCHEMA), path)
    assert [tuple(r) for r in export_csv.read_labelled_csv(spark, path).collect()] == [row]


def test_bare_title_keeps_inner_quotes(spark):
    text = '1,en,The_"Spike"_x,' + ",".join("5" * 12)
    row = export_csv.parse_labelled(spark.createDataFrame([("f", 2, text)], "file_name string, line_no bigint, line string")).first()
    assert (row.page_name, row.v12, row.corrupt) == ('The_"Spike"_x', 5, False)


def test_merge_counts_both_parts_of_a_file_once(spark, tmp_path):
    table = MonthTotalsTable(spark, str(tmp_path / "totals"))
    first = lines(spark, (FILE, 1, "en A 3 0", datetime(2014, 3, 6)))
    second = lines(spark, (FILE, 1, "en A 3 0", datetime(2014, 4, 6)), (FILE, 2, "en A 4 0", datetime(2014, 4, 6)))
    assert [table.merge(first), table.merge(second), table.merge(second)] == [True, True, False]
    assert [(r.page, r.month, r.total, r.lines) for r in table.read().collect()] == [("A", 3, 7, 2)]


def test_later_part_of_an_on_time_file_is_on_time(spark, tmp_path):
    hits = HourlyHits(str(tmp_path / "hits"))
    hits.handle(lines(spark, (FILE, 1, "en A 3 0", datetime(2014, 3, 6))), 0)
    hits.handle(lines(spark, (FILE, 2, "en B 4 0", datetime(2014, 5, 6))), 1)
    assert [(r.lines, r.hits) for r in hits.counts(spark).collect()] == [(2, 7)]
    assert hits.late(spark).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_do_not_depend_on_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        name = spark.createDataFrame([("2014/2014-03/pagecounts-20140309-030000",)], "f string")  # New York skips an hour here
        hour = name.select(paths.covered_hour_start(paths.name_time(F.col("f"))).alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hour == datetime(2014, 3, 9, 2)


def test_a_count_with_a_line_end_is_no_number(spark):
    assert spark.createDataFrame([("5\n",)], "t string").select(fields.int64_or_null(F.col("t")).alias("n")).first().n is None


def test_page_estimates_of_small_groups_stay_within_five_percent(spark):
    pages = spark.range(36_000).selectExpr("CAST(id % 3000 AS STRING) AS project", "1 AS month", "CAST(id AS STRING) AS page")
    worst = reports.approx_distinct_pages(pages).agg(F.max(F.abs(F.col("pages_estimate") / 12 - 1)).alias("e")).first().e
    assert worst < 0.05


def test_lines_stay_in_place_when_late_files_are_told_apart(spark, tmp_path, monkeypatch):
    hits, plans = HourlyHits(str(tmp_path / "hits")), []
    monkeypatch.setattr(hits.store, "write_batch", lambda _, __, tables: plans.extend(
        tables[name]._jdf.queryExecution().sparkPlan().toString() for name in ("partial", "late")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hits.handle(lines(spark, (FILE, 1, "en A 3 0", datetime(2014, 3, 6))), 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2 and all("BroadcastHashJoin [file_name" in plan.split("InMemoryTableScan")[0] for plan in plans)
