"""Dump line validation and parsing on hand-made lines, including odd ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from attention_curves.functions import fields, paths
from attention_curves.operators import series
from attention_curves.sources import dumps

FILE = "2014/2014-01/pagecounts-20140101-010000"
ARRIVED = datetime(2014, 1, 1, 2, 0)

# Made-up dump lines for the test: (line, expected hits or reject reason).
LINES = [
    ("en Alpha 3 900", 3),
    ("en alpha 2 10", 2),
    ("de Alpha 5 70", 5),
    ("en.mw en 100 1", 100),
    ("en Paris,_Texas 4 8", 4),
    ("en Caf%C3%A9 1 x", 1),
    ("en  7 9", 7),
    ("en Beta -3 9", -3),
    ("en Alpha 3", "field_count"),
    ("en Two Words 3 9", "field_count"),
    ("en Alpha 3 9 ", "field_count"),
    ("", "field_count"),
    ("en\tAlpha\t3\t9", "field_count"),
    ("en Beta x 9", "bad_hits"),
    ("en Beta 1.5 9", "bad_hits"),
    ("en Huge 99999999999999999999 9", "bad_hits"),
    (None, "null_line"),
]


def _table(spark, rows, file_name=FILE):
    data = [(file_name, i + 1, line, ARRIVED) for i, (line, _) in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string, "
                                       "arrived_at timestamp_ntz")


def test_accepted_and_rejected_lines(spark):
    lines = _table(spark, LINES)
    obs = {r["line_no"]: r for r in dumps.accepted_observations(lines).collect()}
    rej = {r["line_no"]: r["reason"] for r in dumps.rejected_lines(lines).collect()}
    for i, (_, want) in enumerate(LINES, start=1):
        if isinstance(want, int):
            assert obs[i]["hits"] == want and i not in rej
        else:
            assert rej[i] == want and i not in obs
    assert obs[7]["page"] == "" and obs[6]["page"] == "Caf%C3%A9"
    assert obs[1]["month"] == 1 and obs[1]["ts"] == datetime(2014, 1, 1, 1, 0)


def test_copies_count_once(spark):
    rows = LINES[:3]
    lines = _table(spark, rows).unionAll(_table(spark, rows))
    assert dumps.accepted_observations(lines).count() == 3
    totals = series.month_totals(dumps.accepted_observations(lines)).agg(F.sum("total")).first()
    assert totals[0] == 10


def test_selection_by_folder_and_name(spark):
    names = [
        ("2014/2014-03/pagecounts-20140305-170000.gz", 3),
        ("2014/2014-12/pagecounts-20141231-230000.xz", 12),
        ("2014/2014-12/pagecounts-20150101-000000", None),
        ("2013/2013-12/pagecounts-20140101-000000", None),
        ("2015/2015-01/pagecounts-20150101-010000", None),
        ("2014/2014-03/projectcounts-20140305-170000", None),
        ("2014/2014-13/pagecounts-20140305-170000", None),
    ]
    df = spark.createDataFrame([(n,) for n, _ in names], "file_name string")
    got = dict(df.select("file_name", F.when(paths.is_selected(F.col("file_name")),
                                             paths.folder_month(F.col("file_name")))).collect())
    assert got == dict(names)


def test_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a  b",), ("x ",), ("",)], "line string")
    got = [r[0] for r in df.select(fields.split_fields(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["x", ""], [""]]


def test_odd_tables_parse_without_errors(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/dump_lines.parquet")
    obs = dumps.accepted_observations(lines)
    rej = dumps.rejected_lines(lines)
    distinct_selected = dumps.scan_months(lines).count()
    assert obs.count() + rej.count() == distinct_selected


def test_lines_are_dealt_out_before_copies_are_looked_for(spark):
    lines = _table(spark, LINES * 2).union(_table(spark, LINES * 2))
    for found in (dumps.scan_months(lines), dumps.scan_dump_files(lines), dumps.accepted_observations(lines)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]
    assert dumps.scan_months(lines).count() == 2 * len(LINES)


def test_partitions_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(dumps, "LINES_PER_TASK", 2)
    lines = _table(spark, LINES * 2)
    for found in (dumps.scan_months(lines), dumps.scan_dump_files(lines), dumps.accepted_observations(lines)):
        assert found.rdd.getNumPartitions() == len(LINES)


def test_time_is_searched_for_once_per_name(spark):
    names = spark.createDataFrame([(FILE,), ("2014/2014-02/pagecounts-20140230-010000",), ("x",), (None,)], "f string")
    time = paths.name_time(F.col("f"))
    assert [r[0] for r in names.select(time).collect()] == [datetime(2014, 1, 1, 1), None, None, None]
    assert names.select(time.alias("t"))._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1
