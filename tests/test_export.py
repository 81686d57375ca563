"""The labelled export: quoting, short rows, round trip and chart steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from attention_curves.operators import viewer
from attention_curves.session import work_dir
from attention_curves.sources import export_csv

# made-up export lines with a comma and quotes in titles and a short row
LINES = [
    "cluster_id,project_name,page_name,v1,v2,v3,v4,v5,v6,v7,v8,v9,v10,v11,v12",
    "0,en,Rising,1,2,3,4,5,6,7,8,9,10,11,12",
    '1,en,"Paris,_Texas",5,5,5,5,5,5,5,5,5,5,5,5',
    '2,de,"The_""Spike""",0,0,0,0,0,90,0,0,0,0,0,0',
    "3,en,Short,1,1,1,1,1,1,1,1,1,1,1",
    "4,en,,1,,1,1,1,1,1,1,1,1,1,1",
    "x,en,Bad,1,1,1,1,1,1,1,1,1,1,1,1",
]


def _labelled(spark):
    df = spark.createDataFrame([("part-0.csv", i + 1, line) for i, line in enumerate(LINES)],
                               "file_name string, line_no bigint, line string")
    return export_csv.parse_labelled(df)


def test_parse_by_header(spark):
    rows = {r["line_no"]: r for r in _labelled(spark).collect()}
    assert len(rows) == 6
    assert rows[3]["page_name"] == "Paris,_Texas" and not rows[3]["corrupt"]
    assert rows[4]["page_name"] == 'The_"Spike"' and rows[4]["v6"] == 90
    assert rows[5]["corrupt"] and rows[5]["v12"] is None and rows[5]["v11"] == 1
    assert rows[6]["page_name"] == "" and rows[6]["v2"] is None and not rows[6]["corrupt"]
    assert rows[7]["corrupt"] and rows[7]["cluster_id"] is None


def test_write_then_read_gives_same_rows(spark):
    good = _labelled(spark).where(~F.col("corrupt")).drop("file_name", "line_no", "corrupt")
    path = work_dir(spark, "export-test")
    export_csv.write_labelled_csv(good, path)
    back = export_csv.read_labelled_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, good.collect()),
                                                                key=str)
    header = spark.read.text(path).where(F.col("value").startswith("cluster_id")).first()[0]
    assert header == export_csv.HEADER


def test_bare_format_and_smoothing(spark):
    lab = _labelled(spark)
    bare = {r["line_no"]: r["line"] for r in export_csv.format_labelled(lab).collect()}
    assert bare[3] == "1,en,Paris,_Texas,5,5,5,5,5,5,5,5,5,5,5,5"
    points = spark.createDataFrame([("f", 1, m, h) for m, h in enumerate([0, 6, 12, 0], 1)],
                                   "file_name string, line_no bigint, month int, hits bigint")
    got = [r["smoothed"] for r in viewer.smooth_curves(points).orderBy("month").collect()]
    assert got == [0.0, 6.0, 9.0, 0.0]
    assert viewer.curve_points(lab).count() == 12 * 6


def test_sizes_of_clusters_with_very_long_quoted_titles(spark):
    # made-up titles; the second line never closes its quotes
    title = 'a""b,' * 60000
    df = spark.createDataFrame([("f", 1, f'1,en,"{title}"' + ",2" * 12), ("f", 2, '1,en,"a""b""c')], "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in export_csv.parse_labelled(df).collect()}
    assert rows[1]["page_name"] == title.replace('""', '"') and not rows[1]["corrupt"]
    assert rows[2]["page_name"] == 'a"b' and rows[2]["corrupt"]
    assert [tuple(r) for r in viewer.cluster_sizes(export_csv.parse_labelled(df)).collect()] == [(1, 2, 2, 1, 24)]


def test_requested_pages_are_found_among_very_long_titles(spark):
    # made-up titles
    title = "a,b " * 60000
    lines = spark.createDataFrame([("f", 1, f'1,en,"{title}"' + ",2" * 12)], "file_name string, line_no bigint, line string")
    requests = spark.createDataFrame([("en", title), ("en", title), ("en", "Other")], "project string, page string")
    top = viewer.top_requested_pages(export_csv.parse_labelled(lines), requests).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(1, "en", title, 2, True), (2, "en", "Other", 1, False)]


def test_only_the_most_requested_pages_are_looked_for_in_the_export(spark):
    labelled = spark.createDataFrame([("en", "A"), ("en", "A"), ("en", "B")], "project_name string, page_name string")
    requests = spark.createDataFrame([("en", "C")] * 3 + [("en", "A")] * 2 + [("en", "B")], "project string, page string")
    found = viewer.top_requested_pages(labelled, requests, 2)
    assert sorted(map(tuple, found.collect())) == [(1, "en", "C", 3, False), (2, "en", "A", 2, True)]
    assert "Join LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
