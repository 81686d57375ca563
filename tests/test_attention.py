"""Titles, bursts, seasons and clusters by project, against small results worked out in plain Python."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from attention_curves.operators import attention, clustering, series
from attention_curves.sources import dumps

from .test_series import _year_of_lines


def _decoded(page: str) -> str:
    raw = re.sub(rb"%([0-9A-Fa-f]{2})", lambda m: bytes([int(m[1], 16)]), page.encode())
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return page


def test_titles_are_decoded_once(spark):
    pages = ["%C3%98re", "Øre", "%c3%98re", "A%2525", "A%25", "100%", "%41%FF", "%", "%%41", "a+b_%20c", "", "%4", "%zz%41", "ø%C3", "%F0%9F%98%80", "%00"]
    df = spark.createDataFrame([(p,) for p in pages], "page string")
    got = {r[0]: r[1] for r in df.select("page", attention.decoded_title(F.col("page"))).collect()}
    assert got == {p: _decoded(p) for p in pages}
    assert got["%C3%98re"] == "Øre" and got["A%2525"] == "A%25" and got["%41%FF"] == "%41%FF"


def test_spellings_add_up(spark):
    rows = [("en", "%C3%98re", 2), ("en", "Øre", 3), ("en", "Øre", -1), ("EN", "Øre", 5), ("en", "øre", 1)]
    obs = spark.createDataFrame(rows, "project string, page string, hits bigint")
    got = {(r.project, r.title): (r.spellings, r.observations, r.hits) for r in attention.merge_title_spellings(obs).collect()}
    assert got == {("en", "Øre"): (["%C3%98re", "Øre"], 3, 4), ("EN", "Øre"): (["Øre"], 1, 5), ("en", "øre"): (["øre"], 1, 1)}


def test_bursts_are_longest_runs_over_the_usual_day(spark):
    # A made-up page with 24 hits a day; days 10 and 11 have three times as many, which is not over the limit, days 20 to 22 and the last day more.
    hits = "CASE WHEN d IN (10, 11) THEN 3 WHEN d = 21 THEN 9 WHEN d IN (20, 22, 364) THEN 4 ELSE 1 END"
    obs = (spark.range(8760).selectExpr("CAST(id DIV 24 AS INT) AS d", "TIMESTAMP_NTZ'2014-01-01 01:00:00' + make_dt_interval(0, CAST(id AS INT)) AS ts")
           .selectExpr("'en' AS project", "'Page' AS page", "month(ts - INTERVAL 1 HOUR) AS month", "ts", f"CAST({hits} AS BIGINT) AS hits"))
    late = obs.limit(1).withColumn("ts", F.lit(None).cast("timestamp_ntz"))  # counts for the page, but for no day
    got = sorted(map(tuple, attention.attention_bursts(obs.union(late)).collect()))
    assert got == [("en", "Page", date(2014, 1, 21), date(2014, 1, 23), 3, 24 * 17, date(2014, 1, 22), 24 * 9, 24),
                   ("en", "Page", date(2014, 12, 31), date(2014, 12, 31), 1, 96, date(2014, 12, 31), 96, 24)]


def test_season_needs_more_than_a_third(spark):
    curves = [("third", [4] + [1] * 8 + [0] * 3), ("over", [0, 5, 5] + [0] * 9), ("flat", [1] * 12)]
    df = spark.createDataFrame([("en", p, c, sum(c)) for p, c in curves], "project string, page string, curve array<bigint>, total bigint")
    assert [tuple(r) for r in attention.seasonal_pages(df).collect()] == [("en", "over", 2, 5, 10, 0.5)]


def test_cluster_profile_counts_every_project_and_cluster(spark):
    pages = series.sustained_pages(series.key_profile(dumps.accepted_observations(_year_of_lines(spark))))
    curves = pages.withColumn("curve", F.col("curve").cast("array<double>"))
    centres = clustering.fit_euclidean(curves, 4)
    labelled = clustering.assign(curves, centres, "euclidean")
    rows = attention.cluster_profile(labelled, centres).collect()
    assert sorted((r.project, r.cluster_id) for r in rows) == [(p, i) for p in ("en", "en.m") for i in range(4)]
    for project, pages in (("en", 2), ("en.m", 1)):
        mine = [r for r in rows if r.project == project]
        assert sum(r.pages for r in mine) == pages == mine[0].project_pages and abs(sum(r.share for r in mine) - 1) < 1e-9
    assert all((r.center is None) == (r.cluster_id >= len(centres)) for r in rows)
