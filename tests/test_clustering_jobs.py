"""Clustering, sampling and quantile jobs on tables that give them rows to work on, against plain versions."""

from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from attention_curves.functions import dtw_kernels
from attention_curves.operators import reports, sampling
from attention_curves.operators.series import SAMPLE_CURVES_SQL, SUSTAINED_PAGES_SQL
from attention_curves.plans import jobs
from attention_curves.sources import export_csv

from .conftest import assert_same, duck
from .test_series import _year_of_lines


def _bucket(project: str, page: str) -> int:
    return int(hashlib.md5(f"917 {project} {page}".encode()).hexdigest()[:8], 16) % 10_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up pages at two levels of attention; four of the ten belong to the 10% sample."""
    names = [f"Page,_{i}" for i in range(400)]
    sampled, others = ([n for n in names if (_bucket("en", n) < 1000) == kept] for kept in (True, False))
    rules = {("en", name): ("true", f"{1 + i + 1000 * (i % 2)} + h % 3") for i, name in enumerate(sampled[:4] + others[:6])}
    root = tmp_path_factory.mktemp("tables")
    _year_of_lines(spark, rules).repartition(8).write.parquet(str(root / "dump_lines.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def lines(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dump_lines AS SELECT * FROM read_parquet('{folder}/dump_lines.parquet/*.parquet')")
    return con


def test_sampled_curves_equal_their_statement(spark, folder, lines):
    found = jobs.sample_curves(spark, folder)
    assert found.count() == 4
    assert_same(found, lines, SAMPLE_CURVES_SQL)


def test_a_sample_keeps_the_keys_of_low_hashes(spark):
    curves = spark.range(3000).select(F.lit("en").alias("project"), F.concat(F.lit("P"), "id").alias("page"), F.array("id").alias("curve"))
    kept = {r.page for r in sampling.sample_curves(curves.repartition(5), 0.3).collect()}
    assert kept == {f"P{i}" for i in range(3000) if _bucket("en", f"P{i}") < 3000} and 800 < len(kept) < 1000


def test_exported_rows_are_the_sample_with_its_nearest_centres(spark, folder, lines, monkeypatch):
    stored, paths = {}, []
    monkeypatch.setattr(jobs, "_store", lambda found, name: stored.update({name: found.collect()}))
    write = export_csv.write_labelled_csv
    monkeypatch.setattr(export_csv, "write_labelled_csv", lambda found, path: (paths.append(path), write(found, path))[1])
    rows = jobs.cluster_and_export(spark, folder, k=2).collect()
    curves = {r[1]: r[2] for r in lines.execute(SUSTAINED_PAGES_SQL).fetchall()}
    centres = np.array([r.centroid for r in stored["fitted_centres"]])
    every = np.array([curves[p] for p in sorted(curves)], float)
    groups = every[:, 0] > 400_000
    assert len(curves) == 10 and sorted(centres.tolist()) == pytest.approx(np.array(sorted(every[groups == g].mean(axis=0).tolist() for g in (False, True))))
    assert {r.page_name for r in rows} == {p for p in curves if _bucket("en", p) < 1000} and len(rows) == 4
    for r in rows:
        values = [r[f"v{i}"] for i in range(1, 13)]
        assert values == list(curves[r.page_name]) and r.cluster_id == ((centres - values) ** 2).sum(axis=1).argmin()
    texts = spark.read.text(paths[0], wholetext=True).collect()
    assert texts and all(t.value.startswith(export_csv.HEADER + "\n") for t in texts)


def test_cost_falls_with_more_clusters(spark, folder, lines):
    curves = np.array([r[2] for r in lines.execute(SUSTAINED_PAGES_SQL).fetchall()], float)
    groups = curves[:, 0] > 400_000
    two = sum(((curves[groups == g] - curves[groups == g].mean(axis=0)) ** 2).sum() for g in (False, True))
    rows = {r.k: r for r in jobs.kmeans_cost_by_k(spark, folder).collect()}
    assert sorted(rows) == [*range(2, 9)] and rows[2].cost == pytest.approx(two)
    assert all(rows[k].clusters == k for k in rows) and all(rows[k + 1].cost < rows[k].cost for k in range(2, 8))


@pytest.mark.parametrize("name, kernel", [("euclidean_kmeans_lloyd", None), ("fast_dtw_kmeans", dtw_kernels.fast_dtw_block)])
def test_rounds_equal_a_plain_version(spark, sf_dir, name, kernel):
    members = np.array([r.curve for r in jobs._members(spark, sf_dir).orderBy("project", "page", "curve").collect()])
    current = np.array(jobs._model(spark, sf_dir)) if kernel is None else members[:3]
    rounds = 0
    while rounds < 4:
        far = [((members - c) ** 2).sum(axis=1) if kernel is None else kernel(members, np.tile(c, (len(members), 1))) for c in current]
        label, before = np.argmin(far, axis=0), current
        current = np.array([members[label == k].mean(axis=0) if (label == k).any() else c for k, c in enumerate(before)])
        rounds += 1
        if (current == before).all():
            break
    found = getattr(jobs, name)(spark, sf_dir, max_rounds=4).orderBy("cluster_id").collect()
    assert np.array([r.centroid for r in found]) == pytest.approx(current) and {r.rounds for r in found} == {rounds}


def test_quantiles_lie_within_the_stated_error(spark, sf_dir):
    totals = duck(sf_dir).execute(reports.PAGE_SHARE_IN_PROJECT_SQL)
    names = [d[0] for d in totals.description]
    by_project: dict = {}
    for row in totals.fetchall():
        row = dict(zip(names, row))
        by_project.setdefault(row["project"], []).append(row["total"])
    found = {r.project: r for r in jobs.approx_total_quantiles(spark, sf_dir).collect()}
    for project, values in by_project.items():
        values, row = np.sort(values), found[project]
        assert row.pages == len(values)
        for share, value in ((0.5, row.p50), (0.99, row.p99)):
            low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            assert low - 1 <= share * len(values) * 1.001 and high + 1 >= share * len(values) * 0.999
