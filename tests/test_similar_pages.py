"""Nearest pages by DTW, against all pairs.  All curves are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from attention_curves.functions import dtw_kernels
from attention_curves.operators import viewer


@pytest.fixture(scope="module")
def tables(spark):
    """Curves of very different volume, a third of them with the same peak, some of them equal; every fourth page is requested."""
    r = np.random.default_rng(4)
    curves = (r.uniform(0, 1, (400, 12)) * 10 ** r.uniform(1, 5, (400, 1))).astype(int)
    curves[:130, 3] = 1000
    curves[:130] = np.minimum(curves[:130], 1000)
    curves[200:212] = curves[200]
    titles = [(f"p{i % 2}", f"{i * 7 % 400:03d}") for i in range(400)]
    rows = [(*t, "f", i, False, *map(int, c)) for i, (t, c) in enumerate(zip(titles, curves))]
    values = ", ".join(f"{v} bigint" for v in viewer.VALUES)
    labelled = spark.createDataFrame(rows, f"project_name string, page_name string, file_name string, line_no bigint, corrupt boolean, {values}")
    requests = spark.createDataFrame([(i, *t, datetime(2014, 1, 1)) for i, t in enumerate(titles[::4] * 2)] + [(-1, "p0", "none", datetime(2014, 1, 1))],
                                     "request_id bigint, project string, page string, requested_at timestamp")
    return titles, curves.astype(float), labelled.repartition(3), requests


@pytest.mark.parametrize("requested_block, candidate_block", [(8192, 4096), (10, 25), (7, 3)])
def test_nearest_pages_equal_all_pairs(tables, requested_block, candidate_block):
    titles, curves, labelled, requests = tables
    want = set()
    for i in range(0, 400, 4):
        d = dtw_kernels.dtw_block(np.repeat(curves[i:i + 1], 400, 0), curves)
        others = sorted((d[j], titles[j]) for j in range(400) if j != i)[:5]
        want |= {(*titles[i], rank, *t, x) for rank, (x, t) in enumerate(others, 1)}
    assert set(map(tuple, viewer.similar_pages(labelled, requests, 5, requested_block, candidate_block).collect())) == want


def test_without_requests_or_pages(tables):
    _, _, labelled, requests = tables
    assert viewer.similar_pages(labelled, requests.limit(0)).count() == 0 == viewer.similar_pages(labelled.limit(0), requests).count()


def test_pages_that_share_a_shape_need_no_comparison(spark, monkeypatch):
    monkeypatch.setattr(dtw_kernels, "nearest_k", None)
    rows = [("p", f"{i:02d}", "f", i, False, *([0] * (1 + i % 10) + [5] * (11 - i % 10))) for i in range(20)]
    labelled = spark.createDataFrame(rows, f"project_name string, page_name string, file_name string, line_no bigint, corrupt boolean, "
                                           f"{', '.join(f'{v} bigint' for v in viewer.VALUES)}")
    requests = spark.createDataFrame([(1, "p", "02", datetime(2014, 1, 1))], "request_id bigint, project string, page string, requested_at timestamp")
    assert [(r["rank"], r["similar_page"], r["distance"]) for r in viewer.similar_pages(labelled, requests).orderBy("rank").collect()] == [
        (1, "00", 0), (2, "01", 0), (3, "03", 0), (4, "04", 0), (5, "05", 0)]
