"""Changes of level, forecasts, the common hourly axis and warped centroids, against plain versions.  All series are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attention_curves.functions import dtw_kernels


def _cheapest_cuts(values, least, share):
    def cost(part):
        middle = sorted(part)[len(part) // 2]
        return sum(abs(x - middle) for x in part)

    choices = []
    for n in range(len(values) // least + 1):
        for cuts in combinations(range(least, len(values) - least + 1), n):
            ends = [0, *cuts, len(values)]
            if all(b - a >= least for a, b in zip(ends, ends[1:])):
                choices.append((share * sum(cost(values[a:b]) for a, b in zip(ends, ends[1:])) + n * cost(values), n, cuts))
    return min(choices)[2]


def _days(spark, pages):
    start = date(2014, 1, 1)
    rows = [("en", page, [(start + timedelta(i), h) for i, h in enumerate(hits)]) for page, hits in pages.items()]
    return spark.createDataFrame(rows, "project string, page string, days array<struct<day: date, hits: bigint>>")


def _warp(x, y):
    """Pairs along the cheapest path, cell by cell."""
    cost = {(0, 0): 0.0}
    for i in range(1, len(x) + 1):
        for j in range(1, len(y) + 1):
            cost[i, j] = abs(x[i - 1] - y[j - 1]) + min(cost.get(c, np.inf) for c in ((i - 1, j - 1), (i - 1, j), (i, j - 1)))
    i, j, pairs = len(x), len(y), []
    while i:
        pairs.append((j - 1, x[i - 1]))
        i, j = min(((i - 1, j - 1), (i - 1, j), (i, j - 1)), key=lambda c: cost.get(c, np.inf))
    return cost[len(x), len(y)], pairs


@settings(max_examples=80, deadline=None)
@given(st.integers(1, 7), st.integers(1, 7), st.integers(0, 10 ** 6))
def test_warp_pairs_follow_their_definition(n, m, seed):
    r = np.random.default_rng(seed)
    x, y = r.integers(0, 4, (5, n)).astype(float), r.integers(0, 4, (5, m)).astype(float)
    rows, places, values = dtw_kernels.warp_pairs(x, y)
    for k in range(5):
        assert [*zip(places[rows == k].tolist(), values[rows == k].tolist())] == _warp(x[k].tolist(), y[k].tolist())[1]
