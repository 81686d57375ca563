"""Pairs of pages whose attention rises and falls on the same days.

Comparing all pages with each other grows with their square.  Instead, each page
is filed several times over: every round draws random directions and files the
page under the one its curve follows most.  Correlated curves often follow the
same direction, others seldom do, and only pages filed together are compared.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..session import cut_lineage
from .attention import DAILY_HITS_SQL

# Ship the functions to Python workers, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOUND = 0.98  # least chance of a pair right at the limit to be filed together
MOST_DIRECTIONS, MOST_ROUNDS = 4096, 240  # keep the list of files, which travels to all tasks, under a million rows
ROUNDING = 1e-12
SEED = 917


def same_direction(directions: int, correlation: float, trials: int = 20_000) -> float:
    """Chance of two curves with this correlation to follow the same one of so many random directions, by trial."""
    draw, same = np.random.default_rng(SEED), 0
    for _ in range(10):
        x, other = draw.standard_normal((2, trials // 10, directions), np.float32)
        same += int((x.argmax(1) == (correlation * x + math.sqrt(1 - correlation ** 2) * other).argmax(1)).sum())
    return same / trials


def plan_rounds(n_pages: int, min_correlation: float) -> tuple[int, int]:
    """Directions and rounds for so many pages.

    With about as many directions as pages under each, filing costs what comparing
    does.  Where that takes as many rounds as directions, comparing all pages in
    one file is cheaper, and finds every pair.
    """
    directions = min(MOST_DIRECTIONS, math.isqrt(n_pages // 2))
    if directions < 2 or min_correlation <= 0:
        return 1, 1
    chance = same_direction(directions, min(min_correlation, 1.0))
    rounds = 1 if chance == 1 else math.ceil(math.log(1 - FOUND) / math.log(1 - chance)) if chance else directions
    return (directions, rounds) if rounds < min(directions, MOST_ROUNDS) else (1, 1)


def unit_curves(hits: np.ndarray) -> np.ndarray:
    """Curves with mean zero and length one, whose products are correlations."""
    centred = hits - hits.mean(1, keepdims=True)
    return centred / np.sqrt((centred ** 2).sum(1, keepdims=True))


def moving_together(page_days: DataFrame, min_correlation: float = 0.5, directions: int | None = None, rounds: int | None = None,
                    block: int = 1000) -> DataFrame:
    """``project, page, other_project, other_page, correlation``: pairs of pages whose daily hits correlate.

    Takes pages with their ``days`` of the year.  Each pair comes once, the smaller
    key first.  A page with the same hits every day is in no pair.  A pair right at
    ``min_correlation`` is found with a chance of 98%, a closer one more surely;
    with up to some hundred pages all are found.  What is reported is exact.  Many
    pages under one direction are compared in blocks, spread over tasks.
    """
    pages = cut_lineage(page_days.select(*KEY, F.col("days.hits").alias("hits")).filter("array_min(hits) < array_max(hits)"))
    if directions is None or rounds is None:
        directions, rounds = plan_rounds(pages.count(), min_correlation)

    def file(batches):
        for batch in batches:
            if batch.empty:
                continue
            hits = np.stack(batch["hits"].to_numpy())
            hits = hits - hits.min(1, keepdims=True)
            hits //= np.gcd.reduce(hits, axis=1)[:, None]  # the same numbers, whatever a page's hits are multiplied by
            curves = unit_curves(hits)
            files = [(curves @ np.random.default_rng([SEED, n]).standard_normal((hits.shape[1], directions))).argmax(1) for n in range(rounds)]
            yield batch.assign(hits=list(hits), files=list(np.stack(files, 1).astype(np.int32)))

    filed = cut_lineage(pages.mapInPandas(file, "project string, page string, hits array<bigint>, files array<int>"))
    spots = filed.select("*", F.posexplode("files").alias("round", "file"))
    sizes = (spots.groupBy("round", "file").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select("round", "file", F.ceil(F.col("n") / block).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(*KEY), F.col("parts")).cast("int")
    dealt = (spots.join(F.broadcast(sizes), ["round", "file"]).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        this, low, high = (int(group[c].iloc[0]) for c in ("round", "low", "high"))
        curves, files, part = unit_curves(np.stack(group["hits"].to_numpy())), np.stack(group["files"].to_numpy()), group["part"].to_numpy()
        ours, theirs = np.flatnonzero(part == low), np.flatnonzero(part == high)
        near = curves[ours] @ curves[theirs].T >= min_correlation - 1e-9
        left, right, values = [], [], []
        for i, row in zip(ours, near):
            j = theirs[row]
            if low == high:
                j = j[j > i]
            j = j[(files[j, :this] != files[i, :this]).all(1)]  # pairs filed together before were found there
            r = (curves[j] * curves[i]).sum(1)
            j, r = j[r >= min_correlation - ROUNDING], r[r >= min_correlation - ROUNDING]
            left.append(np.full(len(j), i))
            right.append(j)
            values.append(np.clip(r, min_correlation, 1.0))
        left, right = (np.concatenate([np.empty(0, int), *x]) for x in (left, right))
        keys = group[KEY].to_numpy()
        return pd.DataFrame({"project": keys[left, 0], "page": keys[left, 1], "other_project": keys[right, 0], "other_page": keys[right, 1],
                             "correlation": np.concatenate([np.empty(0), *values])})

    pairs = dealt.select(*KEY, "hits", "files", "round", "file", "part", "low", "high").groupBy("round", "file", "low", "high").applyInPandas(
        compare, "project string, page string, other_project string, other_page string, correlation double")
    one, other = F.struct(*KEY), F.struct(F.col("other_project").alias("project"), F.col("other_page").alias("page"))
    return (pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"), "correlation")
            .select("a.*", F.col("b.project").alias("other_project"), F.col("b.page").alias("other_page"), "correlation"))


# DuckDB statement of all such pairs over the lines of densely observed pages.

PAGES_MOVING_TOGETHER_SQL = DAILY_HITS_SQL + """
, lively AS (SELECT project, page, list(hits ORDER BY day) AS hits FROM grid GROUP BY ALL HAVING min(hits) < max(hits)),
pairs AS (
  SELECT a.project, a.page, b.project AS other_project, b.page AS other_page, unnest(a.hits) AS x, unnest(b.hits) AS y
  FROM lively a JOIN lively b ON (a.project, a.page) < (b.project, b.page)
)
SELECT project, page, other_project, other_page, corr(x, y) AS correlation
FROM pairs GROUP BY ALL HAVING corr(x, y) >= 0.5
"""
