"""Pages that move together, against all pairs.  All series are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from attention_curves.operators import together
from attention_curves.plans import jobs

from .conftest import assert_same, duck


def _pages(spark, hits):
    rows = [(f"p{i % 3}", f"{i:04d}", row.tolist()) for i, row in enumerate(hits)]
    return spark.createDataFrame(rows, "project string, page string, h array<bigint>").select(
        "project", "page", F.transform("h", lambda x: F.struct(x.alias("hits"))).alias("days"))


def _all_pairs(hits, least):
    with np.errstate(invalid="ignore"):
        r = np.corrcoef(hits)
    keys = [(f"p{i % 3}", f"{i:04d}") for i in range(len(hits))]
    return {(*min(keys[i], keys[j]), *max(keys[i], keys[j])): r[i, j] for i in range(len(hits)) for j in range(i) if r[i, j] >= least}


@pytest.fixture(scope="module")
def hits():
    """Ten topics whose pages follow them more or less closely, one with a third of all pages; some pages are constant or copies."""
    r = np.random.default_rng(1)
    topics = r.normal(size=(10, 365))
    topic = np.where(r.random(600) < 0.33, 0, r.integers(0, 10, 600))
    made = (100 + 10 * (topics[topic] * r.uniform(0.5, 1.6, (600, 1)) + r.normal(size=(600, 365)))).astype(int)
    made[5], made[6], made[8] = 0, 7, 3 * made[7]
    return made


def _found(df):
    rows = df.collect()
    found = {tuple(x)[:4]: x.correlation for x in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block", [1000, 40])
def test_filed_pages_are_found_once_and_exactly(spark, hits, block):
    chance = together.same_direction(64, 0.5)
    rounds = int(np.ceil(np.log(1 - together.FOUND) / np.log(1 - chance)))
    found, every = _found(together.moving_together(_pages(spark, hits), 0.5, 64, rounds, block)), _all_pairs(hits, 0.5)
    assert found.keys() <= every.keys() and len(found) >= 0.97 * len(every) > 5000
    assert all(abs(every[k] - r) < 1e-9 for k, r in found.items())


def test_few_pages_are_all_compared(spark, hits):
    few = hits[:150]
    found = _found(together.moving_together(_pages(spark, few), 0.5, block=40))
    assert found.keys() == _all_pairs(few, 0.5).keys()
    scaled = few * np.random.default_rng(2).integers(1, 50, (len(few), 1))
    assert _found(together.moving_together(_pages(spark, scaled).repartition(5), 0.5)) == pytest.approx(found)
    assert together.moving_together(_pages(spark, few[5:7])).count() == 0 == together.moving_together(_pages(spark, few[:1]).limit(0)).count()


def test_a_correlation_right_at_the_limit_counts(spark):
    x, y = np.array([[1, 0, 0, 1, 1, 0, 0, 1], [1, 0, 0, 1, 1, 0, 1, 0]])
    assert list(_found(together.moving_together(_pages(spark, np.stack([x, 3 * y])), 0.5)).values()) == [0.5]


def test_more_pages_need_a_smaller_share_of_comparisons():
    shares = [rounds / directions for directions, rounds in (together.plan_rounds(n, 0.5) for n in (100, 10_000, 1_000_000, 30_000_000))]
    assert shares[0] == 1 and shares == sorted(shares, reverse=True) and shares[-1] < 0.05
    assert together.plan_rounds(10 ** 6, 0.0) == (1, 1) and together.plan_rounds(10 ** 6, 1.0)[1] == 1


def test_pairs_equal_their_statement(spark, sf_dir):
    assert_same(jobs.pages_moving_together(spark, sf_dir), duck(sf_dir), together.PAGES_MOVING_TOGETHER_SQL)
