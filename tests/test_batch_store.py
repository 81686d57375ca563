"""Stored stream batches: each counts once, and small ones are merged.  All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from attention_curves.session import work_dir
from attention_curves.streaming.batch_store import BatchStore


def _numbers(spark, batch):
    return spark.range(10 * batch, 10 * batch + batch % 4).selectExpr("id", "id % 3 AS kind")


def test_batches_are_merged_and_none_is_lost_or_doubled(spark):
    root = work_dir(spark, "store")
    store = BatchStore(root, {"sorted": ["kind", "id"]}, merge_every=3)
    assert store.read(spark, "sorted", "id long, kind long").count() == 0
    want = Counter()
    for batch in range(14):
        tables = {"sorted": _numbers(spark, batch), "plain": _numbers(spark, batch)}
        assert store.write_batch(spark, batch, tables)
        assert not BatchStore(root, merge_every=3).write_batch(spark, batch, tables)  # a replay, also of a merged batch
        want.update(10 * batch + i for i in range(batch % 4))
        for name in tables:
            assert Counter(r.id for r in store.read(spark, name, "id long, kind long").collect()) == want
    assert [(a, b) for a, b, _ in store.folders(spark)] == [(0, 8), (9, 11), (12, 12), (13, 13)]


def test_a_merge_that_was_cut_off_is_made_up_for(spark):
    root = work_dir(spark, "store")
    for batch in range(4):
        BatchStore(root, merge_every=100).write_batch(spark, batch, {"t": _numbers(spark, batch)})
    store = BatchStore(root, merge_every=3)
    store.write_batch(spark, 4, {"t": _numbers(spark, 4)})
    assert [(a, b) for a, b, _ in store.folders(spark)] == [(0, 0), (1, 1), (2, 4)]
    assert store.read(spark, "t", "id long, kind long").count() == 1 + 2 + 3
