"""DTW distances, k-means rounds and MLlib fitting on small hand-made curves."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attention_curves.functions import dtw, dtw_kernels
from attention_curves.operators import clustering

EXAMPLES = [([1, 2, 3], [1, 2, 3], 0.0), ([0, 0, 5, 0], [0, 5, 0, 0], 0.0),
            ([1, 2, 3], [1, 2, 2, 3], 0.0), ([1, 2, 3], [2, 3, 4], 2.0),
            ([0, 0], [3, 4], 7.0), ([5], [1, 2, 3], 9.0)]


def brute(x, y):
    n, m = len(x), len(y)
    d = np.full((n + 1, m + 1), np.inf)
    d[0, 0] = 0
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            d[i, j] = abs(x[i - 1] - y[j - 1]) + min(d[i - 1, j], d[i, j - 1], d[i - 1, j - 1])
    return d[n, m]


def test_examples_in_spark(spark):
    rows = [(i, [float(v) for v in x], [float(v) for v in y]) for i, (x, y, _) in
            enumerate(EXAMPLES)] + [(90, None, [1.0]), (91, [], [1.0]), (92, [1.0, None], [1.0])]
    df = spark.createDataFrame(rows, "id int, x array<double>, y array<double>")
    got = {r["id"]: (r["a"], r["b"], r["c"]) for r in df.select(
        "id", dtw.distance(F.col("x"), F.col("y")).alias("a"),
        dtw.dtw_expr(F.col("x"), F.col("y")).alias("b"),
        dtw.distance(F.col("x"), F.col("y"), "fast_dtw").alias("c")).collect()}
    for i, (_, _, want) in enumerate(EXAMPLES):
        assert got[i] == (want, want, want)
    for i in (90, 91, 92):
        assert got[i] == (None, None, None)


series_st = st.lists(st.integers(0, 50).map(float), min_size=1, max_size=30)


@settings(max_examples=60, deadline=None)
@given(series_st, series_st)
def test_distance_laws(x, y):
    exact = dtw_kernels.pairwise([x], [y], dtw_kernels.dtw_block)[0]
    back = dtw_kernels.pairwise([y], [x], dtw_kernels.dtw_block)[0]
    fast = dtw_kernels.pairwise([x], [y], dtw_kernels.fast_dtw_block)[0]
    assert exact == pytest.approx(brute(x, y))
    assert exact == pytest.approx(back)
    assert dtw_kernels.pairwise([x], [x], dtw_kernels.dtw_block)[0] == 0
    assert fast >= exact - 1e-9
    if len(x) == len(y):
        assert exact <= sum(abs(a - b) for a, b in zip(x, y)) + 1e-9


def _members(spark, rows):
    return spark.createDataFrame(
        [("f", "en", p, [float(v) for v in c]) for p, c in rows],
        "file_name string, project string, page string, curve array<double>")


def test_dtw_kmeans_fixture(spark):
    # made-up curves: c sits nearer seed b by Euclidean distance but nearer a by DTW
    curves = [("a", [0, 9, 0, 0, 0, 0]), ("b", [3, 3, 3, 3, 3, 3]),
              ("c", [0, 0, 0, 9, 0, 0]), ("d", [4, 4, 4, 4, 4, 4])]
    members = _members(spark, curves)
    seeds = [list(r["centroid"]) for r in clustering.seed_centroids(members, 2).collect()]
    assert seeds == [[0, 9, 0, 0, 0, 0], [3, 3, 3, 3, 3, 3]]
    first = {r["page"]: (r["cluster_id"], r["distance"])
             for r in clustering.assign(members, seeds).collect()}
    assert first == {"a": (0, 0.0), "b": (1, 0.0), "c": (0, 0.0), "d": (1, 6.0)}
    run = clustering.kmeans(members, seeds, max_rounds=100)
    assert run.converged and run.rounds == 2
    assert run.centroids == [[0, 4.5, 0, 4.5, 0, 0], [3.5] * 6]
    euclid = {r["page"]: r["cluster_id"]
              for r in clustering.assign(members, seeds, "euclidean").collect()}
    assert euclid["c"] == 1


def test_true_mean_ties_and_empty_cluster(spark):
    members = _members(spark, [("x", [0]), ("y", [0]), ("z", [12])])
    run = clustering.kmeans(members, [[0.0], [100.0]], max_rounds=1)
    assert run.centroids == [[4.0], [100.0]] and run.members == [3, 0]
    tie = clustering.kmeans(members, [[5.0], [5.0]], max_rounds=1)
    assert tie.members == [3, 0] and tie.centroids[1] == [5.0]
    far = _members(spark, [("big", [5e8])])
    assert clustering.assign(far, [[0.0], [3e8]]).first()["cluster_id"] == 1


def test_zero_rounds_returns_start_and_ragged_input_fails(spark):
    members = _members(spark, [("x", [1, 2]), ("y", [3, 4])])
    run = clustering.kmeans(members, [[1.0, 2.0]], max_rounds=0)
    assert run.centroids == [[1.0, 2.0]] and run.rounds == 0
    with pytest.raises(ValueError):
        clustering.kmeans(_members(spark, [("x", [1, 2]), ("y", [3])]), [[1.0, 2.0]], 1)
    with pytest.raises(ValueError):
        clustering.seed_centroids(members, 3)


def test_mllib_recovers_separated_groups(spark):
    rows = [(f"p{level}-{o}", [float(level + o)] * 12)
            for level in (10, 1_000, 100_000, 10_000_000) for o in range(10)]
    curves = spark.createDataFrame(rows, "page string, curve array<double>")
    centres = clustering.fit_euclidean(curves, k=4, max_iter=200)
    assert len(centres) == 4
    labelled = clustering.assign(curves, centres, "euclidean")
    groups = labelled.groupBy(F.floor(F.log10(F.col("curve")[0])).alias("g")).agg(
        F.count_distinct("cluster_id").alias("ids")).collect()
    assert all(r["ids"] == 1 for r in groups)
    assert sorted(clustering.centre_sizes(labelled, centres)) == [10, 10, 10, 10]


def _fast_by_cells(x, y, radius=1):
    """FastDTW as defined, cell by cell: cost and path."""
    n, m = len(x), len(y)
    cells = {(i, j) for i in range(n) for j in range(m)}
    if min(n, m) >= radius + 2:
        halves = [[(v[i] + v[i + 1]) / 2 for i in range(0, len(v) - 1, 2)] for v in (x, y)]
        near = range(-radius, radius + 1)
        cells &= {(2 * (i + a) + e, 2 * (j + b) + f) for i, j in _fast_by_cells(*halves, radius)[1]
                  for a in near for b in near for e in (0, 1) for f in (0, 1)}
    best = {(-1, -1): (0.0, None)}
    for i, j in sorted(cells):
        before = min(((i - 1, j - 1), (i - 1, j), (i, j - 1)), key=lambda c: best.get(c, (np.inf,))[0])
        best[i, j] = best.get(before, (np.inf,))[0] + abs(x[i] - y[j]), before
    path, at = [], (n - 1, m - 1)
    while at != (-1, -1):
        path.append(at)
        at = best[at][1]
    return best[n - 1, m - 1][0], path


# Values without ties between paths, so that there is one right path.
@settings(max_examples=60, deadline=None)
@given(st.integers(1, 45), st.integers(1, 45), st.integers(1, 2), st.integers(0, 10 ** 6))
def test_fast_dtw_follows_its_definition(n, m, radius, seed):
    x, y = (np.random.default_rng(seed + k).random((2, size)) * 50 for k, size in enumerate((n, m)))
    got = dtw_kernels.fast_dtw_block(x, y, radius)
    assert got == pytest.approx([_fast_by_cells(list(a), list(b), radius)[0] for a, b in zip(x, y)])


def test_fast_dtw_of_hourly_years_keeps_memory_low():
    import tracemalloc
    x, y = (np.random.default_rng(k).random((1, 8760)) for k in range(2))
    tracemalloc.start()
    fast = dtw_kernels.fast_dtw_block(x, y)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20  # a full matrix takes over 600 MB
    assert fast >= dtw_kernels.dtw_block(x, y)[0]


def test_distances_of_many_short_curves_keep_memory_low():
    import tracemalloc
    x, y = np.random.default_rng(5).random((2, 200_000, 12))
    tracemalloc.start()
    found = dtw_kernels.dtw_block(x, y)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20  # three antidiagonals of all pairs take 60 MB
    assert np.array_equal(found[-3:], dtw_kernels.dtw_block(x[-3:], y[-3:]))


def test_curves_without_a_distance_have_no_cluster(spark):
    curves = [[1.0, 2.0], None, [9.0], [], [1.0, None], [float("nan")], [8.0, 9.0, 9.0]]
    df = spark.createDataFrame(list(enumerate(curves)), "id int, curve array<double>").coalesce(1)
    got = clustering.assign(df, [[1.0, 2.0], [9.0, 9.0]]).orderBy("id").select("cluster_id", "distance").collect()
    assert list(map(tuple, got)) == [(0, 0.0), (None, None), (1, 0.0), *[(None, None)] * 3, (1, 1.0)]


def test_fast_dtw_of_short_curves_is_quick_and_the_same():
    import timeit
    # made-up curves with many equally cheap paths
    x, y = np.random.default_rng(6).integers(0, 4, (2, 20_000, 12)).astype(float)
    assert np.array_equal(dtw_kernels.fast_dtw_block(x, y), dtw_kernels._fast(x, y, 1)[0])
    fast, exact = (min(timeit.repeat(lambda: f(x, y), number=1, repeat=3)) for f in (dtw_kernels.fast_dtw_block, dtw_kernels.dtw_block))
    assert fast < 20 * exact  # 80 times when every pair walks along its band


def test_own_distance_ignores_volume(spark):
    curves = [("a", [9, 1, 1]), ("b", [1, 1, 9]), ("c", [90, 10, 10]), ("d", [10, 20, 90])]
    runs = []
    for scale in (1, 2):
        members = _members(spark, [(p, [scale * v for v in c]) for p, c in curves])
        seeds = clustering.read_centroids(clustering.seed_centroids(members, 2))
        runs.append(clustering.kmeans(members, seeds, metric=dtw_kernels.shape_block))
    one, two = runs
    assert one.members == two.members == [2, 2] and one.converged
    assert one.centroids == [[49.5, 5.5, 5.5], [5.5, 10.5, 49.5]]
    assert two.centroids == [[2 * v for v in c] for c in one.centroids] and one.rounds == two.rounds


def test_rounds_report_moves_and_cost(spark):
    members = _members(spark, [("a", [0]), ("b", [4]), ("c", [4.5]), ("d", [20])])
    run = clustering.kmeans(members, [[0.0], [6.0]], count_moves=True)
    rows = [tuple(r) for r in run.rounds_frame(spark).orderBy("round", "cluster_id").collect()]
    # Round 1: a | b c d; round 2 moves b and c to a; round 3 changes nothing.
    mean = 8.5 / 3
    assert rows == [
        (0, 0, [0.0], None, None, None), (0, 1, [6.0], None, None, None),
        (1, 0, [0.0], 1, None, 0.0), (1, 1, [9.5], 3, None, 17.5),
        (2, 0, [mean], 3, 2, 8.5), (2, 1, [20.0], 1, 0, 10.5),
        (3, 0, [mean], 3, 0, pytest.approx(mean + (4 - mean) + (4.5 - mean))), (3, 1, [20.0], 1, 0, 0.0)]
    assert run.converged
