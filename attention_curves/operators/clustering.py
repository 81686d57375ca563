"""k-means over curves: assignment, centroid update and the iteration loop.

Assignment compares every member with the k current centroids, which travel
with the task as constants (k rows of fixed length), so there is no join of
members with centroids.  The update is one fixed-width aggregate per cluster
(position-wise sums and counts, combined on the map side), and only the k new
centroids come back to the driver between rounds.  Members are persisted for
the loop and their lineage is cut in the shared checkpoint folder, so a lost
executor recomputes at most one round's input.

Means are exact sums over counts without rounding between rounds, so results
do not depend on partitioning for integer-valued input.  Position-wise means
need members of one length; ragged input is rejected.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dtw
from ..session import cut_lineage

log = logging.getLogger(__name__)


def _nearest(centroids: list[list[float]], metric, radius: int) -> Column:
    if metric == "euclidean":
        return dtw.nearest_euclidean(F.col("curve"), centroids)
    return dtw.nearest_centroid(F.col("curve"), centroids, metric, radius)


def assign(members: DataFrame, centroids: list[list[float]], metric="dtw",
           radius: int = 1) -> DataFrame:
    """Members with ``cluster_id`` and ``distance`` of their nearest centroid (ties low).

    ``metric`` is ``'dtw'``, ``'fast_dtw'``, ``'euclidean'`` (squared distance) or
    a function of your own, as ``dtw.distance`` takes it.
    """
    return members.withColumn("_best", _nearest(centroids, metric, radius)).select(
        *members.columns, F.col("_best.cluster_id").alias("cluster_id"),
        F.col("_best.distance").alias("distance"))


def position_means(labelled: DataFrame, length: int) -> DataFrame:
    """``cluster_id, centroid, members, moved, cost`` of each cluster: position-wise mean of
    its curves, how many of them had another label ``before``, and their summed distances."""
    sums = [F.sum(F.col("curve")[i]).alias(f"s{i}") for i in range(length)]
    agg = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("before") != F.col("cluster_id")).alias("moved"),
        F.sum("distance").alias("cost"), *sums)
    centroid = F.array(*[(F.col(f"s{i}") / F.col("members")).cast("double")
                         for i in range(length)])
    return agg.select("cluster_id", centroid.alias("centroid"), "members", "moved", "cost")


def read_centroids(model: DataFrame) -> list[list[float]]:
    """A centroid table (``cluster_id, centroid``) as a list indexed by id (k rows)."""
    rows = model.select("cluster_id", "centroid").orderBy("cluster_id").collect()
    ids = [r["cluster_id"] for r in rows]
    if ids != list(range(len(ids))):
        raise ValueError(f"centroid ids must be 0..k-1, got {ids}")
    return [[float(v) for v in r["centroid"]] for r in rows]


def centroid_frame(spark: SparkSession, centroids: list[list[float]],
                   members: list[int] | None = None) -> DataFrame:
    rows = [(k, [float(v) for v in c], None if members is None else members[k])
            for k, c in enumerate(centroids)]
    return spark.createDataFrame(rows, "cluster_id int, centroid array<double>, members bigint")


def seed_centroids(members: DataFrame, k: int) -> DataFrame:
    """The first ``k`` members by project, page (binary order), then values; ids 0..k-1.

    A global top-k: each partition keeps its first k rows, then k rows are merged.
    """
    first = members.orderBy("project", "page", "curve").limit(k).collect()
    if len(first) < k:
        raise ValueError(f"need at least {k} members, found {len(first)}")
    spark = members.sparkSession
    return spark.createDataFrame(
        [(i, r["project"], r["page"], [float(v) for v in r["curve"]]) for i, r in enumerate(first)],
        "cluster_id int, project string, page string, centroid array<double>")


@dataclass
class Round:
    """The centroids after a round, and each cluster's members, moves and cost in it (unknown for the start)."""
    centroids: list[list[float]]
    members: list[int | None]
    moved: list[int | None]
    cost: list[float | None]


@dataclass
class KMeansRun:
    centroids: list[list[float]]
    members: list[int]
    rounds: int
    converged: bool
    history: list[Round] = field(default_factory=list)

    def frame(self, spark: SparkSession) -> DataFrame:
        return centroid_frame(spark, self.centroids, self.members)

    def rounds_frame(self, spark: SparkSession) -> DataFrame:
        """One row per round and cluster; round 0 holds the start."""
        rows = [(number, k, *values) for number, r in enumerate(self.history)
                for k, values in enumerate(zip(r.centroids, r.members, r.moved, r.cost))]
        return spark.createDataFrame(rows, "round int, cluster_id int, centroid array<double>, "
                                           "members bigint, moved bigint, cost double")


def _one_round(members: DataFrame, centroids: list[list[float]], metric, radius: int,
               length: int, previous: list[list[float]] | None = None) -> Round:
    """Assign and update once.  Moves are counted if the ``previous`` round's centroids are given."""
    before = _nearest(previous, metric, radius)["cluster_id"] if previous else F.lit(None).cast("int")
    labelled = assign(members.withColumn("before", before), centroids, metric, radius)
    stats = {r["cluster_id"]: r for r in position_means(labelled, length).collect()}
    found = [stats.get(k) for k in range(len(centroids))]
    return Round([[float(v) for v in r["centroid"]] if r else list(old) for r, old in zip(found, centroids)],
                 [r["members"] if r else 0 for r in found],
                 [(r["moved"] if r else 0) if previous else None for r in found],
                 [r["cost"] if r else 0.0 for r in found])


def check_members(members: DataFrame, length: int, k: int | None = None) -> None:
    """Reject ragged curves, null values and too few members before iterating."""
    bad = members.where((F.size("curve") != length)
                        | ~F.forall("curve", lambda v: v.isNotNull())).limit(1).count()
    if bad:
        raise ValueError(f"every member needs {length} non-null values")
    if k is not None and members.limit(k).count() < k:
        raise ValueError(f"need at least {k} members")


def kmeans(members: DataFrame, start: list[list[float]], max_rounds: int = 100,
           metric="dtw", radius: int = 1, count_moves: bool = False) -> KMeansRun:
    """Lloyd iterations from ``start`` until no centroid changes or ``max_rounds``.

    Each round assigns every member to its nearest centroid and moves each
    centroid to its members' position-wise mean; an empty cluster keeps its
    centroid.  With ``max_rounds = 0`` the start is returned, with the
    members it would attract.  ``count_moves`` also tells how many members
    changed their cluster in each round, for a second assignment per round.
    """
    length = len(start[0])
    check_members(members, length)
    data = cut_lineage(members.select("curve")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = [list(map(float, c)) for c in start]
        unknown = [None] * len(current)
        history = [Round(current, unknown, unknown, unknown)]
        previous, converged = None, False
        while len(history) <= max_rounds and not converged:
            now = _one_round(data, current, metric, radius, length, previous)
            history.append(now)
            log.info("k-means round %d: %s", len(history) - 1, now)
            converged = now.centroids == current
            previous, current = current if count_moves else None, now.centroids
        sizes = history[-1].members if max_rounds else _one_round(data, current, metric, radius, length).members
        return KMeansRun(current, sizes, len(history) - 1, converged, history)
    finally:
        data.unpersist()


def fit_euclidean(curves: DataFrame, k: int = 4, max_iter: int = 200, seed: int = 917,
                  column: str = "curve", restarts: int = 3) -> list[list[float]]:
    """Fit k-means (MLlib, k-means|| initialisation) on raw curves; returns the centres.

    The model is fitted on every row.  Lloyd iterations can settle in a local
    optimum, so ``restarts`` fits with consecutive seeds are made and the one
    of least cost is kept.  Fewer than ``k`` centres come back when there are
    fewer distinct points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = curves.select(array_to_vector(F.col(column).cast("array<double>")).alias("features"))
    feats = cut_lineage(feats).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # MLlib fails when fewer distinct points than k exist; at most k are counted.
        distinct = curves.select(column).distinct().limit(k).count()
        if distinct == 0:
            return []
        if distinct == 1:
            first = curves.select(F.col(column).cast("array<double>")).first()[0]
            return [[float(v) for v in first]]
        k = min(k, distinct)
        best = None
        for s in range(seed, seed + max(restarts, 1)):
            model = KMeans(k=k, maxIter=max_iter, seed=s, featuresCol="features").fit(feats)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, model)
        return [[float(v) for v in c] for c in best[1].clusterCenters()]
    finally:
        feats.unpersist()


def centre_sizes(labelled: DataFrame, centres: list[list[float]]) -> list[int]:
    counts = {r["cluster_id"]: r["n"] for r in
              labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [int(counts.get(i, 0)) for i in range(len(centres))]


def cost_by_k(curves: DataFrame, ks: range = range(2, 9), max_iter: int = 200,
              seed: int = 917) -> DataFrame:
    """For each k: the summed squared distance to the nearest fitted centre and the
    number of centres with members."""
    spark = curves.sparkSession
    data = cut_lineage(curves.select(F.col("curve").cast("array<double>").alias("curve")))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for k in ks:
            centres = fit_euclidean(data, k, max_iter, seed)
            r = assign(data, centres, "euclidean").agg(
                F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"),
                F.count_distinct("cluster_id").alias("clusters")).first()
            rows.append((k, float(r["cost"]), int(r["clusters"])))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, clusters int")


# DuckDB statements of assignment and of unrolled rounds over the curve members
# and the fixed model centroids.

def _members_with_ids() -> str:
    from ..sources.curves_csv import MEMBERS_SQL
    return MEMBERS_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, m AS (SELECT row_number() OVER () AS mid, * FROM members)
"""


def _dtw_round(centroids: str, tag: str) -> str:
    """CTEs assigning every member ``m`` to the nearest of ``centroids(cluster_id, centroid)``."""
    return f"""
, {tag}_pairs AS (
  SELECT m.mid * 1000 + c.cluster_id AS pid, m.curve AS x, c.centroid AS y
  FROM m, {centroids} c
)
""" + dtw.dtw_sql(f"{tag}_pairs", f"{tag}_d") + f"""
, {tag} AS (
  SELECT pid // 1000 AS mid, arg_min(pid % 1000, (distance, pid % 1000))::INTEGER AS cluster_id,
         min(distance) AS distance
  FROM {tag}_d GROUP BY pid // 1000
)
"""


def _means(assigned: str, previous: str, tag: str) -> str:
    """CTE of new centroids: member means, or the previous centroid when empty."""
    return f"""
, {tag}_sums AS (
  SELECT a.cluster_id, count(*) AS members,
         [""" + ", ".join(f"avg(m.curve[{i}])" for i in range(1, 13)) + f"""] AS centroid
  FROM {assigned} a JOIN m USING (mid) GROUP BY a.cluster_id
),
{tag} AS (
  SELECT p.cluster_id, coalesce(s.centroid, p.centroid) AS centroid,
         coalesce(s.members, 0)::BIGINT AS members
  FROM {previous} p LEFT JOIN {tag}_sums s USING (cluster_id)
)
"""


DTW_ASSIGN_SQL = _members_with_ids() + _dtw_round("model_centroids", "a1") + """
SELECT m.file_name, m.project, m.page, m.curve, a1.cluster_id, a1.distance
FROM m JOIN a1 USING (mid)
"""

ASSIGNMENT_COST_SQL = _members_with_ids() + _dtw_round("model_centroids", "a1") + """
SELECT c.cluster_id, count(a1.mid) AS members, coalesce(sum(a1.distance), 0.0) AS cost
FROM model_centroids c LEFT JOIN a1 USING (cluster_id) GROUP BY c.cluster_id
"""

METRIC_AGREEMENT_SQL = _members_with_ids() + _dtw_round("model_centroids", "a1") + """
, e AS (
  SELECT m.mid, arg_min(c.cluster_id, (list_sum(list_transform(range(1, 13),
           lambda i: (m.curve[i] - c.centroid[i]) * (m.curve[i] - c.centroid[i]))),
           c.cluster_id)) AS euclid_cluster
  FROM m, model_centroids c GROUP BY m.mid
)
SELECT e.euclid_cluster::INTEGER AS euclid_cluster, a1.cluster_id AS dtw_cluster,
       count(*) AS members
FROM e JOIN a1 USING (mid) GROUP BY 1, 2
"""

CENTROIDS_CONVERGED_SQL = (_members_with_ids() + _dtw_round("model_centroids", "a1")
                           + _means("a1", "model_centroids", "c1") + """
SELECT count(*) FILTER (WHERE c1.centroid <> p.centroid)::INTEGER AS changed,
       count(*) FILTER (WHERE c1.centroid <> p.centroid) = 0 AS converged
FROM c1 JOIN model_centroids p USING (cluster_id)
""")

DTW_KMEANS_FROM_MODEL_SQL = (_members_with_ids() + _dtw_round("model_centroids", "a1")
                             + _means("a1", "model_centroids", "c1")
                             + _dtw_round("c1", "a2") + _means("a2", "c1", "c2") + """
, stopped AS (SELECT count(*) FILTER (WHERE c1.centroid <> p.centroid) = 0 AS done
              FROM c1 JOIN model_centroids p USING (cluster_id))
SELECT cluster_id,
       CASE WHEN (SELECT done FROM stopped) THEN c1.centroid ELSE c2.centroid END AS centroid,
       CASE WHEN (SELECT done FROM stopped) THEN c1.members ELSE c2.members END AS members
FROM c1 JOIN c2 USING (cluster_id)
""")

SEED_CENTROIDS_SQL = _members_with_ids() + """
SELECT (row_number() OVER (ORDER BY project, page, curve) - 1)::INTEGER AS cluster_id,
       project, page, curve AS centroid
FROM m ORDER BY project, page, curve LIMIT 3
"""


def _kmeans_predict_sql() -> str:
    from .series import RESAMPLING_CTE_SQL
    return RESAMPLING_CTE_SQL + """
, d AS (
  SELECT rs.project, rs.page, c.cluster_id,
         list_sum(list_transform(range(1, 13), lambda i:
           (rs.curve[i] - c.centroid[i]) * (rs.curve[i] - c.centroid[i]))) AS distance
  FROM rs, model_centroids c
)
SELECT project, page, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id,
       min(distance) AS distance
FROM d GROUP BY project, page
"""


KMEANS_PREDICT_SQL = _kmeans_predict_sql()
