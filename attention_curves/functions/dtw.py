"""Dynamic time warping as Spark columns.

The distance is computed by Arrow-batched pandas UDFs around the NumPy
kernels of ``dtw_kernels`` (one Python call per batch, vectorised over the
pairs of the batch).  A pure JVM expression of the same recurrence,
``dtw_expr``, is provided for cross-checks and for engines without Python
workers; it is interpreted (higher-order functions are not code-generated)
and several times slower.

Centroid sets are small by construction (k rows), so nearest-centroid
functions take them as constants captured in the UDF rather than joining
every curve with every centroid.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from . import dtw_kernels

# Ship the kernels with the UDFs so workers need no copy of this package.
cloudpickle.register_pickle_by_value(dtw_kernels)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEAREST_TYPE = StructType([StructField("cluster_id", IntegerType()),
                           StructField("distance", DoubleType())])


def _as_list(s):
    return None if s is None else list(s)


def _by_length(curves: pa.Array):
    """Rows and values ``(B, n)`` of the curves of each length, without empty ones and those that hold a null."""
    lengths = pc.list_value_length(curves).fill_null(0).to_numpy()
    values = curves.flatten().to_numpy(zero_copy_only=False).astype(float)
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        found = values[starts[rows][:, None] + np.arange(n)]
        whole = ~np.isnan(found).any(axis=1)
        if whole.any():
            yield rows[whole], found[whole]


def _kernel(method, radius: int):
    if callable(method):
        return method
    if method == "dtw":
        return dtw_kernels.dtw_block
    if method == "fast_dtw":
        return lambda x, y: dtw_kernels.fast_dtw_block(x, y, radius)
    raise ValueError(f"unknown distance {method!r}")


def distance(x: Column, y: Column, method="dtw", radius: int = 1) -> Column:
    """DTW (``'dtw'``) or FastDTW (``'fast_dtw'``) distance of two array columns.

    ``method`` may also be a function of your own.  It takes two NumPy arrays
    whose rows are the series of equally long pairs and returns their distances.

    Null when either series is null, empty or holds a null element.
    """
    kernel = _kernel(method, radius)

    @F.pandas_udf(DoubleType())
    def _distance(xs: pd.Series, ys: pd.Series) -> pd.Series:
        d = dtw_kernels.pairwise([_as_list(v) for v in xs], [_as_list(v) for v in ys], kernel)
        return pd.Series(d).where(~np.isnan(d), None)

    return _distance(x, y)


def nearest_centroid(curve: Column, centroids: list[list[float]], method="dtw",
                     radius: int = 1) -> Column:
    """``struct(cluster_id, distance)``: the nearest of ``centroids`` (ids by position).

    Ties go to the lowest id.  Null fields for a curve that is null, empty or
    holds a null element.
    """
    kernel = _kernel(method, radius)
    cents = np.asarray(centroids, dtype=float)

    @F.arrow_udf(NEAREST_TYPE)
    def _nearest(curves: pa.Array) -> pa.Array:
        ids, best = np.full(len(curves), -1, np.int32), np.full(len(curves), np.nan)
        for rows, found in _by_length(curves):
            ids[rows], best[rows] = dtw_kernels.nearest(found, cents, kernel)
        return pa.StructArray.from_arrays([pa.array(ids, mask=ids < 0), pa.array(best, mask=np.isnan(best))],
                                          ["cluster_id", "distance"])

    return _nearest(curve)


def dtw_expr(x: Column, y: Column) -> Column:
    """Exact DTW as a JVM expression (nested ``aggregate``), same nulls as ``distance``."""
    inf = F.lit(float("inf"))
    m = F.size(y)
    first_row = F.concat(F.array(F.lit(0.0)), F.array_repeat(inf, m))

    def next_row(prev: Column, xi: Column) -> Column:
        def cell(row: Column, j: Column) -> Column:
            best = F.least(prev[j], F.element_at(row, -1), prev[j - 1])
            return F.concat(row, F.array(F.abs(xi - y[j - 1]) + best))
        return F.aggregate(F.sequence(F.lit(1), m), F.array(inf), cell)

    full = F.aggregate(x, first_row, next_row)
    usable = (x.isNotNull() & y.isNotNull() & (F.size(x) > 0) & (F.size(y) > 0)
              & F.forall(x, lambda v: v.isNotNull()) & F.forall(y, lambda v: v.isNotNull()))
    return F.when(usable, F.element_at(full, -1))


def squared_euclidean(curve: Column, centre: list[float]) -> Column:
    """Squared Euclidean distance of a fixed-length array column to a constant centre."""
    terms = [(curve[i] - F.lit(float(c))) * (curve[i] - F.lit(float(c)))
             for i, c in enumerate(centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_euclidean(curve: Column, centroids: list[list[float]]) -> Column:
    """``struct(cluster_id, distance)`` by squared Euclidean distance, ties to the lowest id.

    A plain JVM expression, code-generated with the rest of the stage.  With
    no centroids at all, both fields are null.
    """
    if not centroids:
        return F.struct(F.lit(None).cast("int").alias("cluster_id"),
                        F.lit(None).cast("double").alias("distance"))
    cands = [F.struct(squared_euclidean(curve, c).alias("distance"),
                      F.lit(k).alias("cluster_id")) for k, c in enumerate(centroids)]
    best = F.array_min(F.array(*cands))
    return F.struct(best["cluster_id"].alias("cluster_id"), best["distance"].alias("distance"))


def dtw_sql(pairs: str, out: str) -> str:
    """DuckDB CTEs computing ``{out}(pid, distance)`` from ``{pairs}(pid, x, y)``.

    One matrix cell per recursion step (keyed by ``pid``, so only the latest
    state of each pair is kept); pairs with an empty or null-holding side get
    no distance.  Needs ``WITH RECURSIVE``.
    """
    return f"""
, {out}_ok AS (
  SELECT pid, x, y FROM {pairs}
  WHERE len(x) > 0 AND len(y) > 0
    AND list_bool_and(list_transform(x, lambda v: v IS NOT NULL))
    AND list_bool_and(list_transform(y, lambda v: v IS NOT NULL))
),
{out}_dp(pid, x, y, i, j, prev, cur) USING KEY (pid) AS (
  SELECT pid, x, y, 1, 0,
         [0.0::DOUBLE] || list_transform(range(len(y)), lambda k: 'inf'::DOUBLE),
         ['inf'::DOUBLE]
  FROM {out}_ok
  UNION
  SELECT pid, x, y,
         CASE WHEN j + 1 = len(y) THEN i + 1 ELSE i END,
         CASE WHEN j + 1 = len(y) THEN 0 ELSE j + 1 END,
         CASE WHEN j + 1 = len(y) THEN cur || [c] ELSE prev END,
         CASE WHEN j + 1 = len(y) THEN ['inf'::DOUBLE] ELSE cur || [c] END
  FROM (SELECT *, abs(x[i] - y[j + 1]) + least(prev[j + 2], cur[j + 1], prev[j + 1]) AS c
        FROM {out}_dp WHERE i <= len(x))
),
{out} AS (SELECT pid, prev[len(y) + 1] AS distance FROM {out}_dp WHERE i > len(x))
"""


DTW_DISTANCE_SQL = """
WITH RECURSIVE pairs AS (
  SELECT pair_id AS pid, left_series AS x, right_series AS y FROM series_pairs
)
""" + dtw_sql("pairs", "d") + """
SELECT p.pair_id, d.distance FROM series_pairs p LEFT JOIN d ON d.pid = p.pair_id
"""
