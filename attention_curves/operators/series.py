"""Keyed count series at two resolutions (hourly counts and monthly totals).

Inputs are accepted observations, one row per distinct dump line.  Totals and
counts are plain hash aggregates, so they partially aggregate on the map side
and a hot page never lands in one task as raw lines.  Only the series
themselves (whose rows by definition hold every hit of a page) collect lists.

Series are sparse: a missing hour or month adds no element, never a zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..sources.dumps import ACCEPTED_LINES_SQL

MONTHS = 12


def _sum_longs(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def month_series(observations: DataFrame) -> DataFrame:
    """``(project, page, month, counts)``: a month's hits ordered by time, then hits."""
    grouped = observations.groupBy(*KEY, "month").agg(
        F.array_sort(F.collect_list(F.struct("ts", "hits"))).alias("c")
    )
    return grouped.select(
        *KEY, "month", F.transform("c", lambda x: x["hits"]).alias("counts")
    )


def year_series(months: DataFrame) -> DataFrame:
    """``(project, page, counts)``: month series concatenated in month order."""
    grouped = months.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("month", "counts"))).alias("c")
    )
    return grouped.select(
        *KEY, F.flatten(F.transform("c", lambda x: x["counts"])).alias("counts")
    )


def month_totals(observations: DataFrame) -> DataFrame:
    """``(project, page, month, total, lines)`` with partial sums before the shuffle."""
    return observations.groupBy(*KEY, "month").agg(
        F.sum("hits").alias("total"), F.count(F.lit(1)).alias("lines")
    )


def month_totals_from_series(months: DataFrame) -> DataFrame:
    """Totals of stored month series (no shuffle: one row in, one row out)."""
    return months.select(
        *KEY, "month",
        _sum_longs(F.col("counts")).alias("total"),
        F.size("counts").cast("bigint").alias("lines"),
    )


def monthly_curves(totals: DataFrame) -> DataFrame:
    """``(project, page, months, curve)``: observed months ascending and their totals."""
    grouped = totals.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("month", "total"))).alias("c")
    )
    return grouped.select(
        *KEY,
        F.transform("c", lambda x: x["month"]).alias("months"),
        F.transform("c", lambda x: x["total"]).alias("curve"),
    )


def key_profile(observations: DataFrame, *also: str) -> DataFrame:
    """Per page (and columns ``also``): accepted lines, total hits and the twelve month totals.

    A single hash aggregate with fixed-width results (no collected lists), so it
    partially aggregates on the map side and never holds a page's lines.  A
    month without lines has a null total in ``m01..m12``.
    """
    aggs = [F.count(F.lit(1)).alias("observations"), F.sum("hits").alias("total")]
    aggs += [
        F.sum(F.when(F.col("month") == m, F.col("hits"))).alias(f"m{m:02d}")
        for m in range(1, MONTHS + 1)
    ]
    return observations.groupBy(*KEY, *also).agg(*aggs)


def profile_curve(profile: DataFrame) -> Column:
    return F.array(*[F.col(f"m{m:02d}") for m in range(1, MONTHS + 1)])


def profile_complete(profile: DataFrame) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"m{m:02d}").isNotNull() for m in range(1, MONTHS + 1)])


# Filters of the working set and the resampling set.  All thresholds are strict.

def filter_dense(series: DataFrame, length_over: int = 4500) -> DataFrame:
    return series.where(F.size("counts") > length_over)


def exclude_projects(series: DataFrame, marker: str = ".mw") -> DataFrame:
    """Drop projects containing ``marker`` as a case-sensitive substring."""
    return series.where(~F.col("project").contains(marker))


def filter_total(curves: DataFrame, total_over: int = 30) -> DataFrame:
    return curves.where(_sum_longs(F.col("curve")) > total_over)


def filter_complete(curves: DataFrame, periods: int = MONTHS) -> DataFrame:
    """Curves observed in every period (zero totals count as observed)."""
    return curves.where(F.size("curve") == periods)


def working_set(year: DataFrame, length_over: int = 4500, marker: str = ".mw") -> DataFrame:
    return exclude_projects(filter_dense(year, length_over), marker)


def join_resolutions(working: DataFrame, curves: DataFrame) -> DataFrame:
    """Pair each working-set series with its monthly curve, one to one."""
    return working.select(*KEY, "counts").join(curves.select(*KEY, "curve"), KEY, "inner")


def union_months(frames: list[DataFrame]) -> DataFrame:
    """Stack datasets by column name, keeping repeated keys."""
    return reduce(DataFrame.unionByName, frames)


def sustained_pages(profile: DataFrame, length_over: int = 4500, total_over: int = 30,
                    marker: str = ".mw", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Pages with sustained attention all year, from the per-page profile.

    ``(project, page, curve, observations, total)`` and columns ``keep``: more than ``length_over``
    accepted lines, a total above ``total_over``, a line in every month and a
    project without ``marker``.  Needs one aggregate and no collected lists.
    """
    return profile.where(
        (F.col("observations") > length_over)
        & ~F.col("project").contains(marker)
        & profile_complete(profile)
        & (F.col("total") > total_over)
    ).select(*KEY, profile_curve(profile).alias("curve"), "observations", "total", *keep)


# DuckDB statements of the same results, built on the accepted lines.

MONTH_SERIES_SQL = ACCEPTED_LINES_SQL + """
SELECT project, page, month, list(hits ORDER BY ts, hits) AS counts
FROM accepted GROUP BY project, page, month
"""

YEAR_SERIES_SQL = ACCEPTED_LINES_SQL + """
SELECT project, page, list(hits ORDER BY month, ts, hits) AS counts
FROM accepted GROUP BY project, page
"""

MONTH_TOTALS_SQL = ACCEPTED_LINES_SQL + """
SELECT project, page, month, sum(hits)::BIGINT AS total, count(*) AS lines
FROM accepted GROUP BY project, page, month
"""

_CURVES_CTE = """
, totals AS (
  SELECT project, page, month, sum(hits)::BIGINT AS total FROM accepted
  GROUP BY project, page, month
),
curves AS (
  SELECT project, page, list(month ORDER BY month) AS months,
         list(total ORDER BY month) AS curve
  FROM totals GROUP BY project, page
),
years AS (
  SELECT project, page, list(hits ORDER BY month, ts, hits) AS counts
  FROM accepted GROUP BY project, page
)
"""

MONTHLY_CURVES_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
SELECT project, page, months, curve FROM curves
"""

FILTER_DENSE_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
SELECT project, page, counts FROM years WHERE len(counts) > 4500
"""

EXCLUDE_PROJECTS_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
SELECT project, page, counts FROM years WHERE NOT contains(project, '.mw')
"""

FILTER_TOTAL_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
SELECT project, page, months, curve FROM curves WHERE list_sum(curve) > 30
"""

FILTER_COMPLETE_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
SELECT project, page, months, curve FROM curves WHERE len(curve) = 12
"""

WORKING_SET_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
SELECT project, page, counts FROM years
WHERE len(counts) > 4500 AND NOT contains(project, '.mw')
"""

RESAMPLING_SET_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
SELECT y.project, y.page, y.counts, c.curve
FROM years y JOIN curves c ON y.project = c.project AND y.page = c.page
WHERE len(y.counts) > 4500 AND NOT contains(y.project, '.mw')
  AND len(c.curve) = 12 AND list_sum(c.curve) > 30
"""

SUSTAINED_PAGES_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
SELECT y.project, y.page, c.curve, len(y.counts)::BIGINT AS observations,
       list_sum(c.curve)::BIGINT AS total
FROM years y JOIN curves c ON y.project = c.project AND y.page = c.page
WHERE len(y.counts) > 4500 AND NOT contains(y.project, '.mw')
  AND len(c.curve) = 12 AND list_sum(c.curve) > 30
"""

# The resampling set as a WITH list ending in ``rs(project, page, counts, curve)``.
RESAMPLING_CTE_SQL = ACCEPTED_LINES_SQL + _CURVES_CTE + """
, rs AS (
  SELECT y.project, y.page, y.counts, c.curve
  FROM years y JOIN curves c ON y.project = c.project AND y.page = c.page
  WHERE len(y.counts) > 4500 AND NOT contains(y.project, '.mw')
    AND len(c.curve) = 12 AND list_sum(c.curve) > 30
)
"""

CURVE_FEATURES_SQL = RESAMPLING_CTE_SQL + """
SELECT project, page, CAST(curve AS DOUBLE[]) AS features FROM rs
"""

SAMPLE_CURVES_SQL = RESAMPLING_CTE_SQL + """
SELECT project, page, curve FROM rs
WHERE CAST('0x' || substr(md5('917 ' || project || ' ' || page), 1, 8) AS BIGINT) % 10000 < 1000
"""
