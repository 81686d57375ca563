"""The viewer's data steps over the labelled export and the request log.

The chart points, the smoothed chart line, page look-ups and the cluster
legend are all joins, aggregates and windows over tables, so they run on the
cluster however large the export and the request log grow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dtw_kernels, timefmt
from ..session import cut_lineage
from ..sources.export_csv import LABELLED_ROWS_SQL, VALUES

TITLE = ["project_name", "page_name"]


def curve_points(labelled: DataFrame) -> DataFrame:
    """One row per labelled row and month 1-12 with that month's value (nulls kept)."""
    points = F.arrays_zip(F.sequence(F.lit(1), F.lit(12)).alias("month"),
                          F.array(*VALUES).alias("hits"))
    return labelled.select("file_name", "line_no", "cluster_id", *TITLE,
                           F.inline(points))


def smooth_curves(points: DataFrame) -> DataFrame:
    """Height of the chart's smoothed line at each month.

    ``(h[m-1] + 4 h[m] + h[m+1]) / 6``, or ``h[m]`` itself where a neighbour is
    missing.  Each window holds one curve (12 rows).
    """
    w = Window.partitionBy("file_name", "line_no").orderBy("month")
    prev, nxt, h = F.lag("hits").over(w), F.lead("hits").over(w), F.col("hits")
    smooth = F.coalesce((prev + 4 * h + nxt) / F.lit(6.0), h.cast("double"))
    return points.select("file_name", "line_no", "month", "hits", smooth.alias("smoothed"))


def request_counts(requests: DataFrame) -> DataFrame:
    """Requests per exact non-null ``(project, page)``."""
    return (requests.where(F.col("project").isNotNull() & F.col("page").isNotNull())
            .groupBy("project", "page").agg(F.count(F.lit(1)).alias("requests")))


def exported_keys(labelled: DataFrame) -> DataFrame:
    return labelled.select(F.col("project_name").alias("project"),
                           F.col("page_name").alias("page")).distinct()


def lookup_curves(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Labelled rows some request names byte for byte, with the number of such requests."""
    counts = request_counts(requests).withColumnRenamed("project", "project_name") \
        .withColumnRenamed("page", "page_name")
    return labelled.join(counts, TITLE, "inner").select(*labelled.columns, "requests")


def lookup_misses(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that find no exported curve, with reason ``null_key`` or ``not_found``."""
    keys = exported_keys(labelled)
    null_key = F.col("project").isNull() | F.col("page").isNull()
    return (
        requests.join(keys, ["project", "page"], "left_anti")
        .select("request_id", timefmt.ntz_as_utc(timefmt.utc_wall_clock(requests, "requested_at")).alias("requested_at"),
                "project", "page", F.when(null_key, F.lit("null_key")).otherwise(F.lit("not_found")).alias("reason"))
    )


def top_requested_pages(labelled: DataFrame, requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most requested pages (ties by project, then page) and whether exported."""
    counts = request_counts(requests)
    w = Window.orderBy(F.desc("requests"), "project", "page")
    # The global ranking keeps its limit inside each map partition first, so
    # only n rows per partition reach the single ranking task.
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    # Only these few pages are looked for, so the export itself is neither shuffled nor broadcast.
    asked = top.select(F.col("project").alias("project_name"), F.col("page").alias("page_name"))
    found = exported_keys(labelled.join(F.broadcast(asked), TITLE, "left_semi")).withColumn("found", F.lit(True))
    return top.join(found, ["project", "page"], "left").select(
        F.col("rank").cast("int"), "project", "page", "requests",
        F.coalesce("found", F.lit(False)).alias("found"))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Rows, distinct pages, corrupt rows and hits per cluster id (null included)."""
    zero = F.lit(0).cast("bigint")
    row_hits = F.aggregate(F.array(*VALUES), zero, lambda a, x: a + F.coalesce(x, zero))
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*TITLE).alias("pages"),
        F.count(F.when(F.col("corrupt"), 1)).alias("corrupt"),
        F.sum(row_hits).alias("hits"),
    )


def export_cluster_means(labelled: DataFrame) -> DataFrame:
    """Members and mean curve (non-null values per month) of each exported cluster."""
    ok = labelled.where(~F.col("corrupt") & F.col("cluster_id").isNotNull())
    return ok.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.array(*[F.avg(v) for v in VALUES]).alias("mean"))


def update_centroids(labelled: DataFrame) -> DataFrame:
    """Position-wise mean curve of each cluster's complete, valid members."""
    ok = labelled.where(~F.col("corrupt") & F.col("cluster_id").isNotNull())
    for v in VALUES:
        ok = ok.where(F.col(v).isNotNull())
    return ok.groupBy("cluster_id").agg(
        F.array(*[(F.sum(v) / F.count(F.lit(1))).cast("double") for v in VALUES])
        .alias("centroid"),
        F.count(F.lit(1)).alias("members"))


def trending_requests(requests: DataFrame, days: int = 7, n: int = 3) -> DataFrame:
    """For each request day, the ``n`` keys with most requests over the trailing ``days`` days.

    Daily counts are spread to the ``days`` windows they belong to (a fixed
    factor), summed, and ranked per day with a window group limit.
    """
    day = timefmt.utc_wall_clock(requests, "requested_at").cast("date")
    daily = (requests.where(F.col("project").isNotNull() & F.col("page").isNotNull())
             .groupBy(day.alias("d"), "project", "page").agg(F.count(F.lit(1)).alias("c")))
    first, last = requests.agg(F.min(day), F.max(day)).first()
    spread = daily.select(
        F.explode(F.sequence(F.col("d"), F.date_add("d", days - 1))).alias("day"),
        "project", "page", "c")
    windows = spread.groupBy("day", "project", "page").agg(F.sum("c").alias("requests"))
    windows = windows.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
    w = Window.partitionBy("day").orderBy(F.desc("requests"), "project", "page")
    return (windows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", F.col("rank").cast("int"), "project", "page", "requests"))


# DuckDB statements of the viewer steps.

CURVE_POINTS_SQL = LABELLED_ROWS_SQL + """
SELECT file_name, line_no, cluster_id, project_name, page_name, m.month::INTEGER AS month,
       [v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12][m.month] AS hits
FROM labelled, (SELECT range AS month FROM range(1, 13)) m
"""

SMOOTH_CURVES_SQL = LABELLED_ROWS_SQL + """
, points AS (
  SELECT file_name, line_no, m.month::INTEGER AS month,
         [v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12][m.month] AS hits
  FROM labelled, (SELECT range AS month FROM range(1, 13)) m
)
SELECT file_name, line_no, month, hits,
       coalesce((lag(hits) OVER w + 4 * hits + lead(hits) OVER w) / 6.0, hits::DOUBLE) AS smoothed
FROM points WINDOW w AS (PARTITION BY file_name, line_no ORDER BY month)
"""

_REQUEST_COUNTS_CTE = """
, rc AS (SELECT project, page, count(*) AS requests FROM lookup_requests
         WHERE project IS NOT NULL AND page IS NOT NULL GROUP BY project, page)
"""

LOOKUP_CURVES_SQL = LABELLED_ROWS_SQL + _REQUEST_COUNTS_CTE + """
SELECT l.*, rc.requests FROM labelled l
JOIN rc ON l.project_name = rc.project AND l.page_name = rc.page
"""

LOOKUP_MISSES_SQL = LABELLED_ROWS_SQL + """
SELECT request_id, requested_at, project, page,
       CASE WHEN project IS NULL OR page IS NULL THEN 'null_key' ELSE 'not_found' END AS reason
FROM lookup_requests r
WHERE NOT EXISTS (SELECT 1 FROM labelled l
                  WHERE l.project_name = r.project AND l.page_name = r.page)
"""

TOP_REQUESTED_PAGES_SQL = LABELLED_ROWS_SQL + _REQUEST_COUNTS_CTE + """
, ranked AS (SELECT *, row_number() OVER (ORDER BY requests DESC, project, page) AS rank FROM rc)
SELECT rank::INTEGER AS rank, project, page, requests,
       EXISTS (SELECT 1 FROM labelled l WHERE l.project_name = ranked.project
                                          AND l.page_name = ranked.page) AS found
FROM ranked WHERE rank <= 20
"""

CLUSTER_SIZES_SQL = LABELLED_ROWS_SQL + """
SELECT cluster_id, count(*) AS rows, count(DISTINCT (project_name, page_name)) AS pages,
       count(*) FILTER (WHERE corrupt) AS corrupt,
       sum(""" + " + ".join(f"coalesce(v{i}, 0)" for i in range(1, 13)) + """)::BIGINT AS hits
FROM labelled GROUP BY cluster_id
"""

EXPORT_CLUSTER_MEANS_SQL = LABELLED_ROWS_SQL + """
SELECT cluster_id, count(*) AS members,
       [""" + ", ".join(f"avg(v{i})" for i in range(1, 13)) + """] AS mean
FROM labelled WHERE NOT corrupt AND cluster_id IS NOT NULL GROUP BY cluster_id
"""

UPDATE_CENTROIDS_SQL = LABELLED_ROWS_SQL + """
SELECT cluster_id, [""" + ", ".join(f"avg(v{i})" for i in range(1, 13)) + """] AS centroid,
       count(*) AS members
FROM labelled WHERE NOT corrupt AND cluster_id IS NOT NULL
  AND """ + " AND ".join(f"v{i} IS NOT NULL" for i in range(1, 13)) + """
GROUP BY cluster_id
"""

TRENDING_REQUESTS_SQL = """
WITH r AS (SELECT CAST(requested_at AS DATE) AS d, project, page FROM lookup_requests),
span AS (SELECT min(d) AS first, max(d) AS last FROM r),
days AS (SELECT CAST(first + INTERVAL (i) DAY AS DATE) AS day
         FROM span, range(0, (SELECT last - first + 1 FROM span)) t(i)),
w AS (SELECT days.day, project, page, count(*) AS requests
      FROM days JOIN r ON r.d BETWEEN days.day - INTERVAL 6 DAY AND days.day
      WHERE project IS NOT NULL AND page IS NOT NULL
      GROUP BY days.day, project, page),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, project, page)
             AS rank FROM w)
SELECT day, rank::INTEGER AS rank, project, page, requests FROM ranked WHERE rank <= 3
"""


def first_curves(labelled: DataFrame) -> DataFrame:
    """One curve per exported page: valid, complete rows, the first by file and line."""
    ok = labelled.where(~F.col("corrupt"))
    for v in VALUES:
        ok = ok.where(F.col(v).isNotNull())
    first = F.min_by(F.array(*[F.col(v).cast("double") for v in VALUES]),
                     F.struct("file_name", "line_no"))
    return ok.groupBy(*TITLE).agg(first.alias("curve"))


def _first_titles(pages: DataFrame, key: str, n: int) -> DataFrame:
    """The first ``n`` titles of each ``key``, as arrays ``projects`` and ``titles``."""
    w = Window.partitionBy(key).orderBy(*TITLE)
    found = pages.withColumn("place", F.row_number().over(w)).where(F.col("place") <= n).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(*TITLE))).alias("found"))
    return found.select(key, F.col("found.project_name").alias("projects"), F.col("found.page_name").alias("titles"))


def _near(found: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the titles found and their distances in order, as ``near``."""
    each = found.select(key, "distance", F.explode(F.arrays_zip("projects", "titles")).alias("t"))
    return each.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        "distance", F.col("t.projects").alias("similar_project"), F.col("t.titles").alias("similar_page")))).alias("near"))


def similar_pages(labelled: DataFrame, requests: DataFrame, k: int = 5,
                  requested_block: int = 8192, candidate_block: int = 4096) -> DataFrame:
    """For each requested exported page, the ``k`` other pages nearest by DTW.

    Exact, without comparing every pair.  Curves that differ only in how long they
    stay at a value have distance 0, so a page that shares its ``shape`` with ``k``
    others needs no search.  For the other pages, each different curve is searched
    for and compared once.  Two curves are at least as far apart as their peaks:
    curves are dealt into blocks by their peak, and a requested one first looks for
    near ones in its own block.  The farthest that it needs of them tells which
    other blocks can hold a nearer curve, and only those are searched.
    Blocks that many curves share or search are split over tasks.
    """
    asked = request_counts(requests).select(F.col("project").alias("project_name"), F.col("page").alias("page_name"),
                                            F.lit(True).alias("asked"))
    shape = F.filter("curve", lambda x, i: (i == 0) | (x != F.get("curve", i - 1)))
    pages = cut_lineage(first_curves(labelled).dropna(subset=TITLE).join(asked, TITLE, "left").withColumn("shape", shape))
    wanted = pages.where("asked")
    # One title more than needed, as a page is not near itself.
    shared = cut_lineage(_first_titles(pages, "shape", k + 1).where(F.size("titles") > k).withColumn("distance", F.lit(0.0)))
    searched = cut_lineage(wanted.join(shared, "shape", "left_anti"))

    curves = cut_lineage(_first_titles(pages, "curve", k + 1).withColumn("peak", F.array_max("curve"))
                         .join(searched.select("curve", "asked").distinct(), "curve", "left"))
    n_blocks = -(-curves.count() // candidate_block)
    steps = [i / n_blocks for i in range(1, n_blocks)]
    bounds = np.unique(curves.approxQuantile("peak", steps, 0.25 / n_blocks)) if steps else np.empty(0)

    @F.pandas_udf("int")
    def block_of(peak: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, peak).astype(np.int32))

    # One row per block in ``parts`` and ``turns``: a few thousand times fewer than curves.
    blocked = curves.withColumn("block", block_of("peak"))
    parts = cut_lineage(blocked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / candidate_block).cast("int").alias("parts")))
    share = lambda n: F.pmod(F.xxhash64("curve"), F.col(n)).cast("int")
    placed = cut_lineage(blocked.join(F.broadcast(parts), "block").withColumn("part", share("parts")).drop("parts"))

    def nearest(queries: pd.DataFrame, candidates: pd.DataFrame, limits: np.ndarray):
        firsts = [(p[0], t[0]) for p, t in zip(candidates["projects"], candidates["titles"])]
        rank = np.empty(len(firsts), int)
        rank[sorted(range(len(firsts)), key=firsts.__getitem__)] = np.arange(len(firsts))
        return dtw_kernels.nearest_k(np.stack(queries["curve"]), np.stack(candidates["curve"]), k + 1, rank, limits)

    def search_own(group: pd.DataFrame) -> pd.DataFrame:
        queries = group[group["asked"].notna()]
        reach = np.full(len(queries), np.inf)
        if len(queries):
            i, j, d = nearest(queries, group, reach)
            titles = np.concatenate([[0], np.cumsum(group["titles"].str.len().to_numpy()[j])])
            enough = titles[1:] - titles[np.searchsorted(i, i)] > k
            np.minimum.at(reach, i[enough], d[enough])
        slack = reach * (1 + 1e-9)
        return queries[["curve"]].assign(reach=reach, first=np.searchsorted(bounds, queries["peak"] - slack),
                                         last=np.searchsorted(bounds, queries["peak"] + slack))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame(columns=["curve", "projects", "titles", "distance"])
        i, j, d = nearest(queries, candidates, queries["reach"].to_numpy())
        return candidates[["projects", "titles"]].iloc[j].assign(curve=queries["curve"].to_numpy()[i], distance=d)

    # With a set number of partitions, Spark doesn't join small but slow groups into one task.
    tasks = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    visits = cut_lineage(placed.repartition(tasks, "block", "part").groupBy("block", "part").applyInPandas(
        search_own, "curve array<double>, reach double, first int, last int"))
    visits = visits.withColumn("block", F.explode(F.sequence("first", "last")))
    turns = cut_lineage(visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / requested_block).cast("int").alias("turns")))
    left = (visits.join(F.broadcast(parts), "block").join(F.broadcast(turns), "block").withColumn("turn", share("turns"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    right = placed.join(F.broadcast(turns), "block").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    spot = ["block", "part", "turn"]
    left, right = (side.select("curve", *columns, *spot).repartition(tasks, *spot).groupBy(*spot)
                   for side, columns in ((left, ["reach"]), (right, ["projects", "titles"])))
    local = left.cogroup(right).applyInPandas(search, "curve array<double>, projects array<string>, titles array<string>, distance double")

    found = searched.join(_near(local, "curve"), "curve").select(*TITLE, "near").unionByName(
        wanted.join(_near(shared, "shape"), "shape").select(*TITLE, "near"))
    others = F.filter("near", lambda x: (x["similar_project"] != F.col("project_name")) | (x["similar_page"] != F.col("page_name")))
    return (found.select(*TITLE, F.posexplode(F.slice(others, 1, k)).alias("place", "page"))
            .select(*TITLE, (F.col("place") + 1).alias("rank"), "page.similar_project", "page.similar_page", "page.distance"))


def _similar_pages_sql() -> str:
    from ..functions.dtw import dtw_sql
    return LABELLED_ROWS_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """
, curves AS (
  SELECT project_name, page_name,
         arg_min([""" + ", ".join(f"v{i}::DOUBLE" for i in range(1, 13)) + """],
                 (file_name, line_no)) AS curve
  FROM labelled
  WHERE NOT corrupt AND """ + " AND ".join(f"v{i} IS NOT NULL" for i in range(1, 13)) + """
  GROUP BY project_name, page_name
),
keyed AS (SELECT row_number() OVER (ORDER BY project_name, page_name) AS kid, * FROM curves),
asked AS (
  SELECT * FROM keyed k WHERE EXISTS (
    SELECT 1 FROM lookup_requests r WHERE r.project = k.project_name AND r.page = k.page_name)
),
pairs AS (
  SELECT a.kid * 1000000 + c.kid AS pid, a.curve AS x, c.curve AS y
  FROM asked a, keyed c WHERE a.kid <> c.kid
)
""" + dtw_sql("pairs", "d") + """
, ranked AS (
  SELECT a.project_name, a.page_name, c.project_name AS similar_project,
         c.page_name AS similar_page, d.distance,
         row_number() OVER (PARTITION BY a.kid
                            ORDER BY d.distance, c.project_name, c.page_name) AS rank
  FROM d JOIN asked a ON a.kid = d.pid // 1000000 JOIN keyed c ON c.kid = d.pid % 1000000
)
SELECT project_name, page_name, rank::INTEGER AS rank, similar_project, similar_page, distance
FROM ranked WHERE rank <= 5
"""


SIMILAR_PAGES_SQL = _similar_pages_sql()
