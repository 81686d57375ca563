"""Monitoring and audience reports over the accepted dump data.

Every report is an aggregate first (hash aggregation with map-side partial
results), so a hot page or a dominant project is reduced before any shuffle.
Rankings inside a project work on the distinct totals of that project rather
than on its pages, and top-k per month relies on Spark's window group limit,
which keeps only the top rows of each map partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import KEY
from ..functions import paths, timefmt
from ..sources.dumps import ACCEPTED_LINES_SQL
from . import series


def coverage_by_month(selected_files: DataFrame, observations: DataFrame) -> DataFrame:
    """Per month 1-12: selected files, accepted lines, distinct pages and hits.

    ``selected_files`` are the year's files with their month, ``observations``
    the accepted lines.  Months without lines report zeros and null hits.
    """
    spark = observations.sparkSession
    files = selected_files.groupBy("month").agg(F.count_distinct("file_name").alias("files"))
    acc = observations.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(*KEY).alias("pages"),
        F.sum("hits").alias("hits"),
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return (
        months.join(files, "month", "left").join(acc, "month", "left")
        .select(
            "month",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
            F.col("hits").cast("bigint").alias("hits"),
        )
    )


def project_month_totals(observations: DataFrame) -> DataFrame:
    """Hits and distinct pages per project and month (projects compared byte for byte)."""
    return observations.groupBy("project", "month").agg(
        F.sum("hits").alias("hits"), F.count_distinct("page").alias("pages")
    )


def top_pages_by_month(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pages with most hits per month; ties by project, then page."""
    w = Window.partitionBy("month").orderBy(F.desc("total"), "project", "page")
    return (
        totals.select("month", *KEY, "total")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("month", F.col("rank").cast("int"), *KEY, F.col("total").alias("hits"))
    )


def peak_month(profile: DataFrame) -> DataFrame:
    """Peak month (ties to the earliest) and its share for pages seen in all months."""
    cells = F.array(*[
        F.struct(F.col(f"m{m:02d}").alias("t"), F.lit(-m).alias("neg_month"))
        for m in range(1, 13)
    ])
    best = F.array_max(cells)
    return (
        profile.where(series.profile_complete(profile))
        .select(*KEY, best.alias("b"), "total")
        .select(
            *KEY,
            (-F.col("b.neg_month")).cast("int").alias("peak"),
            F.col("b.t").alias("peak_hits"),
            "total",
            F.when(F.col("total") > 0, F.col("b.t") / F.col("total")).alias("peak_share"),
        )
    )


def dump_files(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """Distinct page-count files in the year's month folders with the hour they cover.

    Columns ``file_name, name_time`` (name time truncated to the hour), ``hour_start``
    and ``arrived_at`` (earliest delivery).
    """
    f = F.col("file_name")
    files = (
        dump_lines.where(f.startswith(f"{year}/{year}-"))
        .where(paths.in_year_folders(f, year))
        .groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    )
    arrived_utc = timefmt.utc_wall_clock(files, "arrived_at")
    name_hour = paths.name_hour(paths.name_time(F.col("file_name")))
    return files.select(
        "file_name",
        name_hour.cast("timestamp_ntz").alias("name_time"),
        (name_hour - F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("hour_start"),
        "arrived_at",
        arrived_utc.alias("arrived_utc"),
    )


def missing_hours(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """Hour starts of the year that no page-count file covers."""
    spark = dump_lines.sparkSession
    first = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    after = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    n_hours = 24 * (366 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 365)
    hours = spark.range(n_hours).select(
        (first + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start")
    ).where(F.col("hour_start") < after)
    covered = dump_files(dump_lines, year).select("hour_start").distinct()
    return hours.join(covered, "hour_start", "left_anti")


def late_files(dump_lines: DataFrame, year: int = 2014, lag_hours: float = 24.0) -> DataFrame:
    """Files whose earliest delivery is more than ``lag_hours`` after their name time."""
    files = dump_files(dump_lines, year)
    delay = timefmt.hours_between(F.col("name_time"), F.col("arrived_utc"))
    return (
        files.select("file_name", "name_time",
                     timefmt.ntz_as_utc(F.col("arrived_utc")).alias("arrived_at"), delay.alias("delay_hours"))
        .where(F.col("delay_hours") > lag_hours)
    )


def redelivered_files(dump_lines: DataFrame) -> DataFrame:
    """Files with a line on more than one row, and how many repeated rows they add."""
    per_line = dump_lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("file_name")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_lines"),
             F.max("n").alias("most"))
        .where(F.col("most") > 1)
        .select("file_name", F.col("rows").cast("bigint"), "distinct_lines",
                (F.col("rows") - F.col("distinct_lines")).cast("bigint").alias("repeated_rows"))
    )


def hourly_profile(observations: DataFrame) -> DataFrame:
    """Accepted lines and hits by hour of day of the hour each line's file covers."""
    hod = F.hour(paths.covered_hour_start(F.col("ts")))
    acc = observations.groupBy(hod.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("hits").alias("hits"))
    hours = observations.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    return hours.join(acc, "hour_of_day", "left").select(
        "hour_of_day", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "hits")


def weekday_profile(observations: DataFrame) -> DataFrame:
    """Accepted lines, hits and share of hits per weekday (1 Monday to 7 Sunday)."""
    wd = F.weekday(paths.covered_hour_start(F.col("ts"))) + 1
    acc = observations.groupBy(wd.cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("hits").alias("hits"))
    days = observations.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    # Seven rows: a window over all of them is a single tiny partition.
    return days.join(acc, "weekday", "left").select(
        "weekday",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "hits",
        (F.col("hits") / F.sum("hits").over(Window.partitionBy())).alias("share"),
    )


def month_over_month_change(totals: DataFrame) -> DataFrame:
    """Each page's monthly total beside the previous calendar month's (0 if absent)."""
    w = Window.partitionBy(*KEY).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total").over(w)
    prev = (F.when(F.col("month") == 1, F.lit(None).cast("bigint"))
            .when(prev_month == F.col("month") - 1, prev_total)
            .otherwise(F.lit(0).cast("bigint")))
    return (
        totals.select(*KEY, "month", "total")
        .withColumn("prev_total", prev)
        .withColumn("change", F.col("total") - F.col("prev_total"))
    )


def page_totals(observations: DataFrame) -> DataFrame:
    return observations.groupBy(*KEY).agg(F.sum("hits").alias("total"))


def _total_levels(totals: DataFrame) -> DataFrame:
    """Per project and distinct page total: pages holding it, and pages and hits above it.

    The window runs over distinct totals, not pages; a long-tailed project has
    few distinct totals however many pages it holds.
    """
    levels = totals.groupBy("project", "total").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("project").orderBy(F.desc("total")).rowsBetween(
        Window.unboundedPreceding, -1)
    return levels.select(
        "project", "total", "n",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("pages_above"),
        F.coalesce(F.sum(F.col("n") * F.col("total")).over(above), F.lit(0)).alias("hits_above"),
    )


def page_share_in_project(totals: DataFrame) -> DataFrame:
    """Rank (1 + pages with a larger total) and share of each page in its project.

    Rank and share depend on project and total only, so they are found once for
    each total of a project, and pages are dealt out by both.
    """
    whole = F.sum(F.col("n") * F.col("total")).over(Window.partitionBy("project"))
    levels = _total_levels(totals).withColumn("project_total", whole).select(
        "project", "total",
        (F.col("pages_above") + 1).cast("bigint").alias("rank"),
        F.when(F.col("project_total") != 0, F.col("total") / F.col("project_total")).alias("share"))
    return totals.join(levels, ["project", "total"]).select(*KEY, "total", "rank", "share")


def pareto_pages(totals: DataFrame) -> DataFrame:
    """Per project with positive hits: fewest top pages reaching 50% and 90% of hits."""
    proj = totals.groupBy("project").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("total").alias("hits")
    ).where(F.col("hits") > 0)
    levels = _total_levels(totals).where(F.col("total") > 0).join(proj, "project")

    def reach(q: float) -> Column:
        need = F.lit(q) * F.col("hits") - F.col("hits_above")
        within = (need > 0) & (F.col("hits_above") + F.col("n") * F.col("total")
                               >= F.lit(q) * F.col("hits"))
        return F.min(F.when(within, F.col("pages_above") + F.ceil(need / F.col("total"))))

    return levels.groupBy("project", "pages", "hits").agg(
        reach(0.5).cast("bigint").alias("pages_50"), reach(0.9).cast("bigint").alias("pages_90")
    )


def approx_distinct_pages(observations: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact lines and a HyperLogLog page estimate per project and month; small groups are counted exactly."""
    return observations.groupBy("project", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("page", lg_k)).cast("double").alias("pages_estimate"),
    )


def approx_total_quantiles(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Pages and approximate median and 99th percentile of page totals per project."""
    q = F.percentile_approx("total", [0.5, 0.99], accuracy)
    return totals.groupBy("project").agg(F.count(F.lit(1)).alias("pages"), q.alias("q")).select(
        "project", "pages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def heavy_hitter_pages(totals: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages holding at least ``share`` of all accepted hits, with their exact share.

    The grand total is one scalar aggregate; it is the only value brought to
    the driver.
    """
    grand = totals.agg(F.sum("total")).first()[0]
    if grand is None or grand <= 0:
        return totals.where(F.lit(False)).select(*KEY, F.lit(0.0).alias("share"))
    return totals.where(F.col("total") >= F.lit(share * grand)).select(
        *KEY, (F.col("total") / F.lit(float(grand))).alias("share"))


def case_variant_pages(observations: DataFrame) -> DataFrame:
    """Keys that coincide once ASCII letters are lower-cased, with their hits."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    keys = page_totals(observations)
    return (
        keys.groupBy(F.translate("project", upper, lower).alias("fold_project"),
                     F.translate("page", upper, lower).alias("fold_page"))
        .agg(F.count(F.lit(1)).alias("variants"),
             F.array_sort(F.collect_list(F.concat_ws(" ", "project", "page"))).alias("keys"),
             F.sum("total").alias("hits"))
        .where(F.col("variants") >= 2)
    )


def dump_file_inventory(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """Files, rows and distinct rows per folder, kind and whether the year selects them."""
    per_file = dump_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_no").alias("distinct_rows"))
    f = F.col("file_name")
    return per_file.groupBy(
        paths.folder(f).alias("folder"), paths.file_kind(f).alias("kind"),
        paths.is_selected(f, year).alias("selected"),
    ).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows"),
          F.sum("distinct_rows").cast("bigint").alias("distinct_rows"))


def data_kept_share(profile: DataFrame, length_over: int = 4500, marker: str = ".mw") -> DataFrame:
    """How many series and observations the working-set filter keeps."""
    kept = (F.col("observations") > length_over) & ~F.col("project").contains(marker)
    return profile.agg(
        F.count(F.lit(1)).alias("series"),
        F.count(F.when(kept, 1)).alias("kept_series"),
        F.coalesce(F.sum("observations"), F.lit(0)).cast("bigint").alias("observations"),
        F.coalesce(F.sum(F.when(kept, F.col("observations"))), F.lit(0))
        .cast("bigint").alias("kept_observations"),
    ).select("*", F.when(F.col("observations") > 0,
                         F.col("kept_observations") / F.col("observations")).alias("kept_share"))


def stage_counts(profile: DataFrame, length_over: int = 4500, total_over: int = 30,
                 marker: str = ".mw", fraction: float = 0.1, seed: int = 917) -> DataFrame:
    """Rows surviving each preparation stage, from the per-page profile in one pass."""
    from .sampling import key_hash_keep

    dense = F.col("observations") > length_over
    working = dense & ~F.col("project").contains(marker)
    complete = working & series.profile_complete(profile)
    resampling = complete & (F.col("total") > total_over)
    sample = resampling & key_hash_keep(F.col("project"), F.col("page"), fraction, seed)
    r = profile.agg(
        F.coalesce(F.sum("observations"), F.lit(0)).cast("bigint").alias("observations"),
        F.count(F.lit(1)).alias("series"),
        F.count(F.when(dense, 1)).alias("dense"),
        F.count(F.when(working, 1)).alias("working_set"),
        F.count(F.when(complete, 1)).alias("complete"),
        F.count(F.when(resampling, 1)).alias("resampling_set"),
        F.count(F.when(sample, 1)).alias("sample"),
    )
    names = ["observations", "series", "dense", "working_set", "complete",
             "resampling_set", "sample"]
    return r.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows")) for n in names
    ])))


def check_resolutions(resampling: DataFrame, length_over: int = 4500,
                      periods: int = 12) -> DataFrame:
    """Resampling rows whose two resolutions disagree (none after a correct run)."""
    zero = F.lit(0).cast("bigint")
    fine_total = F.aggregate("counts", zero, lambda a, x: a + x)
    curve_total = F.aggregate("curve", zero, lambda a, x: a + x)
    return resampling.select(
        *KEY, fine_total.alias("fine_total"), curve_total.alias("curve_total"),
        F.size("counts").cast("bigint").alias("fine_length"),
        F.size("curve").alias("curve_length"),
    ).where(
        (F.col("fine_total") != F.col("curve_total"))
        | (F.col("curve_length") != periods)
        | (F.col("fine_length") <= length_over)
    ).drop("curve_length")


class ResolutionMismatch(RuntimeError):
    """Raised when the two resolutions of the resampling set disagree."""


def assert_resolutions_agree(resampling: DataFrame, length_over: int = 4500) -> DataFrame:
    """Return the (empty) mismatch report, failing the run if any row disagrees."""
    bad = check_resolutions(resampling, length_over)
    sample = bad.limit(5).collect()
    if sample:
        raise ResolutionMismatch(f"resolutions disagree, e.g. {[r.asDict() for r in sample]}")
    return bad


# DuckDB statements of the reports above.

COVERAGE_BY_MONTH_SQL = ACCEPTED_LINES_SQL + """
, months AS (SELECT range::INTEGER AS month FROM range(1, 13)),
f AS (SELECT month, count(DISTINCT file_name) AS files FROM selected GROUP BY month),
a AS (SELECT month, count(*) AS lines, count(DISTINCT (project, page)) AS pages,
             sum(hits)::BIGINT AS hits FROM accepted GROUP BY month)
SELECT m.month, coalesce(files, 0)::BIGINT AS files, coalesce(lines, 0)::BIGINT AS lines,
       coalesce(pages, 0)::BIGINT AS pages, hits
FROM months m LEFT JOIN f USING (month) LEFT JOIN a USING (month)
"""

PROJECT_MONTH_TOTALS_SQL = ACCEPTED_LINES_SQL + """
SELECT project, month, sum(hits)::BIGINT AS hits, count(DISTINCT page) AS pages
FROM accepted GROUP BY project, month
"""

TOP_PAGES_BY_MONTH_SQL = ACCEPTED_LINES_SQL + """
, t AS (SELECT month, project, page, sum(hits)::BIGINT AS hits FROM accepted
        GROUP BY month, project, page),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY hits DESC, project, page) AS rank
      FROM t)
SELECT month, rank::INTEGER AS rank, project, page, hits FROM r WHERE rank <= 10
"""

PEAK_MONTH_SQL = ACCEPTED_LINES_SQL + """
, t AS (SELECT project, page, month, sum(hits)::BIGINT AS mt FROM accepted
        GROUP BY project, page, month),
k AS (SELECT project, page, sum(mt)::BIGINT AS total,
             arg_max(month, (mt, -month)) AS peak, max(mt) AS peak_hits
      FROM t GROUP BY project, page HAVING count(*) = 12)
SELECT project, page, peak::INTEGER AS peak, peak_hits, total,
       CASE WHEN total > 0 THEN peak_hits / total END AS peak_share FROM k
"""

_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(arrived_at) AS arrived_at,
         date_trunc('hour', try_strptime(regexp_extract(file_name,
           'pagecounts-([0-9]{8}-[0-9]{6})', 1), '%Y%m%d-%H%M%S')) AS name_time
  FROM dump_lines
  WHERE regexp_full_match(file_name, '2014/2014-(0[1-9]|1[0-2])/pagecounts-[^/]*')
  GROUP BY file_name
)
"""

MISSING_HOURS_SQL = _FILES_SQL + """
, hours AS (
  SELECT TIMESTAMP '2014-01-01 00:00:00' + INTERVAL (h) HOUR AS hour_start
  FROM range(8760) t(h)
)
SELECT hour_start FROM hours
WHERE hour_start NOT IN (SELECT name_time - INTERVAL 1 HOUR FROM files
                         WHERE name_time IS NOT NULL)
"""

LATE_FILES_SQL = _FILES_SQL + """
SELECT file_name, name_time, arrived_at,
       (epoch_us(arrived_at) - epoch_us(name_time)) / 3600000000.0 AS delay_hours
FROM files
WHERE (epoch_us(arrived_at) - epoch_us(name_time)) / 3600000000.0 > 24
"""

REDELIVERED_FILES_SQL = """
WITH l AS (SELECT file_name, line_no, count(*) AS n FROM dump_lines GROUP BY file_name, line_no)
SELECT file_name, sum(n)::BIGINT AS rows, count(*) AS distinct_lines,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM l GROUP BY file_name HAVING max(n) > 1
"""

HOURLY_PROFILE_SQL = ACCEPTED_LINES_SQL + """
, a AS (SELECT hour(date_trunc('hour', ts) - INTERVAL 1 HOUR) AS hour_of_day,
               count(*) AS lines, sum(hits)::BIGINT AS hits
        FROM accepted GROUP BY 1)
SELECT h.range::INTEGER AS hour_of_day, coalesce(lines, 0)::BIGINT AS lines, hits
FROM range(24) h LEFT JOIN a ON a.hour_of_day = h.range
"""

WEEKDAY_PROFILE_SQL = ACCEPTED_LINES_SQL + """
, a AS (SELECT isodow(date_trunc('hour', ts) - INTERVAL 1 HOUR) AS weekday,
               count(*) AS lines, sum(hits)::BIGINT AS hits
        FROM accepted GROUP BY 1)
SELECT d.range::INTEGER AS weekday, coalesce(lines, 0)::BIGINT AS lines, hits,
       hits / (SELECT sum(hits) FROM accepted) AS share
FROM range(1, 8) d LEFT JOIN a ON a.weekday = d.range
"""

MONTH_OVER_MONTH_CHANGE_SQL = ACCEPTED_LINES_SQL + """
, t AS (SELECT project, page, month, sum(hits)::BIGINT AS total FROM accepted
        GROUP BY project, page, month)
SELECT a.project, a.page, a.month, a.total,
       CASE WHEN a.month = 1 THEN NULL ELSE coalesce(b.total, 0) END AS prev_total,
       CASE WHEN a.month = 1 THEN NULL ELSE a.total - coalesce(b.total, 0) END AS change
FROM t a LEFT JOIN t b
  ON a.project = b.project AND a.page = b.page AND b.month = a.month - 1
"""

_TOTALS_CTE = """
, t AS (SELECT project, page, sum(hits)::BIGINT AS total FROM accepted GROUP BY project, page)
"""

PAGE_SHARE_IN_PROJECT_SQL = ACCEPTED_LINES_SQL + _TOTALS_CTE + """
SELECT project, page, total,
       rank() OVER (PARTITION BY project ORDER BY total DESC) AS rank,
       CASE WHEN sum(total) OVER (PARTITION BY project) <> 0
            THEN total / sum(total) OVER (PARTITION BY project) END AS share
FROM t
"""

PARETO_PAGES_SQL = ACCEPTED_LINES_SQL + _TOTALS_CTE + """
, r AS (SELECT project, total,
               row_number() OVER (PARTITION BY project ORDER BY total DESC) AS n,
               sum(total) OVER (PARTITION BY project ORDER BY total DESC
                                ROWS UNBOUNDED PRECEDING) AS cum,
               sum(total) OVER (PARTITION BY project) AS hits,
               count(*) OVER (PARTITION BY project) AS pages
        FROM t)
SELECT project, any_value(pages)::BIGINT AS pages, any_value(hits)::BIGINT AS hits,
       min(n) FILTER (WHERE cum >= 0.5 * hits)::BIGINT AS pages_50,
       min(n) FILTER (WHERE cum >= 0.9 * hits)::BIGINT AS pages_90
FROM r WHERE hits > 0 GROUP BY project
"""

CASE_VARIANT_PAGES_SQL = ACCEPTED_LINES_SQL + _TOTALS_CTE + """
SELECT translate(project, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fold_project,
       translate(page, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fold_page,
       count(*) AS variants, list_sort(list(project || ' ' || page)) AS keys,
       sum(total)::BIGINT AS hits
FROM t GROUP BY 1, 2 HAVING count(*) >= 2
"""

DUMP_FILE_INVENTORY_SQL = """
WITH f AS (SELECT file_name, count(*) AS rows, count(DISTINCT line_no) AS distinct_rows
           FROM dump_lines GROUP BY file_name)
SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
       CASE WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'pagecounts-') THEN 'pagecounts'
            WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'projectcounts-') THEN 'projectcounts'
            ELSE 'other' END AS kind,
       regexp_full_match(file_name, '2014/2014-(0[1-9]|1[0-2])/pagecounts-2014[^/]*') AS selected,
       count(*) AS files, sum(rows)::BIGINT AS rows, sum(distinct_rows)::BIGINT AS distinct_rows
FROM f GROUP BY 1, 2, 3
"""

DATA_KEPT_SHARE_SQL = ACCEPTED_LINES_SQL + """
, k AS (SELECT project, page, count(*) AS obs,
               count(*) > 4500 AND NOT contains(project, '.mw') AS kept
        FROM accepted GROUP BY project, page)
SELECT count(*) AS series, count(*) FILTER (WHERE kept) AS kept_series,
       coalesce(sum(obs), 0)::BIGINT AS observations,
       coalesce(sum(obs) FILTER (WHERE kept), 0)::BIGINT AS kept_observations,
       CASE WHEN sum(obs) > 0 THEN coalesce(sum(obs) FILTER (WHERE kept), 0) / sum(obs) END
         AS kept_share
FROM k
"""

STAGE_COUNTS_SQL = ACCEPTED_LINES_SQL + """
, k AS (SELECT project, page, count(*) AS obs, sum(hits) AS total,
               count(DISTINCT month) AS months FROM accepted GROUP BY project, page),
f AS (SELECT *, obs > 4500 AS dense,
             obs > 4500 AND NOT contains(project, '.mw') AS working,
             obs > 4500 AND NOT contains(project, '.mw') AND months = 12 AS complete,
             obs > 4500 AND NOT contains(project, '.mw') AND months = 12 AND total > 30 AS rs
      FROM k)
SELECT 'observations' AS stage, coalesce(sum(obs), 0)::BIGINT AS rows FROM f
UNION ALL SELECT 'series', count(*) FROM f
UNION ALL SELECT 'dense', count(*) FILTER (WHERE dense) FROM f
UNION ALL SELECT 'working_set', count(*) FILTER (WHERE working) FROM f
UNION ALL SELECT 'complete', count(*) FILTER (WHERE complete) FROM f
UNION ALL SELECT 'resampling_set', count(*) FILTER (WHERE rs) FROM f
UNION ALL SELECT 'sample', count(*) FILTER (WHERE rs AND
  CAST('0x' || substr(md5('917 ' || project || ' ' || page), 1, 8) AS BIGINT) % 10000 < 1000)
  FROM f
"""

HEAVY_HITTER_PAGES_SQL = ACCEPTED_LINES_SQL + _TOTALS_CTE + """
SELECT project, page, total / (SELECT sum(total) FROM t) AS share
FROM t WHERE total >= 0.01 * (SELECT sum(total) FROM t)
"""


def _check_resolutions_sql() -> str:
    from .series import RESAMPLING_CTE_SQL
    return RESAMPLING_CTE_SQL + """
SELECT project, page, list_sum(counts)::BIGINT AS fine_total, list_sum(curve)::BIGINT AS curve_total,
       len(counts)::BIGINT AS fine_length
FROM rs WHERE list_sum(counts) <> list_sum(curve) OR len(curve) <> 12 OR len(counts) <= 4500
"""


CHECK_RESOLUTIONS_SQL = _check_resolutions_sql()
