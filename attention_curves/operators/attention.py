"""When and how attention comes: bursts, seasons, spellings of a title, clusters by project."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY
from ..functions import paths
from ..sources.dumps import ACCEPTED_LINES_SQL
from . import series


def decoded_title(page: Column) -> Column:
    """A page name with each percent-encoded byte decoded once; unchanged if that gives no valid UTF-8."""
    def as_hex(piece: Column) -> Column:
        return F.when(piece.rlike("^%[0-9A-Fa-f]{2}"), F.concat(piece.substr(2, 2), F.hex(F.substring(piece, 4, 1 << 30)))) \
            .otherwise(F.hex(piece))

    pieces = F.split(page, "(?=%[0-9A-Fa-f]{2})", -1)
    text = F.unhex(F.array_join(F.transform(pieces, as_hex), "")).cast("string")
    return F.when(page.contains("%"), F.coalesce(F.try_validate_utf8(text), page)).otherwise(page)


def merge_title_spellings(observations: DataFrame) -> DataFrame:
    """``project, title, spellings, observations, hits``: page names that decode to one title, added up.

    Lines are summed per page name first, so names are decoded once each.
    """
    pages = observations.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("hits").alias("h"))
    return (pages.withColumn("title", decoded_title(F.col("page"))).groupBy("project", "title")
            .agg(F.array_sort(F.collect_list("page")).alias("spellings"),
                 F.sum("n").alias("observations"), F.sum("h").alias("hits")))


def seasonal_pages(sustained: DataFrame) -> DataFrame:
    """Pages whose peak month (ties to the earliest) holds over a third of their hits."""
    peak = F.array_max("curve")
    return (sustained.select(*KEY, F.array_position("curve", peak).cast("int").alias("peak"),
                             peak.alias("peak_hits"), "total")
            .where(F.col("peak_hits").cast("decimal(38,0)") * 3 > F.col("total"))
            .withColumn("peak_share", F.col("peak_hits") / F.col("total")))


def page_days(observations: DataFrame, length_over: int = 4500, total_over: int = 30, year: int = 2014) -> DataFrame:
    """``project, page, days``: every sustained page with all days of the year and their hits, zero without lines.

    Lines are summed per page and day before anything else, so a page never brings
    more than a year of days together.
    """
    day = paths.covered_hour_start(F.col("ts")).cast("date")
    days = series.key_profile(observations.withColumn("day", day), "day")
    totals = {c: F.sum(c).alias(c) for c in days.columns if c not in (*KEY, "day")}
    first, last = (F.make_date(F.lit(year), F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31)))
    seen = F.collect_list(F.when(F.col("day").between(first, last), F.struct("day", F.col("total").alias("hits"))))
    pages = series.sustained_pages(days.groupBy(*KEY).agg(*totals.values(), seen.alias("seen")),
                                   length_over, total_over, keep=["seen"])
    idle = F.transform(F.array_except(F.sequence(first, last), F.col("seen.day")),
                       lambda d: F.struct(d.alias("day"), F.lit(0).cast("bigint").alias("hits")))
    return pages.select(*KEY, F.array_sort(F.concat("seen", idle)).alias("days"))


def attention_bursts(observations: DataFrame, factor: float = 3, length_over: int = 4500,
                     total_over: int = 30, year: int = 2014) -> DataFrame:
    """Longest runs of days on which a sustained page has over ``factor`` times its usual hits.

    The usual day is the median over all days of the year, days without lines
    counting as zero.
    """
    pages = page_days(observations, length_over, total_over, year)
    usual = F.array_sort("days.hits")[F.floor(F.size("days") / 2).cast("int")]
    busy = F.filter("days", lambda d: d["hits"] > F.col("usual_day") * F.lit(factor))
    return (pages.withColumn("usual_day", usual).select(*KEY, "usual_day", F.posexplode(busy).alias("n", "d"))
            .groupBy(*KEY, "usual_day", F.date_sub("d.day", F.col("n")).alias("run"))  # days in a row keep their distance to their number
            .agg(F.min("d.day").alias("start_day"), F.max("d.day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("days"),
                 F.sum("d.hits").alias("hits"), F.max("d.hits").alias("peak_hits"),
                 F.max_by("d.day", F.struct("d.hits", -F.unix_date("d.day"))).alias("peak_day"))
            .select(*KEY, "start_day", "end_day", "days", "hits", "peak_day", "peak_hits", "usual_day"))


def cluster_profile(labelled: DataFrame, centres: list[list[float]], k: int = 4) -> DataFrame:
    """Pages of each project in each of ``k`` clusters, zeros included, beside the clusters' shares of all pages."""
    inside = [F.count_if(F.col("cluster_id") == i).alias(f"c{i}") for i in range(k)]
    projects = labelled.groupBy("project").agg(F.count(F.lit(1)).alias("project_pages"), *inside)
    sums = projects.agg(F.sum("project_pages"), *[F.sum(f"c{i}") for i in range(k)]).first()
    clusters = F.array(*[F.struct(
        F.lit(i).alias("cluster_id"),
        (F.array(*map(F.lit, centres[i])) if i < len(centres) else F.lit(None)).cast("array<double>").alias("center"),
        F.col(f"c{i}").alias("pages"),
        F.lit((sums[i + 1] or 0) / (sums[0] or 1)).alias("overall_share")) for i in range(k)])
    return projects.select("project", "project_pages", F.explode(clusters).alias("c")).select(
        "project", "c.cluster_id", "c.center", "c.pages", "project_pages",
        (F.col("c.pages") / F.col("project_pages")).alias("share"), "c.overall_share")


# DuckDB statements of the same results over the lines of densely observed pages.

_DENSE_SQL = ACCEPTED_LINES_SQL.replace("dump_lines", "dense_lines")
_DENSE_SET_SQL = series.RESAMPLING_CTE_SQL.replace("dump_lines", "dense_lines")

SEASONAL_PAGES_SQL = _DENSE_SET_SQL + """
SELECT project, page, list_position(curve, list_max(curve))::INTEGER AS peak, list_max(curve) AS peak_hits,
       list_sum(curve)::BIGINT AS total, list_max(curve) / list_sum(curve) AS peak_share
FROM rs WHERE 3 * list_max(curve) > list_sum(curve)
"""

DAILY_HITS_SQL = _DENSE_SET_SQL + """
, daily AS (
  SELECT project, page, CAST(date_trunc('hour', ts) - INTERVAL 1 HOUR AS DATE) AS day, sum(hits) AS hits
  FROM accepted WHERE ts IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT rs.project, rs.page, d.day, coalesce(daily.hits, 0)::BIGINT AS hits
  FROM rs CROSS JOIN (SELECT CAST(range AS DATE) AS day FROM range(DATE '2014-01-01', DATE '2015-01-01', INTERVAL 1 DAY)) d
  LEFT JOIN daily ON daily.project = rs.project AND daily.page = rs.page AND daily.day = d.day
)
"""

ATTENTION_BURSTS_SQL = DAILY_HITS_SQL + """
, usual AS (SELECT project, page, quantile_disc(hits, 0.5) AS usual_day FROM grid GROUP BY project, page),
busy AS (
  SELECT g.*, u.usual_day, g.day - row_number() OVER (PARTITION BY g.project, g.page ORDER BY g.day)::INTEGER AS run
  FROM grid g JOIN usual u ON g.project = u.project AND g.page = u.page WHERE g.hits > 3 * u.usual_day
)
SELECT project, page, min(day) AS start_day, max(day) AS end_day, count(*)::INTEGER AS days, sum(hits)::BIGINT AS hits,
       arg_min(day, (-hits, day)) AS peak_day, max(hits) AS peak_hits, any_value(usual_day) AS usual_day
FROM busy GROUP BY project, page, run
"""
