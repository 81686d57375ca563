"""Dump lines as delivered: selection of the year's files, de-duplication, parsing.

The input is one row per delivered line, ``(file_name, line_no, line,
arrived_at)``.  A file delivered twice repeats every row; rows equal in
``(file_name, line_no)`` are copies and count once.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fields, paths

log = logging.getLogger(__name__)

LINE_ID = ["file_name", "line_no"]
LINES_PER_TASK = 400_000


def distinct_lines(lines: DataFrame, count: int) -> DataFrame:
    """One row per ``(file_name, line_no)`` of at most ``count`` lines; copies of a redelivered file count once.

    Copies are equal in every column and every column here is derived from
    the row alone, so a plain ``distinct`` is the same as de-duplicating by
    line id.  It plans as a hash aggregate on the row instead of two sorts of
    every line.  Lines are dealt out by id first: nearly all are distinct, so a hash
    table before the shuffle would only hold every line of a file split.  The number
    of partitions grows with the lines, so that a task's memory doesn't; as it is
    set, Spark doesn't join them into larger ones.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(partitions, -(-count // LINES_PER_TASK)), *LINE_ID).distinct()


def select_year_dumps(dump_lines: DataFrame, year: int = 2014,
                      keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Lines of the year's page-count files, stamped with folder month and name time.

    The literal prefix ``YEAR/YEAR-`` is a plain ``startswith`` so that Parquet
    skips row groups of other folders; the full pattern is checked after it.
    Copies are not removed here.
    """
    f = F.col("file_name")
    return (
        dump_lines.where(f.startswith(f"{year}/{year}-"))
        .where(paths.is_selected(f, year))
        .select(
            "file_name", "line_no", "line",
            paths.folder_month(f).alias("month"),
            paths.name_time(f).alias("ts"),
            *keep,
        )
    )


def new_lines(selected: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Distinct lines of a batch of selected ones whose ids (``file_name, line_no, month``) are not stored yet.

    Reads stored ids only of the batch's months and, within a month, between its
    first and last file.  With ids sorted by file, Parquet skips the rest, so a small
    batch costs little however much is stored.
    """
    files = selected.groupBy("month", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    spans = files.groupBy("month").agg(F.min("file_name").alias("first"), F.max("file_name").alias("last"),
                                       F.sum("lines").alias("lines")).collect()
    near = [(F.col("month") == s["month"]) & F.col("file_name").between(s["first"], s["last"]) for s in spans]
    seen = stored_ids.where(reduce(lambda a, b: a | b, near, F.lit(False))).select(*LINE_ID)
    return distinct_lines(selected, sum(s["lines"] for s in spans)).join(seen, LINE_ID, "left_anti")


def scan_months(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """Distinct lines of the year's page-count files with their month and name time."""
    return distinct_lines(select_year_dumps(dump_lines, year), dump_lines.count()).select(
        "file_name", "line_no", "line", "month", "ts"
    )


def scan_dump_files(dump_lines: DataFrame, glob: str = "2014/*/pagecounts-*") -> DataFrame:
    """Distinct lines of every file whose whole name matches ``glob``."""
    f = F.col("file_name")
    prefix = paths.static_prefix(glob)
    matched = dump_lines
    if prefix:
        matched = matched.where(f.startswith(prefix))
    matched = matched.where(f.rlike(paths.glob_to_regex(glob)))
    return distinct_lines(matched.select("file_name", "line_no", "line"), dump_lines.count())


def parse_lines(selected: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines as observations: key, hits, month and name time.

    Keeps the line identity so that callers can drop copies; field four is
    ignored and nothing is decoded, folded or trimmed.
    """
    parts = fields.split_fields(F.col("line"))
    return (
        selected.where(F.col("line").isNotNull())
        .select(
            "file_name", "line_no", "month", "ts",
            parts.alias("f"), *keep,
        )
        .where(F.size("f") == 4)
        .select(
            "file_name", "line_no",
            F.get("f", 0).alias("project"),
            F.get("f", 1).alias("page"),
            fields.int64_or_null(F.get("f", 2)).alias("hits"),
            "month", "ts", *keep,
        )
        .where(F.col("hits").isNotNull())
    )


def accepted_observations(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """One observation per accepted distinct line of the year.

    Lines are parsed before copies are removed, so the de-duplicating shuffle
    carries only the narrow parsed row.  It is keyed by ``(file_name,
    line_no)``, which spreads evenly however hot a page is.
    """
    return distinct_lines(parse_lines(select_year_dumps(dump_lines, year)), dump_lines.count()).select(
        "file_name", "line_no", "project", "page", "hits", "month", "ts"
    )


def parse_observations(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """One observation per accepted distinct line of the year."""
    return accepted_observations(dump_lines, year)


def rejected_lines(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """Quarantine: distinct selected lines that fail validation, with the reason."""
    sel = select_year_dumps(dump_lines, year)
    return distinct_lines(
        sel.select("file_name", "line_no", "line", "month",
                   fields.reject_reason(F.col("line")).alias("reason"))
        .where(F.col("reason").isNotNull()),
        dump_lines.count(),
    )


def reject_report(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """Rejected distinct lines per selected file and reason."""
    return (
        rejected_lines(dump_lines, year)
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def drop_nulls(dump_lines: DataFrame) -> DataFrame:
    """Distinct lines of all files whose line is not null (empty lines stay)."""
    return distinct_lines(
        dump_lines.where(F.col("line").isNotNull()).select("file_name", "line_no", "line"),
        dump_lines.count(),
    )


def split_lines(dump_lines: DataFrame) -> DataFrame:
    """Each distinct non-null line split on single spaces, empty pieces kept."""
    return drop_nulls(dump_lines).select(
        "file_name", "line_no", fields.split_fields(F.col("line")).alias("fields")
    )


def filter_field_count(dump_lines: DataFrame, n: int = 4) -> DataFrame:
    """Distinct non-null lines with exactly ``n`` space-separated fields."""
    return drop_nulls(dump_lines).where(
        F.size(fields.split_fields(F.col("line"))) == n
    )


def scan_or_empty(dump_lines: DataFrame, year: int = 2014) -> DataFrame:
    """Files and distinct lines per month folder of ``year``; empty months give zeros.

    Months without files are logged.  Lines are counted per file, then per month;
    at most 12 rows reach the driver.
    """
    per_file = (distinct_lines(select_year_dumps(dump_lines, year).select("month", "file_name", "line_no"), dump_lines.count())
                .groupBy("month", "file_name").agg(F.count(F.lit(1)).alias("lines")))
    found = {r["month"]: (r["files"], r["lines"]) for r in per_file.groupBy("month").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines")).collect()}
    for month in sorted(set(range(1, 13)) - found.keys()):
        log.warning("no page-count files for %d-%02d; the month yields no rows", year, month)
    return dump_lines.sparkSession.createDataFrame(
        [(month, *found.get(month, (0, 0))) for month in range(1, 13)], "month int, files bigint, lines bigint")


# DuckDB statement of the accepted lines, as a WITH list that later statements
# extend: ``selected`` (distinct lines of the year's page-count files with month
# and name time) and ``accepted`` (one observation per accepted line).
ACCEPTED_LINES_SQL = r"""
WITH selected AS (
  SELECT DISTINCT file_name, line_no, line,
         CAST(substr(file_name, 11, 2) AS INTEGER) AS month,
         try_strptime(regexp_extract(file_name, 'pagecounts-([0-9]{8}-[0-9]{6})', 1),
                      '%Y%m%d-%H%M%S') AS ts
  FROM dump_lines
  WHERE regexp_full_match(file_name, '2014/2014-(0[1-9]|1[0-2])/pagecounts-2014[^/]*')
),
pieces AS (
  SELECT *, string_split(line, ' ') AS f FROM selected WHERE line IS NOT NULL
),
accepted AS (
  SELECT file_name, line_no, f[1] AS project, f[2] AS page,
         TRY_CAST(f[3] AS BIGINT) AS hits, month, ts
  FROM pieces
  WHERE len(f) = 4 AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
)
"""

PARSE_OBSERVATIONS_SQL = ACCEPTED_LINES_SQL + """
SELECT file_name, line_no, project, page, hits, month, ts FROM accepted
"""

SCAN_MONTHS_SQL = ACCEPTED_LINES_SQL + """
SELECT file_name, line_no, line, month, ts FROM selected
"""

DROP_NULLS_SQL = """
SELECT DISTINCT file_name, line_no, line FROM dump_lines WHERE line IS NOT NULL
"""

SPLIT_FIELDS_SQL = """
SELECT DISTINCT file_name, line_no, string_split(line, ' ') AS fields
FROM dump_lines WHERE line IS NOT NULL
"""

FILTER_FIELD_COUNT_SQL = """
SELECT DISTINCT file_name, line_no, line
FROM dump_lines WHERE line IS NOT NULL AND len(string_split(line, ' ')) = 4
"""

SCAN_DUMP_FILES_SQL = """
SELECT DISTINCT file_name, line_no, line
FROM dump_lines WHERE regexp_full_match(file_name, '2014/[^/]*/pagecounts-[^/]*')
"""

REJECT_REPORT_SQL = ACCEPTED_LINES_SQL + """
, reasons AS (
  SELECT file_name, line_no,
         CASE WHEN line IS NULL THEN 'null_line'
              WHEN len(string_split(line, ' ')) <> 4 THEN 'field_count'
              WHEN NOT regexp_full_match(string_split(line, ' ')[3], '[+-]?[0-9]+')
                   OR TRY_CAST(string_split(line, ' ')[3] AS BIGINT) IS NULL THEN 'bad_hits'
         END AS reason
  FROM selected
)
SELECT file_name, reason, count(*) AS lines FROM reasons
WHERE reason IS NOT NULL GROUP BY file_name, reason
"""

SCAN_OR_EMPTY_SQL = """
WITH months AS (SELECT range::INTEGER AS month FROM range(1, 13)),
sel AS (
  SELECT DISTINCT file_name, line_no, CAST(substr(file_name, 11, 2) AS INTEGER) AS month
  FROM dump_lines
  WHERE regexp_full_match(file_name, '2014/2014-(0[1-9]|1[0-2])/pagecounts-2014[^/]*')
),
per AS (SELECT month, count(DISTINCT file_name) AS files, count(*) AS lines FROM sel GROUP BY month)
SELECT m.month, coalesce(files, 0)::BIGINT AS files, coalesce(lines, 0)::BIGINT AS lines
FROM months m LEFT JOIN per USING (month)
"""
