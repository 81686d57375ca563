"""The labelled export: CSV lines with a header, read and written by Spark.

An export file holds ``cluster_id,project_name,page_name,v1,...,v12`` with
fields quoted by ``"`` when they contain a comma, quote or line break (quotes
doubled inside).  Lines arrive as rows of a table; parsing is done with
JVM-side expressions, so it runs in whole-stage code generation and never in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


VALUES = [f"v{i}" for i in range(1, 13)]
HEADER_FIELDS = ["cluster_id", "project_name", "page_name", *VALUES]
HEADER = ",".join(HEADER_FIELDS)
SCHEMA = ("cluster_id int, project_name string, page_name string, "
          + ", ".join(f"{v} bigint" for v in VALUES))

_INT = r"^[+-]?[0-9]+\z"

# One CSV field after a separating comma: quoted (quotes doubled) or bare.  A quoted
# field that never closes ends at its last doubled quote.  Possessive quantifiers
# keep the matcher's stack flat however long a field is.
_FIELD = (r',("[^"]*+(?:""[^"]*+)*+"|"(?:[^"]*+""(?=[^"]*+""))*+[^"]*+"(?=")'
          r'|[^,"][^,]*|)')


def csv_fields(line: Column) -> Column:
    """The raw fields of a CSV line (quotes still on), by position."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner ones; bare fields stay as they are."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_labelled(export_lines: DataFrame) -> DataFrame:
    """Export lines (``file_name, line_no, line``) as labelled rows with a corrupt flag.

    Header lines are skipped.  A row is corrupt when it has other than 15
    fields (missing ones are null, extra ones dropped) or a non-empty id or
    value is not an integer.  Empty values are null, empty titles empty text.
    The fields are unquoted and read as numbers by two array transforms, so
    the plan stays small whatever the number of value columns.
    """
    texts = F.transform(csv_fields(F.col("line")), unquote)
    rows = export_lines.where(F.col("line").isNotNull() & (F.col("line") != HEADER)).select(
        "file_name", "line_no", texts.alias("t"))
    numbers = F.transform("t", lambda x: F.when(x.rlike(_INT), x.try_cast("bigint")))
    rows = rows.select("file_name", "line_no", "t", numbers.alias("n"))
    numeric = F.concat(F.slice("t", 1, 1), F.slice("t", 4, 12))
    numeric_n = F.concat(F.slice("n", 1, 1), F.slice("n", 4, 12))
    bad = F.exists(F.arrays_zip(numeric.alias("t"), numeric_n.alias("n")),
                   lambda z: (z["t"] != "") & z["n"].isNull())
    corrupt = (F.size("t") != len(HEADER_FIELDS)) | bad | (
        F.get("n", 0).isNotNull() & F.get("t", 0).try_cast("int").isNull())
    cols = [F.when(F.get("n", 0).isNotNull(), F.get("t", 0).try_cast("int")).alias("cluster_id"),
            F.get("t", 1).alias("project_name"), F.get("t", 2).alias("page_name")]
    cols += [F.get("n", 3 + i).alias(v) for i, v in enumerate(VALUES)]
    return rows.select("file_name", "line_no", *cols, corrupt.alias("corrupt"))


def format_labelled(labelled: DataFrame) -> DataFrame:
    """Bare comma-joined lines without quoting; a null value becomes an empty field."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in HEADER_FIELDS]
    return labelled.select("file_name", "line_no", F.concat_ws(",", *parts).alias("line"))


def write_labelled_csv(labelled: DataFrame, path: str) -> None:
    """Write CSV files with the header, quoting as needed; fails if ``path`` exists."""
    (labelled.select(*HEADER_FIELDS).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False).option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_labelled_csv(spark, path: str) -> DataFrame:
    """Read exported CSV files by their header; empty titles come back as empty text."""
    df = (spark.read.schema(SCHEMA).option("header", True).option("quote", '"')
          .option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
          .csv(path))
    return df.select(
        "cluster_id",
        F.coalesce("project_name", F.lit("")).alias("project_name"),
        F.coalesce("page_name", F.lit("")).alias("page_name"),
        *VALUES,
    )


# DuckDB statement of the parse, as a WITH list: ``labelled`` holds every
# parsed row.  The field pattern finds the same fields as the one above.
LABELLED_ROWS_SQL = r"""
WITH raw AS (
  SELECT file_name, line_no,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1) AS f
  FROM export_lines
  WHERE line IS NOT NULL
    AND line <> 'cluster_id,project_name,page_name,v1,v2,v3,v4,v5,v6,v7,v8,v9,v10,v11,v12'
),
texts AS (
  SELECT file_name, line_no, len(f) AS n,
         list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"')
                                       AND ends_with(x, '"')
                                     THEN replace(x[2:length(x) - 1], '""', '"')
                                     ELSE x END) AS t
  FROM raw
),
labelled AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END
           AS cluster_id,
         t[2] AS project_name, t[3] AS page_name,
         """ + ",\n         ".join(
    f"CASE WHEN regexp_full_match(t[{i + 4}], '[+-]?[0-9]+') THEN TRY_CAST(t[{i + 4}] AS BIGINT) END"
    f" AS v{i + 1}" for i in range(12)) + r""",
         n <> 15
         OR (coalesce(t[1], '') <> '' AND (NOT regexp_full_match(t[1], '[+-]?[0-9]+')
                                        OR TRY_CAST(t[1] AS INTEGER) IS NULL))
         """ + "\n         ".join(
    f"OR (coalesce(t[{i + 4}], '') <> '' AND (NOT regexp_full_match(t[{i + 4}], '[+-]?[0-9]+')"
    f" OR TRY_CAST(t[{i + 4}] AS BIGINT) IS NULL))" for i in range(12)) + r"""
           AS corrupt
  FROM texts
)
"""

READ_LABELLED_CSV_SQL = LABELLED_ROWS_SQL + """
SELECT * FROM labelled
"""

WRITE_LABELLED_CSV_SQL = LABELLED_ROWS_SQL + """
SELECT cluster_id, project_name, page_name, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12
FROM labelled WHERE NOT corrupt
"""

FORMAT_LABELLED_SQL = LABELLED_ROWS_SQL + """
SELECT file_name, line_no,
       concat_ws(',', coalesce(CAST(cluster_id AS VARCHAR), ''), project_name, page_name,
                 """ + ", ".join(f"coalesce(CAST(v{i} AS VARCHAR), '')" for i in range(1, 13)) + """)
         AS line
FROM labelled WHERE NOT corrupt
"""
