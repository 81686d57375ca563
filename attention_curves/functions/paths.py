"""Dump file names: which files the year takes, their month and their hour.

Files are laid out as ``YYYY/YYYY-MM/pagecounts-yyyyMMdd-HHmmss[.ext]``.  A file
covers the hour that ends at the time in its name and sits in the folder of
the month in which that hour starts, so the last hour of a month is named after
the first moment of the next month.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGECOUNTS = "pagecounts-"
PROJECTCOUNTS = "projectcounts-"


def year_selection_regex(year: int = 2014) -> str:
    """Full-match pattern of the year's page-count dumps, ``YEAR/YEAR-MM/pagecounts-YEAR*``."""
    return rf"^{year}/{year}-(0[1-9]|1[0-2])/pagecounts-{year}[^/]*$"



def is_selected(file_name: Column, year: int = 2014) -> Column:
    return file_name.rlike(year_selection_regex(year))


def folder_month(file_name: Column) -> Column:
    """The month of the folder a file sits in (``YYYY/YYYY-MM/...``)."""
    return F.regexp_extract(file_name, r"^[0-9]{4}/[0-9]{4}-([0-9]{2})/", 1).try_cast("int")


def name_time(file_name: Column) -> Column:
    """The ``yyyyMMdd-HHmmss`` time after ``pagecounts-`` as TIMESTAMP_NTZ, null if invalid."""
    def time(s: Column) -> Column:
        def part(pos: int, n: int) -> Column:
            return s.substr(pos, n).try_cast("int")

        return F.when(
            s != "",
            F.try_make_timestamp_ntz(
                part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
                s.substr(14, 2).try_cast("decimal(8,6)"),
            ),
        )

    found = F.regexp_extract(file_name, r"pagecounts-([0-9]{8}-[0-9]{6})", 1)
    return F.get(F.transform(F.array(found), time), 0)  # searches the name once, not for every part


def covered_hour_start(ts: Column) -> Column:
    """Start of the hour a file covers: its name time, truncated, minus one hour."""
    return name_hour(ts) - F.expr("INTERVAL 1 HOUR")


def name_hour(ts: Column) -> Column:
    """The full hour of a wall-clock time, without a detour through the session time zone."""
    origin = F.make_timestamp_ntz(*map(F.lit, (1, 1, 1, 0, 0, 0)))
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", origin, ts), origin)  # names ts once, as it costs most


def base_name(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"([^/]*)$", 1)


def folder(file_name: Column) -> Column:
    """Text before the last '/' (empty when there is none)."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def file_kind(file_name: Column) -> Column:
    b = base_name(file_name)
    return (
        F.when(b.startswith(PAGECOUNTS), F.lit("pagecounts"))
        .when(b.startswith(PROJECTCOUNTS), F.lit("projectcounts"))
        .otherwise(F.lit("other"))
    )


def in_year_folders(file_name: Column, year: int = 2014) -> Column:
    """Page-count files of any name time inside the folders ``YEAR/YEAR-MM``."""
    return file_name.rlike(rf"^{year}/{year}-(0[1-9]|1[0-2])/pagecounts-[^/]*$")


def glob_to_regex(glob: str) -> str:
    """A full-match regex for a path glob: ``*`` stays within one folder level,
    ``?`` is one character, ``[...]`` a class (``[!...]`` negated)."""
    out, i = ["^"], 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 2 if glob[i + 1:i + 2] in ("!", "^") else i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = glob[i + 1:j]
                if body[:1] in ("!", "^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    out.append("$")
    return "".join(out)


def static_prefix(glob: str) -> str:
    """The literal text before the first wildcard, used to push a prefix filter to the scan."""
    m = re.search(r"[*?\[]", glob)
    return glob if m is None else glob[: m.start()]
