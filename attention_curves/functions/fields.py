"""Validation and splitting of raw dump lines as Column expressions.

A dump line is meant as ``project page count bytes`` separated by single
spaces.  Splitting is on one literal space, so empty fields survive: a double
space makes an empty field, a trailing space a trailing empty field, and a tab
never splits.  The count must be an optional sign and ASCII digits that fit in
a signed 64-bit integer; the fourth field is never checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a line is set apart, in the order they are tested.
NULL_LINE = "null_line"
FIELD_COUNT = "field_count"
BAD_HITS = "bad_hits"

_INT_TEXT = r"^[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Pieces between single U+0020 spaces, empty pieces kept."""
    return F.split(line, " ", -1)


def int64_or_null(text: Column) -> Column:
    """``text`` as BIGINT when it is a sign and ASCII digits within 64 bits."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def reject_reason(line: Column, n_fields: int = 4) -> Column:
    """The first validation failure of a line, or null when it is accepted."""
    fields = split_fields(line)
    return (
        F.when(line.isNull(), F.lit(NULL_LINE))
        .when(F.size(fields) != n_fields, F.lit(FIELD_COUNT))
        .when(int64_or_null(F.get(fields, 2)).isNull(), F.lit(BAD_HITS))
    )


def decimal_or_null(text: Column) -> Column:
    """A decimal number such as ``5`` or ``5.0`` (white space around allowed) as double."""
    t = F.trim(text, F.lit(" \t\r\n"))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))
