"""Seeded samples that do not change with partitioning or row order.

A row is kept when a hash of the seed and its key falls below the fraction:
the first 8 hex digits of ``md5('<seed> <project> <page>')`` read as an integer,
modulo 10000, below ``fraction * 10000``.  Unlike ``DataFrame.sample`` the
decision depends on the key alone, so reruns, retries after a lost executor
and other partition counts keep exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import KEY


def key_hash_keep(project: Column, page: Column, fraction: float = 0.1,
                  seed: int = 917) -> Column:
    text = F.concat(F.lit(f"{seed} "), project, F.lit(" "), page)
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 10_000
    return bucket < F.lit(int(round(fraction * 10_000)))


def sample_curves(curves: DataFrame, fraction: float = 0.1, seed: int = 917) -> DataFrame:
    """Keyed sample without replacement of ``(project, page, curve)`` rows."""
    return curves.where(key_hash_keep(F.col("project"), F.col("page"), fraction, seed)).select(
        *KEY, "curve")
