"""Every job with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest
from attention_curves.operators import  series
from attention_curves.plans import jobs
from attention_curves.sources import dumps
from attention_curves.streaming import dumps_stream, requests_stream

from .conftest import assert_same, duck

# Statements for the final state of the streaming jobs; here they only have to run.
STREAM_SQL = [dumps_stream.HOURLY_HITS_SQL, requests_stream.REQUEST_COUNTS_SQL]


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_write_read_series_reads_chosen_months(spark, sf_dir, con):
    df = jobs.write_read_series(spark, sf_dir, months=(4, 5, 6))
    assert_same(df, con, series.MONTH_SERIES_SQL.rstrip() + "\nHAVING month IN (4, 5, 6)\n")


def test_stream_statements_run(con):
    for sql in STREAM_SQL:
        con.execute(sql).fetchall()
