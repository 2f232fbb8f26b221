"""Every job over the staged tables against its DuckDB statement of the same result."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tests.conftest import multiset
from viewrank.jobs import warehouse

TABLES = ["page_views", "dump_lines", "blocked_pages", "run_requests", "output_listing", "prior_reports"]


def _value(v):
    if isinstance(v, list):
        return tuple(v)
    return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v


def _rows(rows):
    return multiset(tuple(map(_value, r)) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(warehouse.table_oracles()))
def test_job_matches_sql(spark, tables_root, scale, name):
    folder = os.path.join(tables_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(warehouse.table_oracles()[name]).fetchall()
    got = getattr(warehouse, name)(spark, folder).collect()
    assert _rows(got) == _rows(expected)
