"""Each job against its independent DuckDB statement, on two data sizes and the odd tables."""

from __future__ import annotations

import os

import pytest

from profitlens.plans import jobs
from profitlens.plans.duckdb_sql import STATEMENTS

from conftest import data_root, duckdb_views, rows_match

FOLDERS = ["sf0.001", "sf0.01", "odd"]
_connections: dict[str, object] = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duckdb_views(os.path.join(data_root(), folder))
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, data_dir)
    rows = [tuple(r) for r in got.collect()]
    con = _con(folder)
    expected_rel = con.execute(STATEMENTS[name])
    expected_cols = [d[0] for d in expected_rel.description]
    expected = [tuple(r) for r in expected_rel.fetchall()]
    assert got.columns == expected_cols
    ok, why = rows_match(rows, expected)
    assert ok, f"{name} on {folder}: {why}"
