"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest

from profitlens.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="profitlens-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={"spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024)},
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="profitlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_match(left: list[tuple], right: list[tuple], rel: float = 1e-6, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats with a tolerance."""
    def key(row):
        return tuple((0, "") if _norm(v) is None else (1, round(v, 4) if isinstance(v, float) else str(v)) for v in row)

    a = sorted((tuple(_norm(v) for v in r) for r in left), key=key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for va, vb in zip(ra, rb):
            if va is None or vb is None:
                if va is not vb:
                    return False, f"{ra} != {rb}"
            elif isinstance(va, float) or isinstance(vb, float):
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif va != vb:
                return False, f"{ra} != {rb}"
    return True, ""


def duckdb_views(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in sorted(os.listdir(data_dir)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, fname)}')")
    return con
