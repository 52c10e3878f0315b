"""Each report against its DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from faultline.plans import batch
from faultline.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_root

TABLES = ["span_events", "rule_requests", "llm_responses", "prices", "thought_steps", "callbacks",
          "evaluation_times"]
FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1e6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


@pytest.fixture(scope="module")
def duck_connections():
    cons = {}
    for folder in FOLDERS:
        path = os.path.join(data_root(), folder)
        if not os.path.isdir(path):
            continue
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
        cons[folder] = (con, path)
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, duck_connections, folder, name):
    if folder not in duck_connections:
        pytest.skip(f"no {folder} folder")
    con, path = duck_connections[folder]
    got = getattr(batch, name)(spark, path)
    cur = con.execute(REFERENCE_SQL[name])
    assert [c[0] for c in cur.description] == got.columns
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in cur.fetchall())
    have = sorted(repr(tuple(_norm(x) for x in r)) for r in got.collect())
    assert have == want
