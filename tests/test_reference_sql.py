"""Each analysis with reference SQL gives the same rows as DuckDB over the
same tables, on the regular and the odd (nulls, repeats) data."""

import datetime as dt
import os

import duckdb
import pytest

from wordtide import jobs, oracles

TABLES = ["post_lines", "review_lines", "count_lines", "day_parts", "watch_terms"]
SQL = oracles.all_sql()


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 9)
        elif isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [_norm(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    want = _duck(root, SQL[name])
    got = [_norm(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert len(want) > 0
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    if "ORDER BY" in SQL[name].strip().splitlines()[-1]:
        assert got == want
