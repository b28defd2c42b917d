"""Queries compared with independent DuckDB SQL over the same landed tables."""

import math
import os

import duckdb
import pytest

from pathcast import queries as Q
from pathcast.reference_sql import QUERIES

FOLDERS = ["sf0.001", "odd"]


def normalise(value):
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple(f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row)


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=sort_key)


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sheet_cells", "workbook_uploads", "adoption_scenarios", "emission_factors"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con.execute(sql).fetchall()


def folder_path(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.path.abspath(data_dir)), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = folder_path(data_dir, folder)
    ours = getattr(Q, name)(spark, path)
    expected = rows_of(duck(path, QUERIES[name]))
    got = rows_of(tuple(r) for r in ours.collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same_value(a, b) for a, b in zip(g, e)), (g, e)
