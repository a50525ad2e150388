"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["trip_lines", "file_deliveries", "yellow_trips", "green_trips", "taxi_zones", "weather_hourly"]

_DUCK_TYPES = {
    "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "FLOAT": "float",
    "VARCHAR": "string", "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_types(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def duck_types(rel) -> list[tuple[str, str]]:
    return [(n, _DUCK_TYPES.get(str(t), str(t))) for n, t in zip(rel.columns, rel.types)]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_sql(df, sql: str, root: str, check_types: bool = True) -> None:
    con = duck(root)
    rel = con.sql(sql)
    if check_types:
        assert spark_types(df) == duck_types(rel), (spark_types(df), duck_types(rel))
    else:
        assert df.columns == list(rel.columns)
    expected = _rows(rel.fetchall())
    actual = _rows([tuple(r) for r in df.collect()])
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
