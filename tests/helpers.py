"""Comparison helpers shared by the tests."""

import math

import duckdb

TABLES = ("activity", "activity_lines", "activity_lines_late", "grid_features", "sensor_legend", "sensor_readings")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Sort key that tolerates last-bit differences in floats."""
    out = []
    for x in row:
        if isinstance(x, float) and not math.isnan(x):
            out.append((False, f"{x:.3e}"))
        else:
            out.append((x is None, str(x)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)


def same_rows(got: list, expected: list) -> bool:
    return len(got) == len(expected) and all(_close(a, b) for a, b in zip(got, expected))


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert same_rows(got, expected), [(a, b) for a, b in zip(got, expected) if not _close(a, b)][:3]
