"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pandas as pd

LANDED_TABLES = ["ad_events", "ad_log_lines", "ip_region", "ip_geo"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v).__module__ == "numpy":
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: Iterable[str] | None = None, rel: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(_rows(actual), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            raise AssertionError(f"row differs:\n  actual   {ra}\n  expected {re_}")


def assert_matches_reference(spark_df, sql: str, data_dir: str, rel: float = 1e-9):
    assert_frames_match(spark_df.toPandas(), duckdb_result(sql, data_dir), rel=rel)
