"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{root}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return float(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Multiset (or ordered) equality with a tolerance on floats; returns an error text or ''."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"row {i}: width {len(ra)} != {len(re_)}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    if va is not ve:
                        return f"row {i}: {ra} != {re_}"
                    continue
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i}: {ra} != {re_}"
            elif va != ve:
                return f"row {i}: {ra} != {re_}"
    return ""
