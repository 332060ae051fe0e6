"""Helpers for comparing Spark job results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

FLOW_TABLES = ["flow_records", "feature_catalog", "flow_predictions", "batch_stats", "run_log"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str):
    con = duckdb.connect()
    for t in FLOW_TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if v is not None and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row, keys):
    out = []
    for k in keys:
        v = row[k]
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.9g}")))
        else:
            out.append((1, v) if not isinstance(v, tuple) else (1, str(v)))
    return out


def spark_rows(df, cols):
    return [{c: _norm(r[c]) for c in cols} for r in df.select(*[f"`{c}`" for c in cols]).collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    lower = {n.lower(): i for i, n in enumerate(names)}
    idx = [lower[c.lower()] for c in cols]
    return [{c: _norm(t[i]) for c, i in zip(cols, idx)} for t in rel.fetchall()]


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(actual: list, expected: list, keys: list, rel=1e-6, abs_=1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: _sort_key(r, keys))
    e = sorted(expected, key=lambda r: _sort_key(r, keys))
    bad = []
    for x, y in zip(a, e):
        for c in x:
            if not close(x[c], y[c], rel, abs_):
                bad.append((c, x, y))
                break
        if len(bad) >= 3:
            break
    assert not bad, "mismatches:\n" + "\n".join(f"{c}: got {x} want {y}" for c, x, y in bad)
