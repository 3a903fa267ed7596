"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "yieldlens", "plans", "sql")

TABLES = (
    "bid_responses", "partner_ledger", "enriched_responses", "demand_daily",
    "bidder_lookup", "channel_rules", "product_rules", "line_rules",
)


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if len(v.isoformat()) >= 10 else v.isoformat()
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t: tuple):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 0.005) -> None:
    """Multiset equality of rows; doubles may differ by ``tol`` (half a cent)."""
    cols = spark_df.columns
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    exp = sorted(rows_of(expected, cols), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{c}: {a!r} vs {b!r} in {g} / {e}"
                if a is not None:
                    assert abs(a - b) <= tol, f"{c}: {a!r} vs {b!r} in {g} / {e}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {e}"
