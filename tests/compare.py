"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

INPUTS = (
    "shop_users", "shop_sessions", "shop_orders", "order_items", "payments", "shipments", "refunds",
    "product_feed", "coupons",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    if isinstance(v, (int, float)):
        return v
    if hasattr(v, "isoformat"):
        text = str(v)[:26]
        return text[:10] if text.endswith(" 00:00:00") else text
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf[cols].astype(object).itertuples(index=False, name=None)]

    def key(r):
        return tuple(
            (0, "", round(x, 6)) if isinstance(x, (int, float)) else (1, "", 0) if x is None else (2, str(x), 0)
            for x in r
        )

    return sorted(rows, key=key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Same columns (by name), same row multiset, floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
