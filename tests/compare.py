"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _value(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _value(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_value(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(b)))
    return a == b


def assert_same_rows(spark_df, sql_df: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(got.columns) == list(sql_df.columns), (list(got.columns), list(sql_df.columns))
    a = sorted(rows_of(got), key=_sort_key)
    b = sorted(rows_of(sql_df), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ:\n{x}\n{y}"
