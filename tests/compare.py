"""Order-insensitive comparison of query results with tolerance on doubles."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normal(v) for v in value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row: tuple):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Both frames hold the same multiset of rows (doubles within tolerance)."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, f"columns differ: {list(actual.columns)} vs {columns}"
    left = sorted(rows_of(actual, columns), key=_sort_key)
    right = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        for name, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{name}: {x} vs {y} in {a} / {b}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{name}: {x} vs {y} in {a} / {b}"
            else:
                assert x == y, f"{name}: {x!r} vs {y!r} in {a} / {b}"
