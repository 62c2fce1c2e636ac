"""Comparison helpers for tests."""

from __future__ import annotations

import math


def _sort_key(row) -> str:
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) and not math.isnan(x) else x for x in row))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        x, y = float(x), float(y)
        return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Order-insensitive row comparison; doubles within a relative tolerance."""
    a = sorted((tuple(r) for r in actual), key=_sort_key)
    b = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for r, q in zip(a, b):
        assert len(r) == len(q) and all(_close(x, y, rel) for x, y in zip(r, q)), f"{r} != {q}"
