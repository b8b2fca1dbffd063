"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | list, expected, tolerance: float = 1e-9
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"
    assert len(actual) == len(expected)


def _sort_key(row) -> tuple:
    exact_values = [
        repr(value) for value in row if value is None or isinstance(value, str | int)
    ]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else _timestamp_key(value)
        for value in row
    ]


def _timestamp_key(value) -> str:
    return str(value.timestamp()) if hasattr(value, "timestamp") else ""


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, np.ndarray):
        return np.shape(actual) == expected.shape and np.allclose(
            actual, expected, rtol=tolerance, atol=tolerance
        )
    if isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
