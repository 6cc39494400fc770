"""Helpers for order-insensitive row comparison."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_sorted_tuples(rows):
    """Convert a DataFrame or an iterable of rows to a sorted list of plain tuples."""

    def sort_key(row):
        return [
            (
                f"{value:.7g}"
                if isinstance(value, float)
                else f"{value is None} {_number(value)}"
            )
            for value in row
        ]

    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _number(value):
    return value.normalize() if hasattr(value, "normalize") else value


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in to_sorted_tuples(expected)
    ]
    assert to_sorted_tuples(actual) == approx_rows
