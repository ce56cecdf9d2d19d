"""Comparing query results with rows computed in plain Python."""

from __future__ import annotations

import collections


def bag_difference(left: list[tuple], right: list[tuple]) -> tuple[list, list]:
    """Rows only in ``left`` and rows only in ``right``, counting repeats."""
    a, b = collections.Counter(left), collections.Counter(right)
    return list((a - b).elements()), list((b - a).elements())


def rows_of(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).collect()]
