"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in records]


def same_bag(a, b) -> bool:
    """Equal as multisets of rows."""
    return Counter(rows_of(a)) == Counter(rows_of(b))
