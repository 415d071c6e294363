"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if abs(value) < 1e6 else float(f"{value:.{digits + 6}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, expected_rows, digits: int = 6) -> None:
    got = as_bag([tuple(r) for r in spark_df.collect()], digits)
    want = as_bag(expected_rows, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
