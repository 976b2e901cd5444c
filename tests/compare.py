"""Order-insensitive comparison of Spark rows with DuckDB rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import Row

DIGITS = 9


def normalize(value, digits: int | None = DIGITS):
    if isinstance(value, Row):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return value if digits is None else float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_multiset(rows) -> Counter:
    return Counter(normalize(tuple(r)) for r in rows)


def same_value(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same_value, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0**-DIGITS)
    return a == b


def only_rounded_apart(spark_rows, duck_rows, extra: Counter, missing: Counter) -> bool:
    """Whether the differing rows are equal within the tolerance and merely fall on two sides of a rounding step."""
    left = [normalize(tuple(r), None) for r in spark_rows if normalize(tuple(r)) in extra]
    right = [normalize(tuple(r), None) for r in duck_rows if normalize(tuple(r)) in missing]
    for row in left:
        partner = next((r for r in right if same_value(row, r)), None)
        if partner is None:
            return False
        right.remove(partner)
    return not right


def assert_same_rows(spark_rows, duck_rows, columns=None):
    got, want = as_multiset(spark_rows), as_multiset(duck_rows)
    if got != want and not only_rounded_apart(spark_rows, duck_rows, got - want, want - got):
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ ({sum(got.values())} vs {sum(want.values())}); columns={columns}\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}"
        )
