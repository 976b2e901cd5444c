"""Sums and means of doubles that come out the same for any partitioning.

Adding doubles rounds, so a plain ``sum`` depends on the order in which partial results
meet.  Decimals with a fixed number of places add up exactly in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 18 places after the point and 20 digits before it.
EXACT = "decimal(38,18)"


def exact(value: Column | str) -> Column:
    """A double as a decimal; null for NaN, infinities and values of 10^20 or more."""
    return (F.col(value) if isinstance(value, str) else value).try_cast(EXACT)


def stable_mean(value: Column | str) -> Column:
    """Mean of the non-null values of a group, equal bit for bit for any partitioning; null if there are none.

    Groups with values that :func:`exact` can't hold, or whose sum it can't, take the plain mean.
    """
    v = F.col(value) if isinstance(value, str) else value
    total = F.when(F.count(exact(v)) == F.count(v), F.try_sum(exact(v)))
    return F.coalesce(F.try_divide(total.cast("double"), F.count(v)), F.avg(v))
