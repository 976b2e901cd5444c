"""Keyed time series: linear interpolation in time and grid filling with windows.

A series is one combination of key columns (null equals null), indexed by an
integer time column.  Everything runs as window functions over one hash
partitioning by the series keys: the previous known point comes from an
ascending running window, the next one from a descending running window, so
no frame ever ends at ``unboundedFollowing`` and every row is O(1) work after
the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.operators.reshape import grid_rows


def average_ties(df: DataFrame, keys: Sequence[str], time: str, value: str, skip_nulls: bool = True) -> DataFrame:
    """One row per series and time: the mean of its values.

    With ``skip_nulls`` the mean runs over non-null values (null when none);
    otherwise any null input makes the mean null.
    """
    v = F.col(value)
    mean = F.avg(v) if skip_nulls else F.when(F.count(v) == F.count(F.lit(1)), F.avg(v))
    return df.groupBy(*keys, time).agg(mean.alias(value))


def _interpolated(
    time: str, value: str, keys: Sequence[str], order_extra: Sequence[Column], hold_ends: bool, min_points: int
) -> tuple[Column, Column]:
    """Filled value and the count of known points, as window expressions."""
    t = F.col(time).cast("double")
    v = F.col(value)
    known = F.when(v.isNotNull(), F.struct(t.alias("t"), v.alias("v")))
    fwd = Window.partitionBy(*keys).orderBy(F.col(time).asc(), *order_extra)
    bwd = Window.partitionBy(*keys).orderBy(F.col(time).desc(), *order_extra)
    running_fwd = fwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_bwd = bwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = fwd.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    prev = F.last(known, ignorenulls=True).over(running_fwd)
    nxt = F.last(known, ignorenulls=True).over(running_bwd)
    n_known = F.count(v).over(whole)

    t0, v0, t1, v1 = prev["t"], prev["v"], nxt["t"], nxt["v"]
    inner = F.when(t1 == t0, v0).otherwise(v0 + (v1 - v0) * ((t - t0) / (t1 - t0)))
    filled = F.coalesce(v, inner, v0, v1) if hold_ends else F.coalesce(v, inner)
    return F.when(n_known >= F.lit(min_points), filled), n_known


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    hold_ends: bool = True,
    min_points: int = 2,
    out: str | None = None,
) -> DataFrame:
    """Fill null values of each series by linear interpolation in time.

    Known values stay.  Interior gaps take the straight line between the
    nearest known points before and after.  With ``hold_ends`` the first and
    last known values extend outward; otherwise leading and trailing gaps stay
    null.  A series with fewer than ``min_points`` known values is null
    throughout, its known values included.  Input must hold one row per series
    and time (see :func:`average_ties`).
    """
    filled, _ = _interpolated(time, value, keys, [], hold_ends, min_points)
    return df.withColumn(out or value, filled)


def fill_grid(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    grid: Sequence[int],
    hold_ends: bool = True,
    min_points: int = 2,
    interpolate_values: bool = True,
) -> DataFrame:
    """Complete each series onto ``grid`` and (optionally) interpolate, in one window stage.

    Output rows: every grid year of every series plus its observed off-grid
    years.  ``df`` must hold one row per series and time.  The added grid
    rows and the observed rows share one hash partitioning by the keys; a
    grid row that duplicates an observed year sorts after it and is dropped.
    """
    other = [c for c in df.columns if c not in (*keys, time, value)]
    observed = df.select(*keys, time, value, *other).withColumn("__obs", F.lit(1))
    series = df.select(*keys).distinct()
    added = (
        grid_rows(series, time, grid)
        .withColumn(value, F.lit(None).cast(df.schema[value].dataType))
        .withColumn("__obs", F.lit(0))
    )
    both = observed.unionByName(added, allowMissingColumns=True)
    order_extra = [F.col("__obs").desc()]
    w = Window.partitionBy(*keys).orderBy(F.col(time).asc(), *order_extra)
    prev_time = F.lag(time).over(w)
    passthrough = [c for c in both.columns if c not in ("__obs", value)]
    if interpolate_values:
        filled, _ = _interpolated(time, value, keys, order_extra, hold_ends, min_points)
    else:
        filled = F.col(value)
    staged = both.select(*passthrough, filled.alias(value), F.col("__obs"), prev_time.alias("__prev"))
    kept = staged.where((F.col("__obs") == 1) | F.col("__prev").isNull() | (F.col("__prev") != F.col(time)))
    return kept.select(*keys, time, value, *other)
