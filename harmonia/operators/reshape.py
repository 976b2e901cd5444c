"""Reshaping between long and wide layouts, and completion of a time grid."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.operators.relational import fail_when, key_text


def pivot_wider(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    names: Sequence,
    out_names: Sequence[str] | None = None,
    fail_on_duplicates: bool = True,
) -> DataFrame:
    """One row per key, one column per listed name holding that cell's value.

    The name list is explicit, so Spark skips the extra job that discovers
    pivot values.  Absent cells are null.  Two rows for one key and name are
    an error rather than a silent pick.  Rows with unlisted names still
    produce their key row, with nulls in every listed column.
    """
    out_names = list(out_names or [str(n) for n in names])
    wide = df.groupBy(*keys).pivot(name_col, list(names)).agg(
        F.first(value_col).alias("v"), F.count(F.lit(1)).alias("n")
    )
    value_cols = [F.col(f"`{n}_v`").alias(o) for n, o in zip(names, out_names)]
    if fail_on_duplicates:
        dup = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"`{n}_n`"), F.lit(0)) > 1 for n in names])
        wide = fail_when(
            wide, dup, F.concat(F.lit(f"duplicate {name_col} cells for key "), key_text(keys))
        )
    return wide.select(*keys, *value_cols)


def pivot_longer(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    names: Sequence | None = None,
    name_type: T.DataType | None = None,
) -> DataFrame:
    """One row per input row and listed column, keeping null cells.

    ``names`` gives the value written to ``name_col`` for each column (by
    default the column name), e.g. the integer year of ``y2005``.
    """
    names = list(names if names is not None else columns)
    name_type = name_type or (T.IntegerType() if all(isinstance(n, int) for n in names) else T.StringType())
    value_type = df.schema[columns[0]].dataType
    cells = F.array(
        *[
            F.struct(F.lit(n).cast(name_type).alias(name_col), F.col(c).cast(value_type).alias(value_col))
            for c, n in zip(columns, names)
        ]
    )
    return df.select(*ids, F.inline(cells))


def grid_rows(series: DataFrame, time: str, grid: Sequence[int]) -> DataFrame:
    """Every series key crossed with the grid years, through a generator (no join)."""
    years = F.array(*[F.lit(int(y)) for y in grid])
    return series.select("*", F.explode(years).alias(time))


def complete_grid(
    df: DataFrame, keys: Sequence[str], time: str, grid: Sequence[int], flag: str | None = None
) -> DataFrame:
    """Add a row with null measures for each grid year a series lacks.

    Observed rows, including off-grid years, are kept as they are.  A series
    is one combination of ``keys`` (null equals null).  When ``flag`` is given
    it marks observed rows true and added rows false.
    """
    observed = df.withColumn("__obs", F.lit(True))
    series = df.select(*keys).distinct()
    added = grid_rows(series, time, grid).withColumn("__obs", F.lit(False))
    both = observed.unionByName(added, allowMissingColumns=True)

    w = Window.partitionBy(*keys).orderBy(F.col(time).asc(), F.col("__obs").desc())
    marked = both.withColumn("__prev", F.lag(time).over(w))
    kept = marked.where(F.col("__obs") | F.col("__prev").isNull() | (F.col("__prev") != F.col(time))).drop("__prev")
    if flag:
        return kept.withColumnRenamed("__obs", flag)
    return kept.drop("__obs")
