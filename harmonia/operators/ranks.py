"""Exact percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.operators.relational import join_on_keys
from harmonia.session import stage


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, float]) -> DataFrame:
    """Percentiles of the non-null values of each group, linear between neighbours, and their number ``n``.

    Percentile p of n ascending values stands at position 1 + (n - 1) x p / 100.
    ``percents`` maps column names to percentiles.  Groups without values have no row.
    Values are sorted over all tasks by range, and each task ranks its own share, so a
    group may be larger than a task holds.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__copies"))
    # Written, as later steps rely on which task held a value.
    placed = stage(
        counted.repartitionByRange(*keys, value).withColumn("__share", F.spark_partition_id()), "percentiles"
    )
    shares = placed.groupBy(*keys, "__share").agg(F.sum("__copies").alias("__size"))
    of_group = Window.partitionBy(*keys)
    before = of_group.orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        *keys,
        "__share",
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"),
        F.sum("__size").over(of_group).alias("n"),
    )
    in_share = Window.partitionBy(*keys, "__share").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    upto = placed.withColumn("__upto", F.sum("__copies").over(in_share))
    ranked = join_on_keys(upto, shares, [*keys, "__share"]).withColumn("__upto", F.col("__upto") + F.col("__before"))

    def at(index: Column) -> Column:
        return F.min(F.when(F.col("__upto") > index, F.col(value)))

    cells = []
    for name, percent in percents.items():
        position = (F.col("n") - 1) * F.lit(float(percent)) / F.lit(100.0)
        lower = F.floor(position)
        cells += [at(lower).alias(f"__low_{name}"), at(F.ceil(position)).alias(f"__high_{name}"),
                  F.first(position - lower).alias(f"__part_{name}")]
    found = ranked.groupBy(*keys, "n").agg(*cells)
    return found.select(
        *keys,
        "n",
        *[
            (F.col(f"__low_{c}") + (F.col(f"__high_{c}") - F.col(f"__low_{c}")) * F.col(f"__part_{c}")).alias(c)
            for c in percents
        ],
    )
