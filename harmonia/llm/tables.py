"""Reading the corpus tables of a data folder, and carrying any other columns along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Carried:
    """A table whose columns, but for those that an operator reads, have numbers for names meanwhile.

    So no name can clash with one that the operator gives.
    """

    def __init__(self, table: DataFrame, *read: str):
        self.names = {c: c if c in read else f"carried {i}" for i, c in enumerate(table.columns)}
        self.table = table.select(*[F.col(f"`{c}`").alias(name) for c, name in self.names.items()])

    def restored(self, found: DataFrame, **new: Column) -> DataFrame:
        """The columns of the table as they were called, from ``found``; those in ``new`` have new values."""
        return found.select(*[new.get(c, F.col(f"`{name}`")).alias(c) for c, name in self.names.items()])
