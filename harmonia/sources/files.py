"""The inputs of a run as the CSV files that their owners deliver.

A delivery is a folder with one entry for each input, named after its table: a
CSV file or a folder of them, whose columns are found by header.  Each input
comes out with the columns and types of its table, so plans don't notice where it is from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.sources import csv as csvio
from harmonia.sources import readers
from harmonia.sources.tables import SCHEMAS

HIERARCHY_PREAMBLE_LINES = 7


def _types(name: str) -> dict:
    return {field.name: field.dataType for field in SCHEMAS[name].fields}


def _headed(name: str, match_case: bool = True) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, path: csvio.read_csv(spark, path, _types(name), match_case=match_case)


def read_size_classes(spark: SparkSession, path: str) -> DataFrame:
    """The size-class hierarchy: a preamble, then headed rows; an empty field is null."""
    return csvio.read_annotated_csv(spark, path, HIERARCHY_PREAMBLE_LINES, _types("size_class_map"), null_value="")


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "sim_vehicles": readers.read_sim_export,
    "target_vehicles": readers.read_target_csv,
    "base_assumptions": readers.read_base_annotated,
    "scenario_rules": readers.read_annotated_rules,
    "size_class_map": read_size_classes,
    # Written by hand, so its headers come in any case.
    "detail_map": _headed("detail_map", match_case=False),
    "passenger_tech_map": _headed("passenger_tech_map"),
    "freight_tech_map": _headed("freight_tech_map"),
    "price_index": _headed("price_index"),
}


class DeliveredFiles:
    """The inputs of one delivery by table name, each read when first asked for."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in READERS:
            raise AttributeError(name)
        if name not in self._cache:
            found = READERS[name](self.spark, f"{self.folder}/{name}.csv")
            # An export may leave out columns that no plan needs, such as run ids.
            self._cache[name] = found.select(
                *[
                    F.col(field.name) if field.name in found.columns else F.lit(None).cast(field.dataType).alias(field.name)
                    for field in SCHEMAS[name].fields
                ]
            )
        return self._cache[name]
