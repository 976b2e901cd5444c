"""Readers for the file formats the harmonization receives.

* the simulation export: a wide CSV with verbose headers, of which nine
  columns are taken by name;
* the published target table as headed CSV;
* the scenario control table as annotated CSV (seven preamble lines);
* the base assumptions table as annotated CSV (six preamble lines, year-named
  columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.sources import csv as csvio
from harmonia.sources.tables import GRID_YEARS, SCHEMAS

# Verbose headers of the simulation export and the names and types they are read as.
SIM_EXPORT_COLUMNS = [
    ("Model Years: {years}", "model_year", T.IntegerType()),
    ("Vehicle Class: {string}", "vehicle_class", T.StringType()),
    ("Vehicle Powertrain: {string}", "powertrain", T.StringType()),
    ("Technology Progress: {string}", "progress", T.StringType()),
    ("Vehicle Performance Category: {string}", "performance", T.StringType()),
    ("Vehicle Curb Weight: {Kg}", "curb_weight_kg", T.DoubleType()),
    ("Vehicle MSRP {2023$}", "msrp_2023usd", T.DoubleType()),
    ("Adjusted Fuel Economy, Combined 43/57 - real world, CS, Fuel (Gas.Equivalent): {mile/gallon}",
     "fe_mpgge", T.DoubleType()),
    ("Adjusted Electricity Consumption, Combined 43/57 - real world, CD (Wh/mi)", "elec_wh_per_mile", T.DoubleType()),
]

RULES_PREAMBLE_LINES = 7
BASE_PREAMBLE_LINES = 6


def read_sim_export(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """The nine harmonization columns of a simulation export, selected by header."""
    return csvio.read_csv_columns(spark, path, SIM_EXPORT_COLUMNS, null_value="", multiline=multiline)


def read_target_csv(spark: SparkSession, path: str) -> DataFrame:
    """The target table from headed CSV; blank lines are skipped, empty fields are null."""
    schema = SCHEMAS["target_vehicles"]
    return csvio.read_csv(spark, path, {f.name: f.dataType for f in schema.fields}, null_value="")


def read_annotated_rules(spark: SparkSession, path: str, skip_lines: int = RULES_PREAMBLE_LINES) -> DataFrame:
    """The scenario control table from annotated CSV; ``NA`` is null and ``value`` stays text."""
    schema = SCHEMAS["scenario_rules"]
    df = csvio.read_annotated_csv(spark, path, skip_lines, {f.name: f.dataType for f in schema.fields},
                                  null_value=csvio.NA)
    return df.select(*schema.names)


def read_base_annotated(spark: SparkSession, path: str, skip_lines: int = BASE_PREAMBLE_LINES,
                        null_value: str = "") -> DataFrame:
    """The base assumptions from annotated CSV; year columns ``2005``... become ``y2005``..."""
    types = {str(y): T.DoubleType() for y in GRID_YEARS}
    rename = {str(y): f"y{y}" for y in GRID_YEARS}
    df = csvio.read_annotated_csv(spark, path, skip_lines, types, rename, null_value=null_value)
    return df.select(*[F.col(c) for c in SCHEMAS["base_assumptions"].names])
