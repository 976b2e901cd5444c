"""Published outputs: the assumptions table and the scenario control table as annotated CSV.

Both are written with a seven-line ``#`` preamble, a header and rows (null as
``NA``).  Each run publishes a new committed version under the output root
(:mod:`harmonia.sources.versions`); readers take the newest one.  Re-running a
job on the same inputs publishes the same files again, a failing job
publishes nothing, and no earlier output is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.sources import csv as sink
from harmonia.sources.versions import latest_version, new_version_path
from harmonia.sources.tables import BASE_KEYS, GRID_YEARS, SCHEMAS, YEAR_COLUMNS

PREAMBLE_LINES = 7

# Metadata lines of the two published files.
ASSUMPTIONS_META = {
    "File": "assumptions.csv",
    "Title": "Transportation cost and energy intensity assumptions",
    "Units": "2005$/veh; MJ/vkm",
    "Description": "USA light-duty series harmonized from simulation and target tables",
    "Column types": "cccccccc" + "n" * len(GRID_YEARS),
}
CONTROL_META = {
    "File": "scenario_rules.csv",
    "Title": "Transportation scenario rules and adjustment factors",
    "Units": "unitless",
    "Description": "Existing scenario rules followed by HiTech and IRA adjustment factors",
    "Column types": "ccccccni",
}

CONTROL_COLUMNS = ["scenario", "supplysector", "subsector", "technology", "variable", "value", "adj_factor",
                   "rule_number"]
ASSUMPTIONS_HEADER = [*BASE_KEYS, *[str(y) for y in GRID_YEARS]]


def publish_assumptions_table(table: DataFrame, root: str) -> str:
    """Publish the upserted table as a new annotated CSV version under ``root``; returns its folder.

    No sort: the upsert keeps base partitions in scan order ahead of the
    update partitions, and part files are numbered in partition order.
    """
    path = new_version_path(root)
    sink.write_annotated_csv(
        table,
        path,
        sink.preamble_lines(ASSUMPTIONS_META, PREAMBLE_LINES),
        header=ASSUMPTIONS_HEADER,
        columns=[*BASE_KEYS, *YEAR_COLUMNS],
    )
    return path


def read_assumptions_table(spark: SparkSession, path: str, skip_lines: int = PREAMBLE_LINES) -> DataFrame:
    """Read an annotated assumptions table; year columns become ``y<year>`` doubles."""
    types = {str(y): T.DoubleType() for y in GRID_YEARS}
    rename = {str(y): f"y{y}" for y in GRID_YEARS}
    df = sink.read_annotated_csv(spark, path, skip_lines, types, rename, null_value=sink.NA)
    return df.select(*[F.col(c) for c in SCHEMAS["base_assumptions"].names])


def publish_control_table(control: DataFrame, root: str) -> str:
    """Publish a new version under ``root``: existing rules first, then new rows by scenario,
    year, subsector, technology and variable.  Returns the version folder.

    The control table is bounded by the rule set and the factor categories,
    so it is written as one file.
    """
    path = new_version_path(root)
    ordered = control.select(
        *CONTROL_COLUMNS,
        *[F.col(f"__order.{f}").alias(f"__o_{f}")
          for f in ["part", "seq", "scenario", "year", "subsector", "technology", "variable_rank"]],
    )
    sink.write_annotated_csv(
        ordered,
        path,
        sink.preamble_lines(CONTROL_META, PREAMBLE_LINES),
        header=CONTROL_COLUMNS,
        columns=CONTROL_COLUMNS,
        order_by=[c for c in ordered.columns if c.startswith("__o_")],
        single_file=True,
    )
    return path


def read_control_table(spark: SparkSession, path: str, skip_lines: int = PREAMBLE_LINES) -> DataFrame:
    """Read an annotated control table with its declared types; ``NA`` is null."""
    schema = SCHEMAS["scenario_rules"]
    types = {f.name: f.dataType for f in schema.fields}
    df = sink.read_annotated_csv(spark, path, skip_lines, types, null_value=sink.NA)
    return df.select(*schema.names)


def control_lines(spark: SparkSession, path: str, skip_lines: int = PREAMBLE_LINES) -> DataFrame:
    """Distinct rendered records of a published control table and how often each occurs."""
    lines = sink.annotated_data_records(spark, path, skip_lines)
    return lines.groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("copies"))


def read_latest_assumptions_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest published assumptions table under ``root``."""
    return read_assumptions_table(spark, latest_version(spark, root))


def read_latest_control_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest published control table under ``root``."""
    return read_control_table(spark, latest_version(spark, root))
