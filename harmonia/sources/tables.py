"""Declared schemas of the harmonization inputs and a loader for them.

Every table is read with an explicit schema, so a changed upstream type fails
at the scan instead of surfacing as wrong numbers later.  Parquet scans prune
columns and push filters down on their own; the loader only names the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Model years of the wide assumptions layout: 2005, 2010, ... 2100.
GRID_YEARS = list(range(2005, 2101, 5))
YEAR_COLUMNS = [f"y{year}" for year in GRID_YEARS]

BASE_KEYS = ["ucd_region", "ucd_sector", "mode", "size_class", "ucd_technology", "ucd_fuel", "variable", "unit"]

SCHEMAS: dict[str, T.StructType] = {
    "sim_vehicles": _schema(
        ("run_id", L),
        ("study", S),
        ("vehicle_name", S),
        ("model_year", I),
        ("vehicle_class", S),
        ("powertrain", S),
        ("progress", S),
        ("performance", S),
        ("curb_weight_kg", D),
        ("msrp_2023usd", D),
        ("fe_mpgge", D),
        ("elec_wh_per_mile", D),
        ("component_sizing", S),
        ("notes", S),
        ("exported_at", T.TimestampType()),
    ),
    "sim_trucks": _schema(
        ("run_id", L),
        ("model_year", I),
        ("vehicle_class", S),
        ("gross_weight_t", D),
        ("powertrain", S),
        ("progress", S),
        ("performance", S),
        ("msrp_2023usd", D),
        ("fe_mpgge", D),
        ("elec_wh_per_mile", D),
        ("exported_at", T.TimestampType()),
    ),
    "target_vehicles": _schema(
        ("vehicle_weight_category", S),
        ("scenario", S),
        ("year", I),
        ("vehicle_class", S),
        ("vehicle_detail", S),
        ("metric", S),
        ("value", D),
        ("sample_id", L),
    ),
    "base_assumptions": _schema(*[(k, S) for k in BASE_KEYS], *[(c, D) for c in YEAR_COLUMNS]),
    "scenario_rules": _schema(
        ("scenario", S),
        ("supplysector", S),
        ("subsector", S),
        ("technology", S),
        ("variable", S),
        ("value", S),
        ("adj_factor", D),
        ("rule_number", I),
    ),
    "detail_map": _schema(
        ("vehicle_class", S),
        ("vehicle_detail", S),
        ("vehicle_detail_display", S),
        ("tech_code", S),
        ("notes", S),
    ),
    "passenger_tech_map": _schema(
        ("code_mode", S),
        ("tech_code", S),
        ("code_class", S),
        ("code_fuel", S),
        ("sector", S),
        ("mode", S),
        ("size_class", S),
        ("technology", S),
        ("fuel", S),
    ),
    "freight_tech_map": _schema(
        ("code_mode", S),
        ("tech_code", S),
        ("code_fuel", S),
        ("sector", S),
        ("mode", S),
        ("size_class", S),
        ("technology", S),
        ("fuel", S),
    ),
    "size_class_map": _schema(
        ("ucd_region", S),
        ("mode", S),
        ("size_class", S),
        ("rev_mode", S),
        ("rev_size_class", S),
    ),
    "price_index": _schema(("year", I), ("index_value", D)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.data_dir, name)
        return self._cache[name]
