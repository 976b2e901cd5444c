"""Yearly series of simulated trucks, built like those of light-duty vehicles.

Trucks have no published classes: their gross weight gives the size class, and
their powertrains go through the freight crosswalk.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions import expressions as X
from harmonia.functions.vocab import DEFAULT_PRESET, VehiclePreset
from harmonia.operators.relational import broadcast_if_small, join_on_keys
from harmonia.plans.harmonize import build_series

TRUCK_MODE = "Truck"


def weight_class(gross_weight_t: Column) -> Column:
    """Truck size class by gross weight in tonnes; null without a weight."""
    return (
        F.when(gross_weight_t <= 3.5, "Truck (0-3.5t)")
        .when(gross_weight_t <= 16, "Truck (3.5-16t)")
        .when(gross_weight_t > 16, "Truck (>16t)")
    )


def select_truck_runs(
    trucks: DataFrame, crosswalk: DataFrame, price_index: DataFrame, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Selected truck runs in base-year dollars with technology, sector and size class."""
    runs = trucks.where(
        F.col("progress").isin(list(preset.progress_cases)) & (F.col("performance") == F.lit(preset.performance))
    )
    xwalk = broadcast_if_small(crosswalk.select("powertrain", "technology", "sector"))
    factor = X.deflator(price_index, preset.base_year, preset.source_price_year)
    return join_on_keys(runs, xwalk, ["powertrain"], "inner").select(
        "progress",
        "model_year",
        weight_class(F.col("gross_weight_t")).alias("size_class"),
        "technology",
        "sector",
        (F.col("msrp_2023usd") * factor).alias("price"),
        "fe_mpgge",
        "elec_wh_per_mile",
    )


def freight_series(
    trucks: DataFrame, crosswalk: DataFrame, price_index: DataFrame, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Dense yearly cost and intensity series of trucks on the grid."""
    return build_series(select_truck_runs(trucks, crosswalk, price_index, preset), replace(preset, mode=TRUCK_MODE))
