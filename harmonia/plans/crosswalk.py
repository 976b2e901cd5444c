"""Crosswalks from simulation powertrains to model technologies.

A detail map names each simulation powertrain's technology code; a
technology map names each code's model technology per class and fuel.  The
crosswalk is the chain of the two.  Both maps are small fixed-size dimension
tables, so the crosswalk is a small table that later plans broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.expressions import contains_text, in_set, override_value
from harmonia.functions.vocab import PASSENGER_CODE_CLASSES
from harmonia.operators.relational import join_on_keys, semi_join_keys

NOT_SELECTED = "not_selected"
# The detail map's spelling of a truck powertrain and the simulation's spelling.
DETAIL_SPELLING_FIXES = {"Conv CI": "Conventional CI"}
# Plug-in hybrids have no model technology; split hybrids are hybrid liquids.
DROPPED_POWERTRAIN_PATTERN = "EREVPHEV"
HYBRID_POWERTRAIN = "SplitHEV"
HYBRID_TECHNOLOGY = "Hybrid Liquids"

CROSSWALK_COLUMNS = ["vehicle_class", "powertrain", "tech_code", "technology", "sector"]


def selected_details(detail_map: DataFrame, vehicle_class: str) -> DataFrame:
    """Detail rows of one vehicle class that name a technology code, with powertrain spelling fixed."""
    vd = F.col("vehicle_detail")
    powertrain = vd
    for wrong, right in DETAIL_SPELLING_FIXES.items():
        powertrain = override_value(vd == F.lit(wrong), F.lit(right), powertrain)
    return detail_map.where(
        (F.col("vehicle_class") == F.lit(vehicle_class)) & (F.col("tech_code") != F.lit(NOT_SELECTED))
    ).select("vehicle_class", powertrain.alias("powertrain"), "tech_code")


def passenger_pairs(passenger_tech_map: DataFrame) -> DataFrame:
    """Distinct (tech_code, technology) pairs of the passenger classes the simulation covers."""
    return (
        passenger_tech_map.where(in_set("code_class", PASSENGER_CODE_CLASSES))
        .select("tech_code", "technology")
        .distinct()
    )


def freight_pairs(freight_tech_map: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct freight pairs with range-suffixed battery codes collapsed to ``BEV``."""
    code = F.col("tech_code")
    rewritten = freight_tech_map.select(
        F.when(contains_text(code, "BEV"), F.lit("BEV")).otherwise(code).alias("tech_code"), "technology"
    )
    return semi_join_keys(rewritten, details, ["tech_code"]).distinct()


def raw_crosswalk(details: DataFrame, pairs: DataFrame, sector: str) -> DataFrame:
    """Detail rows left-joined to code pairs, before the cleaning rules."""
    return join_on_keys(details, pairs, ["tech_code"], "left").withColumn("sector", F.lit(sector))


def clean_crosswalk(raw: DataFrame) -> DataFrame:
    """Drop plug-in hybrids and force split hybrids to hybrid liquids."""
    pt = F.col("powertrain")
    return (
        raw.where(~contains_text(pt, DROPPED_POWERTRAIN_PATTERN))
        .withColumn(
            "technology",
            F.when(pt == F.lit(HYBRID_POWERTRAIN), F.lit(HYBRID_TECHNOLOGY)).otherwise(F.col("technology")),
        )
        .select(*CROSSWALK_COLUMNS)
    )


def build_crosswalk(detail_map: DataFrame, passenger_tech_map: DataFrame) -> DataFrame:
    """Passenger light-duty crosswalk: powertrain to model technology."""
    raw = raw_crosswalk(selected_details(detail_map, "LDV"), passenger_pairs(passenger_tech_map), "Passenger")
    return clean_crosswalk(raw)


def freight_crosswalk(detail_map: DataFrame, freight_tech_map: DataFrame) -> DataFrame:
    """Truck crosswalk through the freight technology map."""
    details = selected_details(detail_map, "MHDV")
    raw = raw_crosswalk(details, freight_pairs(freight_tech_map, details), "Freight")
    return clean_crosswalk(raw)


def crosswalk_ambiguity(detail_map: DataFrame, passenger_tech_map: DataFrame) -> DataFrame:
    """Powertrains with several or no technologies before the cleaning rules apply."""
    raw = raw_crosswalk(selected_details(detail_map, "LDV"), passenger_pairs(passenger_tech_map), "Passenger")
    return (
        raw.groupBy("powertrain")
        .agg(
            F.countDistinct("technology").alias("n_technologies"),
            F.array_sort(F.collect_set("technology")).alias("technologies"),
            F.max(F.col("technology").isNull().cast("int")).alias("__has_null"),
        )
        .where((F.col("n_technologies") >= 2) | (F.col("__has_null") == 1))
        .select("powertrain", "n_technologies", "technologies")
    )
