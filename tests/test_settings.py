"""Checks that must stop a job, and runs with a caller's own preset."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from harmonia import jobs
from harmonia.functions.vocab import VehiclePreset
from harmonia.operators.relational import upsert
from harmonia.sources.tables import SCHEMAS, load_table


@pytest.fixture(scope="module")
def parentless_dir(spark, small_dir, tmp_path_factory):
    """The small tables, but Compact cars, whose parent is missing, occur in the anchor year only."""
    folder = str(tmp_path_factory.mktemp("parentless"))
    for name in SCHEMAS:
        table = load_table(spark, small_dir, name)
        if name == "target_vehicles":
            table = table.where("vehicle_class <> 'Compact' or year = 2023")
        if name == "size_class_map":
            table = table.where("size_class <> 'Compact Car'")
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job", ["scenario_factors", "control_table", "write_annotated_rules", "factor_ranges", "control_rule_conflicts"]
)
def test_a_missing_parent_in_the_anchor_year_stops(spark, parentless_dir, job):
    with pytest.raises(PySparkException, match="size-class parent"):
        getattr(jobs, job)(spark, parentless_dir).collect()


def test_upsert_refuses_columns_that_the_base_lacks(spark):
    base = spark.createDataFrame([(1, 2.0)], "k int, y2005 double")
    with pytest.raises(ValueError, match="y2006"):
        upsert(base, base.withColumn("y2006", F.lit(1.0)), ["k"])


def test_series_on_another_grid_and_anchor(spark, small_dir):
    preset = VehiclePreset(grid=(2020, 2024, 2028), anchor_year=2025)
    years = {r.year for r in jobs.build_series(spark, small_dir, preset).select("year").distinct().collect()}
    assert {2020, 2024, 2028} <= years and 2005 not in years
    ratios = jobs.anchor_ratios(spark, small_dir, preset)
    assert ratios.count() > 0
    default = {tuple(r) for r in jobs.anchor_ratios(spark, small_dir).collect()}
    assert {tuple(r) for r in ratios.collect()} != default


def test_target_years_are_filled_between_known_ones(spark):
    from harmonia.plans import harmonize

    preset = VehiclePreset(grid=(2024, 2026, 2027, 2029, 2032, 2040), anchor_year=2025, fill_target_years=True)
    key = ("Low", "USA", "Passenger", "LDV_4W", "Large Car", "BEV", "Electricity", "intensity")
    series = spark.createDataFrame([(*key, 2024, 1.0)], ["progress", *harmonize.SERIES_KEYS, "year", "value"])
    target = [("Mid", y, "Large Car", "BEV", "intensity", v) for y, v in [(2025, 10.0), (2028, 40.0), (2030, None), (2032, 0.0), (2035, None)]]
    # Another scenario, and a class that was never simulated.
    target += [("Advanced", 2026, "Large Car", "BEV", "intensity", 7.0), ("Mid", 2026, "Compact Car", "BEV", "intensity", 7.0)]
    target = spark.createDataFrame(target, "scenario string, year int, size_class string, technology string, variable string, value double")
    found = harmonize.filled_target_years(series, target, preset)
    assert sorted((r.year, r.value) for r in found.collect()) == [(2026, 20.0), (2027, 30.0), (2029, 30.0), (2032, 0.0)]
