"""Hand-worked cases for the operators and expressions, including failure paths."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions import expressions as X
from harmonia.functions.vocab import VehiclePreset
from harmonia.operators.relational import clone_category, strict_lookup, strict_mean, upsert
from harmonia.operators.reshape import complete_grid, pivot_longer, pivot_wider
from harmonia.operators.series import average_ties, fill_grid, interpolate
from harmonia.plans import harmonize, scenarios

SERIES_SCHEMA = "k string, year int, value double"


def as_map(rows, key="year", value="value"):
    return {r[key]: (None if r[value] is None else round(r[value], 6)) for r in rows}


def published_index(spark):
    """Three index values of the published GDP deflator series (2009 = 100)."""
    return spark.createDataFrame([(2005, 91.988), (2022, 133.636), (2023, 138.444)], "year int, index_value double")


def test_deflator_years(spark):
    index = published_index(spark)
    df = spark.range(1).select(
        X.deflator(index, 2005, 2023).alias("a"), X.deflator(index, 2005, 2022).alias("b"),
        X.deflator(index, 2005, 2024).alias("c"),
    ).first()
    assert round(df["a"], 6) == 0.664442
    assert round(df["b"], 6) == 0.688347
    assert df["c"] is None


def test_deflate_by_year_joins(spark):
    index = published_index(spark)
    df = spark.createDataFrame([(100.0, 2023), (100.0, 2024)], "amount double, y int")
    out = X.deflate_by_year(df, "amount", F.lit(2005), "y", index, "real").orderBy("y").collect()
    assert round(out[0]["real"], 4) == 66.4442
    assert out[1]["real"] is None


def test_unit_conversions(spark):
    row = spark.range(1).select(
        X.economy_to_intensity(F.lit(30.0)).alias("e"), X.electric_intensity(F.lit(300.0)).alias("w"),
        X.economy_to_intensity(F.lit(0.0)).alias("zero"),
    ).first()
    assert round(row["e"], 6) == 2.512417
    assert round(row["w"], 6) == 0.671083
    assert row["zero"] is None


def test_averaging_order(spark):
    df = spark.createDataFrame([(20.0,), (40.0,)], "mpg double")
    row = df.agg(
        F.avg(X.economy_to_intensity("mpg")).alias("invert_then_mean"),
        X.economy_to_intensity(F.avg("mpg")).alias("mean_then_invert"),
    ).first()
    assert round(row["invert_then_mean"], 6) == 2.826469
    assert round(row["mean_then_invert"], 6) == 2.512417


def test_strict_mean_propagates_null(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", None), ("g", 3.0), ("h", 2.0)], "k string, v double")
    out = {r["k"]: r["m"] for r in df.groupBy("k").agg(strict_mean("v", "m")).collect()}
    assert out == {"g": None, "h": 2.0}


def test_round_half_even(spark):
    row = spark.range(1).select(X.ratio(F.lit(1.0), F.lit(16.0), 3).alias("r"),
                                X.ratio(F.lit(1.0), F.lit(0.0), 3).alias("z")).first()
    assert row["r"] == 0.062
    assert row["z"] is None


def hold_case(spark):
    return spark.createDataFrame([("s", 2015, 10.0), ("s", 2023, 18.0), ("s", 2030, 32.0)], SERIES_SCHEMA)


GRID = list(range(2010, 2036, 5))


def test_fill_grid_holds_ends(spark):
    out = as_map(fill_grid(hold_case(spark), ["k"], "year", "value", GRID).collect())
    assert out == {2010: 10.0, 2015: 10.0, 2020: 15.0, 2023: 18.0, 2025: 22.0, 2030: 32.0, 2035: 32.0}


def test_fill_grid_inner_only(spark):
    out = as_map(fill_grid(hold_case(spark), ["k"], "year", "value", GRID, hold_ends=False).collect())
    assert out == {2010: None, 2015: 10.0, 2020: 15.0, 2023: 18.0, 2025: 22.0, 2030: 32.0, 2035: None}


def test_lone_point_nulls_series(spark):
    df = spark.createDataFrame([("s", 2023, 5.0)], SERIES_SCHEMA)
    out = as_map(fill_grid(df, ["k"], "year", "value", GRID).collect())
    assert set(out) == {*GRID, 2023}
    assert all(v is None for v in out.values())


def test_tied_times_averaged(spark):
    df = spark.createDataFrame([("s", 2010, 8.0), ("s", 2010, 12.0), ("s", 2015, None), ("s", 2020, 20.0)],
                               SERIES_SCHEMA)
    out = as_map(interpolate(average_ties(df, ["k"], "year", "value"), ["k"], "year", "value").collect())
    assert out == {2010: 10.0, 2015: 15.0, 2020: 20.0}


def test_null_keys_form_one_series(spark):
    df = spark.createDataFrame([(None, 2010, 1.0), (None, 2020, 3.0), ("x", 2010, 5.0)], SERIES_SCHEMA)
    out = fill_grid(df, ["k"], "year", "value", [2010, 2015, 2020]).collect()
    nulls = as_map([r for r in out if r["k"] is None])
    assert nulls == {2010: 1.0, 2015: 2.0, 2020: 3.0}
    assert all(r["value"] is None for r in out if r["k"] == "x")


def test_complete_grid_keeps_off_grid_years(spark):
    out = complete_grid(hold_case(spark), ["k"], "year", GRID, flag="observed").collect()
    years = {r["year"]: r["observed"] for r in out}
    assert years == {2010: False, 2015: True, 2020: False, 2023: True, 2025: False, 2030: True, 2035: False}


def test_interpolation_stays_between_neighbours(spark):
    rows = [("s", y, float(v)) for y, v in [(2005, 3), (2020, 9), (2040, -1), (2060, 4)]]
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    out = as_map(fill_grid(df, ["k"], "year", "value", list(range(2005, 2061, 5))).collect())
    known = dict((y, v) for _, y, v in rows)
    for year, value in out.items():
        if year in known:
            assert value == known[year]
        else:
            lo = max(y for y in known if y < year)
            hi = min(y for y in known if y > year)
            assert min(known[lo], known[hi]) <= value <= max(known[lo], known[hi])


def test_splice_scales_history_to_anchor(spark):
    preset = VehiclePreset(grid=tuple(GRID))
    series = fill_grid(hold_case(spark), ["k"], "year", "value", GRID).select(
        F.lit("Low").alias("progress"), F.lit("USA").alias("region"), F.lit("Passenger").alias("sector"),
        F.lit("LDV_4W").alias("mode"), F.lit("Compact Car").alias("size_class"), F.lit("BEV").alias("technology"),
        F.lit("Electricity").alias("fuel"), F.lit("Capital costs (purchase)").alias("variable"), "year", "value",
    )
    target = spark.createDataFrame(
        [("Mid", y, "Compact Car", "BEV", "Capital costs (purchase)", v) for y, v in [(2023, 27.0), (2025, 30.0), (2030, 40.0)]],
        "scenario string, year int, size_class string, technology string, variable string, value double",
    )
    paired = harmonize.pair_sources(series, target, preset)
    ratios = harmonize.anchor_ratios(paired, preset).collect()
    assert [round(r["ratio"], 6) for r in ratios] == [1.5]
    spliced = harmonize.splice_series(series, paired, harmonize.anchor_ratios(paired, preset), preset)
    assert as_map(spliced.collect()) == {2010: 15.0, 2015: 15.0, 2020: 22.5, 2025: 30.0, 2030: 40.0}


def test_splice_fails_without_anchor_ratio(spark):
    preset = VehiclePreset(grid=tuple(GRID))
    series = spark.createDataFrame(
        [("Low", "USA", "Passenger", "LDV_4W", "Compact Car", "NG", "Natural Gas", "intensity", 2015, 1.0)],
        "progress string, region string, sector string, mode string, size_class string, technology string, "
        "fuel string, variable string, year int, value double",
    )
    empty_pairs = series.drop("progress").withColumnRenamed("value", "sim_value").withColumn(
        "target_value", F.lit(None).cast("double")).limit(0)
    ratios = harmonize.anchor_ratios(empty_pairs, preset)
    with pytest.raises(PySparkException, match="anchor ratio"):
        harmonize.splice_series(series, empty_pairs, ratios, preset).collect()


def test_scenario_factors_are_ratios_of_means(spark):
    rows = [("Mid", 100.0), ("Mid", 300.0), ("Advanced", 90.0), ("Advanced", 240.0),
            ("Conservative", 110.0), ("Conservative", 306.0)]
    target = spark.createDataFrame(
        [(s, 2030, "Compact Car" if i % 2 == 0 else "Midsize Car", "BEV", "Capital costs (purchase)", v)
         for i, (s, v) in enumerate(rows)],
        "scenario string, year int, size_class string, technology string, variable string, value double",
    )
    hierarchy = spark.createDataFrame(
        [("USA", "LDV_4W", "Compact Car", "LDV_4W", "Car"), ("USA", "LDV_4W", "Midsize Car", "LDV_4W", "Car")],
        "ucd_region string, mode string, size_class string, rev_mode string, rev_size_class string",
    )
    row = scenarios.scenario_factors(target, hierarchy).first()
    assert (row["subsector"], row["variable"]) == ("Car", "input.cost")
    assert row["factor_advanced"] == 0.825
    assert row["factor_conservative"] == 1.04


def test_scenario_factors_fail_on_missing_parent(spark):
    target = spark.createDataFrame(
        [("Mid", 2030, "Minivan", "BEV", "intensity", 1.0)],
        "scenario string, year int, size_class string, technology string, variable string, value double",
    )
    hierarchy = spark.createDataFrame([("USA", "LDV_4W", "Compact Car", "LDV_4W", "Car")],
                                      "ucd_region string, mode string, size_class string, rev_mode string, rev_size_class string")
    with pytest.raises(PySparkException, match="size-class parent"):
        scenarios.scenario_factors(target, hierarchy).collect()


def test_upsert_replaces_whole_rows(spark):
    base = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 4.0)], "k string, x double, y double")
    update = spark.createDataFrame([("a", 9.0), ("c", 7.0)], "k string, x double")
    out = {r["k"]: (r["x"], r["y"]) for r in upsert(base, update, ["k"]).collect()}
    assert out == {"a": (9.0, None), "b": (3.0, 4.0), "c": (7.0, None)}
    again = upsert(upsert(base, update, ["k"]), update, ["k"]).collect()
    assert {r["k"]: (r["x"], r["y"]) for r in again} == out


def test_upsert_null_keys_match(spark):
    base = spark.createDataFrame([(None, 1.0), (None, 1.5), ("b", 3.0)], "k string, x double")
    update = spark.createDataFrame([(None, 9.0)], "k string, x double")
    assert sorted(r["x"] for r in upsert(base, update, ["k"]).collect()) == [3.0, 9.0]


LOOKUP_SCHEMA = "k string, p string"


@pytest.mark.parametrize(
    "right_rows, should_fail",
    [
        ([("b", "x")], True),  # missing key
        ([("a", None)], True),  # null payload
        ([("a", "x"), ("a", "y")], True),  # matched duplicate
        ([("a", "x"), ("z", "y"), ("z", "w")], False),  # unmatched duplicate
    ],
)
def test_strict_lookup_cases(spark, right_rows, should_fail):
    left = spark.createDataFrame([("a",)], "k string")
    right = spark.createDataFrame(right_rows, LOOKUP_SCHEMA)
    result = strict_lookup(left, right, ["k"], ["p"])
    if should_fail:
        with pytest.raises(PySparkException):
            result.collect()
    else:
        assert [tuple(r) for r in result.collect()] == [("a", "x")]


def test_pivot_wider_and_back(spark):
    df = spark.createDataFrame([("a", 2005, 1.0), ("a", 2010, None), ("b", 2010, 3.0)], SERIES_SCHEMA)
    wide = pivot_wider(df, ["k"], "year", "value", [2005, 2010], ["y2005", "y2010"])
    out = {r["k"]: (r["y2005"], r["y2010"]) for r in wide.collect()}
    assert out == {"a": (1.0, None), "b": (None, 3.0)}
    long = pivot_longer(wide, ["k"], ["y2005", "y2010"], "year", "value", names=[2005, 2010])
    back = {(r["k"], r["year"]): r["value"] for r in long.collect()}
    assert back == {("a", 2005): 1.0, ("a", 2010): None, ("b", 2005): None, ("b", 2010): 3.0}


def test_pivot_wider_rejects_duplicates(spark):
    df = spark.createDataFrame([("a", 2005, 1.0), ("a", 2005, 2.0)], SERIES_SCHEMA)
    with pytest.raises(PySparkException, match="duplicate"):
        pivot_wider(df, ["k"], "year", "value", [2005]).collect()


def test_clone_category(spark):
    df = spark.createDataFrame([("Large Car", 1), ("Compact Car", 2), (None, 3)], "c string, v int")
    out = sorted((r["c"] or "", r["v"]) for r in clone_category(df, "c", "Large Car", "Light Truck and SUV").collect())
    assert out == [("", 3), ("Compact Car", 2), ("Large Car", 1), ("Light Truck and SUV", 1)]


def test_recode_and_fuel_nulls(spark):
    df = spark.createDataFrame([("Compact",), (" Compact",), ("midsize",), (None,), ("Pickup",)], "c string")
    out = [r["s"] for r in df.select(X.size_class("c").alias("s")).collect()]
    assert out == ["Compact Car", None, None, None, "Large Car"]
    techs = spark.createDataFrame([("BEV",), ("FCEV",), ("Hybrid Liquids",), ("NG",), (None,)], "t string")
    fuels = [r["f"] for r in techs.select(X.classify_fuel("t").alias("f")).collect()]
    assert fuels == ["Electricity", "Hydrogen", "Liquids", "Natural Gas", None]


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"s{i % 7}", 2005 + 5 * (i % 9), float(i)) for i in range(200)]
    df = average_ties(spark.createDataFrame(rows, SERIES_SCHEMA), ["k"], "year", "value")
    a = sorted(tuple(r) for r in fill_grid(df, ["k"], "year", "value", GRID).collect())
    b = sorted(tuple(r) for r in fill_grid(df.repartition(13), ["k"], "year", "value", GRID).collect())
    assert a == b


def test_types_of_series_output(spark):
    out = fill_grid(hold_case(spark), ["k"], "year", "value", GRID)
    assert out.schema["year"].dataType == T.IntegerType()
    assert out.schema["value"].dataType == T.DoubleType()


def test_pattern_and_number_filters(spark):
    from harmonia.functions.expressions import is_number, matches_pattern

    df = spark.createDataFrame([("EREVPHEV20", 1.0), ("BEV200", float("nan")), (None, None)], "p string, v double")
    out = df.select(matches_pattern("p", "EREVPHEV").alias("m"), is_number("v").alias("n")).collect()
    assert [(r["m"], r["n"]) for r in out] == [(True, True), (False, False), (False, False)]


def test_recode_rules_first_match_wins(spark):
    from harmonia.functions.expressions import recode_rules

    rules = [("regex", "^BEV", "BEV"), ("exact", "FCEV", "FCEV"), ("regex", "HEV", "Hybrid Liquids")]
    df = spark.createDataFrame([("BEV300",), ("FCEV",), ("SplitHEV",), ("CNG",), (None,)], "p string")
    assert [r["t"] for r in df.select(recode_rules("p", rules).alias("t")).collect()] == [
        "BEV", "FCEV", "Hybrid Liquids", None, None]


def test_left_join_suffixes_and_duplicates(spark):
    from harmonia.operators.relational import left_join

    left = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    right = spark.createDataFrame([("a", 10), ("a", 11)], "k string, v int")
    out = sorted(tuple(r) for r in left_join(left, right, ["k"]).collect())
    assert out == [("a", 1, 10), ("a", 1, 11), ("b", 2, None)]
    assert left_join(left, right, ["k"]).columns == ["k", "v.x", "v.y"]


def test_aggregate_to_parent(spark):
    from harmonia.operators.relational import aggregate_to_parent

    df = spark.createDataFrame([("Compact Car", 1.0), ("Midsize Car", 3.0), ("Large Car", 5.0)], "size_class string, v double")
    hier = spark.createDataFrame([("Compact Car", "Car"), ("Midsize Car", "Car"), ("Large Car", "Large Car and Truck")],
                                 "size_class string, parent string")
    out = {r["parent"]: r["v"] for r in aggregate_to_parent(df, hier, ["size_class"], "parent", [], ["v"]).collect()}
    assert out == {"Car": 2.0, "Large Car and Truck": 5.0}


def test_year_text_round_trip(spark):
    from harmonia.functions.expressions import year_from_text, year_text

    df = spark.createDataFrame([(2025,), (None,)], "y int")
    texts = df.select(year_text("y").alias("t"))
    assert [r["t"] for r in texts.collect()] == ["2025", None]
    words = spark.createDataFrame([("2025",), ("linear",)], "t string")
    assert [r["y"] for r in words.select(year_from_text("t").alias("y")).collect()] == [2025, None]


def test_group_mean_null_modes(spark):
    from harmonia.operators.relational import group_mean

    df = spark.createDataFrame([("g", 1.0), ("g", None), ("g", 3.0)], "k string, v double")
    assert group_mean(df, ["k"], ["v"]).first()["v"] is None
    assert group_mean(df, ["k"], ["v"], skip_nulls=True).first()["v"] == 2.0


def test_override_value_keeps_null(spark):
    df = spark.createDataFrame([("SplitHEV",), ("BEV200",), (None,)], "p string")
    cond = F.col("p") == F.lit("SplitHEV")
    out = [r["t"] for r in df.select(X.override_value(cond, F.lit("Hybrid Liquids"), F.col("p")).alias("t")).collect()]
    assert out == ["Hybrid Liquids", "BEV200", None]


def factor_rows(spark):
    return spark.createDataFrame(
        [(2023, "trn_pass_road_LDV_4W", "Car", "BEV", "input.cost", 0.9, 1.1),
         (2030, "trn_pass_road_LDV_4W", "Car", "BEV", "coefficient", 1.0, None),
         (2025, "trn_pass_road_LDV_4W", "Car", "BEV", "input.cost", 0.95, 1.05),
         (2025, "trn_pass_road_LDV_4W", "Car", "BEV", "coefficient", 0.97, 1.02)],
        "year int, supplysector string, subsector string, technology string, variable string, "
        "factor_advanced double, factor_conservative double",
    )


def test_control_table_appends_without_merging(spark):
    rules = spark.createDataFrame(
        [("HiTech", "trn_pass_road_LDV_4W", "Car", "BEV", "input.cost", "2025", 0.5, None)],
        "scenario string, supplysector string, subsector string, technology string, variable string, "
        "value string, adj_factor double, rule_number int",
    )
    out = scenarios.control_table(factor_rows(spark), rules).drop("__order").collect()
    assert len(out) == 1 + 2 * 3
    same = [r for r in out if (r["scenario"], r["variable"], r["value"]) == ("HiTech", "input.cost", "2025")]
    assert sorted(r["adj_factor"] for r in same) == [0.5, 0.95]
    assert all(r["value"] != "2023" for r in out)


def test_published_control_table_order(spark, scratch):
    from harmonia.plans import publish

    rules = spark.createDataFrame(
        [("MidTech", "x", "Car", "NG", "share.weight", "0.5", None, None),
         ("AAA", "x", "Car", "NG", "share.weight", "0.7", None, 4)],
        "scenario string, supplysector string, subsector string, technology string, variable string, "
        "value string, adj_factor double, rule_number int",
    )
    path = publish.publish_control_table(scenarios.control_table(factor_rows(spark), rules), scratch())
    files = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    with open(os.path.join(path, files[0])) as fh:
        lines = [line.rstrip("\n") for line in fh][8:]
    assert lines == [
        "MidTech,x,Car,NG,share.weight,0.5,NA,NA",
        "AAA,x,Car,NG,share.weight,0.7,NA,4",
        "HiTech,trn_pass_road_LDV_4W,Car,BEV,input.cost,2025,0.95,NA",
        "HiTech,trn_pass_road_LDV_4W,Car,BEV,coefficient,2025,0.97,NA",
        "HiTech,trn_pass_road_LDV_4W,Car,BEV,coefficient,2030,1,NA",
        "IRA,trn_pass_road_LDV_4W,Car,BEV,input.cost,2025,1.05,NA",
        "IRA,trn_pass_road_LDV_4W,Car,BEV,coefficient,2025,1.02,NA",
        "IRA,trn_pass_road_LDV_4W,Car,BEV,coefficient,2030,NA,NA",
    ]
