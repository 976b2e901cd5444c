"""Data-quality reports and pre-flight checks of the harmonization inputs.

Each report is one or two aggregations over the raw tables or a pipeline
stage.  Counting reports aggregate partially on the map side, so a reason or
key that holds a large share of the rows costs one partial row per task.
Pre-flight checks return the offending keys of a strict step, so a failing
job can be diagnosed without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions import expressions as X
from harmonia.functions import vocab
from harmonia.functions.vocab import DEFAULT_PRESET, VehiclePreset
from harmonia.operators.relational import broadcast_if_small, join_on_keys, strict_mean, union_by_name
from harmonia.operators.reshape import pivot_longer
from harmonia.operators.series import interpolate
from harmonia.session import stage
from harmonia.sources.tables import BASE_KEYS, GRID_YEARS, YEAR_COLUMNS

SERIES_KEYS = ["region", "sector", "mode", "size_class", "technology", "fuel", "variable"]


# ---- simulation runs ----------------------------------------------------------

def repeated_runs(sim: DataFrame) -> DataFrame:
    """Runs exported more than once, with their first and last export times."""
    return (
        sim.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("exported_at").alias("first_export"),
            F.max("exported_at").alias("last_export"),
        )
        .where(F.col("copies") >= 2)
    )


def sim_cell_means(sim: DataFrame) -> DataFrame:
    """Run count and strict means per simulated configuration."""
    keys = ["model_year", "vehicle_class", "powertrain", "progress", "performance"]
    return sim.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"),
        strict_mean("msrp_2023usd", "mean_msrp"),
        strict_mean("fe_mpgge", "mean_fe_mpgge"),
        strict_mean("elec_wh_per_mile", "mean_elec_wh_per_mile"),
    )


def lookup_technology(sim: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every run with its crosswalk technology and sector; unmatched runs keep nulls."""
    xwalk = broadcast_if_small(crosswalk.select("powertrain", "technology", "sector"))
    return join_on_keys(sim.select("run_id", "model_year", "vehicle_class", "powertrain"), xwalk,
                        ["powertrain"], "left")


def sim_row_metrics(sim: DataFrame, crosswalk: DataFrame, price_index: DataFrame,
                    preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Per-run price in 2005 dollars, other cost, size class, technology, fuel and intensity."""
    xwalk = broadcast_if_small(crosswalk.select("powertrain", "technology"))
    factor = X.deflator(price_index, preset.base_year, preset.source_price_year)
    runs = sim.select("run_id", "model_year", "vehicle_class", "powertrain", "msrp_2023usd", "fe_mpgge",
                      "elec_wh_per_mile")
    joined = join_on_keys(runs, xwalk, ["powertrain"], "left").withColumn("fuel", X.classify_fuel("technology"))
    price = F.col("msrp_2023usd") * factor
    return joined.select(
        "run_id",
        "model_year",
        X.size_class("vehicle_class", preset.class_map).alias("size_class"),
        "technology",
        "fuel",
        price.alias("price_2005"),
        X.other_cost(price).alias("other_cost"),
        X.intensity_by_fuel("fuel", "fe_mpgge", "elec_wh_per_mile").alias("intensity"),
    )


def sim_rejects(sim: DataFrame, crosswalk: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Runs counted by the first reason the harmonization leaves them out, or ``selected``."""
    known = broadcast_if_small(crosswalk.select("powertrain").distinct().withColumn("__known", F.lit(True)))
    runs = join_on_keys(sim.select("progress", "performance", "powertrain", "vehicle_class", "msrp_2023usd"),
                        known, ["powertrain"], "left")
    reason = (
        F.when(~X.in_set("progress", preset.progress_cases), F.lit("progress"))
        .when(~X.in_set("performance", [preset.performance]), F.lit("performance"))
        .when(F.col("__known").isNull(), F.lit("powertrain"))
        .when(X.size_class("vehicle_class", preset.class_map).isNull(), F.lit("unmapped_class"))
        .otherwise(F.lit("selected"))
    )
    return runs.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("msrp_2023usd").isNull(), F.lit(1))).alias("n_null_price"),
    )


def class_recode_summary(sim: DataFrame, target: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Raw classes of both sources with their model size class and row counts."""
    sim_counts = sim.groupBy(F.col("vehicle_class").alias("raw_class")).agg(F.count(F.lit(1)).alias("n_rows"))
    target_counts = (
        target.where(F.col("vehicle_weight_category") == F.lit(preset.weight_category))
        .groupBy(F.col("vehicle_class").alias("raw_class"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    both = union_by_name(sim_counts.withColumn("source", F.lit("sim")),
                         target_counts.withColumn("source", F.lit("target")))
    return both.select("source", "raw_class", X.size_class("raw_class", preset.class_map).alias("size_class"),
                       "n_rows")


# ---- target table -------------------------------------------------------------

def target_rejects(target: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Target rows counted by the first reason the normalization leaves them out, or ``selected``."""
    reason = (
        F.when(~X.in_set("vehicle_weight_category", [preset.weight_category]), F.lit("weight_category"))
        .when(~X.in_set("metric", [vocab.PRICE_METRIC, vocab.ECONOMY_METRIC]), F.lit("metric"))
        .when(~X.in_set("vehicle_detail", list(preset.detail_map)), F.lit("detail"))
        .when(X.size_class("vehicle_class", preset.class_map).isNull(), F.lit("unmapped_class"))
        .otherwise(F.lit("selected"))
    )
    return target.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_null_value"),
    )


def detail_technology(detail: str = "vehicle_detail") -> F.Column:
    """Technology of a detail label; any battery-electric label counts as BEV."""
    d = F.col(detail)
    return (
        F.when(X.contains_text(d, "Battery Electric Vehicle"), F.lit("BEV"))
        .when(d == F.lit("Hydrogen Fuel Cell Electric Vehicle"), F.lit("FCEV"))
        .when(d == F.lit("Gasoline Power Split Hybrid Electric Vehicle"), F.lit("Hybrid Liquids"))
        .when(d == F.lit("Gasoline ICE Vehicle (spark ignition with turbo)"), F.lit("Liquids"))
        .when(d == F.lit("Compressed Natural Gas Conventional Vehicle"), F.lit("NG"))
    )


def detail_recode_summary(target: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Distinct detail labels with their technology, whether they are kept, and row counts."""
    counts = target.groupBy("vehicle_detail").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "vehicle_detail",
        detail_technology().alias("technology"),
        X.in_set("vehicle_detail", list(preset.detail_map)).alias("selected"),
        "n_rows",
    )


def deflate_target_prices(target: DataFrame, price_index: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Every target price row restated from target-year dollars in base-year dollars."""
    factor = X.deflator(price_index, preset.base_year, preset.target_price_year)
    return target.where(F.col("metric") == F.lit(vocab.PRICE_METRIC)).select(
        "vehicle_weight_category", "scenario", "year", "vehicle_class", "vehicle_detail", "sample_id",
        (F.col("value") * factor).alias("price_2005"),
    )


def target_scenario_wide(target_norm: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Normalized target values of the three scenarios side by side."""
    names = [preset.baseline_scenario, preset.advanced_scenario, preset.conservative_scenario]
    scen = F.col("scenario")
    kept = target_norm.where(X.in_set("scenario", names))
    return kept.groupBy("year", "size_class", "technology", "variable").agg(
        *[F.max(F.when(scen == F.lit(n), F.col("value"))).alias(a)
          for n, a in zip(names, ["mid", "advanced", "conservative"])]
    )


# ---- series -------------------------------------------------------------------

def series_coverage(grid_series: DataFrame) -> DataFrame:
    """Per series: rows, known years, first and last known year, and whether filling has values.

    Reads the grid-completed, unfilled series, whose rows are those of the
    filled series and whose values are the means before filling.
    """
    known_year = F.when(F.col("value").isNotNull(), F.col("year"))
    return (
        grid_series.groupBy("progress", *SERIES_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_years"),
            F.count("value").alias("n_known"),
            F.min(known_year).alias("first_known"),
            F.max(known_year).alias("last_known"),
        )
        .withColumn("filled", F.col("n_known") >= 2)
    )


def hierarchy_gaps(target_norm: DataFrame, series: DataFrame, size_class_map: DataFrame,
                   preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Size classes whose USA light-duty parent lookup is missing, repeated or null."""
    classes = union_by_name(
        target_norm.select("size_class").distinct().withColumn("source", F.lit("target")),
        series.select("size_class").distinct().withColumn("source", F.lit("sim")),
    )
    parents = (
        size_class_map.where((F.col("ucd_region") == F.lit(preset.region)) & (F.col("mode") == F.lit(preset.mode)))
        .groupBy("size_class")
        .agg(F.count(F.lit(1)).alias("matches"), F.count("rev_size_class").alias("__named"))
    )
    # A null size class matches no map row, so this join is a plain equi-join.
    joined = classes.join(parents, "size_class", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    problem = (
        F.when(matches == 0, F.lit("missing"))
        .when(matches > 1, F.lit("repeated"))
        .when(F.col("__named") == 0, F.lit("null"))
    )
    return joined.select("source", "size_class", matches.alias("matches"), problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


# ---- base assumptions ---------------------------------------------------------

def base_long(base: DataFrame) -> DataFrame:
    """Each base row as 20 (year, value) rows, null cells kept."""
    return pivot_longer(base, BASE_KEYS, YEAR_COLUMNS, "year", "value", names=GRID_YEARS)


def base_key_repeats(base: DataFrame) -> DataFrame:
    """Base keys held by two or more rows, with their count of distinct full rows."""
    distinct_rows = base.groupBy(*base.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        distinct_rows.groupBy(*BASE_KEYS)
        .agg(F.sum("__copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("n_rows") >= 2)
    )


def base_series_fill(base: DataFrame, hold_ends: bool) -> DataFrame:
    """Per base key and model year, the mean of non-null values, gaps filled by interpolation.

    Tied values are averaged in one aggregation over the wide rows; the window
    then reuses that aggregation's hash partitioning by the eight keys.
    """
    means = base.groupBy(*BASE_KEYS).agg(*[F.avg(c).alias(c) for c in YEAR_COLUMNS])
    long = pivot_longer(means, BASE_KEYS, YEAR_COLUMNS, "year", "value", names=GRID_YEARS)
    return interpolate(long, BASE_KEYS, "year", "value", hold_ends=hold_ends)


def base_parent_means(base: DataFrame, size_class_map: DataFrame) -> DataFrame:
    """Base assumptions averaged from size classes up to their parent per region and mode."""
    hierarchy = broadcast_if_small(size_class_map.select("ucd_region", "mode", "size_class", "rev_mode",
                                                         "rev_size_class"))
    joined = base.join(hierarchy, ["ucd_region", "mode", "size_class"], "inner")
    keys = ["ucd_region", "ucd_sector", "rev_mode", "rev_size_class", "ucd_technology", "ucd_fuel", "variable",
            "unit"]
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), *[strict_mean(c, c) for c in YEAR_COLUMNS]
    )


# ---- control table ------------------------------------------------------------

def factor_ranges(target_factors: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Count, null count and range of the published factors per scenario and variable."""
    future = target_factors.where(F.col("year") != F.lit(preset.anchor_year))
    cells = F.array(
        F.struct(F.lit(preset.advanced_label).alias("scenario"), F.col("factor_advanced").alias("factor")),
        F.struct(F.lit(preset.conservative_label).alias("scenario"), F.col("factor_conservative").alias("factor")),
    )
    stacked = future.select("variable", F.inline(cells))
    return stacked.groupBy("scenario", "variable").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("factor").isNull(), F.lit(1))).alias("n_null"),
        F.min("factor").alias("min_factor"),
        F.max("factor").alias("max_factor"),
    )


def control_rule_conflicts(control: DataFrame) -> DataFrame:
    """Control entries defined more than once, with their number of distinct factors."""
    keys = ["scenario", "supplysector", "subsector", "technology", "variable", "value"]
    return (
        control.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("adj_factor").alias("n_factors"))
        .where(F.col("n_rows") >= 2)
    )


def late_exports(sim: DataFrame, lag_days: int = 20) -> DataFrame:
    """Per study: runs, first export, runs exported more than ``lag_days`` after it, and the largest delay.

    Sizes the late data the streaming series job has to absorb.  The first
    export per study comes from a partial aggregation and is broadcast back
    after a size check, so a study holding most of the runs never lands in a
    single task.
    """
    firsts = stage(sim.groupBy("study").agg(F.min("exported_at").alias("first_export")), "first_exports")
    firsts = broadcast_if_small(firsts)
    runs = sim.select("study", "exported_at").join(firsts, "study")
    late = F.col("exported_at") > F.col("first_export") + F.expr(f"INTERVAL {int(lag_days)} DAYS")
    delay_days = (F.unix_micros("exported_at") - F.unix_micros("first_export")) / F.lit(86_400_000_000.0)
    return runs.groupBy("study").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("first_export").alias("first_export"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )
