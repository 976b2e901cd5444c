"""Pipeline 2: scenario adjustment factors and the scenario control table.

Factors are ratios of means, never means of ratios: values are first averaged
per parent subsector (after a strict hierarchy lookup), then divided.  Each
scenario's mean comes out of one conditional aggregation, so pivoting the
scenarios side by side costs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.functions import expressions as X
from harmonia.functions import vocab
from harmonia.functions.vocab import DEFAULT_PRESET, VehiclePreset
from harmonia.operators.relational import (
    fail_when,
    join_on_keys,
    key_text,
    strict_lookup,
    strict_mean,
    strict_mean_where,
    union_by_name,
)

CONTROL_COLUMNS = ["scenario", "supplysector", "subsector", "technology", "variable", "value", "adj_factor",
                   "rule_number"]
SERIES_KEYS = ["region", "sector", "mode", "size_class", "technology", "fuel", "variable"]


def usa_hierarchy(size_class_map: DataFrame, preset: VehiclePreset = DEFAULT_PRESET, mode: str | None = None) -> DataFrame:
    """Size-class to parent rows of the preset region (and optionally one mode)."""
    cond = F.col("ucd_region") == F.lit(preset.region)
    if mode is not None:
        cond = cond & (F.col("mode") == F.lit(mode))
    return size_class_map.where(cond)


def scenario_factors(
    target_norm: DataFrame, size_class_map: DataFrame, preset: VehiclePreset = DEFAULT_PRESET, by: Sequence[str] = ()
) -> DataFrame:
    """Advanced / Mid and Conservative / Mid per year, subsector, technology and variable.

    Fails when a size class lacks exactly one parent with a non-null name.  ``by`` names
    columns of ``target_norm`` whose every value gets factors of its own.
    """
    hierarchy = usa_hierarchy(size_class_map, preset, preset.mode).select("size_class", "rev_size_class")
    looked = strict_lookup(target_norm, hierarchy, ["size_class"], ["rev_size_class"], what="size-class parent")
    scen = F.col("scenario")
    means = looked.groupBy(
        *by, "year", F.col("rev_size_class").alias("subsector"), "technology", "variable"
    ).agg(
        strict_mean_where(scen == F.lit(preset.baseline_scenario), "value", "mid"),
        strict_mean_where(scen == F.lit(preset.advanced_scenario), "value", "advanced"),
        strict_mean_where(scen == F.lit(preset.conservative_scenario), "value", "conservative"),
    )
    digits = preset.factor_digits
    return means.select(
        *by,
        "year",
        F.lit(preset.supplysector).alias("supplysector"),
        "subsector",
        "technology",
        X.control_variable("variable").alias("variable"),
        X.ratio("advanced", "mid", digits).alias("factor_advanced"),
        X.ratio("conservative", "mid", digits).alias("factor_conservative"),
    )


def progress_pairs(series: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Per High series row, the number of Low rows with the same keys and year."""
    high = series.where(F.col("progress") == F.lit(preset.high_progress)).drop("progress")
    low_counts = (
        series.where(F.col("progress") == F.lit(preset.baseline_progress))
        .groupBy(*SERIES_KEYS, "year")
        .agg(F.count(F.lit(1)).alias("n_low"))
    )
    joined = join_on_keys(high.select(*SERIES_KEYS, "year"), low_counts, [*SERIES_KEYS, "year"], "left")
    return joined.select(*SERIES_KEYS, "year", F.coalesce(F.col("n_low"), F.lit(0)).cast("long").alias("n_low"))


def source_scenario_factors(series: DataFrame, size_class_map: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """High / Low simulation factors per subsector, technology, variable and year, as HiTech rows.

    Fails when a High row lacks exactly one Low partner, or a size class
    lacks exactly one parent.
    """
    high = series.where(F.col("progress") == F.lit(preset.high_progress)).select(
        *SERIES_KEYS, "year", F.col("value").alias("high")
    )
    low = series.where(F.col("progress") == F.lit(preset.baseline_progress)).select(
        *SERIES_KEYS, "year", F.col("value").alias("low")
    )
    paired = lookup_low_partner(high, low, [*SERIES_KEYS, "year"])
    hierarchy = usa_hierarchy(size_class_map, preset).select(
        F.col("ucd_region").alias("region"), "mode", "size_class", "rev_size_class"
    )
    looked = strict_lookup(paired, hierarchy, ["region", "mode", "size_class"], ["rev_size_class"],
                           what="size-class parent")
    kept = looked.where(X.in_set("variable", [vocab.INTENSITY, vocab.PURCHASE]))
    factors = kept.groupBy(F.col("rev_size_class").alias("subsector"), "technology", "variable", "year").agg(
        strict_mean("high", "high"), strict_mean("low", "low")
    )
    return factors.select(
        F.lit(preset.advanced_label).alias("scenario"),
        F.lit(preset.supplysector).alias("supplysector"),
        "subsector",
        "technology",
        X.control_variable("variable").alias("variable"),
        X.year_text("year").alias("value"),
        X.ratio("high", "low", preset.factor_digits).alias("adj_factor"),
        F.lit(None).cast(T.IntegerType()).alias("rule_number"),
    )


def lookup_low_partner(high: DataFrame, low: DataFrame, keys: list[str]) -> DataFrame:
    """High rows with the value of their single Low partner; any other partner count fails."""
    counted = low.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.first("low").alias("low"))
    joined = join_on_keys(high, counted, keys, "left")
    bad = F.col("__n").isNull() | (F.col("__n") != 1)
    msg = F.concat(F.lit("low-progress partner lookup failed for key "), key_text(keys))
    return fail_when(joined, bad, msg).drop("__n")


def compare_factors(source_factors: DataFrame, target_factors: DataFrame) -> DataFrame:
    """Simulation HiTech factors beside target Advanced factors where both exist."""
    src = source_factors.select(
        "supplysector", F.col("value").cast("int").alias("year"), "subsector", "technology", "variable",
        F.col("adj_factor").alias("sim"),
    )
    tgt = target_factors.select("supplysector", "year", "subsector", "technology", "variable",
                                F.col("factor_advanced").alias("target"))
    keys = ["supplysector", "year", "subsector", "technology", "variable"]
    joined = join_on_keys(src, tgt, keys, "inner")
    cells = F.array(
        F.struct(F.lit("sim").alias("source"), F.col("sim").alias("value")),
        F.struct(F.lit("target").alias("source"), F.col("target").alias("value")),
    )
    return joined.select("subsector", "technology", "year", "variable", F.inline(cells))


def new_control_rows(target_factors: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Two control rows per future factor row: HiTech (advanced) and IRA (conservative)."""
    future = target_factors.where(F.col("year") != F.lit(preset.anchor_year))
    cells = F.array(
        F.struct(F.lit(preset.advanced_label).alias("scenario"), F.col("factor_advanced").alias("adj_factor")),
        F.struct(F.lit(preset.conservative_label).alias("scenario"), F.col("factor_conservative").alias("adj_factor")),
    )
    return future.select(
        "supplysector", "subsector", "technology", "variable", X.year_text("year").alias("value"),
        F.col("year").alias("__year"), F.inline(cells),
    ).select(*CONTROL_COLUMNS[:-1], F.lit(None).cast(T.IntegerType()).alias("rule_number"), "__year")


def control_table(target_factors: DataFrame, rules: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Existing rules unchanged, followed by the new factor rows; nothing is merged.

    The frame carries a ``__order`` struct used only by the sink to publish
    existing rows first (in input order) and new rows by scenario, year,
    subsector, technology and variable (input.cost before coefficient).
    """
    existing = rules.select(
        *CONTROL_COLUMNS,
        F.struct(F.lit(0).alias("part"), F.monotonically_increasing_id().alias("seq"),
                 F.lit(None).cast("string").alias("scenario"), F.lit(None).cast("int").alias("year"),
                 F.lit(None).cast("string").alias("subsector"), F.lit(None).cast("string").alias("technology"),
                 F.lit(None).cast("int").alias("variable_rank")).alias("__order"),
    )
    new = new_control_rows(target_factors, preset)
    new = new.select(
        *CONTROL_COLUMNS,
        F.struct(F.lit(1).alias("part"), F.lit(0).cast("long").alias("seq"), F.col("scenario").alias("scenario"),
                 F.col("__year").alias("year"), F.col("subsector").alias("subsector"),
                 F.col("technology").alias("technology"),
                 F.when(F.col("variable") == F.lit("input.cost"), F.lit(0)).otherwise(F.lit(1)).alias("variable_rank"),
                 ).alias("__order"),
    )
    return union_by_name(existing, new)
