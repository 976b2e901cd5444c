"""Reviews of the published numbers: what failed runs hide, how late runs moved means, what scenarios will use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions import expressions as X
from harmonia.functions import vocab
from harmonia.functions.vocab import DEFAULT_PRESET, VehiclePreset
from harmonia.operators.relational import broadcast_if_small, clone_category, fail_when, join_on_keys, key_text
from harmonia.operators.reshape import pivot_longer
from harmonia.plans.harmonize import PROGRESS_SERIES_KEYS, series_measures
from harmonia.plans.scenarios import usa_hierarchy
from harmonia.sources.tables import GRID_YEARS, YEAR_COLUMNS

MEASURES = {"purchase": vocab.PURCHASE, "other": vocab.OTHER_COST, "intensity": vocab.INTENSITY}


def masked_gaps(runs: DataFrame, series: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Series years whose mean is null because some runs failed, with the value that filling gave them.

    ``good_mean`` is the mean of the runs that succeeded, null if none did.
    """
    keys = [*PROGRESS_SERIES_KEYS[:-1], "year"]

    def cell(measure: str, variable: str) -> Column:
        failed = F.count(F.lit(1)) - F.count(measure)
        return F.struct(F.lit(variable).alias("variable"), failed.alias("n_failed"), F.avg(measure).alias("good_mean"))

    counted = series_measures(runs, preset).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.array(*[cell(*m) for m in MEASURES.items()]).alias("cells")
    )
    masked = counted.select(*keys, "n_rows", F.inline("cells")).where("n_failed > 0")
    masked = clone_category(masked, "size_class", preset.large_class, preset.truck_class)
    filled = series.withColumnRenamed("value", "filled_value")
    columns = [*PROGRESS_SERIES_KEYS, "year", "n_rows", "n_failed", "good_mean", "filled_value"]
    return join_on_keys(masked, filled, [*PROGRESS_SERIES_KEYS, "year"], "left").select(*columns)


def series_vintages(runs: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Each simulation mean as it stood at the end of every month with new exports.

    ``runs`` carry their ``exported_at``.  They are summed per month first, so the running
    totals go over months, not runs.  ``ratio`` compares with the vintage before.
    """
    month = F.trunc(F.to_utc_timestamp("exported_at", F.current_timezone()), "month").alias("vintage")
    keys = ["progress", "size_class", "technology", "year"]

    def cell(measure: str) -> Column:
        return F.struct(
            F.lit(MEASURES[measure]).alias("variable"), F.count(measure).alias("known"), F.sum(measure).alias("total")
        )

    monthly = series_measures(runs, preset, keep=("exported_at",)).groupBy(*keys, month).agg(
        F.count(F.lit(1)).alias("n_new"), F.array(cell("purchase"), cell("intensity")).alias("cells")
    )
    monthly = monthly.select(*keys, "vintage", "n_new", F.inline("cells"))
    monthly = clone_category(monthly, "size_class", preset.large_class, preset.truck_class)
    in_order = Window.partitionBy(*keys, "variable").orderBy("vintage")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.select(
        "progress",
        "size_class",
        "technology",
        "variable",
        F.col("year").alias("model_year"),
        "year",
        "vintage",
        "n_new",
        F.sum("n_new").over(so_far).alias("n_runs"),
        F.when(F.sum("known").over(so_far) == F.sum("n_new").over(so_far), F.sum("total").over(so_far)).alias("total"),
    ).withColumn("value", F.col("total") / F.col("n_runs"))
    before = F.lag("value").over(in_order)
    return totals.withColumn("ratio", X.ratio(F.col("value"), before)).drop("year", "total")


def scenario_values(
    table: DataFrame, factors: DataFrame, size_class_map: DataFrame, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Published cost and intensity of both scenarios: the assumptions times the factors of their subsector.

    Where no factor exists the base value stays.  Fails on a size class with several parents.
    """
    parents = usa_hierarchy(size_class_map, preset, preset.mode).groupBy("size_class").agg(
        F.first("rev_size_class").alias("subsector"), F.count(F.lit(1)).alias("n_parents")
    )
    rows = table.where(
        (F.col("ucd_region") == preset.region)
        & (F.col("mode") == preset.mode)
        & F.col("variable").isin(vocab.INTENSITY, vocab.PURCHASE)
    )
    rows = join_on_keys(rows, broadcast_if_small(parents), ["size_class"], "left")
    several = F.concat(F.lit("several parents of size class "), key_text(["size_class"]))
    rows = fail_when(rows, F.coalesce(F.col("n_parents") > 1, F.lit(False)), several)
    keys = ["ucd_sector", "size_class", "subsector", "ucd_technology", "ucd_fuel", "variable", "unit"]
    long = pivot_longer(rows, keys, YEAR_COLUMNS, "year", "base_value", names=GRID_YEARS)
    factor_keys = ["subsector", "ucd_technology", "control_variable", "year"]
    factors = factors.select(
        "subsector",
        F.col("technology").alias("ucd_technology"),
        F.col("variable").alias("control_variable"),
        "year",
        "factor_advanced",
        "factor_conservative",
    )
    long = long.withColumn("control_variable", X.control_variable("variable"))
    cells = F.array(
        F.struct(F.lit(preset.advanced_label).alias("scenario"), F.col("factor_advanced").alias("adj_factor")),
        F.struct(F.lit(preset.conservative_label).alias("scenario"), F.col("factor_conservative").alias("adj_factor")),
    )
    found = join_on_keys(long, broadcast_if_small(factors), factor_keys, "left").select(
        *keys, "year", "base_value", F.inline(cells)
    )
    value = F.col("base_value") * F.coalesce("adj_factor", F.lit(1.0))
    return found.select("scenario", *keys, "year", "base_value", "adj_factor", value.alias("value"))
