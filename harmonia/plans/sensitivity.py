"""How much published numbers hang on single studies and draws, and what they mean for other regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions import expressions as X
from harmonia.functions import vocab
from harmonia.functions.sums import exact
from harmonia.functions.vocab import DEFAULT_PRESET, VehiclePreset
from harmonia.operators.ranks import exact_percentiles
from harmonia.operators.relational import broadcast_if_small, clone_category, join_on_keys
from harmonia.operators.reshape import pivot_wider
from harmonia.operators.series import fill_grid, interpolate
from harmonia.plans.harmonize import (
    PROGRESS_SERIES_KEYS,
    SERIES_KEYS,
    anchor_ratios,
    history_rows,
    pair_sources,
    series_measures,
)
from harmonia.session import stage
from harmonia.sources.tables import BASE_KEYS, GRID_YEARS, YEAR_COLUMNS

# Columns of the spliced series that hold the series keys.
PUBLISHED_KEYS = {"region": "ucd_region", "sector": "ucd_sector", "technology": "ucd_technology", "fuel": "ucd_fuel"}


def study_sums(runs: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Rows, known values and exact total of each baseline series year, per study.

    ``runs`` carry their ``study``.  Totals are decimals, so one study's share can be taken off without loss.
    """
    keys = ["study", *PROGRESS_SERIES_KEYS[:-1], "year"]

    def cell(measure: str, variable: str) -> Column:
        return F.struct(
            F.lit(variable).alias("variable"),
            F.count(exact(measure)).alias("known"),
            F.sum(exact(measure)).alias("total"),
        )

    baseline = runs.where(F.col("progress") == F.lit(preset.baseline_progress))
    cells = F.array(cell("purchase", vocab.PURCHASE), cell("intensity", vocab.INTENSITY))
    sums = series_measures(baseline, preset, keep=("study",)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), cells.alias("cells")
    )
    sums = sums.select(*keys, "n_rows", F.inline("cells"))
    return clone_category(sums, "size_class", preset.large_class, preset.truck_class)


def series_without_studies(sums: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Each baseline series as it would be without one of its studies, for every such study."""
    keys = [*PROGRESS_SERIES_KEYS, "year"]
    counts = ["n_rows", "known", "total"]
    all_studies = sums.groupBy(*keys).agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
    withdrawn = sums.select("study", *PROGRESS_SERIES_KEYS).distinct()
    years = join_on_keys(withdrawn, all_studies, PROGRESS_SERIES_KEYS)
    both = join_on_keys(years, sums, ["study", *keys], "left")

    def left(name: str) -> Column:
        return F.col(f"all_{name}") - F.coalesce(F.col(name), F.lit(0))

    rest = both.select("study", *keys, *[left(c).alias(c) for c in counts]).where("n_rows > 0")
    mean = F.when(F.col("known") == F.col("n_rows"), F.col("total").cast("double") / F.col("known"))
    means = rest.select("study", *keys, mean.alias("value"))
    return fill_grid(means, ["study", *PROGRESS_SERIES_KEYS], "year", "value", preset.grid)


def study_withdrawal(
    runs: DataFrame, spliced: DataFrame, target_norm: DataFrame, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Published history beside the value it would have without each study that contributes to its series.

    Means, filled years and anchor ratios are computed anew.  ``value_without`` is null where the
    series then has no value or no anchor ratio.  All steps after the first work on sums per study and series year.
    """
    sums = stage(study_sums(runs, preset), "study_sums")
    series = stage(series_without_studies(sums, preset), "series_without")
    paired = pair_sources(series, target_norm, preset, keep=["study"])
    ratios = anchor_ratios(paired, preset, keep=["study"])
    history = join_on_keys(history_rows(series, preset), ratios, ["study", *SERIES_KEYS], "left").select(
        "study", *SERIES_KEYS, "year", (F.col("value") * F.col("ratio")).alias("value_without")
    )
    taking_part = sums.groupBy("study", *SERIES_KEYS).agg(F.sum("n_rows").alias("n_rows"))
    published = spliced.where(F.col("year") < F.lit(preset.anchor_year)).withColumnsRenamed(
        {new: old for old, new in PUBLISHED_KEYS.items()}
    )
    rows = join_on_keys(published, taking_part, SERIES_KEYS)
    compared = join_on_keys(rows, history, ["study", *SERIES_KEYS, "year"], "left")
    return compared.withColumnsRenamed(PUBLISHED_KEYS).select(
        "study", "year", *BASE_KEYS, "n_rows", "value", "value_without",
        X.ratio("value_without", "value").alias("ratio"),
    )


def factor_spread(draws: DataFrame, pooled: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """5th, 50th and 95th percentile of each scenario factor over the target table's draws.

    ``draws`` holds unrounded factors per draw, ``pooled`` those of all draws together.
    """
    keys = ["scenario", "year", "subsector", "technology", "variable"]

    def by_scenario(factors: DataFrame, name: str) -> DataFrame:
        cells = F.array(
            F.struct(F.lit(preset.advanced_label).alias("scenario"), F.col("factor_advanced").alias(name)),
            F.struct(F.lit(preset.conservative_label).alias("scenario"), F.col("factor_conservative").alias(name)),
        )
        return factors.where(F.col("year") != F.lit(preset.anchor_year)).select(*keys[1:], F.inline(cells))

    spread = exact_percentiles(by_scenario(draws, "factor"), keys, "factor", {"low": 5, "median": 50, "high": 95})
    # Every key of a draw is one of the pooled factors too, as these come from the same rows.
    found = join_on_keys(by_scenario(pooled, "pooled"), spread, keys, "left")
    n_draws = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return found.select(*keys, n_draws.alias("n_draws"), "low", "median", "high", "pooled")


def carry_over(table: DataFrame, changes: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Multiply other regions' values by the ratios by which the preset region's series changed.

    ``changes`` holds one ratio per replaced series and year.  Years without one take it from the
    series' known ratios, linearly between them and held at the ends; a series with fewer than two
    adjusts nothing.  ``table`` keeps all its rows, in order.
    """
    keys = [k for k in BASE_KEYS if k != "ucd_region"]
    filled = interpolate(changes.select(*keys, "year", "ratio"), keys, "year", "ratio").where("ratio IS NOT NULL")
    ratios = pivot_wider(filled, keys, "year", "ratio", GRID_YEARS, [f"ratio_{c}" for c in YEAR_COLUMNS])
    found = join_on_keys(table, broadcast_if_small(ratios), keys, "left")
    elsewhere = ~F.col("ucd_region").eqNullSafe(F.lit(preset.region))
    return found.select(
        *BASE_KEYS,
        *[
            F.when(elsewhere & F.col(f"ratio_{c}").isNotNull(), F.col(c) * F.col(f"ratio_{c}"))
            .otherwise(F.col(c))
            .alias(c)
            for c in YEAR_COLUMNS
        ],
    )
