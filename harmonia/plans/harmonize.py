"""Pipeline 1: harmonize simulated and published vehicle series into the assumptions table.

Stages, each a lazy DataFrame transformation:

1. :func:`select_runs` selects simulation runs, deflates prices and maps
   powertrains and classes (one broadcast join with the crosswalk);
   :func:`prepare_source` adds the light-truck copy of large cars.
2. :func:`build_series` averages runs per series and year (map-side partial
   aggregation, so a configuration holding a large share of the rows costs
   one partial row per task), then completes and interpolates each series on
   the model-year grid in one window stage.
3. :func:`normalize_target` reduces the published target table the same way.
4. :func:`pair_sources` joins the two on class, technology, variable and year;
   comparisons, anchor ratios and the splice all derive from that one join.
5. :func:`splice_series`, :func:`wide_update_table` and
   :func:`assumptions_table` scale history to the target at the anchor year,
   reshape to one column per year and upsert into the base table.

Everything after step 2 and 3 works on aggregated series, whose size depends
on the number of categories, not on the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions import expressions as X
from harmonia.functions import vocab
from harmonia.functions.vocab import DEFAULT_PRESET, VehiclePreset
from harmonia.operators.relational import (
    anti_join_keys,
    broadcast_if_small,
    clone_category,
    join_on_keys,
    semi_join_keys,
    strict_lookup,
    strict_mean,
    strict_mean_where,
    upsert,
)
from harmonia.operators.reshape import pivot_longer, pivot_wider
from harmonia.operators.series import fill_grid
from harmonia.sources.tables import BASE_KEYS, GRID_YEARS, YEAR_COLUMNS

SERIES_KEYS = ["region", "sector", "mode", "size_class", "technology", "fuel", "variable"]
PROGRESS_SERIES_KEYS = ["progress", *SERIES_KEYS]
PAIR_KEYS = ["size_class", "technology", "variable", "year"]


def select_runs(
    sim: DataFrame,
    crosswalk: DataFrame,
    price_index: DataFrame,
    preset: VehiclePreset = DEFAULT_PRESET,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Selected simulation runs with 2005-dollar prices, technologies and size classes.

    Keeps runs of the preset's progress cases and performance category whose
    powertrain is in the crosswalk (one row per matching crosswalk row).  No
    light-truck copy yet: the series are averaged first and copied after,
    which gives the same values with far fewer rows in the aggregation.
    ``keep`` names further columns of ``sim`` to carry along.
    """
    runs = sim.where(
        F.col("progress").isin(list(preset.progress_cases)) & (F.col("performance") == F.lit(preset.performance))
    )
    xwalk = broadcast_if_small(crosswalk.select("powertrain", "technology", "sector"))
    factor = X.deflator(price_index, preset.base_year, preset.source_price_year)
    mapped = join_on_keys(runs, xwalk, ["powertrain"], "inner").select(
        "run_id",
        "progress",
        "model_year",
        X.size_class("vehicle_class", preset.class_map).alias("size_class"),
        "powertrain",
        "technology",
        "sector",
        (F.col("msrp_2023usd") * factor).alias("price"),
        "fe_mpgge",
        "elec_wh_per_mile",
        *keep,
    )
    return mapped


def prepare_source(
    sim: DataFrame, crosswalk: DataFrame, price_index: DataFrame, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """:func:`select_runs` plus a light-truck copy of every large-car row."""
    runs = select_runs(sim, crosswalk, price_index, preset)
    return clone_category(runs, "size_class", preset.large_class, preset.truck_class)


def series_measures(
    prepared: DataFrame, preset: VehiclePreset = DEFAULT_PRESET, keep: Sequence[str] = ()
) -> DataFrame:
    """Per-run rows of the three series variables' inputs, with the series keys."""
    fuel = X.classify_fuel("technology")
    electric = F.col("fuel") == F.lit("Electricity")
    intensity = F.when(electric, X.electric_intensity("elec_wh_per_mile")).otherwise(
        X.economy_to_intensity("fe_mpgge")
    )
    return prepared.select(
        "progress",
        F.lit(preset.region).alias("region"),
        "sector",
        F.lit(preset.mode).alias("mode"),
        "size_class",
        "technology",
        fuel.alias("fuel"),
        F.col("model_year").alias("year"),
        "price",
        "fe_mpgge",
        "elec_wh_per_mile",
        *keep,
    ).select(
        *PROGRESS_SERIES_KEYS[:-1],
        "year",
        *keep,
        F.col("price").alias("purchase"),
        X.other_cost("price").alias("other"),
        intensity.alias("intensity"),
    )


def long_means(means: DataFrame, keys: list[str], preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Per-cell means of the three measures as one row per variable, with the light-truck copy.

    The copy of large-car series is made here, on aggregated rows; it equals
    averaging copied runs, since the copy holds exactly the same runs.
    """
    long = pivot_longer(
        means,
        keys,
        ["purchase", "other", "intensity"],
        "variable",
        "value",
        names=[vocab.PURCHASE, vocab.OTHER_COST, vocab.INTENSITY],
    ).select(*PROGRESS_SERIES_KEYS, "year", "value")
    return clone_category(long, "size_class", preset.large_class, preset.truck_class)


def series_means(runs: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Mean of each variable per series and model year, null if any run's input is null.

    ``runs`` are selected runs without the light-truck copy (:func:`select_runs`).
    Three strict means share one aggregation (partial on the map side), and
    only the aggregated rows are unpivoted and copied to the light-truck class.
    """
    keys = [*PROGRESS_SERIES_KEYS[:-1], "year"]
    means = series_measures(runs, preset).groupBy(*keys).agg(
        strict_mean("purchase", "purchase"), strict_mean("other", "other"), strict_mean("intensity", "intensity")
    )
    return long_means(means, keys, preset)


def build_series(runs: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Dense yearly series on the grid plus observed years, interpolated and held at the ends."""
    means = series_means(runs, preset)
    return fill_grid(means, PROGRESS_SERIES_KEYS, "year", "value", preset.grid, hold_ends=True)


def series_grid(runs: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Series completed onto the grid without filling values."""
    means = series_means(runs, preset)
    return fill_grid(means, PROGRESS_SERIES_KEYS, "year", "value", preset.grid, interpolate_values=False)


def target_selection(
    target: DataFrame, preset: VehiclePreset = DEFAULT_PRESET, keep: Sequence[str] = ()
) -> DataFrame:
    """Light-duty price and economy rows of the kept detail labels, with size class and technology."""
    return target.where(
        (F.col("vehicle_weight_category") == F.lit(preset.weight_category))
        & F.col("metric").isin([vocab.PRICE_METRIC, vocab.ECONOMY_METRIC])
        & F.col("vehicle_detail").isin(list(preset.detail_map))
    ).select(
        "scenario",
        "year",
        X.size_class("vehicle_class", preset.class_map).alias("size_class"),
        X.recode("vehicle_detail", preset.detail_map).alias("technology"),
        "metric",
        "value",
        *keep,
    )


def normalize_target(
    target: DataFrame, price_index: DataFrame, preset: VehiclePreset = DEFAULT_PRESET, by: Sequence[str] = ()
) -> DataFrame:
    """Target price (2005 dollars) and energy intensity per scenario, year, size class and technology.

    Means are taken first, then converted: the economy mean is inverted, not
    the per-row economy.  Both metrics come out of one aggregation.  ``by`` names
    columns of ``target`` whose every value gets a table of its own.
    """
    metric = F.col("metric")
    keys = [*by, "scenario", "year", "size_class", "technology"]
    means = target_selection(target, preset, by).groupBy(*keys).agg(
        strict_mean_where(metric == F.lit(vocab.PRICE_METRIC), "value", "price"),
        strict_mean_where(metric == F.lit(vocab.ECONOMY_METRIC), "value", "economy"),
    )
    factor = X.deflator(price_index, preset.base_year, preset.target_price_year)
    converted = means.select(
        *keys,
        (F.col("price") * factor).alias("purchase"),
        X.economy_to_intensity("economy").alias("intensity"),
    )
    return pivot_longer(
        converted,
        keys,
        ["purchase", "intensity"],
        "variable",
        "value",
        names=[vocab.PURCHASE, vocab.INTENSITY],
    )


def pair_sources(
    series: DataFrame, target_norm: DataFrame, preset: VehiclePreset = DEFAULT_PRESET, keep: Sequence[str] = ()
) -> DataFrame:
    """Baseline simulation series joined to the baseline target scenario.

    One row per series key and year where the target value is not null, with
    ``sim_value`` and ``target_value``.  Both inputs are aggregated series.
    ``keep`` names further columns of ``series`` to carry along.
    """
    sim = series.where(F.col("progress") == F.lit(preset.baseline_progress)).select(
        *keep, *SERIES_KEYS, "year", F.col("value").alias("sim_value")
    )
    target = target_norm.where(F.col("scenario") == F.lit(preset.baseline_scenario)).select(
        *PAIR_KEYS, F.col("value").alias("target_value")
    )
    return join_on_keys(sim, target, PAIR_KEYS, "inner").where(F.col("target_value").isNotNull()).select(
        *keep, *SERIES_KEYS, "year", "sim_value", "target_value"
    )


def compare_sources(paired: DataFrame) -> DataFrame:
    """Paired values stacked with a ``source`` label."""
    cells = F.array(
        F.struct(F.lit("sim").alias("source"), F.col("sim_value").alias("value")),
        F.struct(F.lit("target").alias("source"), F.col("target_value").alias("value")),
    )
    return paired.select(*SERIES_KEYS, "year", F.inline(cells))


def source_gaps(paired: DataFrame) -> DataFrame:
    """Target over simulation value per series and year, unrounded."""
    return paired.withColumn("ratio", X.ratio("target_value", "sim_value"))


def anchor_ratios(
    paired: DataFrame, preset: VehiclePreset = DEFAULT_PRESET, keep: Sequence[str] = ()
) -> DataFrame:
    """Target over simulation value in the anchor year, copied to the light-truck class."""
    ratios = paired.where(F.col("year") == F.lit(preset.anchor_year)).select(
        *keep, *SERIES_KEYS, X.ratio("target_value", "sim_value").alias("ratio")
    )
    return clone_category(ratios, "size_class", preset.large_class, preset.truck_class)


def history_rows(series: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Baseline series rows up to the anchor year that the splice scales."""
    return series.where(
        (F.col("progress") == F.lit(preset.baseline_progress))
        & (F.col("year") <= F.lit(preset.anchor_year))
        & (F.col("variable") != F.lit(vocab.OTHER_COST))
    ).drop("progress")


def anchor_gaps(series: DataFrame, ratios: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """History series without an anchor ratio (``missing``) or with a null one (``null``)."""
    keys = history_rows(series, preset).select(*SERIES_KEYS).distinct()
    looked = join_on_keys(keys, ratios.select(*SERIES_KEYS, F.lit(True).alias("__has"), "ratio"), SERIES_KEYS, "left")
    return looked.where(F.col("__has").isNull() | F.col("ratio").isNull()).select(
        *SERIES_KEYS, F.when(F.col("__has").isNull(), F.lit("missing")).otherwise(F.lit("null")).alias("reason")
    )


def filled_target_years(series: DataFrame, target_norm: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Baseline target values after the anchor for each simulation series, on every grid year up to the last known one.

    Grid years between two known target years are interpolated linearly; the known years need not be on the grid.
    """
    keys = [k for k in PAIR_KEYS if k != "year"]
    ordered = Window.partitionBy(*keys).orderBy("year")
    known = target_norm.where((F.col("scenario") == F.lit(preset.baseline_scenario)) & F.col("value").isNotNull())
    spans = known.select(
        *keys,
        F.col("year").alias("from_year"),
        F.col("value").alias("from_value"),
        F.lead("year").over(ordered).alias("to_year"),
        F.lead("value").over(ordered).alias("to_value"),
    )
    later = F.array(*[F.lit(y) for y in preset.grid if y > preset.anchor_year]).cast("array<int>")
    own = F.filter(later, lambda y: (y == F.col("from_year")) | ((y > F.col("from_year")) & (y < F.col("to_year"))))
    share = (F.col("year") - F.col("from_year")) / (F.col("to_year") - F.col("from_year"))
    between = F.col("from_value") + (F.col("to_value") - F.col("from_value")) * share
    filled = spans.withColumn("year", F.explode(own)).select(
        *keys, "year", F.when(F.col("year") == F.col("from_year"), F.col("from_value")).otherwise(between).alias("value")
    )
    simulated = series.where(F.col("progress") == F.lit(preset.baseline_progress)).select(*SERIES_KEYS).distinct()
    return join_on_keys(simulated, filled, keys, "inner").select(*SERIES_KEYS, "year", "value")


def splice_series(
    series: DataFrame,
    paired: DataFrame,
    ratios: DataFrame,
    preset: VehiclePreset = DEFAULT_PRESET,
    later: DataFrame | None = None,
) -> DataFrame:
    """Scaled simulation history up to the anchor, target values after it, on the grid.

    ``later`` holds the target values to use (series keys, year, value), by default those of
    ``paired``.  Fails when a history row has no anchor ratio or a null one.
    """
    history = strict_lookup(
        history_rows(series, preset), ratios, SERIES_KEYS, ["ratio"], what="anchor ratio"
    ).select(*SERIES_KEYS, "year", (F.col("value") * F.col("ratio")).alias("value"))
    if later is None:
        later = paired.where(F.col("year") != F.lit(preset.anchor_year)).select(
            *SERIES_KEYS, "year", F.col("target_value").alias("value")
        )
    later = clone_category(later, "size_class", preset.large_class, preset.truck_class)
    spliced = history.unionByName(later).where(F.col("year").isin(list(preset.grid)))
    return spliced.select(
        "year",
        F.col("region").alias("ucd_region"),
        F.col("sector").alias("ucd_sector"),
        "mode",
        "size_class",
        F.col("technology").alias("ucd_technology"),
        F.col("fuel").alias("ucd_fuel"),
        "variable",
        "value",
        X.unit_of("variable", preset.base_year).alias("unit"),
    )


def long_assumptions(spliced: DataFrame) -> DataFrame:
    """All assumptions as one row per key and year, derived other capital cost included."""
    return update_rows(spliced).select("year", *BASE_KEYS, "value")


def update_rows(spliced: DataFrame) -> DataFrame:
    """Spliced rows plus derived other-capital-cost rows, the input of the wide reshape."""
    other = spliced.where(F.col("variable") == F.lit(vocab.PURCHASE)).select(
        *[
            F.lit(vocab.OTHER_COST).alias(c) if c == "variable" else X.other_cost("value").alias(c) if c == "value"
            else F.col(c)
            for c in spliced.columns
        ]
    )
    return spliced.unionByName(other)


def wide_update_table(spliced: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """One row per key, one column per model year; two values for one cell fail the job."""
    names = list(preset.grid)
    return pivot_wider(update_rows(spliced), BASE_KEYS, "year", "value", names, [f"y{y}" for y in names])


def assumptions_table(base: DataFrame, wide: DataFrame) -> DataFrame:
    """Base rows whose eight keys the update lacks, followed by the update rows."""
    return upsert(base, wide, BASE_KEYS)


def base_rows_kept(base: DataFrame, wide: DataFrame) -> DataFrame:
    """Base rows the update leaves untouched (repeats kept); the base table is not shuffled."""
    return anti_join_keys(base, broadcast_if_small(wide.select(*BASE_KEYS)), BASE_KEYS)


def replaced_base_rows(base: DataFrame, wide: DataFrame) -> DataFrame:
    """Base rows whose keys the update replaces.

    The update keys are few (bounded by the harmonized categories), so they are
    broadcast after a size check and the base table is filtered where it is
    read, before any aggregation or shuffle.
    """
    return semi_join_keys(base, broadcast_if_small(wide.select(*BASE_KEYS)), BASE_KEYS)


def upsert_report(base: DataFrame, wide: DataFrame) -> DataFrame:
    """Per update key: replace or insert, and how many base rows it removes."""
    counts = replaced_base_rows(base, wide).groupBy(*BASE_KEYS).agg(F.count(F.lit(1)).alias("removed"))
    joined = join_on_keys(wide.select(*BASE_KEYS), counts, BASE_KEYS, "left")
    removed = F.coalesce(F.col("removed"), F.lit(0)).cast("long")
    return joined.select(
        *BASE_KEYS,
        F.when(removed > 0, F.lit("replace")).otherwise(F.lit("insert")).alias("action"),
        removed.alias("removed"),
    )


def assumptions_changes(base: DataFrame, wide: DataFrame) -> DataFrame:
    """Base mean, published value and their ratio per replaced key and model year."""
    base_means = replaced_base_rows(base, wide).groupBy(*BASE_KEYS).agg(*[F.avg(c).alias(c) for c in YEAR_COLUMNS])
    base_long = pivot_longer(base_means, BASE_KEYS, YEAR_COLUMNS, "year", "base_value", names=GRID_YEARS)
    new_long = pivot_longer(wide, BASE_KEYS, YEAR_COLUMNS, "year", "new_value", names=GRID_YEARS)
    joined = join_on_keys(new_long, base_long, [*BASE_KEYS, "year"], "inner")
    return joined.select(*BASE_KEYS, "year", "base_value", "new_value",
                         X.ratio("new_value", "base_value").alias("ratio"))


def pivot_duplicates(spliced: DataFrame) -> DataFrame:
    """Keys and years that occur more than once among the rows the wide reshape takes."""
    return (
        update_rows(spliced)
        .groupBy(*BASE_KEYS, "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*BASE_KEYS, "year", "n")
    )


def trend_panels(spliced: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """One ordered line of (year, value) points per variable, technology and size class.

    A line holds one point per grid year and series, so its length is bounded
    by the grid, whatever the data volume.
    """
    kept = spliced.where(~X.in_set("size_class", [preset.truck_class]))
    return kept.groupBy("variable", "ucd_technology", "size_class").agg(
        F.array_sort(F.collect_list(F.struct(F.col("year").cast("int").alias("year"),
                                             F.col("value").cast("double").alias("value")))).alias("points")
    )
