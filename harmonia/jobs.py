"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler calls.  Each loads the tables it needs
with their declared schemas and returns a lazy DataFrame (publishing jobs also
write their annotated CSV output first).  The plan modules hold the logic;
this module only wires inputs to plans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from harmonia.functions.vocab import DEFAULT_PRESET, YEARLY_PRESET, VehiclePreset
from harmonia.operators.relational import clone_category
from harmonia.plans import checks, crosswalk, freight, harmonize, publish, reviews, scenarios, sensitivity
from harmonia.session import stage, work_path
from harmonia.sources.files import DeliveredFiles
from harmonia.sources.tables import Tables


class Pipeline:
    """The shared intermediate frames of one harmonization run, built lazily once."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        preset: VehiclePreset = DEFAULT_PRESET,
        source: Callable[[SparkSession, str], Tables | DeliveredFiles] = Tables,
    ):
        self.t = source(spark, data_dir)
        self.spark = spark
        self.preset = preset
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def crosswalk(self) -> DataFrame:
        return self._get("crosswalk", lambda: crosswalk.build_crosswalk(self.t.detail_map, self.t.passenger_tech_map))

    @property
    def runs(self) -> DataFrame:
        return self._get(
            "runs", lambda: harmonize.select_runs(self.t.sim_vehicles, self.crosswalk, self.t.price_index, self.preset)
        )

    @property
    def prepared(self) -> DataFrame:
        return self._get(
            "prepared",
            lambda: clone_category(self.runs, "size_class", self.preset.large_class, self.preset.truck_class),
        )

    @property
    def series(self) -> DataFrame:
        return self._get("series", lambda: stage(harmonize.build_series(self.runs, self.preset), "series"))

    @property
    def target(self) -> DataFrame:
        return self._get(
            "target",
            lambda: stage(harmonize.normalize_target(self.t.target_vehicles, self.t.price_index, self.preset), "target"),
        )

    @property
    def paired(self) -> DataFrame:
        return self._get("paired", lambda: harmonize.pair_sources(self.series, self.target, self.preset))

    @property
    def ratios(self) -> DataFrame:
        return self._get("ratios", lambda: harmonize.anchor_ratios(self.paired, self.preset))

    @property
    def spliced(self) -> DataFrame:
        def splice() -> DataFrame:
            later = harmonize.filled_target_years(self.series, self.target, self.preset) if self.preset.fill_target_years else None
            return harmonize.splice_series(self.series, self.paired, self.ratios, self.preset, later)

        return self._get("spliced", splice)

    @property
    def wide(self) -> DataFrame:
        return self._get("wide", lambda: stage(harmonize.wide_update_table(self.spliced, self.preset), "wide_update"))

    @property
    def target_factors(self) -> DataFrame:
        return self._get(
            "target_factors",
            # Written before any later filter, which could otherwise skip rows that must fail the lookup.
            lambda: stage(scenarios.scenario_factors(self.target, self.t.size_class_map, self.preset), "factors"),
        )

    @property
    def source_factors(self) -> DataFrame:
        return self._get(
            "source_factors",
            lambda: scenarios.source_scenario_factors(self.series, self.t.size_class_map, self.preset),
        )

    @property
    def control(self) -> DataFrame:
        return self._get("control", lambda: scenarios.control_table(self.target_factors, self.t.scenario_rules, self.preset))


# ---- crosswalks -------------------------------------------------------------

def build_crosswalk(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Passenger light-duty powertrain-to-technology crosswalk."""
    return Pipeline(spark, data_dir, preset).crosswalk


def freight_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck powertrain-to-technology crosswalk through the freight map."""
    t = Tables(spark, data_dir)
    return crosswalk.freight_crosswalk(t.detail_map, t.freight_tech_map)


def crosswalk_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Powertrains the passenger crosswalk maps to several or no technologies."""
    t = Tables(spark, data_dir)
    return crosswalk.crosswalk_ambiguity(t.detail_map, t.passenger_tech_map)


# ---- pipeline 1 ---------------------------------------------------------------

def prepare_source(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Selected simulation runs in 2005 dollars with technologies and size classes."""
    return Pipeline(spark, data_dir, preset).prepared


def build_series(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Dense yearly simulation series per progress case on the model-year grid."""
    return Pipeline(spark, data_dir, preset).series


def sim_grid(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Simulation series completed onto the grid without filling."""
    p = Pipeline(spark, data_dir, preset)
    return harmonize.series_grid(p.runs, p.preset)


def freight_series(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Dense yearly truck series per progress case on the model-year grid."""
    t = Tables(spark, data_dir)
    xwalk = crosswalk.freight_crosswalk(t.detail_map, t.freight_tech_map)
    return freight.freight_series(t.sim_trucks, xwalk, t.price_index, preset)


def masked_gaps(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Series years that failed runs blank out, with the filled value and the mean of good runs."""
    p = Pipeline(spark, data_dir, preset)
    return reviews.masked_gaps(p.runs, p.series, p.preset)


def series_vintages(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Each simulation mean as of the end of every export month."""
    p = Pipeline(spark, data_dir, preset)
    runs = harmonize.select_runs(p.t.sim_vehicles, p.crosswalk, p.t.price_index, p.preset, keep=["exported_at"])
    return reviews.series_vintages(runs, p.preset)


def normalize_target(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Published target reduced to light-duty price and intensity per scenario."""
    return Pipeline(spark, data_dir, preset).target


def compare_sources(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Simulation and target baseline values stacked with a source label."""
    return harmonize.compare_sources(Pipeline(spark, data_dir, preset).paired)


def source_gap_by_year(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Target-to-simulation ratio per series and year."""
    return harmonize.source_gaps(Pipeline(spark, data_dir, preset).paired)


def anchor_ratios(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Anchor-year calibration ratios per series."""
    return Pipeline(spark, data_dir, preset).ratios


def anchor_gap_check(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """History series that lack a usable anchor ratio."""
    p = Pipeline(spark, data_dir, preset)
    return harmonize.anchor_gaps(p.series, p.ratios, p.preset)


def splice_series(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Scaled history joined to target values on the grid."""
    return Pipeline(spark, data_dir, preset).spliced


def yearly_assumptions(spark: SparkSession, data_dir: str, preset: VehiclePreset = YEARLY_PRESET) -> DataFrame:
    """Harmonized cost and intensity on a caller's own grid, anchor year and price year, one row per key and year."""
    return harmonize.long_assumptions(Pipeline(spark, data_dir, preset).spliced)


def wide_update_table(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Spliced series in the wide published layout."""
    return Pipeline(spark, data_dir, preset).wide


def pivot_duplicate_check(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Keys and years with more than one value before the wide reshape."""
    return harmonize.pivot_duplicates(Pipeline(spark, data_dir, preset).spliced)


def trend_panels(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Ordered spliced values per variable, technology and size class."""
    p = Pipeline(spark, data_dir, preset)
    return harmonize.trend_panels(p.spliced, p.preset)


def base_rows_kept(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Base rows the harmonized update leaves untouched."""
    p = Pipeline(spark, data_dir, preset)
    return harmonize.base_rows_kept(p.t.base_assumptions, p.wide)


def upsert_report(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Replace/insert action and removed base rows per update key."""
    p = Pipeline(spark, data_dir, preset)
    return harmonize.upsert_report(p.t.base_assumptions, p.wide)


def assumptions_changes(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Base value, published value and ratio per replaced key and year."""
    p = Pipeline(spark, data_dir, preset)
    return harmonize.assumptions_changes(p.t.base_assumptions, p.wide)


def assumptions_table_frame(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """The upserted assumptions table as a lazy frame, without publishing it."""
    p = Pipeline(spark, data_dir, preset)
    return harmonize.assumptions_table(p.t.base_assumptions, p.wide)


# ---- pipeline 2 ---------------------------------------------------------------

def scenario_factors(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Advanced and Conservative over Mid target factors per subsector."""
    return Pipeline(spark, data_dir, preset).target_factors


def source_scenario_factors(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """High over Low simulation factors labelled as HiTech control rows."""
    return Pipeline(spark, data_dir, preset).source_factors


def compare_factors(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Simulation and target HiTech factors side by side."""
    p = Pipeline(spark, data_dir, preset)
    return scenarios.compare_factors(p.source_factors, p.target_factors)


def control_table_frame(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """The appended control table as a lazy frame, without publishing it."""
    return Pipeline(spark, data_dir, preset).control


def scenario_values(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Cost and intensity that each scenario will use: published assumptions times published factors."""
    p = Pipeline(spark, data_dir, preset)
    table = harmonize.assumptions_table(p.t.base_assumptions, p.wide)
    return reviews.scenario_values(table, p.target_factors, p.t.size_class_map, p.preset)


def factor_spread(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """How far the published factors vary between the target table's draws."""
    p = Pipeline(spark, data_dir, replace(preset, factor_digits=None))
    by_draw = harmonize.normalize_target(p.t.target_vehicles, p.t.price_index, p.preset, by=["sample_id"])
    draws = scenarios.scenario_factors(by_draw, p.t.size_class_map, p.preset, by=["sample_id"])
    return sensitivity.factor_spread(draws, p.target_factors, p.preset)


def study_withdrawal(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Published history values beside what they would be without each simulation study."""
    p = Pipeline(spark, data_dir, preset)
    runs = harmonize.select_runs(p.t.sim_vehicles, p.crosswalk, p.t.price_index, p.preset, keep=["study"])
    # Written before its years are selected, which could otherwise skip rows that must fail the splice.
    return sensitivity.study_withdrawal(runs, stage(p.spliced, "spliced"), p.target, p.preset)


# ---- reports and checks ---------------------------------------------------------

def repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulation runs exported more than once."""
    return checks.repeated_runs(Tables(spark, data_dir).sim_vehicles)


def late_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per study exported more than 20 days after the study's first export."""
    return checks.late_exports(Tables(spark, data_dir).sim_vehicles)


def sim_cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run count and strict means per simulated configuration."""
    return checks.sim_cell_means(Tables(spark, data_dir).sim_vehicles)


def lookup_technology(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Every run with its crosswalk technology."""
    p = Pipeline(spark, data_dir, preset)
    return checks.lookup_technology(p.t.sim_vehicles, p.crosswalk)


def sim_row_metrics(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Per-run harmonization quantities."""
    p = Pipeline(spark, data_dir, preset)
    return checks.sim_row_metrics(p.t.sim_vehicles, p.crosswalk, p.t.price_index, p.preset)


def sim_rejects(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Runs by the reason the harmonization leaves them out."""
    p = Pipeline(spark, data_dir, preset)
    return checks.sim_rejects(p.t.sim_vehicles, p.crosswalk, p.preset)


def target_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows by the reason the normalization leaves them out."""
    return checks.target_rejects(Tables(spark, data_dir).target_vehicles)


def class_recode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vehicle classes of both sources and their size classes."""
    t = Tables(spark, data_dir)
    return checks.class_recode_summary(t.sim_vehicles, t.target_vehicles)


def detail_recode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target detail labels, their technologies and whether they are kept."""
    return checks.detail_recode_summary(Tables(spark, data_dir).target_vehicles)


def deflate_target_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target prices restated in 2005 dollars."""
    t = Tables(spark, data_dir)
    return checks.deflate_target_prices(t.target_vehicles, t.price_index)


def target_scenario_wide(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Normalized target values per scenario side by side."""
    p = Pipeline(spark, data_dir, preset)
    return checks.target_scenario_wide(p.target, p.preset)


def series_coverage(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Known-year coverage of each simulation series."""
    p = Pipeline(spark, data_dir, preset)
    return checks.series_coverage(harmonize.series_grid(p.runs, p.preset))


def hierarchy_gap_check(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Size classes whose USA light-duty parent lookup would fail."""
    p = Pipeline(spark, data_dir, preset)
    return checks.hierarchy_gaps(p.target, p.series, p.t.size_class_map, p.preset)


def progress_pair_check(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """High-progress series years without exactly one low-progress partner."""
    p = Pipeline(spark, data_dir, preset)
    pairs = scenarios.progress_pairs(p.series, p.preset)
    return pairs.where(pairs["n_low"] != 1)


def base_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide base assumptions as one row per key and year."""
    return checks.base_long(Tables(spark, data_dir).base_assumptions)


def base_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base keys held by more than one row."""
    return checks.base_key_repeats(Tables(spark, data_dir).base_assumptions)


def interpolate_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base series with interior gaps interpolated, ends left empty."""
    return checks.base_series_fill(Tables(spark, data_dir).base_assumptions, hold_ends=False)


def fill_base_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base series with every gap filled, ends held."""
    return checks.base_series_fill(Tables(spark, data_dir).base_assumptions, hold_ends=True)


def base_parent_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base assumptions averaged up to parent subsectors."""
    t = Tables(spark, data_dir)
    return checks.base_parent_means(t.base_assumptions, t.size_class_map)


def factor_ranges(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Range of the published factors per scenario and variable."""
    p = Pipeline(spark, data_dir, preset)
    return checks.factor_ranges(p.target_factors, p.preset)


def control_rule_conflicts(spark: SparkSession, data_dir: str, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """Control entries defined more than once after the append."""
    return checks.control_rule_conflicts(Pipeline(spark, data_dir, preset).control.drop("__order"))


# ---- publishing -------------------------------------------------------------------

def published_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Default output folder of a publishing job: one per job and input folder.

    Re-running a job on the same inputs adds a version to the same folder; jobs
    run on other inputs publish elsewhere, so their results never mix.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, "published", name, digest)


def _publish_assumptions(p: Pipeline, root: str) -> DataFrame:
    version = publish.publish_assumptions_table(harmonize.assumptions_table(p.t.base_assumptions, p.wide), root)
    return publish.read_assumptions_table(p.spark, version)


def assumptions_table(
    spark: SparkSession, data_dir: str, out_path: str | None = None, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Publish the harmonized assumptions table and return it as written.

    Publishes a new annotated CSV version under ``out_path`` (default:
    :func:`published_path`); earlier versions stay, readers take the newest.
    """
    root = out_path or published_path(spark, "assumptions_table", data_dir)
    return _publish_assumptions(Pipeline(spark, data_dir, preset), root)


def assumptions_from_files(
    spark: SparkSession, data_dir: str, out_path: str | None = None, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """:func:`assumptions_table` from a folder of delivered CSV files (:mod:`harmonia.sources.files`)."""
    root = out_path or published_path(spark, "assumptions_from_files", data_dir)
    return _publish_assumptions(Pipeline(spark, data_dir, preset, DeliveredFiles), root)


def regional_assumptions(
    spark: SparkSession, data_dir: str, out_path: str | None = None, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Publish an assumptions table whose other regions follow the harmonized changes, apart from the usual one."""
    p = Pipeline(spark, data_dir, preset)
    table = harmonize.assumptions_table(p.t.base_assumptions, p.wide)
    changes = stage(harmonize.assumptions_changes(p.t.base_assumptions, p.wide), "changes")
    root = out_path or published_path(spark, "regional_assumptions", data_dir)
    version = publish.publish_assumptions_table(sensitivity.carry_over(table, changes, p.preset), root)
    return publish.read_assumptions_table(spark, version)


def high_progress_splice(
    spark: SparkSession, data_dir: str, out_path: str | None = None, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Publish an assumptions table of High-progress history and Advanced target values, apart from the usual one."""
    high = replace(
        preset,
        progress_cases=(preset.high_progress,),
        baseline_progress=preset.high_progress,
        baseline_scenario=preset.advanced_scenario,
    )
    return assumptions_table(spark, data_dir, out_path or published_path(spark, "high_progress_splice", data_dir), high)


def control_table(
    spark: SparkSession, data_dir: str, out_path: str | None = None, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Publish the scenario control table (rules plus new factors) and return it as written."""
    root = out_path or published_path(spark, "control_table", data_dir)
    version = publish.publish_control_table(Pipeline(spark, data_dir, preset).control, root)
    return publish.read_control_table(spark, version)


def control_from_files(
    spark: SparkSession, data_dir: str, out_path: str | None = None, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """:func:`control_table` from a folder of delivered CSV files (:mod:`harmonia.sources.files`)."""
    root = out_path or published_path(spark, "control_from_files", data_dir)
    version = publish.publish_control_table(Pipeline(spark, data_dir, preset, DeliveredFiles).control, root)
    return publish.read_control_table(spark, version)


def write_annotated_rules(
    spark: SparkSession, data_dir: str, out_path: str | None = None, preset: VehiclePreset = DEFAULT_PRESET
) -> DataFrame:
    """Publish the control table and count its rendered data lines as written."""
    root = out_path or published_path(spark, "control_table_lines", data_dir)
    version = publish.publish_control_table(Pipeline(spark, data_dir, preset).control, root)
    return publish.control_lines(spark, version)


def publish_all(
    spark: SparkSession, data_dir: str, out_root: str | None = None, preset: VehiclePreset = DEFAULT_PRESET
) -> dict[str, str]:
    """Publish the assumptions table and the control table in one run; returns their version folders.

    Both tables come from one :class:`Pipeline`, so the staged series and
    normalized target are computed once for the two outputs.
    """
    p = Pipeline(spark, data_dir, preset)
    root = (lambda name: f"{out_root.rstrip('/')}/{name}") if out_root else (
        lambda name: published_path(spark, name, data_dir))
    return {
        "assumptions_table": publish.publish_assumptions_table(
            harmonize.assumptions_table(p.t.base_assumptions, p.wide), root("assumptions_table")),
        "control_table": publish.publish_control_table(p.control, root("control_table")),
    }
