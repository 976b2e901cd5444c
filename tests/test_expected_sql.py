"""Every deterministic job equals its expected-result SQL statement on the same tables."""

from __future__ import annotations

import pytest

from harmonia import jobs
from harmonia.plans import expected_sql as R
from tests.compare import assert_same_rows
from tests.conftest import duck_views

CASES = {
    "build_crosswalk": R.BUILD_CROSSWALK,
    "freight_crosswalk": R.FREIGHT_CROSSWALK,
    "crosswalk_ambiguity": R.CROSSWALK_AMBIGUITY,
    "prepare_source": R.PREPARE_SOURCE,
    "sim_grid": R.SIM_GRID,
    "build_series": R.BUILD_SERIES,
    "normalize_target": R.NORMALIZE_TARGET,
    "compare_sources": R.COMPARE_SOURCES,
    "source_gap_by_year": R.SOURCE_GAP_BY_YEAR,
    "anchor_ratios": R.ANCHOR_RATIOS,
    "anchor_gap_check": R.ANCHOR_GAP_CHECK,
    "splice_series": R.SPLICE_SERIES,
    "pivot_duplicate_check": R.PIVOT_DUPLICATE_CHECK,
    "wide_update_table": R.WIDE_UPDATE_TABLE,
    "yearly_assumptions": R.YEARLY_ASSUMPTIONS,
    "assumptions_table": R.ASSUMPTIONS_TABLE,
    "base_rows_kept": R.BASE_ROWS_KEPT,
    "upsert_report": R.UPSERT_REPORT,
    "assumptions_changes": R.ASSUMPTIONS_CHANGES,
    "trend_panels": R.TREND_PANELS,
    "scenario_factors": R.SCENARIO_FACTORS,
    "source_scenario_factors": R.SOURCE_SCENARIO_FACTORS,
    "compare_factors": R.COMPARE_FACTORS,
    "control_table": R.CONTROL_TABLE,
    "write_annotated_rules": R.WRITE_ANNOTATED_RULES,
    "factor_ranges": R.FACTOR_RANGES,
    "control_rule_conflicts": R.CONTROL_RULE_CONFLICTS,
    "progress_pair_check": R.PROGRESS_PAIR_CHECK,
    "series_coverage": R.SERIES_COVERAGE,
    "hierarchy_gap_check": R.HIERARCHY_GAP_CHECK,
    "target_scenario_wide": R.TARGET_SCENARIO_WIDE,
    "repeated_runs": R.REPEATED_RUNS,
    "sim_cell_means": R.SIM_CELL_MEANS,
    "lookup_technology": R.LOOKUP_TECHNOLOGY,
    "sim_row_metrics": R.SIM_ROW_METRICS,
    "sim_rejects": R.SIM_REJECTS,
    "target_rejects": R.TARGET_REJECTS,
    "class_recode_summary": R.CLASS_RECODE_SUMMARY,
    "detail_recode_summary": R.DETAIL_RECODE_SUMMARY,
    "deflate_target_prices": R.DEFLATE_TARGET_PRICES,
    "base_long": R.BASE_LONG,
    "base_key_repeats": R.BASE_KEY_REPEATS,
    "interpolate_inner": R.INTERPOLATE_INNER,
    "fill_base_gaps": R.FILL_BASE_GAPS,
    "base_parent_means": R.BASE_PARENT_MEANS,
    "late_exports": R.LATE_EXPORTS,
    "freight_series": R.FREIGHT_SERIES,
    "high_progress_splice": R.HIGH_PROGRESS_SPLICE,
    "masked_gaps": R.MASKED_GAPS,
    "scenario_values": R.SCENARIO_VALUES,
    "series_vintages": R.SERIES_VINTAGES,
    "factor_spread": R.FACTOR_SPREAD,
    "regional_assumptions": R.REGIONAL_ASSUMPTIONS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    con = duck_views(small_dir)
    duck = con.execute(CASES[name])
    assert [d[0] for d in duck.description] == df.columns
    assert_same_rows(df.collect(), duck.fetchall(), df.columns)
