"""Plan shape: no Python in the hot path, partitioned windows, broadcast crosswalk, pruned scans."""

from __future__ import annotations

import pytest

from harmonia import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["prepare_source", "build_series", "normalize_target", "sim_rejects",
                                  "fill_base_gaps", "sim_row_metrics"])
def test_no_python_udf(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_windows_are_partitioned(spark, small_dir):
    text = plan_text(jobs.fill_base_gaps(spark, small_dir))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_crosswalk_is_broadcast(spark, small_dir):
    text = plan_text(jobs.prepare_source(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_sim_scan_is_pruned_and_filtered(spark, small_dir):
    text = jobs.prepare_source(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "sim_vehicles.parquet" in line or "FileScan parquet" in line]
    joined = " ".join(scan)
    assert "notes" not in joined and "component_sizing" not in joined
    assert "PushedFilters" in joined and "performance" in joined


def test_merge_does_not_shuffle_the_base_table(spark, small_dir):
    text = plan_text(jobs.assumptions_table_frame(spark, small_dir))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text


def test_series_aggregate_is_partial_before_the_shuffle(spark, small_dir):
    from harmonia.plans import harmonize

    p = jobs.Pipeline(spark, small_dir)
    text = plan_text(harmonize.build_series(p.runs, p.preset))
    assert "partial_avg" in text and "partial_count" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("name, columns", [
    ("prepare_source", ["progress", "performance"]),
    ("target_rows", ["vehicle_weight_category", "metric", "vehicle_detail"]),
])
def test_selections_reach_the_scan(spark, small_dir, name, columns):
    from harmonia.plans import harmonize
    from harmonia.sources.tables import load_table

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = jobs.prepare_source(spark, small_dir) if name == "prepare_source" else harmonize.target_selection(
        load_table(spark, small_dir, "target_vehicles"))
    text = df._jdf.queryExecution().executedPlan().toString()
    pushed = " ".join(part.split("ReadSchema")[0] for part in text.split("PushedFilters")[1:])
    assert all(column in pushed for column in columns)
