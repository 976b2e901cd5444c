"""Jobs on the small tables with nulls, repeated rows and repeated keys.

Lenient jobs must still equal their SQL statements; strict jobs must stop
with the documented error; the pre-flight checks must name the keys that
stop them.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from harmonia import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views
from tests.test_expected_sql import CASES

ODD = data_root() / "odd"
pytestmark = pytest.mark.skipif(not ODD.is_dir(), reason="no odd tables in the data folder")

STRICT = {
    "splice_series": "anchor ratio",
    "wide_update_table": "anchor ratio",
    "assumptions_table": "anchor ratio",
    "base_rows_kept": "anchor ratio",
    "upsert_report": "anchor ratio",
    "assumptions_changes": "anchor ratio",
    "pivot_duplicate_check": "anchor ratio",
    "trend_panels": "anchor ratio",
    "high_progress_splice": "anchor ratio",
    "yearly_assumptions": "anchor ratio",
    "scenario_values": "anchor ratio",
    "regional_assumptions": "anchor ratio",
    "study_withdrawal": "anchor ratio",
    "factor_spread": "size-class parent",
    "scenario_factors": "size-class parent",
    "source_scenario_factors": "size-class parent",
    "compare_factors": "size-class parent",
    "control_table": "size-class parent",
    "write_annotated_rules": "size-class parent",
    "factor_ranges": "size-class parent",
    "control_rule_conflicts": "size-class parent",
}
LENIENT = sorted(set(CASES) - set(STRICT))


@pytest.mark.parametrize("name", LENIENT)
def test_lenient_job_matches_sql_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, str(ODD))
    assert_same_rows(df.collect(), duck_views(str(ODD)).execute(CASES[name]).fetchall(), df.columns)


@pytest.mark.parametrize("name", sorted(STRICT))
def test_strict_job_stops_on_odd_tables(spark, name):
    with pytest.raises(PySparkException, match=STRICT[name]):
        getattr(jobs, name)(spark, str(ODD)).collect()


def test_checks_name_the_blocking_keys(spark):
    gaps = jobs.anchor_gap_check(spark, str(ODD)).collect()
    assert gaps and {r["reason"] for r in gaps} <= {"missing", "null"}
    parents = jobs.hierarchy_gap_check(spark, str(ODD)).collect()
    assert any(r["size_class"] is None and r["problem"] == "missing" for r in parents)
