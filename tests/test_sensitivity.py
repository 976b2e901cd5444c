"""Sums that partitioning doesn't change, exact percentiles, and series without single studies."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harmonia import jobs
from harmonia.operators.ranks import exact_percentiles
from harmonia.operators.relational import group_mean, join_on_keys
from harmonia.plans import harmonize
from harmonia.sources.tables import Tables
from tests.test_properties import close

DOUBLES = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(DOUBLES, min_size=1, max_size=60), st.integers(2, 7), st.randoms())
def test_means_do_not_depend_on_partitioning(spark, values, parts, random):
    def mean(rows, n):
        df = spark.createDataFrame([("a", v) for v in rows], "k string, v double").repartition(n)
        return group_mean(df, ["k"], ["v"]).collect()[0]["v"]

    shuffled = random.sample(values, len(values))
    got = mean(values, 1)
    assert got == mean(shuffled, parts)
    assert math.isclose(got, math.fsum(values) / len(values), rel_tol=1e-12, abs_tol=1e-17)


def test_means_of_values_that_decimals_cannot_hold(spark):
    rows = [("large", 1e300), ("large", 3e300), ("nan", math.nan), ("nan", 1.0), ("null", None), ("null", 1.0)]
    means = dict(group_mean(spark.createDataFrame(rows, "k string, v double"), ["k"], ["v"]).collect())
    assert means["large"] == 2e300 and math.isnan(means["nan"]) and means["null"] is None


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "ties": rng.integers(0, 4, 500).astype(float),
        "spread": rng.normal(size=1001),
        None: np.array([2.5, -1.0]),
        "single": np.array([7.0]),
    }
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("ties", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", {"low": 5, "mid": 50, "top": 100}).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k]["n"] == len(values)
        want = np.percentile(values, [5, 50, 100])
        assert np.allclose([got[k]["low"], got[k]["mid"], got[k]["top"]], want, rtol=1e-12)


class WithoutStudy(Tables):
    """The input tables with one study's runs removed."""

    study = ""

    def __getattr__(self, name):
        table = super().__getattr__(name)
        return table.where(F.col("study") != self.study) if name == "sim_vehicles" else table


def test_study_withdrawal_equals_rerun_without_the_study(spark, small_dir):
    rows = jobs.study_withdrawal(spark, small_dir).collect()
    studies = {r["study"] for r in rows}
    assert len(studies) > 1
    changed = 0
    for study in sorted(studies)[:3]:
        source = type("Rest", (WithoutStudy,), {"study": study})
        p = jobs.Pipeline(spark, small_dir, source=source)
        history = join_on_keys(harmonize.history_rows(p.series), p.ratios, harmonize.SERIES_KEYS, "left")
        want = {
            (r["size_class"], r["technology"], r["variable"], r["year"]): r["value"] * r["ratio"]
            for r in history.collect()
            if r["value"] is not None and r["ratio"] is not None
        }
        for r in (r for r in rows if r["study"] == study):
            key = (r["size_class"], r["ucd_technology"], r["variable"], r["year"])
            assert close(r["value_without"], want.get(key)), (study, key)
            changed += r["ratio"] is not None and abs(r["ratio"] - 1) > 1e-6
    assert changed


def test_study_withdrawal_counts_rows_of_the_series(spark, small_dir):
    rows = jobs.study_withdrawal(spark, small_dir).select("study", "size_class", "ucd_technology", "n_rows").distinct()
    prepared = jobs.prepare_source(spark, small_dir).where("progress = 'Low'").select("run_id", "size_class", "technology")
    studies = Tables(spark, small_dir).sim_vehicles.select("run_id", "study").distinct()
    want = prepared.join(studies, "run_id").groupBy("study", "size_class", "technology").count()
    assert set(map(tuple, rows.collect())) <= set(map(tuple, want.collect()))
