"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from harmonia import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"assumptions_table", "build_series", "control_table", "late_exports"} <= names


def test_writes_a_job_to_a_new_folder(spark, small_dir, scratch):
    out = os.path.join(scratch("cli"), "anchor_ratios")
    assert cli.main(["anchor_ratios", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0
    with pytest.raises(Exception):
        cli.main(["anchor_ratios", "--data", small_dir, "--out", out])


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--data", "/nowhere"])
