"""Both publishing jobs from delivered CSV files."""

from __future__ import annotations

import csv
import os

import pytest

from harmonia import jobs
from harmonia.sources import readers
from harmonia.sources.files import DeliveredFiles
from harmonia.sources.tables import SCHEMAS, load_table
from tests.compare import assert_same_rows
from tests.conftest import duck_views
from tests.test_expected_sql import CASES

PREAMBLES = {"base_assumptions": 6, "scenario_rules": 7, "size_class_map": 7}
INPUTS = ["target_vehicles", "base_assumptions", "scenario_rules", "size_class_map", "detail_map", "passenger_tech_map", "price_index"]


def write_file(path: str, names: list[str], rows: list[tuple], preamble: int = 0) -> None:
    """A CSV file by Python's own writer: null is an empty field, all text is quoted."""
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write("# meta\n" * preamble)
        csv.writer(fh, lineterminator="\n").writerow(names)
        for row in rows:
            cells = ['"' + x.replace('"', '""') + '"' if isinstance(x, str) else "" if x is None else repr(x) for x in row]
            fh.write(",".join(cells) + "\n")


@pytest.fixture(scope="module")
def delivery(spark, small_dir, tmp_path_factory):
    """The small tables as files: one file each, but for the two large inputs, whose files differ in column order."""
    folder = tmp_path_factory.mktemp("delivery")
    headers = {out: header for header, out, _ in readers.SIM_EXPORT_COLUMNS}
    for name in ["sim_vehicles", *INPUTS]:
        table = load_table(spark, small_dir, name)
        rows = [tuple(row) for row in table.collect()]
        names = [c.removeprefix("y") if c[1:].isdigit() else c for c in table.columns]
        if name == "sim_vehicles":
            kept = [i for i, c in enumerate(names) if c in headers]
            names, rows = [headers[names[i]] for i in kept], [tuple(row[i] for i in kept) for row in rows]
        if name == "detail_map":
            names = [c.upper() for c in names]
        path = folder / f"{name}.csv"
        if name in ("sim_vehicles", "target_vehicles"):
            os.mkdir(path)
            write_file(f"{path}/1.csv", names, rows[::2])
            write_file(f"{path}/2.csv", names[::-1], [row[::-1] for row in rows[1::2]])
        else:
            write_file(str(path), names, rows, PREAMBLES.get(name, 0))
    return folder


@pytest.mark.parametrize("name", INPUTS)
def test_files_hold_what_the_tables_do(spark, small_dir, delivery, name):
    found = getattr(DeliveredFiles(spark, str(delivery)), name)
    assert found.columns == SCHEMAS[name].names
    assert_same_rows(found.collect(), load_table(spark, small_dir, name).collect(), found.columns)


@pytest.mark.parametrize("name, same_as", [("assumptions_from_files", "assumptions_table"), ("control_from_files", "control_table")])
def test_jobs_from_files_publish_the_same(spark, small_dir, delivery, scratch, name, same_as):
    found = getattr(jobs, name)(spark, str(delivery), scratch(name))
    assert_same_rows(found.collect(), duck_views(small_dir).execute(CASES[same_as]).fetchall(), found.columns)


def test_a_missing_column_keeps_the_earlier_output(spark, delivery, scratch, tmp_path):
    from harmonia.plans import publish
    from harmonia.sources.versions import committed_versions

    root = scratch("kept")
    first = jobs.control_from_files(spark, str(delivery), root).count()
    for entry in os.listdir(delivery):
        if entry != "target_vehicles.csv":
            os.symlink(delivery / entry, tmp_path / entry)
    os.mkdir(tmp_path / "target_vehicles.csv")
    os.symlink(delivery / "target_vehicles.csv" / "1.csv", tmp_path / "target_vehicles.csv" / "1.csv")
    write_file(str(tmp_path / "target_vehicles.csv" / "2.csv"), ["scenario", "year"], [("Mid", 2025)])
    with pytest.raises(ValueError, match="not in header"):
        jobs.control_from_files(spark, str(tmp_path), root)
    assert len(committed_versions(spark, root)) == 1
    assert publish.read_latest_control_table(spark, root).count() == first


def test_empty_text_stays_apart_from_null(spark, tmp_path):
    # Made-up rows of the size-class hierarchy and of the detail map.
    write_file(str(tmp_path / "size_class_map.csv"), SCHEMAS["size_class_map"].names, [("USA", "", None, " a", "two\nlines")], 7)
    write_file(str(tmp_path / "detail_map.csv"), SCHEMAS["detail_map"].names, [("LDV", "", "é ", None, "")])
    files = DeliveredFiles(spark, str(tmp_path))
    assert tuple(files.size_class_map.first()) == ("USA", "", None, " a", "two\nlines")
    assert tuple(files.detail_map.first()) == ("LDV", "", "é ", None, "")
