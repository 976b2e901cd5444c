"""CSV sources and the annotated sink: round trips with awkward values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.sources import csv as csvio
from harmonia.sources import readers

RULES_SCHEMA = "scenario string, supplysector string, subsector string, technology string, variable string, " \
               "value string, adj_factor double, rule_number int"

# Made-up rule rows for the test: nulls, commas, quotes, a leading '#', blanks and whole numbers.
ODD_RULES = [
    ("HiTech", "trn_pass_road_LDV_4W", "Car", "BEV", "input.cost", "2025", 1.0, None),
    ("IRA", "trn, with comma", "Car", 'say "hi"', "coefficient", "2030", 0.958, 3),
    ("#hash", " leading", "trailing ", "NG", "from.year", "linear", None, None),
    ("MidTech", "x", "y", "z", "to.value", "0.167", 1e-05, 12),
    ("MidTech", "x", "y", "z", "to.value", "0.167", 123456789.25, None),
]


def test_rendered_line_format(spark):
    df = spark.createDataFrame(ODD_RULES[:1], RULES_SCHEMA)
    line = df.select(csvio.render_line(df).alias("l")).first()["l"]
    assert line == "HiTech,trn_pass_road_LDV_4W,Car,BEV,input.cost,2025,1,NA"


def test_rendered_text_quoting(spark):
    df = spark.createDataFrame(ODD_RULES[1:3], RULES_SCHEMA)
    lines = sorted(r["l"] for r in df.select(csvio.render_line(df).alias("l")).collect())
    assert lines == [
        '"#hash", leading,trailing ,NG,from.year,linear,NA,NA',
        'IRA,"trn, with comma",Car,"say ""hi""",coefficient,2030,0.958,3',
    ]


def test_annotated_round_trip_over_several_files(spark, scratch):
    df = spark.createDataFrame(ODD_RULES, RULES_SCHEMA).repartition(3)
    path = os.path.join(scratch(), "rules")
    preamble = csvio.preamble_lines({"File": "rules.csv", "Column types": "ccccccni"}, 7)
    csvio.write_annotated_csv(df, path, preamble)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) >= 2
    for name in files:
        with open(os.path.join(path, name)) as fh:
            head = [next(fh).rstrip("\n") for _ in range(8)]
        assert head[:7] == preamble and head[6] == "# ----------"
        assert head[7].startswith("scenario,supplysector")
    back = readers.read_annotated_rules(spark, path)
    assert back.schema == spark.createDataFrame([], RULES_SCHEMA).schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD_RULES, key=repr)


def test_existing_output_is_never_replaced(spark, scratch):
    from pyspark.errors import PySparkException

    df = spark.createDataFrame(ODD_RULES, RULES_SCHEMA)
    path = os.path.join(scratch(), "rules")
    csvio.write_annotated_csv(df, path, csvio.preamble_lines({"File": "rules.csv"}, 7))
    with pytest.raises(PySparkException):
        csvio.write_annotated_csv(df, path, csvio.preamble_lines({"File": "rules.csv"}, 7))
    assert readers.read_annotated_rules(spark, path).count() == len(ODD_RULES)


def test_republishing_adds_an_identical_version(spark, scratch):
    from harmonia.plans import publish, scenarios
    from harmonia.sources.versions import committed_versions, latest_version

    rules = spark.createDataFrame(ODD_RULES, RULES_SCHEMA)
    factors = spark.createDataFrame(
        [(2025, "trn_pass_road_LDV_4W", "Car", "BEV", "input.cost", 0.95, 1.05)],
        "year int, supplysector string, subsector string, technology string, variable string, "
        "factor_advanced double, factor_conservative double",
    )
    root = scratch("published")
    first = publish.publish_control_table(scenarios.control_table(factors, rules), root)
    second = publish.publish_control_table(scenarios.control_table(factors, rules), root)
    assert committed_versions(spark, root) == [first, second]
    assert latest_version(spark, root) == second
    rows = lambda path: sorted(map(tuple, publish.read_control_table(spark, path).collect()), key=repr)
    assert rows(first) == rows(second)
    assert len(rows(second)) == len(ODD_RULES) + 2
    latest = sorted(map(tuple, publish.read_latest_control_table(spark, root).collect()), key=repr)
    assert latest == rows(second)


def test_preamble_skipped_by_count_not_content(spark, scratch):
    path = os.path.join(scratch(), "plain.csv")
    with open(path, "w") as fh:
        fh.write("meta one\nmeta two\na,b\n1,x\n2,NA\n")
    df = csvio.read_annotated_csv(spark, path, 2, {"a": T.IntegerType()})
    assert sorted(map(tuple, df.collect()), key=repr) == [(1, "x"), (2, None)]


def test_read_csv_skips_blank_lines_and_keeps_blanks_in_text(spark, scratch):
    path = os.path.join(scratch(), "target.csv")
    with open(path, "w") as fh:
        fh.write("scenario,year,label,value\nMid,2025,Light duty ,1.5\n\nAdvanced,2030, Compact,\n\n")
    types = {"scenario": T.StringType(), "year": T.IntegerType(), "label": T.StringType(), "value": T.DoubleType()}
    rows = sorted(map(tuple, csvio.read_csv(spark, path, types).collect()), key=repr)
    assert rows == [("Advanced", 2030, " Compact", None), ("Mid", 2025, "Light duty ", 1.5)]


def test_read_columns_by_verbose_header(spark, scratch):
    path = os.path.join(scratch(), "export.csv")
    headers = [h for h, _, _ in readers.SIM_EXPORT_COLUMNS]
    quoted = ",".join(f'"{h}"' if "," in h else h for h in ["Extra: {x}", *reversed(headers)])
    values = ["skip", "210.5", "31.2", "30000", "1400", "Base", "Low", "BEV200", "Compact", "2023"]
    with open(path, "w") as fh:
        fh.write(quoted + "\n" + ",".join(values) + "\n")
    row = readers.read_sim_export(spark, path).first()
    assert tuple(row) == (2023, "Compact", "BEV200", "Low", "Base", 1400.0, 30000.0, 31.2, 210.5)


def test_base_annotated_reads_year_headers(spark, scratch):
    path = os.path.join(scratch(), "base.csv")
    keys = "ucd_region,ucd_sector,mode,size_class,ucd_technology,ucd_fuel,variable,unit"
    years = ",".join(str(y) for y in range(2005, 2101, 5))
    cells = ",".join(["1.5", ""] * 10)
    with open(path, "w") as fh:
        fh.write("#\n" * 6 + f"{keys},{years}\nUSA,Passenger,LDV_4W,Car,BEV,Electricity,intensity,MJ/vkm ,{cells}\n")
    row = readers.read_base_annotated(spark, path).first()
    assert row["unit"] == "MJ/vkm " and row["y2005"] == 1.5 and row["y2010"] is None and row["y2095"] == 1.5


def test_double_formatting(spark):
    df = spark.createDataFrame([(1.0,), (0.958,), (1e-05,), (-2.5,), (None,), (1234567.0,)], "x double")
    out = [r["s"] for r in df.select(csvio.format_double(F.col("x")).alias("s")).collect()]
    assert out == ["1", "0.958", "0.00001", "-2.5", "NA", "1234567"]


def written_files(folder: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    return folder


def test_columns_are_found_by_header_in_every_file(spark, scratch):
    types = {"a": T.IntegerType(), "b, c": T.StringType()}
    expected = [(1, "x"), (2, "y"), (3, ""), (4, None)]
    plain = {"1.csv": 'a,"b, c"\n1,x\n', "2 {x}.csv": '"b, c",other,a\ny,0,2\n"",0,3\n', "3.csv": 'a,"b, c"\n4,\n', "4.csv": ""}
    found = csvio.read_csv(spark, written_files(scratch("orders"), plain), types)
    assert sorted(map(tuple, found.collect())) == expected
    plain["2 {x}.csv"] = '"b, c",a\ny,2\n"",3\n'
    noted = {name: f"# meta {name}\n{text}" for name, text in plain.items()}
    found = csvio.read_annotated_csv(spark, written_files(scratch("noted"), noted), 1, types)
    assert found.columns == ["a", "b, c"]
    assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("header", ["b\n", "B,A\n"])
def test_a_file_without_a_needed_column_is_refused(spark, scratch, header):
    folder = written_files(scratch("lacking"), {"1.csv": "a,b\n1,2\n", "2.csv": header + "3\n"})
    with pytest.raises(ValueError, match="not in header"):
        csvio.read_csv(spark, folder, {"a": T.StringType(), "b": T.StringType()})
    with pytest.raises(ValueError, match="not in header"):
        csvio.read_annotated_csv(spark, folder, 0, {})


def test_headers_in_any_case(spark, scratch):
    folder = written_files(scratch("cases"), {"1.csv": "Code,NAME\n1,x\n", "2.csv": "name,code\ny,2\n"})
    found = csvio.read_csv(spark, folder, {"name": T.StringType(), "code": T.IntegerType()}, match_case=False)
    assert found.columns == ["name", "code"]
    assert sorted(map(tuple, found.collect())) == [("x", 1), ("y", 2)]


@pytest.mark.parametrize("split_bytes", [40, 100_000])
def test_line_breaks_in_text_survive_any_split(spark, scratch, split_bytes):
    # Made-up texts: quotes, blank lines and both kinds of line breaks inside quoted fields.
    texts = ["plain", "two\nlines", "\n\nblank lines\n", 'a "quoted"\nword, and ""', "", "x\r\ny", '"', "\n", "long " * 40 + "\nend", "NA"]
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    body = {n: "".join(f"{n * 100 + i},{quoted(t)}\n" + "\n" * (i % 3 == 0) for i, t in enumerate(texts * 3)) for n in range(3)}
    files = {f"{n}.csv": f'# odd 6" quote {n}\nid,text\n{text}' for n, text in body.items()}
    files["2.csv"] = files["2.csv"].rstrip("\n")
    folder = written_files(scratch("breaks"), files)
    conf = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        found = csvio.read_annotated_csv(spark, folder, 1, {"id": T.IntegerType()}).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, found)) == [(n * 100 + i, t) for n in range(3) for i, t in enumerate(texts * 3)]


def test_lines_may_end_in_two_signs(spark, scratch):
    folder = written_files(scratch("endings"), {"1.csv": "# meta\r\na,b\r\n1,x\r\n\r\n2,\r\n"})
    assert sorted(map(tuple, csvio.read_annotated_csv(spark, folder, 1, {}).collect())) == [("1", "x"), ("2", None)]


def test_same_headers_over_files_read(spark, scratch):
    folder = scratch("headers_ok")
    for i in range(3):
        with open(os.path.join(folder, f"part-{i}.csv"), "w") as fh:
            fh.write(f"# meta {i}\n# more\na,b\n{i},x\n{i},NA\n")
    df = csvio.read_annotated_csv(spark, folder, 2, {"a": T.IntegerType()})
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        [(i, v) for i in range(3) for v in ("x", None)], key=repr)


def test_empty_table_round_trip(spark, scratch):
    from harmonia.plans import publish

    empty = spark.createDataFrame([], RULES_SCHEMA).withColumn(
        "__order", F.struct(F.lit(0).alias("part"), F.lit(0).cast("long").alias("seq"),
                            F.lit(None).cast("string").alias("scenario"), F.lit(None).cast("int").alias("year"),
                            F.lit(None).cast("string").alias("subsector"),
                            F.lit(None).cast("string").alias("technology"),
                            F.lit(None).cast("int").alias("variable_rank")))
    version = publish.publish_control_table(empty, scratch())
    back = publish.read_control_table(spark, version)
    assert back.count() == 0
    assert back.columns == RULES_SCHEMA.replace(",", "").split()[::2]


def test_any_double_and_text_survive_a_round_trip(spark, scratch):
    # Made-up values for the test: tiny and huge numbers, line breaks, quotes and text that looks like a null.
    numbers = [1.2345678901234567e-4, 1e-20, 5e-324, 1.7976931348623157e308, -3.3e-9, 123456789012345680.0, 0.1]
    texts = ["two\nlines", 'quote "x"\n, and more', "NA", "", "x,NA,y", "#", None]
    rows = [(t, "s", "u", "t", "v", "1", n, i) for i, (t, n) in enumerate(zip(texts, numbers))]
    df = spark.createDataFrame(rows, RULES_SCHEMA).repartition(2)
    path = os.path.join(scratch(), "rules")
    csvio.write_annotated_csv(df, path, csvio.preamble_lines({"File": "rules.csv"}, 7))
    assert sorted(map(tuple, readers.read_annotated_rules(spark, path).collect()), key=lambda r: r[7]) == rows
    records = [r.value for r in csvio.annotated_data_records(spark, path, 7).collect()]
    assert len(records) == len(rows) and all("E" not in r for r in records)


def test_annotated_lines_are_not_shuffled(spark, scratch):
    path = os.path.join(scratch(), "plain.csv")
    with open(path, "w") as fh:
        fh.write("meta\na,b\n1,x\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = csvio.read_annotated_csv(spark, path, 1, {})._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_published_assumptions_keep_line_breaks(spark, scratch):
    from harmonia.plans import publish
    from harmonia.sources.tables import SCHEMAS

    # Made-up rows whose texts hold line breaks, an empty text and one that reads like a null.
    rows = [("USA", "two\nlines", "", "NA", None, "x", "intensity", "MJ/vkm", 1.5, *[None] * 19), (*"abcdefgh", *[2.0] * 20)]
    table = spark.createDataFrame(rows, SCHEMAS["base_assumptions"])
    version = publish.publish_assumptions_table(table, scratch("published"))
    found = publish.read_assumptions_table(spark, version)
    assert sorted(map(tuple, found.collect())) == sorted(rows)
