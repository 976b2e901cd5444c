"""Properties checked against brute-force versions on generated series."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harmonia import jobs
from harmonia.operators.series import fill_grid
from harmonia.plans import harmonize

GRID = list(range(2005, 2051, 5))
YEARS = st.sampled_from([2003, 2005, 2008, 2010, 2015, 2018, 2022, 2023, 2030, 2041, 2050, 2052])
VALUES = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
SERIES = st.dictionaries(YEARS, VALUES, min_size=0, max_size=8)


def brute_fill(points: dict[int, float | None], grid: list[int], hold_ends: bool) -> dict[int, float | None]:
    """Straightforward per-year interpolation, the definition the window plan must equal."""
    years = sorted(set(grid) | set(points))
    known = sorted((y, v) for y, v in points.items() if v is not None)
    out = {}
    for year in years:
        if len(known) < 2:
            out[year] = None
            continue
        if points.get(year) is not None:
            out[year] = points[year]
            continue
        before = [(y, v) for y, v in known if y < year]
        after = [(y, v) for y, v in known if y > year]
        if before and after:
            (t0, v0), (t1, v1) = before[-1], after[0]
            out[year] = v0 + (v1 - v0) * ((year - t0) / (t1 - t0))
        elif hold_ends:
            out[year] = (before[-1] if before else after[0])[1]
        else:
            out[year] = None
    return out


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(SERIES, min_size=1, max_size=4), st.booleans())
def test_fill_grid_equals_brute_force(spark, batch, hold_ends):
    rows = [(f"s{i}", y, v) for i, pts in enumerate(batch) for y, v in pts.items()]
    if not rows:
        return
    df = spark.createDataFrame(rows, "k string, year int, value double")
    got: dict[str, dict[int, float | None]] = {}
    for r in fill_grid(df, ["k"], "year", "value", GRID, hold_ends=hold_ends).collect():
        got.setdefault(r["k"], {})[r["year"]] = r["value"]
    for i, pts in enumerate(batch):
        if not pts:
            continue
        want = brute_fill(pts, GRID, hold_ends)
        assert set(got[f"s{i}"]) == set(want)
        assert all(close(got[f"s{i}"][y], want[y]) for y in want)


def test_scaled_history_meets_target_at_anchor(spark, small_dir):
    p = jobs.Pipeline(spark, small_dir)
    history = harmonize.history_rows(p.series, p.preset).where(F.col("year") == p.preset.anchor_year)
    scaled = history.join(p.ratios, harmonize.SERIES_KEYS).select(
        *harmonize.SERIES_KEYS, (F.col("value") * F.col("ratio")).alias("scaled"))
    target = p.paired.where(F.col("year") == p.preset.anchor_year).select(*harmonize.SERIES_KEYS, "target_value")
    rows = scaled.join(target, harmonize.SERIES_KEYS).collect()
    assert rows
    assert all(close(r["scaled"], r["target_value"]) for r in rows)


def unsigned_zero(rows):
    """Rows with -0.0 written as 0.0: both print as 0 in CSV and compare equal."""
    return sorted((tuple(0.0 if isinstance(v, float) and v == 0 else v for v in r) for r in rows), key=repr)


TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('abNA ,"#;éü-_.0')), min_size=0, max_size=8).filter(
        lambda t: t != "NA"),
)
NUMBER = st.one_of(st.none(), st.floats(min_value=-1e9, max_value=1e9, allow_nan=False).map(lambda x: round(x, 6)))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, TEXT, NUMBER, st.one_of(st.none(), st.integers(-1000, 1000))), min_size=1, max_size=12))
def test_annotated_csv_round_trip(spark, scratch, rows):
    from pyspark.sql import types as T

    from harmonia.sources import csv as csvio

    schema = "a string, b string, x double, n int"
    df = spark.createDataFrame(rows, schema).repartition(2)
    path = f"{scratch('roundtrip')}/out"
    csvio.write_annotated_csv(df, path, csvio.preamble_lines({"File": "t"}, 7))
    back = csvio.read_annotated_csv(spark, path, 7, {"x": T.DoubleType(), "n": T.IntegerType()})
    assert unsigned_zero(map(tuple, back.collect())) == unsigned_zero(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, TEXT, NUMBER, st.one_of(st.none(), st.integers(-1000, 1000))), min_size=1, max_size=12))
def test_headed_csv_round_trip(spark, scratch, rows):
    from pyspark.sql import types as T

    from harmonia.sources import csv as csvio

    schema = "a string, b string, x double, n int"
    df = spark.createDataFrame(rows, schema).repartition(2)
    path = f"{scratch('headed')}/out"
    lines = df.select(csvio.render_line(df, null_text="").alias("value"))
    csvio.write_framed_lines(lines, path, [csvio.header_line(df.columns)])
    types = {"a": T.StringType(), "b": T.StringType(), "x": T.DoubleType(), "n": T.IntegerType()}
    got = csvio.read_csv(spark, path, types).collect()
    # Empty text is written in quotes, which tell it from null.
    assert unsigned_zero(map(tuple, got)) == unsigned_zero(rows)
