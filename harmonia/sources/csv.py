"""CSV sources and the annotated CSV sink.

* :func:`read_csv` reads headed CSV files with declared types, splittable, with
  blank lines skipped and text kept exactly (no trimming).  Columns are found by
  header in every file.
* :func:`read_csv_columns` takes named columns of a wide export whose headers
  may contain commas; the CSV reader prunes the other columns.
* :func:`read_annotated_csv` skips a metadata preamble by line count, per
  file.  Records are parsed on the JVM with ``from_csv``.  Quoted text may hold line
  breaks: counts of quotes tell where records end, so even such files are read in splits.
* :func:`write_annotated_csv` renders rows to text lines with native
  expressions and writes each output file as preamble, header, rows.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.operators.relational import lowercase_columns, union_by_name
from harmonia.session import stage

NA = "NA"
# Files whose first lines are read at the same time.
HEADER_READERS = 16
# Stands for an unquoted null while a line is parsed, as the parser can't tell it from the same text in quotes.
_NULL_MARK = "\x01"


# ---- reading ------------------------------------------------------------------

def _csv_options(null_value: str = "") -> dict[str, str]:
    return {
        "header": "true",
        # The parser gives this for an unquoted empty field too, so a quoted one stays empty text.
        "nullValue": null_value or _NULL_MARK,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
    }


@dataclass(frozen=True)
class Layout:
    """Files that share a header, as paths that a reader takes, and the names in it."""

    files: tuple[str, ...]
    names: tuple[str, ...]


def _header_line(spark: SparkSession, file: str, skip_lines: int) -> tuple[str, str | None]:
    """A file's path and its first line after ``skip_lines`` that isn't blank, read without the rest."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    reader = jvm.java.io.BufferedReader(
        jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
    )
    try:
        line, number = reader.readLine(), 0
        while line is not None and (number < skip_lines or not line):
            line, number = reader.readLine(), number + 1
    finally:
        reader.close()
    return path.toString(), line


def header_layouts(spark: SparkSession, path: str, skip_lines: int = 0) -> list[Layout]:
    """The files under ``path`` by header, which follows ``skip_lines`` lines; files without one are left out.

    Only the first lines of each file are read.
    """
    with ThreadPool(HEADER_READERS) as pool:
        heads = pool.map(lambda file: _header_line(spark, file, skip_lines), sorted(spark.read.text(path).inputFiles()))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, line in heads:
        if line is not None:
            names = tuple(_split_header(line.removeprefix("\ufeff")))
            # Readers take wildcards, so the signs of these are escaped.
            found.setdefault(names, []).append(re.sub(r"([*?{}\[\]\\])", r"\\\1", file))
    if not found:
        raise FileNotFoundError(f"no header line after {skip_lines} lines in any file under {path}")
    return [Layout(tuple(files), names) for names, files in found.items()]


def _split_header(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line)))


def _needed(layout: Layout, needed: Iterable[str], path: str) -> None:
    if missing := [c for c in needed if c not in layout.names]:
        raise ValueError(f"columns {missing} not in header of {layout.files[0]} under {path}")


def _typed_schema(names: Sequence[str], types: Mapping[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in names])


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, T.DataType],
    null_value: str = "",
    multiline: bool = False,
    match_case: bool = True,
) -> DataFrame:
    """Read headed CSV files, finding and typing columns by header; returns the declared columns in order.

    The files of a folder may order their columns differently and hold others besides; each
    header gets a scan of its own.  Columns not in ``types`` are dropped, and a declared one
    that any file lacks is an error.  Without ``match_case``, ``types`` has lower-case names
    and headers may be in any case.  An unquoted empty field is null, as is one that equals
    ``null_value``; a quoted empty field is empty text.  Text is kept exactly, leading and trailing blanks included.
    """
    frames = []
    for layout in header_layouts(spark, path):
        df = spark.read.options(**_csv_options(null_value), multiLine=str(multiline).lower(), enforceSchema="false")
        names = layout.names if match_case else tuple(name.lower() for name in layout.names)
        _needed(Layout(layout.files, names), types, path)
        schema = _typed_schema(layout.names, {own: types[name] for own, name in zip(layout.names, names) if name in types})
        df = df.schema(schema).csv(list(layout.files))
        if not match_case:
            df = lowercase_columns(df)
        frames.append(df.select(*[F.col(f"`{c}`") for c in types]))
    return union_by_name(*frames)


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[tuple[str, str, T.DataType]],
    null_value: str = "",
    multiline: bool = False,
) -> DataFrame:
    """Take ``(header, output name, type)`` columns of a wide CSV by header, in the given order."""
    types = {header: dtype for header, _, dtype in columns}
    df = read_csv(spark, path, types, null_value, multiline)
    return df.select(*[F.col(f"`{header}`").alias(out) for header, out, _ in columns])


def _numbered_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Lines with their file, split start, a scan-order id, and whether their quotes are odd in number.

    Within one split the id increases by one per line.  The lines are written once, since another scan might
    split the files elsewhere and number them otherwise.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return stage(
        spark.read.text(list(files), lineSep="\n").select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            (quotes % 2 == 1).alias("odd"),
        ),
        "csv_lines",
    )


def _joined_lines(lines: Column, order: Sequence[str]) -> Column:
    """The lines of a group in the order of some columns, as one text."""
    found = F.sort_array(F.collect_list(F.struct(*order, lines.alias("line"))))
    return F.array_join(F.transform(found, lambda x: x["line"]), "\n")


def _records_of_broken_lines(data: DataFrame) -> DataFrame:
    """Records of lines some of which lie inside quoted text, which may go on in the next split.

    A line break ends a record if an even number of quotes comes before it in the file.
    Quotes are counted per split first, so that splits are put together side by side;
    only what crosses the edge of a split is joined per file.
    """
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = data.groupBy("file", "split").agg(F.count_if("odd").alias("n"))
    # One short row for each split of a file.
    splits = F.broadcast(splits.select("file", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("file", "split").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = F.col("before") + F.sum(F.col("odd").cast("int")).over(within)
    lines = data.join(splits, ["file", "split"]).withColumn("open", quotes % 2 == 1)
    # A line starts a record unless the quotes before it are odd in number.
    lines = lines.withColumn("record", F.sum((F.col("open") == F.col("odd")).cast("int")).over(within))
    pieces = lines.groupBy("file", "split", "record").agg(
        _joined_lines(F.col("value"), ["id"]).alias("value"), F.max_by("open", "id").alias("open")
    )
    crossing = (F.col("record") == 0) | F.col("open")
    so_far = Window.partitionBy("file").orderBy("split", "record").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossed = pieces.where(crossing).withColumn("place", F.sum((F.col("record") > 0).cast("int")).over(so_far))
    crossed = crossed.groupBy("file", "place").agg(_joined_lines(F.col("value"), ["split", "record"]).alias("value"))
    return pieces.where(~crossing).select("value").union(crossed.select("value"))


def data_records(spark: SparkSession, files: Sequence[str], skip_lines: int) -> DataFrame:
    """The records after the preamble and the header line of each file, as ``value``; blank lines are left out.

    Quoted text may hold line breaks.  Large files are read in splits either way.
    """
    lines = _numbered_lines(spark, files)
    # One short row for each file.
    starts = F.broadcast(lines.where("split = 0").groupBy("file").agg(F.min("id").alias("start")))
    below_header = (F.col("split") > 0) | (F.col("id") - F.col("start") > skip_lines)
    # The condition is part of the value, so that no later filter on parsed fields can see a preamble.
    data = lines.join(starts, "file").withColumn("value", F.when(below_header, F.col("value"))).where(below_header)
    # Odd quotes mean text with line breaks; without any, each line is a record and stays where it is.
    records = data if lines.where("odd").isEmpty() else _records_of_broken_lines(data)
    ended = F.when(F.endswith("value", F.lit("\r")), F.left("value", F.length("value") - 1)).otherwise(F.col("value"))
    return records.select(ended.alias("value")).where("value != ''")


def annotated_data_records(spark: SparkSession, path: str, skip_lines: int) -> DataFrame:
    """The rendered data records of annotated CSV files, as a ``value`` column."""
    return data_records(spark, [path], skip_lines)


def read_annotated_csv(
    spark: SparkSession,
    path: str,
    skip_lines: int,
    types: Mapping[str, T.DataType],
    rename: Mapping[str, str] | None = None,
    null_value: str = NA,
) -> DataFrame:
    """Read files made of ``skip_lines`` preamble lines, a header and CSV rows.

    The preamble is skipped by count in every file, whatever it contains.  An
    unquoted ``null_value`` or empty field is null; in quotes it is text, which may hold line breaks.
    ``types`` maps header names to types (others are text); ``rename`` maps
    header names to output names.  Returns columns in the order of the first file's header; the
    others may order theirs differently, but one that lacks a column is an error.
    """
    rename = dict(rename or {})
    layouts = header_layouts(spark, path, skip_lines)
    names = layouts[0].names
    frames = []
    for layout in layouts:
        _needed(layout, [*names, *types], path)
        rows = data_records(spark, layout.files, skip_lines)
        found = _parsed_rows(rows, list(layout.names), types, null_value)
        frames.append(found.select(*[F.col(f"`{n}`").alias(rename.get(n, n)) for n in names]))
    return union_by_name(*frames)


def _parsed_rows(rows: DataFrame, names: list[str], types: Mapping[str, T.DataType], null_value: str) -> DataFrame:
    value = F.col("value")
    if null_value:
        value = F.regexp_replace(value, rf"(?<=^|,){re.escape(null_value)}(?=,|\z)", _NULL_MARK)
    fields = [(f"c{i}", types.get(n, T.StringType())) for i, n in enumerate(names)]
    parsed = rows.select(
        F.from_csv(
            value,
            ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in fields),
            {"nullValue": _NULL_MARK, "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"', "multiLine": "true"},
        ).alias("r")
    )

    def field(name: str, dtype: T.DataType) -> Column:
        c = F.col(f"r.{name}")
        return F.replace(c, F.lit(_NULL_MARK), F.lit(null_value)) if isinstance(dtype, T.StringType) and null_value else c

    return parsed.select(*[field(*f).alias(n) for f, n in zip(fields, names)])


# ---- rendering and writing ----------------------------------------------------

def format_double(c: Column, null_text: str = NA) -> Column:
    """A double in plain decimals that read back as the same value, never with an exponent.

    Whole numbers have no ``.0``; null is ``null_text``.
    """
    text = c.cast("string")
    sign, whole = F.regexp_extract(text, "^-?", 0), F.regexp_extract(text, r"^-?(\d+)", 1)
    fraction = F.regexp_replace(F.regexp_extract(text, r"\.(\d+)", 1), "0+$", "")
    digits = F.concat(whole, fraction)
    point = F.length(whole) + F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, "0"))
        .otherwise(F.concat(F.left(digits, point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    return (
        F.when(c.isNull(), F.lit(null_text))
        .when(c == 0, F.lit("0"))
        .when(text.rlike(r"\dE"), F.concat(sign, plain))
        .otherwise(F.regexp_replace(text, r"\.0$", ""))
    )


def format_text(c: Column, null_text: str = NA) -> Column:
    """Text as is, double-quoted when it holds a comma, quote or line break, starts with '#', is empty or reads NA.

    Quoting these last two keeps them distinct from null when read back.
    """
    needs_quotes = c.rlike('[,"\r\n]') | c.startswith("#") | c.isin("", NA, null_text)
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c.isNull(), F.lit(null_text)).when(needs_quotes, quoted).otherwise(c)


def format_field(df: DataFrame, name: str, null_text: str = NA) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return format_double(c.cast("double"), null_text)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.coalesce(c.cast("string"), F.lit(null_text))
    if isinstance(dtype, T.StringType):
        return format_text(c, null_text)
    return format_text(c.cast("string"), null_text)


def render_line(df: DataFrame, columns: Sequence[str] | None = None, null_text: str = NA) -> Column:
    """One CSV data line per row: fields in column order joined by commas.

    An empty string is always written quoted, so it stays distinct from null.
    """
    columns = list(columns or df.columns)
    fields = []
    for double, run in groupby(columns, lambda c: isinstance(df.schema[c].dataType, T.DoubleType)):
        if double:
            # One expression for all neighbouring doubles, as yearly tables have many.
            values = F.array(*[F.col(f"`{c}`") for c in run])
            fields.append(F.array_join(F.transform(values, lambda x: format_double(x, null_text)), ","))
        else:
            fields += [format_field(df, c, null_text) for c in run]
    return F.concat_ws(",", *fields)


def header_line(names: Sequence[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(list(names))
    return out.getvalue()


def write_annotated_csv(
    df: DataFrame,
    path: str,
    preamble: Sequence[str],
    header: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
    single_file: bool = False,
    null_text: str = NA,
) -> None:
    """Write a new folder ``path`` of files made of preamble lines, a header line and rendered rows.

    Every output file carries the preamble and header, so the folder reads
    back with :func:`read_annotated_csv`.  ``columns`` are the rendered
    fields (default: all).  With ``order_by`` (column names) rows are range
    partitioned and sorted, so file name order is row order; ``single_file``
    is for outputs whose size is bounded.  An existing ``path`` is an error:
    nothing is ever overwritten (see :mod:`harmonia.sources.versions`).
    """
    columns = list(columns or df.columns)
    names = list(header or columns)
    lines = df.select(render_line(df, columns, null_text).alias("value"), *[F.col(c) for c in (order_by or [])])
    if order_by:
        lines = lines.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    lines = lines.select("value")
    if single_file:
        lines = lines.coalesce(1)
    write_framed_lines(lines, path, [*preamble, header_line(names)])


def write_framed_lines(lines: DataFrame, path: str, head: Sequence[str]) -> None:
    """Write text files to the new folder ``path``, each starting with ``head`` and going on with ``lines``.

    ``lines`` has one string column, ``value``.  Row order within a
    partition is kept; empty partitions write no file, and without any rows
    a single file holds ``head``.
    """
    head_text = F.lit("\n".join(head))
    if lines.isEmpty():
        lines.sparkSession.range(1, numPartitions=1).select(head_text.alias("value")).write.text(path)
        return
    # The low 33 bits of the id count the rows of a partition, and each partition becomes a file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    framed = lines.select(F.when(first, F.concat(head_text, F.lit("\n"), F.col("value"))).otherwise(F.col("value")).alias("value"))
    framed.write.text(path)


def preamble_lines(meta: Mapping[str, str], width: int = 7) -> list[str]:
    """``# Key: value`` lines padded to ``width`` with a closing dashed line."""
    body = [f"# {k}: {v}" for k, v in meta.items()]
    if len(body) > width - 1:
        raise ValueError("too many metadata entries for the preamble")
    body += ["#"] * (width - 1 - len(body))
    return [*body, "# ----------"]
