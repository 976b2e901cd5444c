"""Column expressions of the harmonization: recodes, unit conversions and ratios.

All of them are native Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.  Null handling follows the published
rules: an unmapped label becomes null, division by zero gives null.
"""

from __future__ import annotations

import weakref
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions import vocab


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(column: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map values through a literal dictionary; unmapped values and null give null."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, _col(column))


def size_class(vehicle_class: Column | str, class_map: Mapping[str, str] | None = None) -> Column:
    """Raw vehicle class to model size class (exact text; others give null)."""
    return recode(vehicle_class, class_map or vocab.CLASS_TO_SIZE_CLASS)


def in_set(column: Column | str, values: Sequence[str]) -> Column:
    """Membership that is false, never null, for a null value."""
    return F.coalesce(_col(column).isin(list(values)), F.lit(False))


def contains_text(column: Column | str, text: str) -> Column:
    """Literal substring test that is false for null."""
    return F.coalesce(F.contains(_col(column), F.lit(text)), F.lit(False))


def override_value(condition: Column, yes: Column, no: Column) -> Column:
    """``if_else``: null when the condition is null, otherwise one of the branches."""
    return F.when(condition, yes).when(~condition, no)


def classify_fuel(technology: Column | str) -> Column:
    """Model fuel of a technology; any other non-null technology is natural gas."""
    tech = _col(technology)
    expr = None
    for name, fuel in vocab.TECHNOLOGY_TO_FUEL.items():
        expr = (F.when if expr is None else expr.when)(tech == F.lit(name), F.lit(fuel))
    return expr.when(tech.isNotNull(), F.lit(vocab.DEFAULT_FUEL))


def economy_to_intensity(mpgge: Column | str) -> Column:
    """Fuel economy (miles per gge) to energy intensity in MJ/km; null for 0 or null."""
    return F.try_divide(F.lit(vocab.MJ_PER_GGE), _col(mpgge) * F.lit(vocab.KM_PER_MILE))


def electric_intensity(wh_per_mile: Column | str) -> Column:
    """Electricity use (Wh per mile) to energy intensity in MJ/km."""
    return _col(wh_per_mile) * F.lit(vocab.MJ_PER_WH) / F.lit(vocab.KM_PER_MILE)


def intensity_by_fuel(fuel: Column | str, mpgge: Column | str, wh_per_mile: Column | str) -> Column:
    """Electric intensity for electricity, fuel-economy intensity for every other fuel.

    Null when the fuel is null or the input used is null or zero.
    """
    f = _col(fuel)
    electric = F.when(_col(wh_per_mile) != 0, electric_intensity(wh_per_mile))
    return F.when(f == F.lit("Electricity"), electric).when(f.isNotNull(), economy_to_intensity(mpgge))


def other_cost(purchase: Column | str) -> Column:
    """Other capital cost as a fixed share of the purchase cost."""
    return _col(purchase) * F.lit(vocab.OTHER_COST_SHARE)


def ratio(numerator: Column | str, denominator: Column | str, digits: int | None = None) -> Column:
    """Null-safe ratio, optionally rounded half-to-even (1/16 to three places is 0.062)."""
    value = F.try_divide(_col(numerator), _col(denominator))
    return value if digits is None else F.bround(value, digits)


def unit_of(variable: Column | str, price_year: int) -> Column:
    """Published unit of a variable: MJ/vkm for intensity, else dollars of ``price_year`` per vehicle."""
    v = _col(variable)
    return F.when(v == F.lit(vocab.INTENSITY), F.lit(vocab.INTENSITY_UNIT)).when(
        v.isNotNull(), F.lit(vocab.COST_UNIT.format(year=price_year))
    )


def control_variable(variable: Column | str) -> Column:
    """Control-table name of a variable: ``coefficient`` for intensity, else ``input.cost``."""
    v = _col(variable)
    return F.when(v == F.lit(vocab.INTENSITY), F.lit("coefficient")).when(v.isNotNull(), F.lit("input.cost"))


def year_text(year: Column | str) -> Column:
    """A year as text without decimals, e.g. ``2025``."""
    return _col(year).cast("int").cast("string")


# Index values already fetched, per index frame, so one job serves every conversion of a run.
_INDEX_CACHE: "weakref.WeakKeyDictionary[DataFrame, dict[int, float]]" = weakref.WeakKeyDictionary()


def index_values(price_index: DataFrame, years: Sequence[int]) -> dict[int, float]:
    """Fetch the index values of a few named years.

    The index table holds one row per year, so this returns at most
    ``len(years)`` rows to the driver.  Values are remembered per index frame.
    """
    known = _INDEX_CACHE.setdefault(price_index, {})
    missing = [y for y in years if y not in known]
    if missing:
        rows = price_index.where(F.col("year").isin(missing)).select("year", "index_value").collect()
        seen: set[int] = set()
        for row in rows:
            if row["year"] in seen:
                raise ValueError(f"price index holds year {row['year']} twice")
            seen.add(row["year"])
            known[row["year"]] = row["index_value"]
        for year in missing:
            known.setdefault(year, None)
    return {y: known[y] for y in years if known.get(y) is not None}


def deflator(price_index: DataFrame, to_year: int, from_year: int) -> Column:
    """Constant factor index(to_year) / index(from_year); null when a year is missing."""
    values = index_values(price_index, [to_year, from_year])
    to_value, from_value = values.get(to_year), values.get(from_year)
    if to_value is None or from_value is None or from_value == 0:
        return F.lit(None).cast("double")
    return F.lit(to_value / from_value)


def deflate_by_year(
    df: DataFrame, amount: str, to_year: Column | str, from_year: Column | str, price_index: DataFrame, out: str
) -> DataFrame:
    """Convert ``amount`` between per-row years through two joins with the index table.

    The index has one row per year, so after a size check both lookups are
    broadcast; an unknown year gives null.
    """
    from harmonia.operators.relational import broadcast_if_small

    idx = broadcast_if_small(price_index.select(F.col("year").alias("_iy"), F.col("index_value").alias("_iv")))
    to_idx = idx.select(F.col("_iy").alias("_to_y"), F.col("_iv").alias("_to_v"))
    from_idx = idx.select(F.col("_iy").alias("_from_y"), F.col("_iv").alias("_from_v"))
    return (
        df.withColumn("_to_key", _col(to_year))
        .withColumn("_from_key", _col(from_year))
        .join(to_idx, F.col("_to_key") == F.col("_to_y"), "left")
        .join(from_idx, F.col("_from_key") == F.col("_from_y"), "left")
        .withColumn(out, F.col(amount) * F.try_divide(F.col("_to_v"), F.col("_from_v")))
        .drop("_to_key", "_from_key", "_to_y", "_to_v", "_from_y", "_from_v")
    )


def matches_pattern(column: Column | str, pattern: str) -> Column:
    """Regex test that is false, never null, for a null value (``grepl`` semantics)."""
    return F.coalesce(_col(column).rlike(pattern), F.lit(False))


def is_number(column: Column | str) -> Column:
    """True for a non-null, non-NaN value."""
    c = _col(column)
    return c.isNotNull() & ~F.isnan(c)


def recode_rules(column: Column | str, rules: Sequence[tuple[str, str, str]]) -> Column:
    """First matching rule wins; each rule is ``(kind, pattern, label)`` with kind ``regex`` or ``exact``.

    Values matching no rule, and null, give null.
    """
    c = _col(column)
    expr = None
    for kind, pattern, label in rules:
        cond = c.rlike(pattern) if kind == "regex" else c == F.lit(pattern)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def year_from_text(column: Column | str) -> Column:
    """A year stored as text back to an integer; text that is not a whole number gives null."""
    return _col(column).try_cast("int")
