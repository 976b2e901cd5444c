"""Relational building blocks: null-safe keyed joins, strict lookups, upsert.

Keys compare as exact text and null equals null, as in the published
tables.  Small dimension sides are broadcast only after their size has been
checked; larger ones fall back to a shuffle join planned by Catalyst/AQE.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.sums import stable_mean

# Largest dimension side (rows) that is hinted for broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is proven small by counting it.

    Beyond the bound the frame is returned unhinted, so the join stays a
    shuffle join (or AQE converts it at run time from real statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _q(name: str) -> Column:
    """A column reference that takes the name literally, dots and spaces included."""
    return F.col(f"`{name}`")


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", right_keys: Sequence[str] | None = None
) -> DataFrame:
    """Null-safe equi-join on ``keys`` that keeps one copy of the key columns.

    The output carries the left key values (for ``right`` joins the right
    ones).  Right key names may differ from the left ones.
    """
    right_keys = list(right_keys or keys)
    r = right.select(*[_q(c).alias("__r_" + c) if c in right_keys else _q(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[lk].eqNullSafe(r["__r_" + rk]) for lk, rk in zip(keys, right_keys)])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*["__r_" + rk for rk in right_keys])


def anti_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows whose keys (null-safe) occur in no right row."""
    return join_on_keys(left, right.select(*keys), keys, "left_anti")


def semi_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows whose keys (null-safe) occur in some right row; never duplicates."""
    return join_on_keys(left, right.select(*keys), keys, "left_semi")


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames matching columns by name; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def upsert(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace base rows whose keys occur in ``updates`` (whole rows), insert the rest.

    Base rows with other keys are kept, repeats included; the result has the
    base columns, null where the update lacks them.  An update column that the
    base lacks is an error, as its values would be lost.  When the update keys are proven
    small they are broadcast, so the base table is never shuffled and keeps
    its scan partitioning and order; the union then lists base partitions
    before update partitions, which is the order a file sink writes them in.
    """
    if unknown := [c for c in updates.columns if c not in base.columns]:
        raise ValueError(f"update columns {unknown} are not in the base table")
    kept = anti_join_keys(base, broadcast_if_small(updates.select(*keys)), keys)
    aligned = updates.select(
        *[F.col(c) if c in updates.columns else F.lit(None).cast(base.schema[c].dataType).alias(c) for c in base.columns]
    )
    return kept.unionByName(aligned)


def clone_category(df: DataFrame, column: str, source: str, target: str) -> DataFrame:
    """Append a relabelled copy of every row whose ``column`` equals ``source``.

    One scan: each source row explodes into itself and its copy.
    """
    c = F.col(column)
    labels = F.when(c == F.lit(source), F.array(c, F.lit(target))).otherwise(F.array(c))
    others = [x for x in df.columns if x != column]
    return df.select(*others, F.explode(labels).alias(column)).select(*df.columns)


def strict_mean(value: Column | str, name: str | None = None) -> Column:
    """Unweighted mean that is null when any input in the group is null.

    It aggregates partially on the map side before the shuffle, and partitioning
    doesn't change a bit of it.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(F.count(v) == F.count(F.lit(1)), stable_mean(v))
    return expr.alias(name) if name else expr


def strict_mean_where(condition: Column, value: Column | str, name: str) -> Column:
    """:func:`strict_mean` over the rows of a group that meet ``condition``; null when none do."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(
        F.count(F.when(condition, v)) == F.count(F.when(condition, F.lit(1))), stable_mean(F.when(condition, v))
    ).alias(name)


def fail_when(df: DataFrame, bad: Column, message: Column | str) -> DataFrame:
    """Stop the job when any row meets ``bad``.

    The check is a filter, so Catalyst cannot prune it the way it prunes an
    unused projected column; the row itself is kept.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))


def key_text(keys: Sequence[str]) -> Column:
    """Readable rendering of a key for error messages."""
    return F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("<null>")) for k in keys])


def strict_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    right_keys: Sequence[str] | None = None,
    what: str = "lookup",
) -> DataFrame:
    """Left join that fails unless every left row finds exactly one right row with non-null payload.

    Right keys are counted first; the count travels with the payload, so a
    missing key (count null), a repeated key (count above one) and a null
    payload all raise.  Duplicated right keys that no left row uses are fine.
    """
    right_keys = list(right_keys or keys)
    counted = right.groupBy(*right_keys).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.first(p, ignorenulls=False).alias(p) for p in payload],
    )
    joined = join_on_keys(left, counted, keys, "left", right_keys)
    null_payload = F.lit(False)
    for p in payload:
        null_payload = null_payload | F.col(p).isNull()
    problem = (
        F.when(F.col("__n").isNull(), F.lit("missing"))
        .when(F.col("__n") != 1, F.concat(F.lit("repeated "), F.col("__n").cast("string"), F.lit(" times")))
        .when(null_payload, F.lit("null value"))
    )
    reason = F.concat(F.lit(f"{what} failed for key "), key_text(keys), F.lit(": "), problem)
    return fail_when(joined, problem.isNotNull(), reason).drop("__n")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_keys: Sequence[str] | None = None,
    suffixes: tuple[str, str] = (".x", ".y"),
) -> DataFrame:
    """Null-safe left lookup; clashing non-key columns get ``.x`` / ``.y`` suffixes.

    Duplicate right keys multiply the matching left rows.
    """
    right_keys = list(right_keys or keys)
    clashes = (set(left.columns) & set(right.columns)) - set(keys) - set(right_keys)
    l = left.select(*[_q(c).alias(c + suffixes[0]) if c in clashes else _q(c) for c in left.columns])
    r = right.select(*[_q(c).alias(c + suffixes[1]) if c in clashes else _q(c) for c in right.columns])
    return join_on_keys(l, r, keys, "left", right_keys)


def sort_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending sort with nulls last; ties keep no particular order (use only at a sink)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def aggregate_to_parent(
    df: DataFrame,
    hierarchy: DataFrame,
    on: Sequence[str],
    parent: str,
    keys: Sequence[str],
    measures: Sequence[str],
    parent_alias: str | None = None,
) -> DataFrame:
    """Map each row to its single parent (strictly) and take strict means of ``measures``.

    ``hierarchy`` holds ``on`` columns and ``parent``; every row must find
    exactly one hierarchy row with a non-null parent, else the job fails.
    """
    looked = strict_lookup(df, hierarchy.select(*on, parent), on, [parent], what="parent")
    alias = parent_alias or parent
    return looked.groupBy(*keys, F.col(parent).alias(alias)).agg(*[strict_mean(m, m) for m in measures])


def group_mean(df: DataFrame, keys: Sequence[str], measures: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Unweighted mean of each measure per group.

    By default one null input makes the group's mean null; with
    ``skip_nulls`` nulls are left out (null only when all are null).
    """
    aggs = [stable_mean(m).alias(m) if skip_nulls else strict_mean(m, m) for m in measures]
    return df.groupBy(*keys).agg(*aggs)
