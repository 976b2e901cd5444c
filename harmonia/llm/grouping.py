"""Whole groups of sorted rows inside tasks, and the connected groups that links form."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.session import stage


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of at least ``least_rows`` rows that never split rows of equal ``key``.

    The rows must arrive sorted by ``key``, so only the last group of a table can
    go on in the next batch; it is held back until it is complete.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        others = np.flatnonzero(keys != keys[-1])
        if len(others):
            cut = int(others[-1]) + 1
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            rows -= cut
    if rows:
        yield pa.Table.from_batches(held)


def merge_links(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``a`` to ``b``: linked positions share their smallest label.

    ``labels[i]`` names a position whose own label is itself.
    """
    while len(a):
        of_a, of_b = labels[a], labels[b]
        apart = of_a != of_b
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        np.minimum.at(labels, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that occurs in ``links`` (a, b: two bigint nodes).

    Returns node and component.  Each round points the neighbours of a node to
    its smallest neighbour, first the larger and then the smaller ones, until
    every node points straight at the smallest of its group.  Links with a null
    end, and links of a node to itself, count for nothing.  Rounds are written
    to the shared folder, so a lost executor costs one round at most, and the
    joins leave a node with very many neighbours for Spark to split.
    """
    edges = stage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = stage(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select("low", "high")
    )
    lowest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        edges.join(lowest, edges.low == lowest.node)
        .select("high", F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        edges.join(lowest, "high")
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.union(lowest).distinct()
