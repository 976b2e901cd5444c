"""Near-duplicate embeddings within a label, by tiled comparison in the order of principal components.

Unit vectors are rotated so that their leading dimensions hold most of what
tells them apart.  Vectors are cut into cells along the first dimension, as wide
as two linked vectors can differ, and cells into tiles of bounded size.  A tile is
compared with those of its own and the next cell: products accumulate over
leading dimensions first, the rest is bounded by the norms of what remains, and pairs
that can't reach the threshold are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.grouping import connected_components, merge_links, whole_groups
from harmonia.llm.tables import read_table
from harmonia.session import stage

THRESHOLD = 0.93
TILE_ROWS = 2048
# Vectors that the rotation is fitted on, about; it affects speed only.
SAMPLE_ROWS = 4096
# Leading dimensions after which a tile drops pairs.
STEPS = (8, 16, 32)
# Slack of the bounds, far above rounding errors.
SLACK = 1e-9


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows scaled to length 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length in a sample, the principal components as columns, widest first."""
    rows = max(1, vectors.count())
    drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30) < SAMPLE_ROWS / rows
    sample = vectors.where(drawn).select("embedding").toArrow()["embedding"].combine_chunks()
    sizes = np.diff(sample.offsets.to_numpy())
    found = {}
    for size in np.unique(sizes).tolist():
        units = _unit_rows(sample.filter(pa.array(sizes == size)))
        found[size] = np.linalg.eigh(units.T @ units)[1][:, ::-1]
    return found


def near_pairs(one: np.ndarray, other: np.ndarray, rotation: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``one`` and of ``other`` (both of length 1) whose cosine is at least ``threshold``."""
    a, b = one @ rotation, other @ rotation
    done, product = 0, np.zeros((len(a), len(b)))
    for step in (*STEPS, a.shape[1]):
        product += a[:, done:step] @ b[:, done:step].T
        done = min(step, a.shape[1])
        rest_a, rest_b = (np.sqrt((x[:, done:] ** 2).sum(axis=1)) for x in (a, b))
        alive = product + np.outer(rest_a, rest_b) >= threshold - SLACK
        left = np.count_nonzero(alive)
        if left < alive.size // 50 or done == a.shape[1]:
            break
    i, j = np.nonzero(alive)
    exact = np.concatenate(
        [np.zeros(0), *((one[i[k : k + 65536]] * other[j[k : k + 65536]]).sum(axis=1) for k in range(0, len(i), 65536))]
    )
    return i[exact >= threshold], j[exact >= threshold]


def _tiles(vectors: DataFrame) -> DataFrame:
    """Each vector once for every pair of tiles that it takes part in, on the left or the right side."""
    cell = ["label", "size", "cell"]
    sizes = vectors.groupBy(*cell).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    beside = [
        sizes.select("label", "size", (F.col("cell") - step).alias("cell"), F.col("parts").alias(name))
        for name, step in (("after", 1), ("before", -1))
    ]
    rows = vectors.join(sizes, cell).join(beside[0], cell, "left").join(beside[1], cell, "left")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")

    def pairs(parts: F.Column, cell_: F.Column, step: int, left: bool) -> F.Column:
        others = F.filter(F.sequence(F.lit(0), F.greatest(F.coalesce(parts, F.lit(0)), F.lit(1)) - 1), lambda i: i < F.coalesce(parts, F.lit(0)))
        if not step:
            others = F.filter(others, lambda i: i >= F.col("part") if left else i < F.col("part"))
        return F.transform(
            others,
            lambda i: F.struct(
                F.xxhash64("label", "size", cell_, F.lit(step), *((F.col("part"), i) if left else (i, F.col("part")))).alias("task"),
                F.lit(left).alias("left"),
                ((i == F.col("part")) & F.lit(not step)).alias("itself"),
            ),
        )

    here = F.col("cell")
    all_pairs = F.concat(
        pairs(F.col("parts"), here, 0, True),
        pairs(F.col("parts"), here, 0, False),
        pairs(F.col("after"), here, 1, True),
        pairs(F.col("before"), here - 1, 1, False),
    )
    return rows.withColumn("part", part).select(
        F.explode(all_pairs).alias("tile"), "label", "node", "copies", "embedding"
    ).select("tile.*", "label", "node", "copies", "embedding")


def vector_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links of distinct vectors (label, embedding, node, copies): node, links to others, and a node to connect to.

    A node has a row for each pair of tiles in which it has links; ``links`` counts the copies of the others.
    """
    rotations = _rotations(vectors)
    width = float(np.sqrt(max(2 - 2 * threshold, 0)) + SLACK)

    @F.arrow_udf("int")
    def cell_of(embeddings: pa.Array) -> pa.Array:
        sizes = np.diff(embeddings.offsets.to_numpy())
        cells = np.zeros(len(sizes), np.int32)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            if size in rotations:
                lead = _unit_rows(embeddings.take(pa.array(rows))) @ rotations[size][:, 0]
                cells[rows] = np.floor(lead / width)
        return pa.array(cells)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", TILE_ROWS):
            task = table["task"].to_numpy()
            for first, last in zip(edges := np.flatnonzero(np.append(True, task[1:] != task[:-1])), [*edges[1:], len(task)]):
                yield _compared(table.slice(first, last - first), rotations, threshold)

    placed = vectors.withColumn("size", F.size("embedding")).withColumn("cell", cell_of("embedding"))
    tiles = _tiles(placed).repartition("task").sortWithinPartitions("task")
    return tiles.mapInArrow(compare, "node bigint, links bigint, root bigint")


def _compared(table: pa.Table, rotations: dict[int, np.ndarray], threshold: float) -> pa.RecordBatch:
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    label = table["label"].to_pandas().to_numpy()
    units = _unit_rows(table["embedding"])
    left = table["left"].to_numpy()
    itself = bool(table["itself"][0].as_py())
    one = np.flatnonzero(left)
    other = one if itself else np.flatnonzero(~left)
    i, j = near_pairs(units[one], units[other], rotations.get(units.shape[1], np.eye(units.shape[1])), threshold)
    i, j = one[i], other[j]
    if itself:
        i, j = i[i < j], j[i < j]
    same = label[i] == label[j]
    i, j = i[same], j[same]
    links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
    order = np.argsort(node, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    root = merge_links(np.arange(len(node)), rank[i], rank[j])
    linked = np.flatnonzero(links)
    return pa.record_batch(
        {"node": node[linked], "links": links[linked].astype(np.int64), "root": node[order[root[rank[linked]]]]}
    )


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """How each vector links to others of its label with a cosine of at least ``threshold``.

    ``vectors`` needs vec_id (bigint), embedding (array of numbers) and label; other
    columns are ignored.  Returns vec_id, n_links, component_id (the smallest vec_id
    that links reach) and kept (whether that is the vector itself).  Vectors with a null
    label, and null, empty or zero vectors or those with null or non-finite parts,
    link with nothing, nor do vectors of different lengths.  Equal vectors are
    compared once and counted with all their copies.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = ["label", "embedding"]
    distinct = stage(
        vectors.where(usable).groupBy(*key).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    links = stage(vector_links(distinct, threshold), "links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (
        distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .select(
            *key,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    linked = vectors.where(usable).join(found, key).select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of the whole embeddings table."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
