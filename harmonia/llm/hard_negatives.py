"""Hard negatives of anchor vectors: near rows of another label, scored no higher than a positive.

Anchors meet all rows in blocks.  In a block, the anchors form a spanning tree of
short edges.  A row's score with an anchor differs from its score with the parent by
at most the length of the edge times the length of the row, so only rows
whose bounds reach into the window looked for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.session import stage

# Vector components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of the positive's score, and at most all of it.
LOW_PERCENT = 80

ANCHOR_BLOCK = 8192
ROW_BLOCK = 65536
LEAST_BLOCK = 1024
# Sums of products stay exact in doubles while the lengths of both vectors are below this.
LONGEST = float(1 << 26)

Mask = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parent of each point in a tree of least total length (the first has none, -1), and the edge to it."""
    squares = (points * points).sum(axis=1)
    parent, nearest = np.full(len(points), -1), np.full(len(points), np.inf)
    edge = np.zeros(len(points))
    outside = np.ones(len(points), bool)
    point = 0
    for _ in range(len(points) - 1):
        outside[point] = False
        distance = squares + squares[point] - 2 * (points @ points[point])
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], point
        point = int(np.where(outside, nearest, np.inf).argmin())
        edge[point] = np.sqrt(max(nearest[point], 0))
    return parent, edge


def _children(parent: np.ndarray) -> list[list[int]]:
    """The children of each point, the one with most points below it first."""
    children: list[list[int]] = [[] for _ in parent]
    for point, above in enumerate(parent.tolist()):
        if above >= 0:
            children[above].append(point)
    order = [0]
    for point in order:
        order += children[point]
    below = [1] * len(parent)
    for point in reversed(order[1:]):
        below[parent[point]] += below[point]
    for line in children:
        line.sort(key=lambda point: -below[point])
    return children


def window_scores(anchors: np.ndarray, rows: np.ndarray, wanted: Mask) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor with the rows ``wanted`` of it and their scores.

    ``wanted`` gets an anchor's number and, for each row, the least and greatest score it may have.
    """
    if not len(anchors) or not len(rows):
        return
    lengths = np.sqrt((rows * rows).sum(axis=1))
    parent, edge = spanning_tree(anchors)
    children = _children(parent)
    # The largest branch is taken last, so that few anchors' bounds are kept at a time.
    open_ = [(0, np.full(len(rows), -np.inf), np.full(len(rows), np.inf))]
    while open_:
        anchor, low, high = open_.pop()
        reach = edge[anchor] * lengths * (1 + 1e-9) + 1e-3
        low, high = low - reach, high + reach
        found = np.flatnonzero(wanted(anchor, low, high))
        if 4 * len(found) > len(rows):
            low = high = rows @ anchors[anchor]
            scores = low[found]
        else:
            scores = rows[found] @ anchors[anchor]
            low[found] = high[found] = scores
        yield anchor, found, scores
        open_ += [(child, low, high) for child in children[anchor]]


def _vectors(table: pa.Table) -> np.ndarray:
    """The scaled vectors of a table, which all have one length, as rows of whole numbers."""
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.floor(SCALE * flat).reshape(len(table), -1 if len(flat) else 0)
    if len(rows) and (rows * rows).sum(axis=1).max() >= LONGEST**2:
        raise ValueError(f"vectors longer than {LONGEST / SCALE:.0f} have no exact scores")
    return rows


def _best(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The order of rows from the highest score down, smaller ids first among equals."""
    return np.lexsort((ids, -scores))


def _positives(key, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of each anchor's own label in one block."""
    out: list[tuple[int, np.ndarray, np.ndarray]] = []
    anchor_ids, row_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    anchor_labels, row_labels = (t["label"].to_numpy() for t in (anchors, rows))
    points, vectors = _vectors(anchors), _vectors(rows)
    for label in np.unique(anchor_labels):
        mine, among = np.flatnonzero(anchor_labels == label), np.flatnonzero(row_labels == label)
        ids = row_ids[among]

        def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            other = ids != anchor_ids[mine[anchor]]
            sure = low[other]
            if len(sure) <= POSITIVES:
                return other
            return other & (high >= np.partition(sure, -POSITIVES)[-POSITIVES])

        for anchor, found, scores in window_scores(points[mine], vectors[among], wanted):
            best = _best(ids[found], scores)[:POSITIVES]
            out.append((anchor_ids[mine[anchor]], ids[found[best]], scores[best]))
    return pa.table(
        {
            "anchor_id": np.repeat(np.array([a for a, _, _ in out], np.int64), [len(i) for _, i, _ in out]),
            "positive_id": np.concatenate([np.zeros(0, np.int64), *(i for _, i, _ in out)]),
            "positive_score": np.concatenate([np.zeros(0), *(s for _, _, s in out)]).astype(np.int64),
        }
    )


def _negatives(key, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of other labels in one block, in the window below each positive of each anchor."""
    out: list[tuple[int, int, int, np.ndarray, np.ndarray]] = []
    anchor_ids, row_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    anchor_labels, row_labels = (t["label"].to_numpy() for t in (anchors, rows))
    positives = anchors["positives"].to_pylist()
    windows = [(min(p["score"] for p in line), max(p["score"] for p in line)) for line in positives]

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        least, most = windows[anchor]
        return (row_labels != anchor_labels[anchor]) & (100 * high >= LOW_PERCENT * max(least, 0)) & (low <= most)

    for anchor, found, scores in window_scores(_vectors(anchors), _vectors(rows), wanted):
        best = _best(row_ids[found], scores)
        ids, scores = row_ids[found[best]], scores[best]
        for positive in positives[anchor]:
            first = np.searchsorted(-scores, -positive["score"])
            near = slice(first, first + NEGATIVES)
            inside = 100 * scores[near] >= LOW_PERCENT * positive["score"]
            out.append((anchor_ids[anchor], positive["id"], positive["score"], ids[near][inside], scores[near][inside]))
    counts = [len(line[3]) for line in out]
    repeated = {
        name: np.repeat(np.array([line[i] for line in out], np.int64), counts)
        for i, name in enumerate(["anchor_id", "positive_id", "positive_score"])
    }
    return pa.table(
        {
            **repeated,
            "negative_id": np.concatenate([np.zeros(0, np.int64), *(line[3] for line in out)]),
            "negative_score": np.concatenate([np.zeros(0), *(line[4] for line in out)]).astype(np.int64),
        }
    )


def _in_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, compare, schema: str) -> DataFrame:
    """``compare`` applied to every block of ``anchors`` with every block of ``rows`` of the same vector length."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = {
        "anchor_part": -(-n_anchors // ANCHOR_BLOCK),
        "row_part": max(-(-n_rows // ROW_BLOCK), min(cores, -(-n_rows // LEAST_BLOCK))),
    }
    key = ["size", *parts]

    def placed(vectors: DataFrame, own: str, other: str) -> DataFrame:
        return vectors.select(
            "*",
            F.size("embedding").alias("size"),
            F.pmod(F.xxhash64("vec_id"), F.lit(max(parts[own], 1))).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(max(parts[other], 1) - 1))).alias(other),
        ).repartition(max(1, parts["anchor_part"] * parts["row_part"]), *key)

    left = placed(anchors, "anchor_part", "row_part").groupBy(*key)
    return left.cogroup(placed(rows, "row_part", "anchor_part").groupBy(*key)).applyInArrow(compare, schema)


def hard_negatives(vectors: DataFrame, is_anchor: F.Column) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` needs vec_id (bigint), embedding (array of numbers) and label (a whole
    number); ``is_anchor`` is a condition on vec_id or label.  A score is the inner product
    of two scaled vectors.  An anchor's positives are the best POSITIVES other rows of its
    label.  Returned for each are the best NEGATIVES rows of other labels that score from
    LOW_PERCENT of the positive's score up to all of it: anchor_id, positive_id, rank (from
    1), negative_id, positive_score, negative_score.  Among equal scores, smaller ids come first.

    Rows with a null id, label or vector, or a null or non-finite component take no part.
    Of rows that share a vec_id the least by label and vector counts.  Vectors of different lengths
    don't meet.  Scaled vectors whose lengths reach 2^26 are an error, as their scores would be rounded.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad
    rows = stage(
        vectors.select("vec_id", "label", "embedding")
        .where(usable)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding"),
        "vectors",
    )
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    scored = _in_blocks(
        anchors, rows, n_anchors, n_rows, _positives, "anchor_id bigint, positive_id bigint, positive_score bigint"
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    )
    anchors = stage(anchors.join(positives, "vec_id"), "anchors")
    found = _in_blocks(
        anchors,
        rows,
        n_anchors,
        n_rows,
        _negatives,
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= NEGATIVES)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
