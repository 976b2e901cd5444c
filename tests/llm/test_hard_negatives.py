"""Hard negatives against scores of all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from harmonia.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, size string"


def by_all_pairs(rows: list[tuple], every: int) -> list[tuple]:
    """The same by plain loops; of equal ids, the least row counts."""
    good = {}
    for vec, embedding, label, *_ in rows:
        if None in (vec, embedding, label) or any(x is None or not math.isfinite(x) for x in embedding):
            continue
        row = (label, [float(np.float32(x)) for x in embedding])
        good[vec] = min(good.get(vec, row), row)
    scaled = {vec: (label, [math.floor(256 * x) for x in embedding]) for vec, (label, embedding) in good.items()}
    found = []
    for anchor in (vec for vec in scaled if vec % every == 0):
        label, own = scaled[anchor]
        scored = sorted(
            (-sum(x * y for x, y in zip(own, other)), vec, other_label)
            for vec, (other_label, other) in scaled.items()
            if vec != anchor and len(other) == len(own)
        )
        for score, positive, _ in [s for s in scored if s[2] == label][: H.POSITIVES]:
            inside = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][: H.NEGATIVES]
            found += [(anchor, positive, i + 1, vec, -score, -s) for i, (s, vec, _) in enumerate(inside)]
    return sorted(found)


def made_up_vectors(n: int, clusters: int) -> list[tuple]:
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(clusters, 8))
    rows = [
        (i, (centres[i % clusters] + 0.3 * draw.normal(size=8)).round(2).tolist(), int(draw.integers(4)) if i % 3 else 1, 7, "x")
        for i in range(n)
    ]
    # Equal vectors, and rows that take no part or have another length.
    rows += [(n + i, rows[5][1], i % 4, 7, "x") for i in range(12)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [None] * 8, [nan] * 8, [inf, *[0.0] * 7], [1.0, 2.0], [2.0, 1.0], [1.5, 1.5]]
    rows += [(10 * (n + i), vector, i % 2, 7, "x") for i, vector in enumerate(odd)]
    return [*rows, (None, [1.0] * 8, 1, 7, "x"), (20, rows[3][1], None, 7, "x"), (30, rows[4][1], 0, 7, "x"), rows[9], rows[10]]


@pytest.mark.parametrize("blocks", [(8192, 65536, 1024), (7, 50, 10)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, blocks):
    for name, size in zip(("ANCHOR_BLOCK", "ROW_BLOCK", "LEAST_BLOCK"), blocks):
        monkeypatch.setattr(H, name, size)
    rows = made_up_vectors(300, 6)
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = by_all_pairs(rows, 10)
    assert len(expected) > 200
    assert sorted(map(tuple, found.collect())) == expected


def test_bounds_spare_most_scores():
    draw = np.random.default_rng(1)
    centres = np.eye(4) * 1000
    rows = np.round(np.repeat(centres, 200, axis=0) + draw.normal(size=(800, 4)))
    anchors = rows[::20]
    seen = 0
    for anchor, found, scores in H.window_scores(anchors, rows, lambda anchor, low, high: high >= 500_000):
        exact = rows @ anchors[anchor]
        assert (scores == exact[found]).all()
        assert set(np.flatnonzero(exact >= 500_000)) <= set(found.tolist())
        seen += len(found)
    assert seen < len(anchors) * len(rows) / 3


def test_spanning_tree_has_least_length():
    points = np.array([[0.0, 0], [10, 0], [1, 0], [11, 0], [1, 1], [1, 1]])
    parent, edge = H.spanning_tree(points)
    assert parent[0] == -1 and edge.sum() == 1 + 9 + 1 + 1 + 0


def test_no_vectors_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(empty, F.col("vec_id") == 0).collect() == []
    rows = spark.createDataFrame(made_up_vectors(20, 2), SCHEMA)
    assert H.hard_negatives(rows, F.lit(False)).collect() == []


def test_vectors_without_exact_scores_are_refused(spark):
    rows = spark.createDataFrame([(i, [3.0e38, 1.0], 1, 7, "x") for i in range(3)], SCHEMA)
    with pytest.raises(Exception, match="exact scores"):
        H.hard_negatives(rows, F.col("vec_id") == 0).collect()
