"""The prefix tree of conversations against a dictionary of prefixes, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from harmonia.llm import conversation_trie as C

SCHEMA = "conv_id long, turn long, role string, text string, size int, depth string"


def by_prefixes(rows: list[tuple], more: tuple = ()) -> list[tuple]:
    turns = defaultdict(list, {c: [] for c in more if c is not None})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted(
        (
            min(found), len(path), min(members[path[:-1]]) if path else -1, len(found), children[path], leaves[path], saved[path],
            hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest(),
        )
        for path, found in members.items()
    )


def found_nodes(frame) -> list[tuple]:
    return sorted(tuple(-1 if x is None else x for x in row) for row in frame.collect())


def made_up_turns() -> list[tuple]:
    draw = random.Random(2)
    texts = ["hi", "é", "", None, "ok", "hi "]
    rows = []
    for conv in range(400):
        # A third are copies of one conversation, and one goes on for long.
        length = 4 if conv % 3 == 0 else 700 if conv in (7, 8) else draw.randrange(1, 7)
        for turn in range(length):
            same = conv % 3 == 0 or turn < 650 and length == 700
            role, text = ("user", "same") if same else (draw.choice(["user", "bot", None]), draw.choice(texts))
            rows.append((conv * 7 - 50, turn if turn else None, role, text, 1, "x"))
    return [*rows, rows[5], (None, 0, "user", "nobody", 1, "x")]


@pytest.mark.parametrize("ranges", [(10**6, 1000), (100, 20)])
def test_tree_matches_prefixes(spark, monkeypatch, ranges):
    monkeypatch.setattr(C, "RANGE_TURNS", ranges[0])
    monkeypatch.setattr(C, "RANGE_CONVERSATIONS", ranges[1])
    rows = made_up_turns()
    assert found_nodes(C.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))) == by_prefixes(rows)


def test_conversations_without_turns_count(spark):
    rows = [(5, 0, "user", "a", 1, "x"), (6, 0, "user", "a", 1, "x"), (6, 1, None, None, 1, "x")]
    named = [(4,), (5,), (5,), (None,), (9,)]
    found = C.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(named, "conv_id long"))
    assert found_nodes(found) == by_prefixes(rows, (4, 5, 9))


def test_only_conversations_without_turns(spark):
    found = C.prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,), (2,)], "conv_id long"))
    assert found_nodes(found) == by_prefixes([], (2, 3))


def test_no_conversations(spark):
    assert C.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
