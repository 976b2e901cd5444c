"""Conversations rebuilt from messages that quote each other.

A reply repeats what it answers in lines that start with ``>``, one more for each
level.  The quoted text, hashed without markers, case and spacing, finds the
message that wrote it.  The next deeper level tells apart messages of equal text, and
among those the latest one before the reply counts.  Following these links to
their start gives each message its conversation and its place in it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.session import stage

# Messages are searched in spans of this many ids, so that one text in very many messages fills no task.
SPAN = 1 << 16

_MARKERS = re.compile(r"^(?:[ \t]*>)+ ?")
_INTRODUCTION = re.compile(r"[^\n]*\bwrote:[ \t]*$")

PARTS = "struct<text: string, own: array<bigint>, quoted: array<bigint>>"


def quote_levels(text: str) -> list[list[str]]:
    """The lines of each quote level, markers removed; level 0 is the message's own text.

    A line that introduces a quotation ("... wrote:") belongs to none.
    """
    levels: list[list[str]] = [[]]
    before = 0
    for line in text.split("\n"):
        marked = _MARKERS.match(line)
        level = marked.group().count(">") if marked else 0
        if level > before and levels[before] and _INTRODUCTION.fullmatch(levels[before][-1]):
            levels[before].pop()
        while len(levels) <= level:
            levels.append([])
        levels[level].append(line[marked.end() :] if marked else line)
        before = level
    return levels


def _hash(*texts: str) -> int:
    """A hash of some texts without case and spacing; 0 if the first is blank."""
    words = [" ".join(text.lower().split()) for text in texts]
    return xxhash.xxh64_intdigest("\n".join(words).encode()) if words[0] else 0


def _keys(levels: list[str]) -> list[int]:
    """Hashes that name the first of ``levels``: with the level that it quotes, alone, and by its paragraphs."""
    if not levels or not levels[0].strip():
        return []
    paragraphs = [_hash(p) for p in levels[0].split("\n")]
    return [_hash(*levels[:2]) if len(levels) > 1 else _hash(levels[0], ""), _hash(levels[0]), *filter(None, paragraphs)]


def message_parts(text: str | None) -> tuple[str, list[int], list[int]]:
    """A message's own text, the keys it can be found by, and the keys of the message that it quotes."""
    levels = ["\n".join(lines).strip() for lines in quote_levels(text or "")]
    return levels[0], _keys(levels), _keys(levels[1:])


def _parsed(messages: DataFrame) -> DataFrame:
    @F.arrow_udf(PARTS)
    def parse(texts: pa.Array) -> pa.Array:
        rows = [message_parts(text.as_py()) for text in texts]
        keys = [pa.array([np.array(r[i], np.uint64).view(np.int64) for r in rows], pa.list_(pa.int64())) for i in (1, 2)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), *keys], ["text", "own", "quoted"])

    return messages.select("message_id", parse("text").alias("parts")).select("message_id", "parts.*")


def quoted_messages(parsed: DataFrame) -> DataFrame:
    """For each message that quotes an earlier one, message_id and reply_to.

    The most telling key that finds anything decides, and then the latest message before the reply.
    """
    span = F.floor(F.col("message_id") / SPAN).alias("span")
    written = parsed.select(F.explode(F.array_distinct("own")).alias("key"), span, "message_id")
    asked = parsed.select(F.posexplode("quoted").alias("rank", "key"), span, "message_id")
    written = written.join(asked.select("key").distinct(), "key", "left_semi")
    # Within a span of ids, the message before; else the last one of the spans before.
    events = written.select("key", "span", "message_id", F.lit(None).cast("int").alias("rank")).union(
        asked.select("key", "span", "message_id", "rank")
    )
    inside = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("found", F.max(F.when(F.col("rank").isNull(), F.col("message_id"))).over(inside)).where(
        "rank is not null"
    )
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        events.groupBy("key", "span")
        .agg(F.max(F.when(F.col("rank").isNull(), F.col("message_id"))).alias("last"))
        .withColumn("last", F.max("last").over(earlier))
        .where("last is not null")
    )
    found = near.join(spans, ["key", "span"], "left").select(
        "message_id", "rank", F.coalesce("found", "last").alias("reply_to")
    )
    best = F.min(F.struct("rank", (-F.col("reply_to")).alias("before")))
    return (
        found.where("reply_to is not null")
        .groupBy("message_id")
        .agg(best.alias("best"))
        .select("message_id", (-F.col("best.before")).alias("reply_to"))
    )


def quoted_conversations(messages: DataFrame) -> DataFrame:
    """Each message without quotations, in the conversation that its quotations place it in.

    ``messages`` needs message_id (bigint, ascending in time) and text; other columns are
    ignored.  Returns conversation_id (its first message), depth (messages before it
    in its line of replies), message_id, reply_to and text.  Ordered by the first
    three, a conversation reads as it went.  A message that quotes nothing known starts
    its own conversation; null and empty texts do, with an empty text.  Rows that share a
    message_id keep their texts but share one place; without an id, a row has none.
    """
    parsed = stage(_parsed(messages), "messages")
    links = quoted_messages(parsed.where("message_id is not null"))
    # Each round doubles the distance of the message that a row points at.
    jumps = stage(links.select("message_id", "reply_to", F.col("reply_to").alias("root"), F.lit(1).alias("depth")), "replies")
    moving = True
    while moving:
        ahead = jumps.select(F.col("message_id").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        joined = jumps.join(ahead, "root", "left")
        jumps = stage(
            joined.select(
                "message_id",
                "reply_to",
                F.coalesce("further", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("further").isNotNull().alias("moved"),
            ),
            "replies",
        )
        moving = not jumps.where("moved").isEmpty()
    return parsed.join(jumps, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id",
        "reply_to",
        "text",
    )
