"""Repeated passages of a corpus, byte by byte, from previous factors in suffix order.

A passage is repeated where a string of ``length`` bytes also starts elsewhere.
Every such string holds one anchor: of its 32-byte grams the one with the least
hash.  Equal strings have equal anchors, so strings are compared with those of the
same anchor only, and a document's windows (string starts) fall into runs, one
for each anchor.  Most runs are either alone or whole copies of each other, which
counting settles.  Where runs of one anchor differ, their texts are put into suffix
order, and the previous and next smaller positions there give each window its
longest earlier match.  Anchors whose runs are too many for one task are settled
by counting the windows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.llm.flat import (
    BLOCK_BYTES,
    SpanHashes,
    byte_values,
    flat_texts,
    joined_runs,
    least_places,
    row_blocks,
)
from harmonia.llm.grouping import whole_groups
from harmonia.llm.tables import Carried, read_table
from harmonia.session import stage

LENGTH = 200
GRAM_BYTES = 32
# Differing runs of one anchor that are compared in one task.
MOST_RUNS = 4096
# Runs that are put into suffix order together, but for an anchor that has more.
ORDERED_RUNS = 2048

_VALUES = byte_values(2)

RUNS = "doc bigint, start bigint, windows int, anchor bigint, span bigint"


def runs_of_text(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, start in its text, number of windows, anchor hash and content hash of each run."""
    found = []
    for begin in range(0, len(data), BLOCK_BYTES):
        part = data[begin : begin + BLOCK_BYTES + length - 1]
        if len(part) < length:
            break
        hashes = SpanHashes(_VALUES[part])
        grams = np.arange(len(part) - GRAM_BYTES + 1)
        grams = hashes.of(grams, grams + GRAM_BYTES)
        anchor = least_places(grams, length - GRAM_BYTES + 1)
        starts = np.arange(begin, begin + len(anchor))
        row = np.searchsorted(offsets, starts, "right") - 1
        whole = starts + length <= offsets[row + 1]
        new = whole.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
        first = np.flatnonzero(new)
        last = whole.copy()
        last[:-1] &= new[1:] | ~whole[1:]
        last = np.flatnonzero(last)
        place = anchor[first] - first
        span = hashes.of(first, last + length) + place.astype(np.uint64) * np.uint64(SpanHashes.BASE)
        found.append((row[first], starts[first] - offsets[row[first]], last - first + 1, grams[anchor[first]], span))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def anchored_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of windows of all texts (doc, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, last, data, offsets in row_blocks(batch.column(1)):
                row, start, windows, anchor, span = runs_of_text(data, offsets, length)
                yield pa.record_batch(
                    {
                        "doc": ids.slice(first, last - first).take(pa.array(row)),
                        "start": start,
                        "windows": windows.astype(np.int32),
                        "anchor": anchor.view(np.int64),
                        "span": span.view(np.int64),
                    }
                )

    return docs.select("doc", "text").where(F.octet_length("text") >= length).mapInArrow(scan, RUNS)


def suffix_ranks(data: np.ndarray, length: int) -> list[tuple[int, np.ndarray]]:
    """Ranks of all suffixes by their first 1, 2, 4, ... and at last ``length`` bytes."""
    ranks = [(1, data.astype(np.int32))]
    while ranks[-1][0] < length:
        depth, rank = ranks[-1]
        step = min(depth, length - depth)
        pair = rank * np.int64(len(data) + 257)
        pair[:-step] += rank[step:] + 1
        ranks.append((depth + step, np.unique(pair, return_inverse=True)[1].astype(np.int32)))
    return ranks


def _smaller_neighbour(position: np.ndarray) -> np.ndarray:
    """For each entry the nearest one before it with a smaller value, or -1."""
    before = np.arange(-1, len(position) - 1)
    open_ = np.arange(len(position))
    while len(open_):
        open_ = open_[before[open_] >= 0]
        open_ = open_[position[before[open_]] > position[open_]]
        before[open_] = before[before[open_]]
    return before


def longest_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending ``starts``, the most bytes shared with an earlier and with a later start.

    The earlier start that shares most stands next to a start in suffix order,
    among those of smaller position: it is the previous or the next smaller value
    there.  For later starts, positions count backwards.  ``length`` caps the result.
    """
    ranks = suffix_ranks(data, length)
    order = starts[np.argsort(ranks[-1][1][starts], kind="stable")]
    backwards = starts[::-1][np.argsort(ranks[-1][1][starts[::-1]], kind="stable")]
    return _previous_factors(ranks, order, order)[starts], _previous_factors(ranks, backwards, -backwards)[starts]


def _previous_factors(ranks: list[tuple[int, np.ndarray]], order: np.ndarray, position: np.ndarray) -> np.ndarray:
    best = np.zeros(len(ranks[0][1]), np.int64)
    for line, place in ((order, position), (order[::-1], position[::-1])):
        before = _smaller_neighbour(place)
        has = np.flatnonzero(before >= 0)
        np.maximum.at(best, line[has], _shared(ranks, line[has], line[before[has]]))
    return best


def _shared(ranks: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, up to the depth of the ranks."""
    length, rank = ranks[-1]
    shared = np.where(rank[a] == rank[b], length, 0)
    rest = np.flatnonzero(shared == 0)
    a, b = a[rest], b[rest]
    n = len(rank)
    for depth, rank in ranks[-2::-1]:
        on = shared[rest]
        i, j = np.minimum(a + on, n - 1), np.minimum(b + on, n - 1)
        shared[rest] += depth * ((rank[i] == rank[j]) & (np.maximum(a, b) + on < n))
    return np.minimum(shared, length)


def _copies(rows: DataFrame, key: list[str], all_copies: bool) -> DataFrame:
    """The rows that repeat another row of equal ``key``, by their counts ``n`` and first document ``holder``."""
    rows = rows.where("n > 1")
    if not all_copies:
        own = Window.partitionBy("doc", *key)
        later = rows.where(F.col("doc") != F.col("holder"))
        again = (
            rows.where(F.col("doc") == F.col("holder"))
            .withColumn("lead", F.min("start").over(own))
            .where("start > lead")
            .drop("lead")
        )
        rows = later.union(again)
    return rows.select("doc", "start", "windows")


def _slices(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``runs`` (doc, start, windows, anchor) with the bytes that their windows cover."""
    covered = F.substring(
        F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), F.col("windows") + (length - 1)
    )
    return docs.join(runs, "doc").select("doc", "start", "windows", "anchor", covered.alias("covered"))


def _compared(slices: DataFrame, length: int, all_copies: bool) -> DataFrame:
    """Windows of ``slices`` that also start in another slice of their anchor, by suffix order."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An Arrow batch may hold many times the runs that are ordered together.
        parts = (b.slice(i, ORDERED_RUNS) for b in batches for i in range(0, b.num_rows, ORDERED_RUNS))
        for table in whole_groups(parts, "anchor", ORDERED_RUNS):
            # Rows that share a doc_id bring the same slice several times.
            table = table.group_by(["doc", "start", "windows", "covered"], use_threads=False).aggregate([])
            table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
            data, offsets = flat_texts(table["covered"])
            windows = table["windows"].to_numpy()
            row = np.repeat(np.arange(len(windows)), windows)
            place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            previous, following = longest_factors(data, offsets[row] + place, length)
            repeated = (np.maximum(previous, following) if all_copies else previous) >= length
            start = table["start"].to_numpy()[row] + place
            first = np.flatnonzero(repeated & ~(np.append(False, repeated[:-1]) & (place > 0)))
            last = np.flatnonzero(repeated & ~(np.append(repeated[1:], False) & (np.append(place[1:], 0) > 0)))
            yield pa.record_batch(
                {
                    "doc": table["doc"].combine_chunks().take(pa.array(row[first])),
                    "start": start[first],
                    "windows": (last - first + 1).astype(np.int32),
                }
            )

    sorted_ = slices.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_.mapInArrow(compare, "doc bigint, start bigint, windows int")


def _counted(slices: DataFrame, length: int, all_copies: bool) -> DataFrame:
    """As ``_compared``, by counting the hashes of single windows, for anchors with any number of slices."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(3)
        for batch in batches:
            for first, last, data, offsets in row_blocks(batch.column("covered")):
                windows = batch.column("windows").to_numpy()[first:last]
                row = np.repeat(np.arange(last - first), windows)
                place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = offsets[row] + place
                yield pa.record_batch(
                    {
                        "doc": batch.column("doc").take(pa.array(first + row)),
                        "start": batch.column("start").to_numpy()[first + row] + place,
                        "windows": np.ones(len(row), np.int32),
                        "one": SpanHashes(_VALUES[data]).of(at, at + length).view(np.int64),
                        "two": SpanHashes(values[data]).of(at, at + length).view(np.int64),
                    }
                )

    key = ["one", "two"]
    single = stage(slices.mapInArrow(hashes, "doc bigint, start bigint, windows int, one bigint, two bigint"), "windows")
    counts = single.groupBy(*key).agg(F.count("*").alias("n"), F.min("doc").alias("holder")).where("n > 1")
    return _copies(single.join(counts, key), key, all_copies)


def repeated_runs(docs: DataFrame, length: int = LENGTH, all_copies: bool = False) -> DataFrame:
    """The repeated bytes of each document, as starts and stops of runs: doc_id, runs.

    ``docs`` needs doc_id (bigint) and text.  A byte is repeated where a string of
    ``length`` bytes that covers it starts at an earlier place too, in a document
    of smaller doc_id or before it in the same one; with ``all_copies``, at any other
    place.  Only documents with repeated bytes are returned.  Runs are in no order
    and may overlap.  Null and shorter texts, and documents without an id, repeat
    nothing.  Rows that share a doc_id count as one document, of which the first copy stays.
    """
    docs = docs.select(F.col("doc_id").alias("doc"), "text").where("doc_id is not null")
    runs = stage(anchored_runs(docs, length), "runs")
    # Written before the join, so that Spark can split the tasks of an anchor that many runs share.
    anchors = stage(
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            F.min("doc").alias("holder"),
            (F.min("span") == F.max("span")).alias("alike"),
        )
        .where("n > 1"),
        "anchors",
    )
    met = stage(runs.join(anchors, "anchor"), "runs")
    key = ["anchor", "span"]
    differing = met.where("not alike").drop("n", "holder")
    counts = stage(differing.groupBy(*key).agg(F.count("*").alias("n"), F.min("doc").alias("holder")), "counts")
    differing = stage(differing.join(counts, key), "runs")
    leads = (
        differing.where(F.col("doc") == F.col("holder"))
        .groupBy("doc", "windows", *key)
        .agg(F.min("start").alias("start"))
        .select("doc", "start", "windows", "anchor")
    )
    crowded = leads.groupBy("anchor").count().where(F.col("count") > MOST_RUNS).select("anchor")
    slices = stage(_slices(docs, leads, length), "slices")
    found = [
        _copies(met.where("alike"), key, all_copies),
        _copies(differing, key, all_copies),
        _compared(slices.join(crowded, "anchor", "left_anti"), length, all_copies),
        _counted(slices.join(crowded, "anchor", "left_semi"), length, all_copies),
    ]
    run = F.array("start", F.col("start") + F.col("windows") + (length - 1))
    return (
        reduce(DataFrame.union, found)
        .groupBy(F.col("doc").alias("doc_id"))
        .agg(F.flatten(F.collect_list(run)).alias("runs"))
    )


def _cut(whole_characters: bool):
    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, run in zip(texts, runs):
            if not run.is_valid:
                kept.append(None)
                removed.append(0)
                spans.append(0)
                continue
            data = np.frombuffer(text.as_buffer(), np.uint8)
            run = run.values.to_numpy()
            starts, stops = joined_runs(run[::2], run[1::2])
            if whole_characters:
                heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                starts = heads[np.searchsorted(heads, starts)]
                stops = heads[np.searchsorted(heads, stops, "right") - 1]
            edges = np.zeros(len(data) + 1, np.int8)
            edges[starts] += 1
            edges[stops] -= 1
            kept.append(data[np.cumsum(edges[:-1], dtype=np.int8) == 0].tobytes())
            removed.append(int((stops - starts).sum()))
            spans.append(len(starts))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["kept", "n_removed", "n_spans"],
        )

    return cut


def _own_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_doc``: the doc_id, but a negative number of its own for each of several texts that share one."""
    text = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg((F.min(text) != F.max(text)).alias("shared")).where("shared and doc_id is not null")
    shared = stage(shared.select(F.col("doc_id").alias("_shared")), "shared_ids")
    own = -F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) - 1
    return docs.join(shared, docs.doc_id == shared["_shared"], "left").withColumn(
        "_doc", F.when(F.col("_shared").isNotNull(), own).otherwise(F.col("doc_id"))
    )


def cut_repeats(
    docs: DataFrame, length: int = LENGTH, all_copies: bool = False, whole_characters: bool = True
) -> DataFrame:
    """``docs`` with a struct column ``cut``: kept (bytes), n_removed (bytes) and n_spans (removed runs).

    Repeats are those of :func:`repeated_runs`.  Different texts that share a doc_id
    are documents of their own, which come before all others.  With ``whole_characters``, the
    parts of a character at the edge of a run stay, so that what is kept is valid
    UTF-8.  A null text keeps no bytes.  All columns of ``docs`` stay, but for one named cut.
    """
    docs = _own_keys(docs)
    runs = repeated_runs(docs.select(F.col("_doc").alias("doc_id"), "text"), length, all_copies)
    runs = runs.select(F.col("doc_id").alias("_cut_doc"), F.col("runs").alias("_runs"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    found = docs.join(runs, docs["_doc"] == runs["_cut_doc"], "left").withColumn(
        "cut", _cut(whole_characters)(F.when(F.col("_runs").isNotNull(), text), F.col("_runs"))
    )
    return found.withColumn(
        "cut", F.struct(F.coalesce("cut.kept", text).alias("kept"), "cut.n_removed", "cut.n_spans")
    ).drop("_doc", "_shared", "_cut_doc", "_runs")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from the texts, the first copy kept.

    A document of which nothing but white space is left goes; n_chars follows the text.
    """
    carried = Carried(docs, "doc_id", "text")
    found = cut_repeats(carried.table)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept").cast("string")).otherwise(F.col("text"))
    emptied = (F.col("cut.n_removed") > 0) & (F.trim(F.regexp_replace(text, r"\s+", " ")) == "")
    return carried.restored(found.where(~emptied), text=text, n_chars=F.length(text).cast("bigint"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of the documents table without any passage that occurs twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, all_copies=True, whole_characters=False).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
