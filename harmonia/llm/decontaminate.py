"""Finding benchmark items inside training documents by winnowed fingerprints.

An item is present where ten of its consecutive words are.  Of the six 5-grams
in every ten words, the one with the least hash is kept as their fingerprint,
in documents and items alike, so ten shared words always share a fingerprint.
Documents are scanned for the fingerprints of the benchmark, and each hit is
extended to the windows that it stands for.  Items of fewer words are looked up whole.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.flat import SpanHashes, byte_values, flat_texts, joined_runs, least_places, row_blocks
from harmonia.llm.tables import Carried, read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Benchmark text that one scan of the documents looks for; a larger benchmark takes several scans.
INDEX_BYTES = 32 << 20

FOUND = "struct<n_words: bigint, hit_words: array<bigint>, items: array<string>>"

# Lower-case ASCII letters and digits and all bytes of other characters make up words.
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_IN_WORD = ((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 128)
_VALUES = byte_values(5)[_LOWER]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, and the n + 1 offsets of the texts in them."""
    inside = _IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return SpanHashes(_VALUES[data]).of(starts, np.flatnonzero(ends) + 1), np.searchsorted(starts, offsets)


class Lookup(NamedTuple):
    """Sorted hashes with a bitmap that rules out most others at once."""

    hashes: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Lookup:
        bitmap = np.zeros(1 << 18, bool)
        bitmap[(hashes >> np.uint64(46)).astype(np.int64)] = True
        return cls(np.unique(hashes), bitmap)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` has members."""
        maybe = np.flatnonzero(self.bitmap[(hashes >> np.uint64(46)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        return maybe[self.hashes[at] == hashes[maybe]]


class Windows(NamedTuple):
    """The item windows of one length: their fingerprints, hashes, and items by hash."""

    words: int
    grams: Lookup
    windows: Lookup
    first: np.ndarray
    items: np.ndarray


def _grams(words: np.ndarray, length: int) -> np.ndarray:
    starts = np.arange(max(0, len(words) - length + 1))
    return SpanHashes(words).of(starts, starts + length)


def _fingerprints(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all grams, and for each window of ``length`` words the place of its fingerprint."""
    gram = GRAM_WORDS if length == WINDOW_WORDS else length
    grams = _grams(words, gram)
    return grams, least_places(grams, length - gram + 1)


def index_items(texts: pa.Array) -> list[Windows]:
    """What a scan looks for, for each length of window that occurs; items are numbered by row."""
    words, offsets = word_hashes(*flat_texts(texts))
    counts = np.diff(offsets)
    index = []
    for length in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)).tolist():
        whole = np.flatnonzero(counts >= length if length == WINDOW_WORDS else counts == length)
        per_item = counts[whole] - length + 1
        starts = np.repeat(offsets[whole] - np.cumsum(per_item) + per_item, per_item) + np.arange(per_item.sum())
        grams, chosen = _fingerprints(words, length)
        windows = _grams(words, length)[starts]
        pairs = np.unique(np.stack([windows, np.repeat(whole, per_item).astype(np.uint64)]), axis=1)
        hashes = np.unique(windows)
        index.append(
            Windows(
                length,
                Lookup.of(grams[chosen[starts]]),
                Lookup.of(hashes),
                np.searchsorted(pairs[0], np.append(hashes, hashes[-1]), "left"),
                pairs[1].astype(np.int64),
            )
        )
        index[-1].first[-1] = len(pairs[0])
    return index


def find_items(index: list[Windows], data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Offsets of the texts in their words, the starts and stops of hit runs of words, and pairs of text and item."""
    words, bounds = word_hashes(data, offsets)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts, stops, texts, items = [], [], [], []
    for part in index:
        grams, chosen = _fingerprints(words, part.words)
        if not len(chosen):
            continue
        marked = np.zeros(len(grams), bool)
        marked[part.grams.places(grams)] = True
        begin = np.flatnonzero(marked[chosen])
        begin = begin[begin + part.words <= bounds[text_of[begin] + 1]]
        hashes = SpanHashes(words).of(begin, begin + part.words)
        known = part.windows.places(hashes)
        begin, at = begin[known], np.searchsorted(part.windows.hashes, hashes[known])
        count = part.first[at + 1] - part.first[at]
        starts.append(begin)
        stops.append(begin + part.words)
        texts.append(np.repeat(text_of[begin], count))
        items.append(part.items[np.repeat(part.first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())])
    if not starts:
        none = np.zeros(0, np.int64)
        return bounds, none, none, none, none
    pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)]), axis=1)
    order = np.argsort(np.concatenate(starts), kind="stable")
    return bounds, np.concatenate(starts)[order], np.concatenate(stops)[order], *pairs


def _scan(index: list[Windows], ids: list[str | None]):
    """A column function from text to what is found in it; hit words are starts and stops of runs."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        n_words, runs, items = [], [], []
        for _, _, data, offsets in row_blocks(texts):
            bounds, starts, stops, of_text, item = find_items(index, data, offsets)
            n_words.append(np.diff(bounds))
            run_at, item_at = np.searchsorted(starts, bounds), np.searchsorted(of_text, np.arange(len(bounds)))
            for i in range(len(bounds) - 1):
                if run_at[i] == run_at[i + 1]:
                    runs.append([])
                    items.append([])
                    continue
                a, b = joined_runs(starts[run_at[i] : run_at[i + 1]], stops[run_at[i] : run_at[i + 1]])
                runs.append((np.stack([a, b], axis=1) - bounds[i]).ravel().tolist())
                items.append(sorted({ids[k] for k in item[item_at[i] : item_at[i + 1]]} - {None}))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                pa.array(runs, pa.list_(pa.int64())),
                pa.array(items, pa.list_(pa.string())),
            ],
            ["n_words", "hit_words", "items"],
        )

    return scan


def _scans(benchmark: DataFrame, index_bytes: int) -> list:
    """One scan for each share of the benchmark of about ``index_bytes``."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(1, math.ceil(size / index_bytes))
    scans = []
    for i in range(shares):
        share = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(shares)) == i).select(
            F.col("item_id").cast("string").alias("item_id"), "text"
        )
        rows = share.toArrow()
        scans.append(_scan(index_items(rows["text"]), rows["item_id"].to_pylist()))
    return scans


@F.arrow_udf(T.ArrayType(T.LongType()))
def _merged_runs(scans: pa.Array) -> pa.Array:
    """The runs that several scans found in a text, as one sorted list without overlaps."""
    out = []
    for row in scans.to_pylist():
        runs = np.array([x for scan in row for x in scan], np.int64)
        out.append(np.stack(joined_runs(runs[::2], runs[1::2]), axis=1).ravel().tolist())
    return pa.array(out, pa.list_(pa.int64()))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` with a struct column ``overlap``: what each text shares with ``benchmark``.

    ``docs`` needs text and ``benchmark`` item_id and text; all columns of
    ``docs`` stay, but for one named overlap.  The struct has n_words, hit_words
    (starts and stops of the runs of hit words) and items (sorted ids, as text).
    Null and empty texts have no words and hit nothing; an item without words
    is never found; an item without an id hits words but isn't listed; repeated
    items count once.  A benchmark of more than ``index_bytes`` of text is looked
    for in several scans, whose results meet in each row.
    """
    scans = _scans(benchmark.select("item_id", "text"), index_bytes)
    if len(scans) == 1:
        return docs.withColumn("overlap", scans[0]("text"))
    found = reduce(
        DataFrame.union,
        [docs.select(F.xxhash64("text").alias("key"), scan("text").alias("found")).distinct() for scan in scans],
    )
    merged = (
        found.groupBy("key")
        .agg(F.max("found.n_words").alias("n_words"), F.collect_list("found").alias("scans"))
        .select(
            "key",
            F.struct(
                "n_words",
                _merged_runs("scans.hit_words").alias("hit_words"),
                F.array_sort(F.array_distinct(F.flatten("scans.items"))).alias("items"),
            ).alias("found"),
        )
    )
    columns = [docs[f"`{c}`"] for c in docs.columns if c != "overlap"]
    return docs.join(merged, F.xxhash64(docs.text) == merged.key).select(*columns, merged.found.alias("overlap"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item."""
    carried = Carried(docs, "text")
    return carried.restored(benchmark_overlap(carried.table, benchmark).where(F.size("overlap.hit_words") == 0))


def document_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items that the whole documents table shares with the benchmark table."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    hits = F.aggregate(
        F.sequence(F.lit(0), F.size("overlap.hit_words") - 2, F.lit(2)),
        F.lit(0).cast("long"),
        lambda n, i: n + F.get("overlap.hit_words", i + 1) - F.get("overlap.hit_words", i),
    )
    n_hit = F.when(F.size("overlap.hit_words") > 0, hits).otherwise(F.lit(0).cast("long"))
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.size("overlap.hit_words") > 0).alias("contaminated"),
    )
