"""Groups of near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most three bits differ in at most
one bit of one of their two 31-bit halves.  The perfect Hamming code of length
31 has a codeword within one bit of every half.  Every fingerprint is therefore
filed under all codewords (anchors) within the covering radius plus the bits
its half may differ, about 16 of 2**26 anchors for each half, and is at home
under the nearest.  A pair within the threshold always meets at the home anchor
of either, so only rows that share an anchor are compared, on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.flat import row_blocks
from harmonia.llm.grouping import connected_components, merge_links, whole_groups
from harmonia.llm.tables import read_table
from harmonia.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

CODE_BITS = 31
# Rows of one anchor that one task compares; larger anchors are split into a grid of tiles.
TILE_ROWS = 4096
# Pairs compared at once.
PAIR_BLOCK = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash fingerprint of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(lengths + 1) - 1
    starts = stops - lengths
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[i:j], SEED) for i, j in zip(starts[: len(words) - span].tolist(), stops[span:].tolist())],
        "<u8",
    )
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprint(shingle_words: int):
    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [
            fingerprint(data[i:j].tobytes(), shingle_words)
            for _, _, data, offsets in row_blocks(texts)
            for i, j in zip(offsets[:-1], offsets[1:])
        ]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of_texts


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint of each text as a signed bigint; no words give 0."""
    return docs.select("doc_id", _fingerprint(shingle_words)("text").alias("fingerprint"))


def error_patterns(radius: int) -> list[list[int]]:
    """For each syndrome of the code, the bits to flip to reach each codeword within ``radius``, nearest first."""
    patterns: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for places in combinations(range(1, CODE_BITS + 1), weight):
            syndrome = 0
            for place in places:
                syndrome ^= place
            patterns[syndrome].append(sum(1 << (place - 1) for place in places))
    return patterns


def _syndrome(half: Column) -> Column:
    """The exclusive or of the places (1 to 31) of the set bits of ``half``."""
    total = F.lit(0)
    for bit in range(5):
        mask = sum(1 << (place - 1) for place in range(1, CODE_BITS + 1) if place >> bit & 1)
        total = total + (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << bit)
    return total


def filed_under_anchors(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """A row of ``nodes`` (node, fingerprint) for each anchor it is filed under, with whether it is at home there."""
    patterns = F.lit(error_patterns(1 + max_bits // 2))
    halves = []
    for i in range(2):
        half = F.shiftrightunsigned("fingerprint", i * CODE_BITS).bitwiseAND(F.lit((1 << CODE_BITS) - 1))
        halves.append(F.struct(F.lit(i).cast("long").alias("side"), half.alias("bits")))
    each = nodes.select("node", "fingerprint", F.explode(F.array(*halves)).alias("half"))
    filed = each.select(
        "node", "fingerprint", "half", F.posexplode(F.element_at(patterns, (_syndrome(F.col("half.bits")) + 1).cast("int")))
    )
    anchor = F.shiftleft("half.side", CODE_BITS) + F.col("half.bits").bitwiseXOR(F.col("col").cast("long"))
    return filed.select(anchor.alias("anchor"), "node", "fingerprint", (F.col("pos") == 0).alias("home"))


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` whose fingerprints differ in at most ``max_bits`` bits.

    ``nodes`` has node (bigint) and a distinct fingerprint in each row.  The links
    join the same nodes as all such pairs would, without listing every pair.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be from 0 to 5")
    filed = filed_under_anchors(nodes, max_bits)
    homes = filed.where("home").groupBy("anchor").agg(F.count("*").alias("homes"))
    met = stage(filed.join(homes.select("anchor"), "anchor", "left_semi"), "anchors")
    large = (
        met.groupBy("anchor")
        .agg(F.count("*").alias("filed"))
        .where(F.col("filed") > TILE_ROWS)
        .select("anchor", F.ceil(F.col("filed") / TILE_ROWS).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    rows = met.join(large, "anchor", "left").select(
        "anchor", "node", "fingerprint", "home", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).alias("part")
    )
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    at_home = rows.where("home").select("anchor", "node", "fingerprint", "home", "part", others)
    visiting = rows.select("anchor", "node", "fingerprint", F.lit(False).alias("home"), "part", others)
    tile = F.xxhash64("anchor", F.when(F.col("home"), F.col("part")).otherwise(F.col("other")),
                      F.when(F.col("home"), F.col("other")).otherwise(F.col("part")).cast("long"))
    tiles = (
        at_home.union(visiting)
        .select(tile.alias("tile"), "node", "fingerprint", "home")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            nodes_, labels = _linked(table, max_bits)
            moved = labels != np.arange(len(labels))
            yield pa.record_batch({"a": nodes_[moved], "b": nodes_[labels[moved]]})

    return tiles.mapInArrow(compare, "a bigint, b bigint")


def _linked(table: pa.Table, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of some tiles in ascending order, and for each the position of the smallest one it connects to."""
    tile, prints = table["tile"].to_numpy(), table["fingerprint"].to_numpy()
    nodes, place = np.unique(table["node"].to_numpy(), return_inverse=True)
    labels = np.arange(len(nodes))
    home = table["home"].to_numpy(zero_copy_only=False)
    own, visiting = np.flatnonzero(home), np.flatnonzero(~home)
    first = np.searchsorted(visiting, np.searchsorted(tile, tile[own], "left"))
    count = np.searchsorted(visiting, np.searchsorted(tile, tile[own], "right")) - first
    done = np.concatenate(([0], np.cumsum(count)))
    i = 0
    while i < len(own):
        j = max(i + 1, int(np.searchsorted(done, done[i] + PAIR_BLOCK, "right")) - 1)
        one = np.repeat(np.arange(i, j), count[i:j])
        other = visiting[np.arange(done[i], done[j]) - done[one] + first[one]]
        one = own[one]
        near = np.bitwise_count((prints[one] ^ prints[other]).view(np.uint64)) <= max_bits
        labels = merge_links(labels, place[one[near]], place[other[near]])
        i = j
    return nodes, labels


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and for each fingerprint the first of its group: doc_id and fingerprint."""
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    linked = connected_components(fingerprint_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits))
    groups = nodes.join(linked, nodes.fingerprint == linked.node, "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("group")
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")
    firsts = groups.groupBy("group").agg(F.min(order).alias("first"))
    found = groups.join(firsts, "group").select("fingerprint", "first.doc_id", F.col("first.fingerprint").alias("first"))
    return prints, stage(found, "groups")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs doc_id (bigint) and text; other columns are ignored.  Returns
    doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that links of at most ``max_bits`` differing bits reach.  Null, empty
    and blank texts have the fingerprint 0 and link like any other; repeated
    texts share a fingerprint, and repeated rows stay repeated.
    """
    prints, groups = _grouped(docs, shingle_words, max_bits)
    return prints.join(groups.select("fingerprint", F.col("doc_id").alias("component_id")), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: one row of each group stays, that with the smallest doc_id.

    Rows without a doc_id come last in their group.  Of repeated rows one stays.
    """
    prints, groups = _grouped(docs, SHINGLE_WORDS, MAX_BITS)
    firsts = groups.where(F.col("fingerprint") == F.col("first")).select("doc_id", "fingerprint")
    rows = prints.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
    named = stage(firsts.select("doc_id").distinct().join(rows, "doc_id"), "firsts")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Merged at any size, so that the room for sorted texts grows with the table and not by leaps.
    alone = docs.join(named.where("rows = 1").hint("merge"), "doc_id", "left_semi").select(*columns)
    # A doc_id doesn't tell the other rows apart, so their fingerprints do.  These ids are mostly few,
    # and written apart Spark knows how few, so that it needn't sort all texts again to find them.
    repeated = stage(named.where("rows > 1").select("doc_id"), "repeated_ids")
    others = docs.join(repeated, "doc_id", "left_semi").select(*columns).union(docs.where("doc_id is null"))
    others = others.select("doc_id", _fingerprint(SHINGLE_WORDS)("text").alias("fingerprint"), F.struct(*columns).alias("row"))
    others = others.groupBy("doc_id", "fingerprint").agg(F.min("row").alias("row"))
    # Not a semi-join, nor one that refuses nulls: Spark would move either below the fingerprints and take them of all texts.
    same = others.doc_id.eqNullSafe(firsts.doc_id) & others.fingerprint.eqNullSafe(firsts.fingerprint)
    return alone.union(others.join(firsts, same).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
