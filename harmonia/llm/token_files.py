"""Files of token ids in canonical Huffman code, written in document order and read in blocks.

The code comes from the counts of all ids, with no code longer than a limit, so a
table of all bit patterns of that length decodes one id a look.  A block holds whole
documents and is decoded on its own; the bit offset of every 256th id in it lets
many stretches be decoded side by side.  A folder has two tables: ``code``, the
code length of each id, and ``blocks``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.llm.encoding import id_type, token_ids
from harmonia.llm.tables import read_table
from harmonia.session import fresh_work_path, stage

LONGEST_CODE = 16
BLOCK_IDS = 1 << 19
STRIDE = 256

BLOCKS = "part int, first bigint, docs array<bigint>, lengths array<int>, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code lengths of the cheapest prefix code whose codes have ``longest`` bits at most; 0 for unused ids.

    Pairs of the cheapest coins are packed into the next level's coins, once for each bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError("more ids than codes")
    used = used[np.argsort(counts[used], kind="stable")]
    coins = counts[used].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        both = np.concatenate([coins, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(coins))
        both = both[order]
        packages = both[0 : len(both) // 2 * 2 : 2] + both[1::2]
    taken = 2 * len(coins) - 2
    for is_coin in reversed(levels):
        single = int(np.count_nonzero(is_coin[:taken]))
        lengths[used[:single]] += 1
        taken = 2 * (taken - single)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id, in order of length and then id, as the low bits of an integer."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    widths = np.uint64(1) << (longest - lengths[order]).astype(np.uint64)
    codes[order] = (np.cumsum(widths) - widths) >> (longest - lengths[order]).astype(np.uint64)
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The bits of some ids, and the bit offset of every ``STRIDE``th one."""
    if not len(ids):
        return b"", b""
    size = lengths[ids].astype(np.int64)
    stop = np.cumsum(size)
    start = stop - size
    word = start >> 5
    value = codes[ids] << (64 - (start & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    words = np.zeros(int(stop[-1] >> 5) + 3, np.uint64)
    words[word[first]] = np.add.reduceat(value >> np.uint64(32), first)
    words[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), start[::STRIDE].astype("<u4").tobytes()


def decoding_table(lengths: np.ndarray) -> tuple[int, np.ndarray]:
    """The longest code length, and for each pattern of so many bits its first id times 32 plus the code's length."""
    longest = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.zeros(1 << longest, np.int64)
    filled = np.repeat(order * 32 + lengths[order], 1 << (longest - lengths[order].astype(np.int64)))
    table[: len(filled)] = filled
    return longest, table


def decode_ids(bits: bytes, checkpoints: bytes, n: int, longest: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block."""
    if not n:
        return np.zeros(0, np.uint32)
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
    out = np.zeros((STRIDE, len(at)), np.uint32)
    mask = np.uint64((1 << longest) - 1)
    last = 32 * (len(pairs) - 1)
    for step in range(min(STRIDE, n)):
        pattern = (pairs[at >> 5] >> (64 - longest - (at & 31)).astype(np.uint64)) & mask
        found = table[pattern.astype(np.int64)]
        out[step] = found >> 5
        at = np.minimum(at + (found & 31), last)
    return out.T.ravel()[:n]


def id_counts(tokens: DataFrame, type_: str) -> np.ndarray:
    """How often each id occurs in all of ``tokens`` (ids: binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                if ids.is_valid:
                    found = np.bincount(np.frombuffer(ids.as_buffer(), type_))
                    if len(found) > len(total):
                        total = np.pad(total, (0, len(found) - len(total)))
                    total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "n": total[used]})

    rows = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(max(rows["id"].to_pylist(), default=0)) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_tokens(tokens: DataFrame, path: str, type_: str) -> None:
    """Write ``tokens`` (doc_id: bigint, ids: binary) to the new folder ``path`` in ascending order of doc_id.

    ``tokens`` is read three times, for counts, ranges and codes, so it should be a stored table.
    """
    spark = tokens.sparkSession
    lengths = code_lengths(id_counts(tokens, type_))
    codes = canonical_codes(lengths)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((lengths, codes))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        held: list[np.ndarray] = []
        n = 0

        def block() -> pa.RecordBatch:
            bits, checkpoints = encode_ids(np.concatenate(held), *code.value)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([first], pa.int64()),
                    pa.array([docs], pa.list_(pa.int64())),
                    pa.array([[len(x) for x in held]], pa.list_(pa.int32())),
                    pa.array([checkpoints], pa.binary()),
                    pa.array([bits], pa.binary()),
                ],
                ["part", "first", "docs", "lengths", "checkpoints", "bits"],
            )

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                held.append(np.frombuffer(ids.as_buffer(), type_) if ids.is_valid else np.zeros(0, type_))
                n += len(held[-1])
                if n >= BLOCK_IDS:
                    yield block()
                    first, n, docs, held = first + n, 0, [], []
        if docs:
            yield block()

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_tokens`: doc_id, start (ids before it) and ids (unsigned 32-bit, little-endian)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], np.uint8)
    table = spark.sparkContext.broadcast(decoding_table(lengths))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, docs, sizes, checkpoints, bits in zip(*batch.columns):
                size = sizes.values.to_numpy().astype(np.int64)
                ids = decode_ids(bits.as_buffer(), checkpoints.as_buffer(), int(size.sum()), *table.value)
                stop = np.cumsum(size)
                offsets = pa.py_buffer(np.append(0, 4 * stop).astype(np.int32).tobytes())
                yield pa.record_batch(
                    {
                        "part": np.full(len(size), part.as_py(), np.int32),
                        "doc_id": docs.values,
                        "before": first.as_py() + stop - size,
                        "ids": pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, offsets, pa.py_buffer(ids.tobytes())]),
                    }
                )

    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)).alias("size")
    )
    # One row for each part file, so a single window holds few rows.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    documents = blocks.mapInArrow(decode, "part int, doc_id bigint, before bigint, ids binary")
    return documents.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "ids"
    )


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """The ids of each row of ``docs`` (doc_id, text), end id included, as a stored table of doc_id and ids.

    Null and empty texts have the end id alone; repeated rows stay repeated.
    """
    return stage(token_ids(docs, tokenizer_file, end_id), "tokens")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the documents table as token files, and return where each document stands in them, with a checksum.

    The tokenizer is ``word_bpe_49k.json`` of the folder in TOKENIZER_DIR unless a file is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_work_path(spark, "token_files")
    write_tokens(tokenized(read_table(spark, data_dir, "documents"), tokenizer_file, end_id), path, id_type(tokenizer_file))
    return read_tokens(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
