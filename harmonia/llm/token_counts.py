"""Documents and their lengths in flat token files that have no index.

A flat file is one run of token ids in which an end id closes each document.
Files are read in blocks of equal size, cut without regard to documents.  Each
block is searched for end ids at once, and a running total over a file's block
summaries tells how many documents precede a block and where its first one began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.session import stage

BLOCK_BYTES = 1 << 18
# Bytes that one task reads, about, where there are more than a few for each core.
TASK_BYTES = 1 << 27


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI of Spark's lies in, and the path there."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def blocks_of_files(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The flat files of a folder, of any size, as rows of file, block (from 0) and ids.

    Only names and lengths are listed at first; each task then reads its own byte
    ranges, so all machines must reach the folder.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    last = F.ceil(F.col("length") / block_bytes) - 1
    ranges = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(*(column.to_pylist() for column in batch.columns)):
                system, place = file_system(file)
                with system.open_input_file(place) as opened:
                    ids = opened.read_at(block_bytes, block * block_bytes)
                yield pa.record_batch(
                    {"file": pa.array([file]), "block": pa.array([block], pa.int64()), "ids": pa.array([ids], pa.binary())}
                )

    return ranges.repartition(tasks, "file", "block").mapInArrow(read, "file string, block bigint, ids binary")


def document_lengths(blocks: DataFrame, end_id: int, type_: str = "<u2") -> DataFrame:
    """The documents in the files that ``blocks`` (file, block: bigint, ids: binary) make up.

    Returns file, document (from 0 in its file), start (ids before it in the file),
    n_tokens (its ids and the end id) and ended.  What follows a file's last end id
    is a document that has not ended.  An end id right after another closes an
    empty document.  Empty and null blocks hold nothing, and a file without ids has no
    documents.  ``type_`` is the stored type of an id; a block that cuts an id in two is refused.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for ids in batch.column(2):
                found = np.frombuffer(ids.as_buffer() if ids.is_valid else b"", type_)
                sizes.append(len(found))
                ends.append(np.flatnonzero(found == end_id).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int32()))],
                ["file", "block", "size", "ends"],
            )

    file_type = blocks.schema["file"].dataType.simpleString()
    found = stage(
        blocks.select("file", F.col("block").cast("long").alias("block"), "ids").mapInArrow(
            scan, f"file {file_type}, block bigint, size bigint, ends array<int>"
        ),
        "ends",
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("size").over(before), F.lit(0))
    summaries = found.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    placed = summaries.withColumn("first", first).select(
        "file",
        "block",
        "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.col("first") + F.col("last") + 1).over(before), F.lit(0)).alias("open"),
    )
    inside = (
        found.join(placed, ["file", "block"])
        .select("file", "first", "documents", "open", "ends", F.posexplode("ends").alias("i", "end"))
        .select(
            "file",
            (F.col("documents") + F.col("i")).alias("document"),
            F.when(F.col("i") == 0, F.col("open"))
            .otherwise(F.col("first") + F.get("ends", F.col("i") - 1) + 1)
            .alias("start"),
            (F.col("first") + F.col("end") + 1).alias("stop"),
            F.lit(True).alias("ended"),
        )
    )
    rest = (
        summaries.join(placed, ["file", "block"])
        .groupBy("file")
        .agg(
            F.sum("n").alias("document"),
            F.coalesce(F.max(F.col("first") + F.col("last") + 1), F.lit(0)).alias("start"),
            F.sum("size").alias("stop"),
            F.lit(False).alias("ended"),
        )
        .where("start < stop")
    )
    return inside.union(rest).select(
        "file", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), "ended"
    )
