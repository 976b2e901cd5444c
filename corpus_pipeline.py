"""From raw documents to training samples: language, duplicates, repeats, benchmarks, segmentation.

Each stage takes the documents that the one before it kept and returns them in the
same columns; the last returns sampled segmentations of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harmonia.llm.decontaminate import without_benchmark
from harmonia.llm.language import in_known_language
from harmonia.llm.repeats import without_repeats
from harmonia.llm.segmentations import default_model, sampled_segmentations
from harmonia.llm.simhash import one_of_each_group
from harmonia.llm.tables import read_table
from harmonia.session import stage


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is identified."""
    return in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without later copies of passages that occur before."""
    return without_repeats(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def segmented(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled piece ids of each text."""
    return sampled_segmentations(docs, default_model())


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", near_duplicates),
    ("suffix-array dedup", repeated_passages),
    ("benchmark decontamination", benchmark_passages),
    ("SentencePiece encoding and decoding", segmented),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), "corpus")
    return docs
