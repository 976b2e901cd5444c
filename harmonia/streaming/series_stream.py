"""Keep the simulation series current while runs arrive as a stream of export files.

The stream reads new parquet files of simulation runs with the declared
schema, maps them with the static crosswalk and price index (a stream-static
broadcast join), and keeps running sums and counts per series cell (progress,
series keys, model year) in Structured Streaming state.  The state holds one
row per cell, so it is bounded by the number of categories and years, not by
the number of runs; no watermark is set, so late runs are never dropped.

Every micro-batch republishes the full series table from the complete cell
aggregate: strict means, grid completion and interpolation exactly as the
batch job does.  Each publish is a new committed version folder under the
output root and readers take the newest, so replaying a batch after a restart
from the checkpoint publishes the same table again: rows are neither lost nor
counted twice, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harmonia.functions.vocab import DEFAULT_PRESET, VehiclePreset
from harmonia.operators.series import fill_grid
from harmonia.plans import harmonize
from harmonia.plans.crosswalk import build_crosswalk
from harmonia.sources.tables import SCHEMAS, load_table
from harmonia.sources.versions import latest_version, new_version_path

CELL_KEYS = [*harmonize.PROGRESS_SERIES_KEYS[:-1], "year"]
MEASURES = ["purchase", "other", "intensity"]


def cell_sums(measures: DataFrame) -> DataFrame:
    """Row count, non-null counts and sums of each measure per series cell."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in MEASURES:
        aggs += [F.count(m).alias(f"{m}_n"), F.sum(m).alias(f"{m}_sum")]
    return measures.groupBy(*CELL_KEYS).agg(*aggs)


def series_from_sums(sums: DataFrame, preset: VehiclePreset = DEFAULT_PRESET) -> DataFrame:
    """The filled series table from per-cell sums and counts (strict means)."""
    means = sums.select(
        *CELL_KEYS,
        *[F.when(F.col(f"{m}_n") == F.col("n"), F.col(f"{m}_sum") / F.col("n")).alias(m) for m in MEASURES],
    )
    long = harmonize.long_means(means, CELL_KEYS, preset)
    return fill_grid(long, harmonize.PROGRESS_SERIES_KEYS, "year", "value", preset.grid, hold_ends=True)


def start_series_stream(
    spark: SparkSession,
    source_path: str,
    crosswalk: DataFrame,
    price_index: DataFrame,
    output_path: str,
    checkpoint_path: str,
    preset: VehiclePreset = DEFAULT_PRESET,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming series job; returns the running query.

    ``available_now`` processes everything present and stops (a scheduled,
    restartable run); otherwise the query keeps polling for new files.
    """
    reader = spark.readStream.schema(SCHEMAS["sim_vehicles"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    runs = reader.parquet(source_path)
    selected = harmonize.select_runs(runs, crosswalk, price_index, preset)
    sums = cell_sums(harmonize.series_measures(selected, preset))

    def publish(batch: DataFrame, batch_id: int) -> None:
        series_from_sums(batch, preset).write.parquet(new_version_path(output_path, f"batch{batch_id:012d}"))

    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_from_tables(
    spark: SparkSession,
    data_dir: str,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    preset: VehiclePreset = DEFAULT_PRESET,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream with the static crosswalk and price index read from ``data_dir``."""
    xwalk = build_crosswalk(load_table(spark, data_dir, "detail_map"), load_table(spark, data_dir, "passenger_tech_map"))
    price_index = load_table(spark, data_dir, "price_index")
    return start_series_stream(spark, source_path, xwalk, price_index, output_path, checkpoint_path, preset,
                               available_now)


def read_series(spark: SparkSession, output_path: str) -> DataFrame:
    """The series table as last published by the stream."""
    return spark.read.parquet(latest_version(spark, output_path))
