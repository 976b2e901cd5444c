"""The streaming series job: batches arriving over time, a stop and a restart from the checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from harmonia import jobs
from harmonia.sources.tables import load_table
from harmonia.streaming.series_stream import read_series, start_from_tables
from tests.compare import assert_same_rows


def test_stream_equals_batch_after_restart(spark, small_dir, scratch):
    sim = load_table(spark, small_dir, "sim_vehicles")
    cut = sim.agg(F.percentile_approx(F.unix_micros("exported_at"), 0.5).alias("m")).first()["m"]
    early = sim.where(F.unix_micros("exported_at") < cut)
    late = sim.where(F.unix_micros("exported_at") >= cut)
    root = scratch("stream")
    source, output, checkpoint = f"{root}/source", f"{root}/series", f"{root}/checkpoint"

    late.write.parquet(source)  # later exports arrive first: order must not matter
    start_from_tables(spark, small_dir, source, output, checkpoint).awaitTermination()
    first = read_series(spark, output).count()
    early.write.mode("append").parquet(source)
    start_from_tables(spark, small_dir, source, output, checkpoint).awaitTermination()
    start_from_tables(spark, small_dir, source, output, checkpoint).awaitTermination()  # nothing new: no change

    streamed = read_series(spark, output).collect()
    assert first > 0
    assert_same_rows(streamed, jobs.build_series(spark, small_dir).collect())
