"""Streaming jobs of (session, landing folder): run on what has arrived, then stop.

Each job starts its streams with an available-now trigger in a new folder
under the shared storage root, waits for them to finish and returns the
table they keep. Run with a processing-time trigger instead (``start``
methods) to keep the tables current as files keep arriving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.feeds import FEEDS
from tripyard.operators.unify import FACT_COLUMNS
from tripyard.plans.build import feed_folder
from tripyard.sources.landed import TRANSFER_ATTEMPTS
from tripyard.session import run_folder
from tripyard.streaming import landing as landing_stream
from tripyard.streaming import trips
from tripyard.streaming.raw import RawStream


def _raw_streams(spark: SparkSession, landing: str | dict[str, str], root: str, feeds=("yellow", "green")) -> dict[str, RawStream]:
    """Run the feeds' raw streams together on what has arrived, then stop them."""
    streams = {
        name: RawStream(spark, FEEDS[name], f"{root}/raw/{name}", f"{root}/checkpoints/raw_{name}") for name in feeds
    }
    running = [s.start(*feed_folder(landing, FEEDS[name]), available_now=True) for name, s in streams.items()]
    for query in running:
        query.awaitTermination()
    return streams


def _raw_paths(streams: dict[str, RawStream]) -> dict[str, str]:
    return {name: s.table_path for name, s in streams.items()}


def stream_raw_yellow(spark: SparkSession, landing: str) -> DataFrame:
    """Build raw.yellow from the yellow files as they arrive."""
    return _raw_streams(spark, landing, run_folder(spark, "stream"), ("yellow",))["yellow"].read()


def stream_raw_green(spark: SparkSession, landing: str) -> DataFrame:
    """Build raw.green from the green files as they arrive."""
    return _raw_streams(spark, landing, run_folder(spark, "stream"), ("green",))["green"].read()


def stream_unified_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Clean and unify raw rows as they arrive, appending to the fact table."""
    root = run_folder(spark, "stream")
    paths = _raw_paths(_raw_streams(spark, landing, root))
    fact = f"{root}/trusted/taxi_data_unified"
    trips.start_unified(spark, paths, fact, f"{root}/checkpoints/unified", available_now=True).awaitTermination()
    trips.register_sink_table(spark, "trusted.taxi_data_unified", fact)
    return spark.table("trusted.taxi_data_unified").select(*FACT_COLUMNS)


def stream_hourly_mart(spark: SparkSession, landing: str) -> DataFrame:
    """Keep the month-by-hour passenger mart current as trips arrive."""
    root = run_folder(spark, "stream")
    paths = _raw_paths(_raw_streams(spark, landing, root))
    out = f"{root}/trusted/passenger_by_hour"
    trips.start_hourly_mart(spark, paths, out, f"{root}/checkpoints/mart", available_now=True).awaitTermination()
    return spark.read.parquet(out).orderBy("month", "hour")


def stream_monthly_average_amount(spark: SparkSession, landing: str) -> DataFrame:
    """Keep the yellow monthly average amount current as trips arrive."""
    root = run_folder(spark, "stream")
    paths = _raw_paths(_raw_streams(spark, landing, root, ("yellow",)))
    out = f"{root}/reports/monthly_average_amount"
    trips.start_monthly_average_amount(
        spark, paths, out, f"{root}/checkpoints/monthly", available_now=True
    ).awaitTermination()
    return spark.read.parquet(out).orderBy("month")


def stream_cleaning_funnel(spark: SparkSession, landing: str) -> DataFrame:
    """Keep the per-feed cleaning funnel current as trip rows arrive."""
    root = run_folder(spark, "stream")
    paths = _raw_paths(_raw_streams(spark, landing, root))
    out = f"{root}/reports/cleaning_funnel"
    trips.start_cleaning_funnel(spark, paths, out, f"{root}/checkpoints/funnel", available_now=True).awaitTermination()
    return spark.read.parquet(out)


def stream_landing_status(spark: SparkSession, landing: str) -> DataFrame:
    """Keep the landing summary by feed and state current as copy-log rows arrive."""
    root = run_folder(spark, "stream")
    out = f"{root}/reports/landing_status"
    # Spark streams a single file only where the path is a pattern, hence the braces.
    log = f"{landing.rstrip('/')}/{{{TRANSFER_ATTEMPTS}}}"
    landing_stream.start_landing_status(
        spark, log, out, f"{root}/checkpoints/landing", available_now=True
    ).awaitTermination()
    return spark.read.parquet(out).orderBy("feed", "state")
