"""Streams end where the batch build ends, also across restarts."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_bag, bag, duck_rows
from tripyard.feeds import YELLOW
from tripyard.operators import reports
from tripyard.operators.clean import clean
from tripyard.operators.unify import unify
from tripyard.plans import duckdb_sql
from tripyard.plans import landing as landing_jobs
from tripyard.streaming import jobs, trips
from tripyard.streaming import landing as landing_stream
from tripyard.streaming.raw import RawStream


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (jobs.stream_raw_yellow, duckdb_sql.BUILD_RAW_YELLOW, False),
        (jobs.stream_raw_green, duckdb_sql.BUILD_RAW_GREEN, False),
        (jobs.stream_unified_trips, duckdb_sql.UNIFY_TRIPS, False),
        (jobs.stream_hourly_mart, duckdb_sql.HOURLY_MART, True),
        (jobs.stream_monthly_average_amount, duckdb_sql.MONTHLY_AVERAGE_AMOUNT, True),
        (jobs.stream_cleaning_funnel, duckdb_sql.CLEANING_FUNNEL, False),
        (jobs.stream_landing_status, duckdb_sql.LANDING_STATUS, True),
    ],
)
def test_stream_final_result(spark, sf001, job, sql, ordered):
    assert_same_bag(job(spark, sf001), sf001, sql, ordered=ordered)


def test_raw_stream_restarts_without_loss_or_duplicates(spark, sf001, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    table, ck = os.path.join(scratch, "raw"), os.path.join(scratch, "ck")
    mart, mart_ck = os.path.join(scratch, "mart"), os.path.join(scratch, "mart_ck")
    stream = RawStream(spark, YELLOW, table, ck)
    shutil.copy(os.path.join(sf001, "yellow_trips_legacy.parquet"), src)
    stream.run_available(src)
    trips.start_hourly_mart(spark, {"yellow": table}, mart, mart_ck, available_now=True).awaitTermination()
    first = stream.read().count()
    shutil.copy(os.path.join(sf001, "yellow_trips.parquet"), src)
    stream.run_available(src)
    stream.run_available(src)
    trips.start_hourly_mart(spark, {"yellow": table}, mart, mart_ck, available_now=True).awaitTermination()
    got = stream.read()
    _, expected = duck_rows(sf001, duckdb_sql.BUILD_RAW_YELLOW)
    assert first < got.count() == len(expected)
    assert bag(got.collect()) == bag(expected)
    # The mart kept its group state across the restart.
    batch_mart = reports.passengers_by_month_hour(unify([(YELLOW, clean(got, YELLOW))]))
    assert bag(spark.read.parquet(mart).collect()) == bag(batch_mart.collect())


def test_unreadable_file_stops_the_stream_and_names_it(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    # Not Parquet: made-up bytes standing in for a corrupt landed file.
    with open(os.path.join(src, "bad.parquet"), "w") as f:
        f.write("this is not parquet")
    stream = RawStream(spark, YELLOW, os.path.join(scratch, "raw"), os.path.join(scratch, "ck"))
    with pytest.raises(StreamingQueryException, match="bad.parquet"):
        stream.run_available(src)


def _deliver(df, scratch, name, src):
    """Write rows with Spark, then drop the Parquet files into the watched folder."""
    staged = os.path.join(scratch, name)
    df.write.parquet(staged)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staged, f), os.path.join(src, f"{name}-{f}"))


def test_landing_stream_counts_redelivered_rows_once(spark, sf001, scratch):
    log = spark.read.parquet(os.path.join(sf001, "transfer_attempts.parquet"))
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    # The early half of the log arrives first; then the whole log, early rows again.
    _deliver(log.where("started_at < TIMESTAMP_NTZ '2023-06-15 00:00:00'"), scratch, "early", src)
    landing_stream.start_landing_status(spark, src, out, ck, available_now=True).awaitTermination()
    _deliver(log, scratch, "all", src)
    landing_stream.start_landing_status(spark, src, out, ck, available_now=True).awaitTermination()
    expected = landing_jobs.landing_status(spark, sf001)
    assert bag(spark.read.parquet(out).collect()) == bag(expected.collect())


def test_stream_mart_keeps_catalog_table_current(spark, sf001):
    jobs.stream_hourly_mart(spark, sf001)
    rows = spark.table("trusted.passenger_by_hour").orderBy("month", "hour").collect()
    _, expected = duck_rows(sf001, duckdb_sql.HOURLY_MART)
    assert [tuple(r) for r in rows] == [tuple(r) for r in expected]


def test_stream_fact_is_the_catalog_table(spark, sf001):
    rows = jobs.stream_unified_trips(spark, sf001)
    table = spark.table("trusted.taxi_data_unified")
    assert table.count() == rows.count() == len(duck_rows(sf001, duckdb_sql.UNIFY_TRIPS)[1])
    assert table.where("cab_type = 'green'").count() > 0
