"""Tables that Spark wrote as folders of part files give what single files of the same rows give."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import norm
from tripyard.feeds import GREEN, YELLOW
from tripyard.plans import build, quality, reports
from tripyard.sources import files
from tripyard.streaming.raw import RawStream


def _trips(spark, feed):
    """Forty trips made up for the test, eight a month, some repeated."""
    day = F.expr("timestamp_ntz'2023-01-10 08:00:00' + make_interval(0, cast(id % 5 as int), 0, 0, cast(id % 3 as int))")
    known = {
        feed.pickup_col: day,
        feed.dropoff_col: day + F.expr("interval 12 minutes"),
        "store_and_fwd_flag": F.lit("N"),
        "VendorID": F.lit(1.0),
    }
    columns = [known.get(c, (F.col("id") % 4 + 0.25).cast("double")).alias(c) for c in feed.layout]
    name = F.format_string(f"{feed.name}_tripdata_2023-%02d.parquet", F.col("id") % 5 + 1)
    return spark.range(40).select(*columns, name.alias("source_file"))


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The same trips landed as single files and as folders."""
    root = tmp_path_factory.mktemp("landed")
    for feed in (YELLOW, GREEN):
        rows = _trips(spark, feed)
        os.makedirs(root / "files", exist_ok=True)
        rows.toPandas().to_parquet(root / "files" / f"{feed.name}_trips.parquet", coerce_timestamps="us")
        rows.repartition(3).write.parquet(str(root / "folders" / f"{feed.name}_trips.parquet"))
    return root


def _rows(df):
    return sorted(tuple(map(str, map(norm, r))) for r in df.collect())


@pytest.mark.parametrize("job", [
    reports.amount_anomalies_by_month,
    reports.amount_quantiles_by_month,
    reports.fare_component_mismatches,
    reports.approx_distinct_routes_by_month,
    reports.duration_quantiles_by_hour,
    reports.daily_trip_counts,
    quality.duplicate_trip_rows,
    reports.cleaning_funnel,
    quality.file_row_reconciliation,
    reports.hourly_average_passengers,
    reports.hourly_average_passengers_by_feed,
    reports.forecast_zone_demand,
    quality.late_trip_rows,
    reports.monthly_average_amount_by_feed,
    reports.monthly_average_amount,
    reports.monthly_trip_counts,
    reports.peak_trips_in_progress,
    quality.pickup_month_coverage,
    quality.rejected_trips,
    reports.payment_mix_by_month,
    quality.raw_column_profile,
    reports.shareable_trips_by_zone,
])
def test_job_reads_folders(spark, landed, job):
    found = job(spark, str(landed / "folders"))
    assert found.columns and _rows(found) == _rows(job(spark, str(landed / "files")))


def test_layouts_and_counts_go_by_the_folder(spark, landed):
    folder = str(landed / "folders")
    assert {r.layout for r in quality.schema_drift_report(spark, folder).collect()} == {"yellow_trips", "green_trips"}
    assert all(r.passed for r in build.build_invariant_checks(spark, folder).collect())


def test_stream_takes_folders(spark, landed, scratch):
    stream = RawStream(spark, YELLOW, f"{scratch}/raw", f"{scratch}/checkpoint")
    stream.run_available(str(landed / "folders"), "yellow_trip*.parquet")
    assert stream.read().count() == 40


def test_rows_without_a_name_take_that_of_the_folder(spark, landed, scratch):
    _trips(spark, YELLOW).drop("source_file").repartition(2).write.parquet(f"{scratch}/yellow_tripdata_1+1 %.parquet")
    rows = build.feed_raw_rows(spark, scratch, YELLOW)
    assert {r.source_file for r in rows.select("source_file").collect()} == {"yellow_tripdata_1+1 %.parquet"}


def test_partitioned_folder_is_refused(spark, scratch):
    spark.range(4).withColumn("month", F.lit(1)).write.partitionBy("month").parquet(f"{scratch}/yellow_trips.parquet")
    with pytest.raises(ValueError, match="has subfolders"):
        files.list_parquet_files(spark, scratch)


def test_rows_are_named_after_their_folder_without_a_regular_expression(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/a+b c.parquet")
    rows = files.scan_drifted(spark, files.list_parquet_files(spark, str(tmp_path)), name_files=True)[0]
    assert {r.source_file for r in rows.collect()} == {"a+b c.parquet"}
    assert "regexp" not in rows._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def store(spark, landed):
    """The landed tables under a path that only Spark's readers can open."""
    name = f"landed-{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{name}.link./in", landed.as_uri())
    return f"viewfs://{name}/in"


@pytest.mark.parametrize("job", [
    reports.amount_quantiles_by_month,
    reports.fare_component_mismatches,
    reports.approx_distinct_routes_by_month,
    reports.duration_quantiles_by_hour,
    reports.daily_trip_counts,
    quality.duplicate_trip_rows,
    reports.cleaning_funnel,
    quality.file_row_reconciliation,
    reports.hourly_average_passengers,
    reports.hourly_average_passengers_by_feed,
    reports.forecast_zone_demand,
    quality.late_trip_rows,
    reports.monthly_average_amount_by_feed,
    reports.monthly_average_amount,
    reports.monthly_trip_counts,
    reports.peak_trips_in_progress,
    quality.pickup_month_coverage,
    quality.rejected_trips,
    reports.payment_mix_by_month,
    quality.raw_column_profile,
    reports.shareable_trips_by_zone,
])
def test_job_reads_any_store(spark, landed, store, job):
    found = job(spark, f"{store}/folders")
    assert found.columns and _rows(found) == _rows(job(spark, str(landed / "files")))
