"""The table build against DuckDB SQL, and its laws."""

import pytest

from tests.helpers import assert_same_bag
from tripyard.plans import build, duckdb_sql

SCHEMA_RAW_YELLOW = (
    "struct<VendorID:double,tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,"
    "passenger_count:double,trip_distance:double,RatecodeID:double,store_and_fwd_flag:string,"
    "PULocationID:double,DOLocationID:double,payment_type:double,fare_amount:double,extra:double,"
    "mta_tax:double,tip_amount:double,tolls_amount:double,improvement_surcharge:double,"
    "total_amount:double,congestion_surcharge:double,airport_fee:double,source_file:string,note:string>"
)


@pytest.mark.parametrize(
    "job,sql,ordered",
    [
        (build.clean_yellow, duckdb_sql.CLEAN_YELLOW, False),
        (build.clean_green, duckdb_sql.CLEAN_GREEN, False),
        (build.unify_trips, duckdb_sql.UNIFY_TRIPS, False),
        (build.hourly_mart, duckdb_sql.HOURLY_MART, True),
        (build.trip_tables_end_to_end, duckdb_sql.TRIP_TABLES_END_TO_END, True),
    ],
)
def test_build_matches_duckdb_sql(spark, sf001, job, sql, ordered):
    assert_same_bag(job(spark, sf001), sf001, sql, ordered=ordered)


def test_raw_yellow_keeps_every_row_and_value(spark, sf001):
    raw = build.build_raw_yellow(spark, sf001)
    assert raw.schema.simpleString() == SCHEMA_RAW_YELLOW
    legacy = spark.read.parquet(f"{sf001}/yellow_trips_legacy.parquet")
    current = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    assert raw.count() == legacy.count() + current.count()
    # Per file, the multiset of rows equals the file's rows after the casts.
    cols = ["VendorID", "passenger_count", "total_amount", "PULocationID", "payment_type"]
    expect = legacy.selectExpr(*[f"CAST({c} AS DOUBLE) AS {c}" for c in cols], "airport_fee", "note", "source_file")
    got = raw.where("note IS NOT NULL OR source_file IN ('yellow_tripdata_2023-01.parquet', 'yellow_tripdata_2023-02.parquet')")
    assert got.select(*cols, "airport_fee", "note", "source_file").exceptAll(expect).isEmpty()
    assert expect.exceptAll(got.select(*cols, "airport_fee", "note", "source_file")).isEmpty()
    # The capital-A fee of the current layout lands in airport_fee.
    assert raw.where("source_file = 'yellow_tripdata_2023-03.parquet' AND airport_fee IS NOT NULL").count() > 0


def test_raw_green_schema(spark, sf001):
    raw = build.build_raw_green(spark, sf001)
    assert [f.name for f in raw.schema.fields] == [
        "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
        "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
        "improvement_surcharge", "total_amount", "payment_type", "trip_type",
        "congestion_surcharge", "source_file",
    ]
    assert raw.count() == spark.read.parquet(f"{sf001}/green_trips.parquet").count()


def test_rerun_gives_same_tables(spark, sf001):
    from tripyard.sources.tables import TableStore

    store = TableStore.fresh(spark)
    first = build.build_all(spark, store, sf001).collect()
    mart = build.read_mart(store).collect()
    second = build.build_all(spark, store, sf001).collect()
    assert first == second
    assert build.read_mart(store).collect() == mart
