"""Incremental loaders on small hand-built batches, including odd cases."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.helpers import bag
from tripyard.feeds import YELLOW
from tripyard.operators import landing as ops
from tripyard.operators.clean import clean
from tripyard.operators.unify import unify
from tripyard.plans.incremental import RUN_PARTS, FactRefresh, LandingStatusTable, RawIncrement

RAW = (
    "VendorID double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, total_amount double, source_file string"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


def trip(vendor, pickup, minutes, passengers, amount, file):
    p = ts(pickup)
    return (vendor, p, p + dt.timedelta(minutes=minutes), passengers, amount, file)


def test_redelivered_file_replaces_its_rows(spark, scratch):
    table = RawIncrement(spark, os.path.join(scratch, "raw"), YELLOW)
    a1 = [trip(1.0, "2023-01-05 10:00:00", 5, 1.0, 10.0, "a"), trip(1.0, "2023-01-05 10:00:00", 5, 1.0, 10.0, "a")]
    b = [trip(None, "2023-02-05 10:00:00", 5, None, None, "b")]
    table.load(spark.createDataFrame(a1 + b, RAW))
    a2 = [trip(2.0, "2023-01-06 11:00:00", 7, 2.0, 12.5, "a")]
    later = spark.createDataFrame(a2, RAW).withColumn("note", F.lit("x"))
    table.load(later)
    table.load(later)
    rows = table.read()
    assert rows.columns[-1] == "note"
    got = bag(rows.select("VendorID", "source_file", "note").collect())
    assert got == bag([(2.0, "a", "x"), (None, "b", None)])


def test_fact_refresh_matches_rebuild_and_empties_parts(spark, scratch):
    refresh = FactRefresh(spark, os.path.join(scratch, "store"))
    first = [
        trip(1.0, "2023-01-05 10:00:00", 5, 1.0, 10.0, "a"),
        trip(1.0, "2023-02-05 23:00:00", 5, 3.0, -4.0, "a"),
        trip(5.0, "2023-02-05 23:00:00", 5, 3.0, 1.0, "a"),
    ]
    touched = refresh.apply({"yellow": spark.createDataFrame(first, RAW)})
    assert touched == [("yellow", 1), ("yellow", 2)]
    # File a arrives again without its February trip: February must empty.
    second = [trip(1.0, "2023-01-05 10:00:00", 5, 1.0, 10.0, "a")]
    touched = refresh.apply({"yellow": spark.createDataFrame(second, RAW)})
    assert ("yellow", 2) in touched
    expected = unify([(YELLOW, clean(spark.createDataFrame(second, RAW), YELLOW))])
    assert bag(refresh.read_fact().collect()) == bag(expected.collect())
    mart = refresh.read_mart().collect()
    assert [(r["month"], r["hour"], r["average_count"]) for r in mart] == [(1, 10, 1.0)]
    # The same batch again changes nothing.
    refresh.apply({"yellow": spark.createDataFrame(second, RAW)})
    assert bag(refresh.read_fact().collect()) == bag(expected.collect())


LOG = (
    "attempt_id bigint, run_id bigint, url string, content_disposition string, http_status int, "
    "bytes_written bigint, started_at timestamp_ntz, finished_at timestamp_ntz, error string"
)


def test_status_merge_is_order_free_and_counts_copies_once(spark, scratch):
    # Made-up copy-log rows for the test.
    u = "https://h/x/yellow_tripdata_2023-01.parquet"
    t0 = ts("2023-06-01 10:00:00")
    rows = [
        (1, 7, u, None, 500, None, t0, t0, "boom"),
        (2, 7, u + "?X-Sig=abc", None, 200, 99, t0 + dt.timedelta(minutes=1), t0, None),
        (3, 7, u, None, None, None, t0 + dt.timedelta(minutes=1), None, None),
        (4, 8, u.replace("yellow", "green"), None, 404, 0, t0, t0, "missing"),
    ]
    table = LandingStatusTable(spark, os.path.join(scratch, "status"))
    for batch in ([rows[3], rows[2]], [rows[1]], [rows[0], rows[0]], [rows[1]]):
        table.merge(spark.createDataFrame(batch, LOG))
    got = {(r["run_id"], r["file_url"]): r for r in table.read().collect()}
    whole = {(r["run_id"], r["file_url"]): r for r in ops.file_status(spark.createDataFrame(rows, LOG)).collect()}
    assert set(got) == set(whole)
    yellow = got[(7, u)]
    # Attempts 2 and 3 start together; the greater attempt id is the last one.
    assert yellow["attempts"] == 3 and yellow["last_attempt_id"] == 3 and yellow["state"] == "unfinished"
    assert got[(8, u.replace("yellow", "green"))]["state"] == "failed"


def test_batches_may_change_a_column_type(spark, scratch):
    table = RawIncrement(spark, os.path.join(scratch, "raw"), YELLOW)
    first = spark.createDataFrame([trip(1.0, "2023-01-05 10:00:00", 5, 1.0, 10.0, "a")], RAW)
    table.load(first.withColumn("trip_distance", F.lit(3).cast("int")))
    second = spark.createDataFrame([trip(2.0, "2023-02-05 10:00:00", 5, 1.0, 10.0, "b")], RAW)
    table.load(second.withColumn("trip_distance", F.lit(2.5)))
    rows = table.read()
    assert rows.schema["trip_distance"].dataType.simpleString() == "double"
    assert bag(rows.select("source_file", "trip_distance").collect()) == bag([("a", 3.0), ("b", 2.5)])


def test_many_runs_do_not_make_many_status_files(spark, scratch):
    log = spark.range(600).selectExpr(
        "id AS attempt_id", "id % 300 AS run_id", "concat('https://files.example/', id) AS url", "200 AS http_status",
        "1L AS bytes_written", "timestamp_ntz'2023-06-01' AS started_at", "timestamp_ntz'2023-06-02' AS finished_at",
    )
    table = LandingStatusTable(spark, scratch)
    table.merge(log.where("run_id < 200"))
    table.merge(log.where("run_id >= 100"))
    assert bag(table.read().collect()) == bag(ops.file_status(log).select(*table.read().columns).collect())
    written = [f for _, _, names in os.walk(scratch) for f in names if f.startswith("part-")]
    assert len(written) <= 3 * RUN_PARTS
