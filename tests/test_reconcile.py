"""Drifting file layouts: every case reconciles by name without losing or swapping values."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.helpers import bag
from tripyard.feeds import YELLOW
from tripyard.operators.reconcile import normalize_numeric, stack_by_position
from tripyard.plans.build import build_raw, raw_rows
from tripyard.sources.files import group_by_layout, list_parquet_files, scan_drifted
from tripyard.sources.tables import TableStore

T0 = dt.datetime(2023, 1, 1, 8, 0)
T1 = dt.datetime(2023, 1, 1, 8, 30)


def base(vendor=pa.int64(), passengers=pa.float64(), fee="airport_fee"):
    return pa.table(
        {
            "VendorID": pa.array([1, 2], vendor),
            "passenger_count": pa.array([1, 3], passengers),
            "total_amount": pa.array([10.5, 20.25]),
            "tpep_pickup_datetime": pa.array([T0, T0], pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([T1, T1], pa.timestamp("us")),
            fee: pa.array([1.25, None]),
        }
    )


def write(folder, name, table):
    pq.write_table(table, os.path.join(folder, name))


def values(df, cols=("VendorID", "passenger_count", "total_amount", "airport_fee")):
    return bag(df.select(*cols).collect())


def test_width_case_and_order(spark, scratch):
    write(scratch, "a.parquet", base())
    write(scratch, "b.parquet", base(vendor=pa.int32(), passengers=pa.int64(), fee="Airport_fee"))
    reordered = base().select(["total_amount", "passenger_count", "VendorID", "tpep_pickup_datetime",
                               "tpep_dropoff_datetime", "airport_fee"])
    write(scratch, "c.parquet", reordered)
    rows = raw_rows(spark, scratch, YELLOW)
    assert [f.name for f in rows.schema.fields] == [
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "total_amount", "airport_fee", "source_file",
    ]
    assert all(rows.schema[c].dataType.simpleString() == "double" for c in ("VendorID", "passenger_count"))
    assert rows.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp_ntz"
    once = {(1.0, 1.0, 10.5, 1.25): 1, (2.0, 3.0, 20.25, None): 1}
    assert values(rows) == {k: 3 * v for k, v in once.items()}


def test_missing_extra_and_renamed_columns(spark, scratch):
    write(scratch, "a.parquet", base())
    write(scratch, "b.parquet", base().drop(["airport_fee"]))
    write(scratch, "c.parquet", base().append_column("note", pa.array(["x", None])))
    write(scratch, "d.parquet", base(fee="fee"))
    rows = raw_rows(spark, scratch, YELLOW)
    assert rows.columns[-2:] == ["note", "fee"]
    assert rows.count() == 8
    assert rows.where("airport_fee IS NULL").count() == 2 + 2 + 1 + 1
    assert rows.where("note = 'x'").count() == 1 and rows.where("fee = 1.25").count() == 1


def test_bystanders_are_not_listed(spark, scratch):
    write(scratch, "a.parquet", base())
    write(scratch, "X.PARQUET", base())
    os.makedirs(os.path.join(scratch, "sub"))
    write(os.path.join(scratch, "sub"), "x.parquet", base())
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("not data")
    names = [os.path.basename(r["path"]) for r in list_parquet_files(spark, scratch).collect()]
    assert names == ["a.parquet"]


def test_corrupt_file_fails_naming_it(spark, scratch):
    write(scratch, "a.parquet", base())
    # Made-up bytes standing in for a corrupt landed file.
    with open(os.path.join(scratch, "bad.parquet"), "w") as f:
        f.write("definitely not parquet")
    with pytest.raises(Exception, match="bad.parquet"):
        raw_rows(spark, scratch, YELLOW)


def test_empty_folder_keeps_existing_table(spark, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    write(land, "a.parquet", base())
    store = TableStore(spark, os.path.join(scratch, "wh"), raw_namespace="raw_keep")
    assert build_raw(spark, store, YELLOW, land)
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert not build_raw(spark, store, YELLOW, empty)
    assert store.read("raw_keep.yellow").count() == 2


def test_stack_by_position_takes_first_names(spark, scratch):
    write(scratch, "a.parquet", base())
    write(scratch, "b.parquet", base(fee="fee"))
    frames = [normalize_numeric(df) for df in scan_drifted(spark, list_parquet_files(spark, scratch))]
    stacked = stack_by_position(frames)
    assert stacked.columns[-1] == "airport_fee" and stacked.count() == 4
    assert stacked.where("airport_fee = 1.25").count() == 2
    write(scratch, "c.parquet", base().drop(["airport_fee"]))
    frames = scan_drifted(spark, list_parquet_files(spark, scratch))
    with pytest.raises(AnalysisException, match="NUM_COLUMNS_MISMATCH"):
        stack_by_position(frames)


def test_changed_file_is_read_again(spark, scratch):
    write(scratch, "a.parquet", base())
    first = group_by_layout(spark, list_parquet_files(spark, scratch))
    time.sleep(1.1)
    write(scratch, "a.parquet", base(vendor=pa.int32()).append_column("note", pa.array(["n", "m"])))
    second = group_by_layout(spark, list_parquet_files(spark, scratch))
    assert first[0].layout != second[0].layout
    assert second[0].layout[0] == ("VendorID", "int32") and second[0].layout[-1] == ("note", "string")


def test_zoned_timestamps_become_new_york_wall_clock(spark, scratch):
    write(scratch, "a.parquet", base())
    zoned = base()
    for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        idx = zoned.schema.get_field_index(name)
        # 13:00 UTC is 08:00 on the New York wall clock in January.
        instants = pa.array([dt.datetime(2023, 1, 1, 13, 0), dt.datetime(2023, 1, 1, 13, 0)], pa.timestamp("us", tz="UTC"))
        zoned = zoned.set_column(idx, name, instants)
    write(scratch, "b.parquet", zoned)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            rows = raw_rows(spark, scratch, YELLOW)
            assert rows.schema["tpep_pickup_datetime"].dataType.simpleString() == "timestamp_ntz"
            hours = sorted(r[0] for r in rows.selectExpr("hour(tpep_pickup_datetime)").collect())
            assert hours == [8, 8, 8, 8]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_column_order_does_not_depend_on_file_names(spark, scratch):
    legacy_first = base().select(["tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                                  "passenger_count", "VendorID", "airport_fee"])
    write(scratch, "a_old.parquet", legacy_first.append_column("note", pa.array(["x", None])))
    write(scratch, "b_new.parquet", base())
    rows = raw_rows(spark, scratch, YELLOW)
    assert rows.columns == [
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "total_amount", "airport_fee", "source_file", "note",
    ]


def test_partition_style_subfolders_are_not_listed(spark, scratch):
    write(scratch, "a.parquet", base())
    os.makedirs(os.path.join(scratch, "year=2023"))
    write(os.path.join(scratch, "year=2023"), "b.parquet", base())
    names = [os.path.basename(r["path"]) for r in list_parquet_files(spark, scratch).collect()]
    assert names == ["a.parquet"]
    deep = sorted(os.path.basename(r["path"]) for r in list_parquet_files(spark, scratch, recursive=True).collect())
    assert deep == ["a.parquet", "b.parquet"]


def test_publisher_file_names_are_picked_by_feed(spark, scratch):
    from tripyard.sources.landed import feed_glob

    write(scratch, "yellow_tripdata_2023-01.parquet", base())
    write(scratch, "green_tripdata_2023-01.parquet", base())
    write(scratch, "fhv_tripdata_2023-01.parquet", base())
    names = [os.path.basename(r["path"]) for r in list_parquet_files(spark, scratch, feed_glob("yellow")).collect()]
    assert names == ["yellow_tripdata_2023-01.parquet"]
