import os

import pytest
from pyspark.sql import Row

from tripyard.feeds import YELLOW
from tripyard.plans import build
from tripyard.sources import files
from tripyard.sources.tables import TableStore
from tripyard.streaming.raw import RawStream


def _write(spark, path, *values):
    """One Parquet file made up for the test."""
    spark.createDataFrame([Row(VendorID=v) for v in values]).toPandas().to_parquet(path)


def test_listing_shows_zero_byte_files_and_takes_globs(spark, scratch):
    for folder in ("a/yellow", "b/yellow", "a/old_yellow"):
        os.makedirs(f"{scratch}/{folder}")
    _write(spark, f"{scratch}/a/yellow/x.parquet", 1)
    _write(spark, f"{scratch}/a/old_yellow/z.parquet", 1)
    open(f"{scratch}/b/yellow/y.parquet", "w").close()
    listed = files.list_parquet_files(spark, f"{scratch}/*/yellow").collect()
    assert sorted((os.path.basename(r.path), r.length > 0) for r in listed) == [("x.parquet", True), ("y.parquet", False)]
    with pytest.raises(Exception, match="y.parquet"):
        files.scan_drifted(spark, files.list_parquet_files(spark, f"{scratch}/b/yellow"))


def test_footer_cache_limit_changes_no_result(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "_FOOTER_CACHE_LIMIT", 1)
    for name in "abc":
        _write(spark, f"{scratch}/{name}.parquet", 1)
        groups = files.group_by_layout(spark, files.list_parquet_files(spark, scratch))
    assert [len(g.paths) for g in groups] == [3]


def test_failed_replace_keeps_the_old_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/warehouse")
    store.replace(spark.range(3), "raw.kept_after_failure")
    broken = spark.range(5).selectExpr("id + cast(raise_error('damaged page') as bigint) as id")
    with pytest.raises(Exception, match="damaged page"):
        store.replace(broken, "raw.kept_after_failure")
    assert store.read("raw.kept_after_failure").count() == 3
    store.replace(store.read("raw.kept_after_failure").where("id > 0"), "raw.kept_after_failure")
    assert store.read("raw.kept_after_failure").count() == 2


def test_source_file_is_filled_from_the_name(spark, scratch, sf001):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet").drop("source_file").limit(5).toPandas()
    trips.to_parquet(f"{scratch}/yellow_tripdata_2023-01.parquet", coerce_timestamps="us")
    rows = build.feed_raw_rows(spark, scratch, YELLOW)
    assert {r.source_file for r in rows.collect()} == {"yellow_tripdata_2023-01.parquet"}


def test_stream_takes_old_files_and_fails_on_empty_ones(spark, scratch, sf001):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet").limit(4).toPandas()
    stream = RawStream(spark, YELLOW, f"{scratch}/raw", f"{scratch}/checkpoint")
    trips.to_parquet(f"{landing}/a.parquet", coerce_timestamps="us")
    stream.run_available(landing)
    trips.to_parquet(f"{landing}/b.parquet", coerce_timestamps="us")
    os.utime(f"{landing}/b.parquet", (1.6e9, 1.6e9))
    stream.run_available(landing)
    assert stream.read().count() == 8
    open(f"{landing}/c.parquet", "w").close()
    trips.to_parquet(f"{landing}/d.parquet", coerce_timestamps="us")
    with pytest.raises(Exception, match="c.parquet"):
        stream.run_available(landing)
    trips.to_parquet(f"{landing}/c.parquet", coerce_timestamps="us")
    stream.run_available(landing)
    assert stream.read().count() == 16
    with pytest.raises(ValueError, match="another checkpoint"):
        RawStream(spark, YELLOW, f"{scratch}/raw", f"{scratch}/new").run_available(landing)
