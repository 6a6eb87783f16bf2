"""The whole run on the publisher's file layout: land monthly files, build, report."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.helpers import assert_same_bag
from tripyard.plans import build, duckdb_sql, landing
from tripyard.sources.tables import TableStore


def publish_monthly_files(tables_folder, publisher):
    """Split the landed tables into one file per month, named as the publisher names them."""
    os.makedirs(publisher)
    for table in ("yellow_trips", "yellow_trips_legacy", "green_trips"):
        rows = pq.read_table(os.path.join(tables_folder, f"{table}.parquet"))
        for name in pc.unique(rows["source_file"]).to_pylist():
            pq.write_table(rows.filter(pc.equal(rows["source_file"], name)), os.path.join(publisher, name))


def test_land_then_build_then_report(spark, sf001, scratch):
    publisher = os.path.join(scratch, "publisher")
    publish_monthly_files(sf001, publisher)
    root = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "warehouse"), raw_namespace="raw_e2e", trusted_namespace="trusted_e2e")
    landed = landing.land_months(
        spark, ["fhvhv", "yellow", "green", "fhv"], "2023-01", "2023-05", f"file://{publisher}/", root, store, run_id=1
    ).collect()
    assert sorted((r["feed"], r["status"]) for r in landed if r["status"] == "landed") == sorted(
        [("yellow", "landed")] * 5 + [("green", "landed")] * 5
    )
    run = os.path.join(root, "runs", "0000000000001")
    folders = {"yellow": os.path.join(run, "yellow"), "green": os.path.join(run, "green")}
    report = build.build_all(spark, store, folders)
    assert_same_bag(report, sf001, duckdb_sql.MONTHLY_AVERAGE_AMOUNT, ordered=True)
    assert_same_bag(build.read_mart(store), sf001, duckdb_sql.HOURLY_MART, ordered=True)
    checks = build.invariant_checks(spark, store, folders).collect()
    assert all(r["passed"] for r in checks), checks


def test_reports_read_per_feed_folders(spark, sf001, scratch):
    import shutil

    from tripyard.plans import reports

    folders = {}
    for feed, tables in {"yellow": ("yellow_trips", "yellow_trips_legacy"), "green": ("green_trips",)}.items():
        folders[feed] = os.path.join(scratch, feed)
        os.makedirs(folders[feed])
        for t in tables:
            shutil.copy(os.path.join(sf001, f"{t}.parquet"), folders[feed])
    assert_same_bag(reports.hourly_average_passengers(spark, folders), sf001, duckdb_sql.HOURLY_AVERAGE_PASSENGERS, ordered=True)
