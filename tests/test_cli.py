"""The command line runs a report and the build."""

import os

from tripyard.sources.landed import feed_glob
from tripyard.__main__ import main


def test_report_to_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    main(["report", "monthly_average_amount", "--landing", sf001, "--output", out])
    rows = spark.read.parquet(out).orderBy("month").collect()
    assert [r["month"] for r in rows] == [1, 2, 3, 4, 5]


def test_build(spark, sf001, scratch, capsys):
    main(["build", "--landing", sf001, "--warehouse", os.path.join(scratch, "wh")])
    assert "average_amount" in capsys.readouterr().out


def test_land_and_stream_raw(spark, sf001, scratch):
    import datetime as dt
    import shutil

    src = os.path.join(scratch, "publisher")
    os.makedirs(src)
    # Made-up bytes: the copy moves files without looking inside them.
    with open(os.path.join(src, "green_tripdata_2023-01.parquet"), "wb") as f:
        f.write(b"PAR1 made-up bytes for the copy")
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(landing_dir)
    spark.createDataFrame(
        [(5, dt.datetime(2023, 6, 1), ["green"], "2023-01", "2023-01", f"file://{src}/")],
        "run_id bigint, requested_at timestamp_ntz, feeds array<string>, start_month string, end_month string, base_url string",
    ).coalesce(1).write.parquet(os.path.join(scratch, "req"))
    for name in os.listdir(os.path.join(scratch, "req")):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(scratch, "req", name), os.path.join(landing_dir, "landing_requests.parquet"))
    root = os.path.join(scratch, "landed")
    main(["land", "--landing", landing_dir, "--root", root, "--warehouse", os.path.join(scratch, "wh")])
    assert os.path.exists(os.path.join(root, "runs", "0000000000005", "green", "green_tripdata_2023-01.parquet"))

    shutil.copy(os.path.join(sf001, "green_trips.parquet"), landing_dir)
    table = os.path.join(scratch, "raw_green")
    main(["stream-raw", "green", "--landing", landing_dir, "--table", table,
          "--checkpoint", os.path.join(scratch, "ck"), "--once"])
    from tripyard.feeds import GREEN
    from tripyard.plans.incremental import read_batched_table

    assert read_batched_table(spark, table, GREEN).count() == spark.read.parquet(os.path.join(sf001, "green_trips.parquet")).count()


def test_report_with_a_shorter_period(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    main(["report", "monthly_average_amount", "--landing", sf001, "--output", out,
          "--start", "2023-02-01 00:00:00", "--end", "2023-04-01 00:00:00"])
    assert [r["month"] for r in spark.read.parquet(out).orderBy("month").collect()] == [2, 3]


def test_build_from_feed_folders(spark, sf001, scratch, capsys):
    import shutil

    for feed, tables in {"yellow": ("yellow_trips", "yellow_trips_legacy"), "green": ("green_trips",)}.items():
        os.makedirs(os.path.join(scratch, feed))
        for t in tables:
            shutil.copy(os.path.join(sf001, f"{t}.parquet"), os.path.join(scratch, feed, f"{t}.parquet"))
    main(["build", "--warehouse", os.path.join(scratch, "wh"),
          "--feed-folder", f"yellow={os.path.join(scratch, 'yellow')}",
          "--feed-folder", f"green={os.path.join(scratch, 'green')}"])
    assert "average_amount" in capsys.readouterr().out


def test_stream_trips_once(spark, sf001, scratch):
    from tripyard.feeds import GREEN, YELLOW
    from tripyard.streaming.raw import RawStream

    raw = {}
    for feed in (YELLOW, GREEN):
        stream = RawStream(spark, feed, os.path.join(scratch, f"raw_{feed.name}"), os.path.join(scratch, f"ck_{feed.name}"))
        stream.run_available(sf001, feed_glob(feed.name))
        raw[feed.name] = stream.table_path
    fact, mart = os.path.join(scratch, "fact"), os.path.join(scratch, "mart")
    main(["stream-trips", "--raw", f"yellow={raw['yellow']}", "--raw", f"green={raw['green']}",
          "--fact", fact, "--mart", mart, "--checkpoints", os.path.join(scratch, "ck"), "--once"])
    assert spark.read.parquet(mart).count() > 0
    assert spark.table("trusted.taxi_data_unified").count() == spark.read.parquet(fact).count()
