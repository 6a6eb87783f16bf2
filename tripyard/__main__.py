"""Command line: run a job with spark-submit or ``python -m tripyard``.

    python -m tripyard build --landing s3://b/landing --warehouse s3://b/warehouse
    python -m tripyard report monthly_average_amount --landing s3://b/landing [--output PATH]
    python -m tripyard land --landing s3://b/landing --root s3://b/landed --warehouse s3://b/warehouse
    python -m tripyard stream-raw yellow --landing s3://b/landing --table s3://b/raw/yellow \\
        --checkpoint s3://b/checkpoints/raw_yellow [--once]
    python -m tripyard stream-trips --raw yellow=s3://b/raw/yellow --raw green=s3://b/raw/green \\
        --fact s3://b/trusted/fact --mart s3://b/trusted/mart --checkpoints s3://b/checkpoints [--once]

The session comes from the environment (spark-submit settings); set
``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripyard.feeds import DEFAULT_PERIOD, FEEDS, Period
from tripyard.plans import build, landing, quality, reports
from tripyard.sources.landed import feed_glob, landing_requests
from tripyard.sources.tables import TableStore
from tripyard.streaming import trips
from tripyard.streaming.raw import RawStream

# Jobs of (session, landing folder) that return a report.
REPORTS = {
    "monthly_average_amount": reports.monthly_average_amount,
    "hourly_average_passengers": reports.hourly_average_passengers,
    "monthly_average_amount_by_feed": reports.monthly_average_amount_by_feed,
    "hourly_average_passengers_by_feed": reports.hourly_average_passengers_by_feed,
    "monthly_trip_counts": reports.monthly_trip_counts,
    "daily_trip_counts": reports.daily_trip_counts,
    "vendor_share_by_month": reports.vendor_share_by_month,
    "trip_duration_by_month": reports.trip_duration_by_month,
    "amount_anomalies_by_month": reports.amount_anomalies_by_month,
    "amount_quantiles_by_month": reports.amount_quantiles_by_month,
    "duration_quantiles_by_hour": reports.duration_quantiles_by_hour,
    "approx_distinct_routes_by_month": reports.approx_distinct_routes_by_month,
    "top_pickup_zones_by_month": reports.top_pickup_zones_by_month,
    "fare_component_mismatches": reports.fare_component_mismatches,
    "payment_mix_by_month": reports.payment_mix_by_month,
    "zone_demand_by_hour": reports.zone_demand_by_hour,
    "zone_pair_flows_by_hour": reports.zone_pair_flows_by_hour,
    "peak_trips_in_progress": reports.peak_trips_in_progress,
    "trip_speed_by_hour": reports.trip_speed_by_hour,
    "cleaning_funnel": reports.cleaning_funnel,
    "file_row_reconciliation": quality.file_row_reconciliation,
    "late_trip_rows": quality.late_trip_rows,
    "duplicate_trip_rows": quality.duplicate_trip_rows,
    "raw_column_profile": quality.raw_column_profile,
    "vendor_code_counts": quality.vendor_code_counts,
    "pickup_month_coverage": quality.pickup_month_coverage,
    "schema_drift_report": quality.schema_drift_report,
    "landing_status": landing.landing_status,
    "transfer_retry_summary": landing.transfer_retry_summary,
    "landed_file_names": landing.landed_file_names,
    "list_landed_files": landing.list_landed_files,
    "missing_landed_files": landing.missing_landed_files,
    "orphan_objects": landing.orphan_objects,
    "resume_landing": landing.resume_landing,
    "landing_run_summary": landing.landing_run_summary,
}


def _period_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--start", default=DEFAULT_PERIOD.start, help="first pickup kept, wall clock")
    parser.add_argument("--end", default=DEFAULT_PERIOD.end, help="first pickup no longer kept")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripyard", description="Trip-feed jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="raw -> trusted -> unified -> mart, then the yellow monthly means")
    b.add_argument("--landing", help="one folder holding every feed's files")
    b.add_argument(
        "--feed-folder", action="append", default=[], metavar="FEED=FOLDER",
        help="a folder per feed instead, e.g. yellow=s3://b/runs/0000000000001/yellow",
    )
    b.add_argument("--warehouse", required=True)
    b.add_argument("--format", default="parquet")
    _period_arguments(b)

    r = sub.add_parser("report", help="run one report straight from the landed files")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--landing", required=True, help="folder of every feed's files and the landing logs")
    r.add_argument("--output", help="write the rows as Parquet here instead of printing them")
    _period_arguments(r)

    lnd = sub.add_parser("land", help="copy every file the landing requests name")
    lnd.add_argument("--landing", required=True, help="folder holding landing_requests.parquet")
    lnd.add_argument("--root", required=True, help="storage root the files are copied under")
    lnd.add_argument("--warehouse", required=True)

    s = sub.add_parser("stream-raw", help="build a raw table from arriving files")
    s.add_argument("feed", choices=sorted(FEEDS))
    s.add_argument("--landing", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="load what has arrived, then stop")
    t = sub.add_parser("stream-trips", help="keep the fact table and the hourly mart current from raw tables")
    t.add_argument("--raw", action="append", required=True, metavar="FEED=FOLDER", help="a raw table per feed")
    t.add_argument("--fact", required=True, help="folder of the fact table")
    t.add_argument("--mart", required=True, help="folder of the hourly mart")
    t.add_argument("--checkpoints", required=True, help="folder for the two streams' checkpoints")
    t.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripyard-{args.command}").getOrCreate()
    if args.command == "build":
        store = TableStore(spark, args.warehouse, table_format=args.format)
        folders = dict(item.split("=", 1) for item in args.feed_folder)
        if not folders and not args.landing:
            raise SystemExit("give --landing or one --feed-folder per feed")
        build.build_all(spark, store, folders or args.landing, Period(args.start, args.end)).show()
    elif args.command == "report":
        job = REPORTS[args.name]
        if "period" in inspect.signature(job).parameters:
            df = job(spark, args.landing, period=Period(args.start, args.end))
        else:
            df = job(spark, args.landing)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(1000, truncate=False)
    elif args.command == "land":
        store = TableStore(spark, args.warehouse)
        landing.land(spark, landing_requests(spark, args.landing), args.root, store).show(1000, truncate=False)
    elif args.command == "stream-trips":
        raw = dict(item.split("=", 1) for item in args.raw)
        base = args.checkpoints.rstrip("/")
        fact = trips.start_unified(spark, raw, args.fact, f"{base}/unified", available_now=args.once)
        mart = trips.start_hourly_mart(spark, raw, args.mart, f"{base}/mart", available_now=args.once)
        if args.once:
            fact.awaitTermination()
        else:
            fact.processAllAvailable()
        # The catalog table can point at the fact once its first batch is committed.
        trips.register_sink_table(spark, "trusted.taxi_data_unified", args.fact)
        fact.awaitTermination()
        mart.awaitTermination()
    elif args.command == "stream-raw":
        stream = RawStream(spark, FEEDS[args.feed], args.table, args.checkpoint)
        if args.once:
            stream.run_available(args.landing, feed_glob(args.feed))
        else:
            stream.start(args.landing, feed_glob(args.feed)).awaitTermination()


if __name__ == "__main__":
    main()
