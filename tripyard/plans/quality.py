"""Data-quality jobs over the raw rows of both feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripyard.feeds import DEFAULT_PERIOD, GREEN, YELLOW, Feed, Period
from tripyard.operators import quality
from tripyard.operators.clean import rejected
from tripyard.operators.drift import drift_report
from tripyard.operators.reconcile import reconcile_feed
from tripyard.plans.build import feed_folder, raw_by_feed, side_by_side
from tripyard.sources.files import group_by_layout, landed_name, list_parquet_files, scan_layout
from tripyard.sources.tables import TableStore

QUARANTINE = "rejected_trips"


def _per_feed(spark: SparkSession, landing: str, fn) -> DataFrame:
    feeds = (YELLOW, GREEN)
    frames = [fn(raw, f) for f, raw in zip(feeds, raw_by_feed(spark, landing, feeds))]
    return reduce(DataFrame.unionByName, frames)


def file_row_reconciliation(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per landed file: rows read, kept by cleaning and rejected."""
    return _per_feed(spark, landing, lambda raw, f: quality.file_row_reconciliation(raw, f, period))


def late_trip_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Rows whose pickup month differs from their file's month."""
    return _per_feed(spark, landing, quality.late_trip_rows)


def duplicate_trip_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Repeated rows per landed file."""
    return _per_feed(spark, landing, quality.duplicate_trip_rows)


def raw_column_profile(spark: SparkSession, landing: str) -> DataFrame:
    """NULL, NaN, negative counts and ranges of every double raw column."""
    return _per_feed(spark, landing, quality.raw_column_profile)


def vendor_code_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Rows per feed and vendor code, marking valid codes."""
    return _per_feed(spark, landing, quality.vendor_code_counts)


def pickup_month_coverage(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows per feed and pickup month, marking the cleaned period."""
    return _per_feed(spark, landing, lambda raw, f: quality.pickup_month_coverage(raw, f, period))


def quarantine_rejected(
    spark: SparkSession, store: TableStore, landing: str, period: Period = DEFAULT_PERIOD
) -> None:
    """Write every rejected row of both feeds, with its first failed rule."""
    rows = _per_feed(spark, landing, lambda raw, f: rejected(raw, f, period))
    store.replace(rows, store.trusted(QUARANTINE))


def rejected_trips(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Quarantine the rejected rows beside the trusted tables and return them."""
    store = TableStore.fresh(spark)
    quarantine_rejected(spark, store, landing, period)
    return store.read(store.trusted(QUARANTINE))


def _layout_name(paths: tuple[str, ...]) -> str:
    return landed_name(paths[0]).removesuffix(".parquet")


def feed_drift(spark: SparkSession, folder: str, feed: Feed, name_glob: str) -> DataFrame:
    """Drift rows of every layout among the feed's files against its raw table.

    A layout is named after its first file.
    """
    groups = group_by_layout(spark, list_parquet_files(spark, folder, name_glob))
    frames = [scan_layout(spark, g) for g in groups]
    raw_schema = reconcile_feed(frames, feed).schema
    layouts = [(_layout_name(g.paths), df.schema) for g, df in zip(groups, frames)]
    return drift_report(spark, layouts, raw_schema)


def schema_drift_report(spark: SparkSession, landing: str | dict[str, str]) -> DataFrame:
    """Per layout and raw column: renamed, retyped or missing."""

    def one(feed: Feed) -> DataFrame:
        folder, pattern = feed_folder(landing, feed)
        return feed_drift(spark, folder, feed, pattern)

    drifts = side_by_side(*[lambda f=f: one(f) for f in (YELLOW, GREEN)])
    return reduce(DataFrame.unionByName, drifts)
