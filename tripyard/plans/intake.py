"""The whole run: from the publisher's files to finished tables, every requested file accounted for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_PERIOD, GREEN, LANDING_FEEDS, YELLOW, Period
from tripyard.functions.naming import trip_file_name
from tripyard.plans.build import SOURCE_FILE, build_all
from tripyard.plans.landing import land_months
from tripyard.sources.tables import TableStore


def land_and_build(
    spark: SparkSession,
    store: TableStore,
    base_url: str,
    root: str,
    start: str = "2023-01",
    end: str = "2023-05",
    feeds: tuple[str, ...] = LANDING_FEEDS,
    run_id: int = 1,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Land the feeds' monthly files, build every table from what landed, and account for each file.

    Returns one row per requested feed and month: whether the file landed, its
    rows in the feed's raw table, and how many of them passed cleaning. A file
    that is absent or empty fails alone. A feed of which nothing landed keeps
    its earlier tables; without any, the build fails.
    """
    status = land_months(spark, list(feeds), start, end, base_url, root, store, run_id)
    folders = {f.name: f"{root.rstrip('/')}/runs/{run_id:013d}/{f.name}" for f in (YELLOW, GREEN)}
    for folder in folders.values():
        store.make_folder(folder)
    build_all(spark, store, folders, period)
    return file_accounts(store, status)


def file_accounts(store: TableStore, status: DataFrame) -> DataFrame:
    """Add to each landed file its rows in the raw and trusted tables.

    Both are partitioned by source file, so the counts come from file footers.
    """

    def counts(table_of, alias: str) -> DataFrame:
        each = [store.read(table_of(f.name)).select(F.lit(f.name).alias("feed"), SOURCE_FILE) for f in (YELLOW, GREEN)]
        return reduce(DataFrame.union, each).groupBy("feed", SOURCE_FILE).agg(F.count(F.lit(1)).alias(alias))

    files = status.select("feed", "period", "status", trip_file_name("feed", "period").alias(SOURCE_FILE))
    counted = files.join(counts(store.raw, "raw_rows"), ["feed", SOURCE_FILE], "left").join(
        counts(store.trusted, "kept_rows"), ["feed", SOURCE_FILE], "left"
    )
    landed = F.col("status") == "landed"
    rows = {c: F.when(landed, F.coalesce(c, F.lit(0))).otherwise(0).cast("long") for c in ("raw_rows", "kept_rows")}
    return counted.withColumns(rows).select("feed", "period", "status", "raw_rows", "kept_rows")
