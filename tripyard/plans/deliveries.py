"""Deliveries: bring newly landed files into tables that a build made before.

A delivery brings whole files of any feed. A file that was delivered earlier
replaces the rows it brought then, so one that arrives empty takes its rows
away. Only parts that the delivery touches are written: the files' own parts of
the raw and trusted tables, the feed's months of the unified fact in which the
files have or had trips, and the mart. Everything is written before any
table changes; then the tables are switched over, all or none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_PERIOD, GREEN, YELLOW, Feed, Period
from tripyard.operators import reports
from tripyard.operators.unify import FACT_COLUMNS, unify
from tripyard.plans.build import (
    MART,
    MART_COLUMNS,
    SOURCE_FILE,
    UNIFIED,
    feed_folder,
    raw_rows,
    read_unified,
    side_by_side,
    trusted_rows,
)
from tripyard.sources.files import landed_name, list_parquet_files, path_exists
from tripyard.sources.tables import Part, TableStore, Version, Written


def _write_feed(
    spark: SparkSession, store: TableStore, feed: Feed, landing: str | dict[str, str], period: Period
) -> tuple[Written, Written, set[str]] | None:
    """Write a delivery's raw and trusted rows of one feed; also say which files it brought."""
    folder, pattern = feed_folder(landing, feed)
    if not path_exists(folder):
        return None
    listed = list_parquet_files(spark, folder, pattern)
    rows = raw_rows(spark, folder, feed, pattern)
    if rows is None:
        return None
    name = store.raw(feed.name)
    raw = store.write(rows, name, (SOURCE_FILE,), store.location(name))
    clean = trusted_rows(store.read_written(raw), feed, period)
    trusted = store.write(clean, store.trusted(feed.name), (SOURCE_FILE,))
    # An empty file has no rows to tell its name, and a file of several months names others.
    return raw, trusted, {landed_name(r.path) for r in listed.collect()} | {part[0] for part in raw.parts}


def _months(trips: DataFrame, feed: Feed) -> set[int]:
    return {r[0] for r in trips.select(F.month(feed.pickup_col)).distinct().collect()}


def add_files(
    spark: SparkSession, store: TableStore, landing: str | dict[str, str], period: Period = DEFAULT_PERIOD
) -> dict[str, Version]:
    """Bring the landed files of a delivery into every built table.

    ``landing`` is one folder for all feeds or a folder per feed name, holding
    the delivery's files only; a feed without files stays as it is. The tables
    then equal a full build from every file's latest content, and delivering
    the same files again changes no row. Returns the tables' new versions.
    """
    feeds = (YELLOW, GREEN)
    written = side_by_side(*[lambda f=f: _write_feed(spark, store, f, landing, period) for f in feeds])
    tables: dict[str, Written] = {}
    replaced: dict[str, set[Part]] = {}
    months: dict[str, set[int]] = {}
    fresh = []
    for feed, found in zip(feeds, written):
        if found is None:
            continue
        raw, trusted, files = found
        name = store.trusted(feed.name)
        tables |= {store.raw(feed.name): raw, name: trusted}
        replaced |= {store.raw(feed.name): {(f,) for f in files}, name: {(f,) for f in files}}
        delivered, new = F.col(SOURCE_FILE).isin(files), store.read_written(trusted)
        months[feed.name] = _months(store.read(name).where(delivered), feed) | _months(new, feed)
        now = store.read(name).where(~delivered).unionByName(new)
        fresh.append(unify([(feed, now)]).where(F.col("month").isin(months[feed.name])))
    if not fresh:
        return {}
    fact = store.write(reduce(DataFrame.unionByName, fresh), store.trusted(UNIFIED), ("cab_type", "month"))
    tables[store.trusted(UNIFIED)] = fact
    replaced[store.trusted(UNIFIED)] = {(name, str(m)) for name, ms in months.items() for m in ms}
    tables[store.trusted(MART)] = store.write(_mart(store, fact, months), store.trusted(MART))
    return store.show(tables, replaced)


def _mart(store: TableStore, fact: Written, months: dict[str, set[int]]) -> DataFrame:
    """The mart after a delivery: touched months anew, the others as they are."""
    touched = sorted(set().union(*months.values()))
    stale = reduce(
        lambda a, b: a | b, [(F.col("cab_type") == name) & F.col("month").isin(ms) for name, ms in months.items()]
    )
    others = read_unified(store).where(F.col("month").isin(touched) & ~stale)
    trips = others.unionByName(store.read_written(fact).select(*FACT_COLUMNS))
    kept = store.read(store.trusted(MART), MART_COLUMNS).where(~F.col("month").isin(touched))
    return kept.unionByName(reports.passengers_by_month_hour(trips)).orderBy("month", "hour")


def monthly_sums(store: TableStore) -> DataFrame:
    """Trips, amounts and passengers per feed and month of the unified fact, unrounded."""
    return read_unified(store).groupBy("cab_type", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("amount_sum"),
        F.sum("passenger_count").alias("passenger_sum"),
    )
