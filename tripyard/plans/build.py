"""The table build: landed files -> raw -> trusted -> unified fact -> mart.

Each stage reads the table the previous stage wrote and fully replaces its
own table, so a rerun gives the same rows and a failed stage leaves the
earlier tables as they were.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_PERIOD, GREEN, YELLOW, Feed, Period
from tripyard.operators import reports
from tripyard.functions.rules import first_failed_rule, in_period, keeps_row
from tripyard.operators.clean import clean
from tripyard.operators.reconcile import order_columns, reconcile_feed
from tripyard.operators.unify import FACT_COLUMNS, unify
from tripyard.sources.files import list_parquet_files, scan_drifted
from tripyard.sources.landed import feed_glob
from tripyard.sources.tables import TableStore

def side_by_side(*jobs):
    """Run independent jobs from separate threads so Spark can schedule them together.

    Each feed's stage is its own Spark job; submitted together they share the
    cluster instead of queueing. Returns the results in order; the first
    error is raised.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


SOURCE_FILE = "source_file"
UNIFIED = "taxi_data_unified"
MART = "passenger_by_hour"
MART_COLUMNS = ("month", "hour", "average_count")


def raw_rows(
    spark: SparkSession, folder: str, feed: Feed, name_glob: str = "*.parquet", by: str = "name"
) -> DataFrame | None:
    """The reconciled raw rows of the feed's files in ``folder``; None if there are none.

    Columns follow the feed's published layout, then ``source_file``, then any
    other column in order of appearance, whichever file happens to sort first.
    """
    frames = scan_drifted(spark, list_parquet_files(spark, folder, name_glob), name_files=by == "name")
    if not frames:
        return None
    return order_columns(reconcile_feed(frames, feed, by), (*feed.layout, "source_file"))


def feed_folder(landing: str | dict[str, str], feed: Feed) -> tuple[str, str]:
    """``(folder, file pattern)`` of a feed's files.

    ``landing`` is either one folder holding every feed's files, picked by
    name, or a folder per feed (as the copy job lands them,
    ``runs/<run id>/<feed>/``) whose Parquet files all belong to the feed.
    """
    if isinstance(landing, dict):
        return landing[feed.name], "*.parquet"
    return landing, feed_glob(feed.name)


def feed_raw_rows(spark: SparkSession, landing: str | dict[str, str], feed: Feed) -> DataFrame:
    """Raw rows of one feed, from a shared landing folder or the feed's own folder."""
    folder, pattern = feed_folder(landing, feed)
    rows = raw_rows(spark, folder, feed, pattern)
    if rows is None:
        raise FileNotFoundError(f"no {feed.name} files in {folder}")
    return rows


def raw_by_feed(spark: SparkSession, landing: str, feeds: tuple[Feed, ...] = (YELLOW, GREEN)) -> list[DataFrame]:
    """Raw rows of each feed; the feeds' listings and footers are read side by side."""
    return side_by_side(*[lambda f=f: feed_raw_rows(spark, landing, f) for f in feeds])


def unified_trips(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The unified fact computed straight from the landed files, without writing."""
    feeds = (YELLOW, GREEN)
    return unify([(f, clean(raw, f, period)) for f, raw in zip(feeds, raw_by_feed(spark, landing, feeds))])


def build_raw(
    spark: SparkSession,
    store: TableStore,
    feed: Feed,
    folder: str,
    name_glob: str = "*.parquet",
    location: str | None = None,
    by: str = "name",
) -> bool:
    """Write ``raw.<feed>`` from the feed's files; with no files write nothing.

    Files are stacked by column name (``by="position"`` for renamed columns).
    Returns whether the table was written.
    """
    rows = raw_rows(spark, folder, feed, name_glob, by)
    if rows is None:
        return False
    name = store.raw(feed.name)
    store.replace(rows, name, by_file(rows), location or store.location(name))
    return True


def by_file(rows: DataFrame) -> tuple[str, ...]:
    """Partition columns of a feed's tables: one part per source file, which a later delivery can replace."""
    return (SOURCE_FILE,) if SOURCE_FILE in rows.columns else ()


def read_raw(store: TableStore, feed: Feed) -> DataFrame:
    """``raw.<feed>`` in the published column order."""
    return order_columns(store.read(store.raw(feed.name)), (*feed.layout, SOURCE_FILE))


def trusted_rows(raw: DataFrame, feed: Feed, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The rows that pass cleaning, with the source file that the table is partitioned by."""
    return raw.where(keeps_row(feed, period)).select(*feed.core_columns, *by_file(raw))


def build_trusted(store: TableStore, feed: Feed, period: Period = DEFAULT_PERIOD) -> None:
    """Write ``trusted.<feed>``: the rows of ``raw.<feed>`` that pass cleaning."""
    rows = trusted_rows(store.read(store.raw(feed.name)), feed, period)
    store.replace(rows, store.trusted(feed.name), by_file(rows))


def read_trusted(store: TableStore, feed: Feed) -> DataFrame:
    return store.read(store.trusted(feed.name), feed.core_columns)


def build_unified(store: TableStore, feeds: tuple[Feed, ...] = (YELLOW, GREEN)) -> None:
    """Write the unified fact, partitioned by feed and month for pruning."""
    fact = unify([(f, read_trusted(store, f)) for f in feeds])
    store.replace(fact, store.trusted(UNIFIED), partition_by=("cab_type", "month"))


def read_unified(store: TableStore) -> DataFrame:
    return store.read(store.trusted(UNIFIED), FACT_COLUMNS)


def build_hourly_mart(store: TableStore) -> None:
    """Write the month-by-hour passenger mart, sorted by month then hour."""
    store.replace(reports.passengers_by_month_hour(read_unified(store)), store.trusted(MART))


def read_mart(store: TableStore) -> DataFrame:
    return store.read(store.trusted(MART), MART_COLUMNS).orderBy("month", "hour")


def build_all(
    spark: SparkSession,
    store: TableStore,
    landing: str | dict[str, str],
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Run every stage in order and return the yellow monthly average amounts.

    ``landing`` is one folder for all feeds or a folder per feed name.
    """
    feeds = (YELLOW, GREEN)
    written = side_by_side(
        *[lambda f=f: build_raw(spark, store, f, *feed_folder(landing, f)) for f in feeds]
    )
    for feed, ok in zip(feeds, written):
        if not ok and not store.exists(store.raw(feed.name)):
            raise FileNotFoundError(f"no {feed.name} files in {landing} and no earlier raw table")
    side_by_side(*[lambda f=f: build_trusted(store, f, period) for f in feeds])
    build_unified(store)
    build_hourly_mart(store)
    return reports.monthly_average_amount(read_unified(store))


# Jobs of (session, landing folder) -------------------------------------------------------


def build_raw_yellow(spark: SparkSession, landing: str) -> DataFrame:
    """Reconcile the yellow files' drifting layouts into ``raw.yellow`` and return it."""
    store = TableStore.fresh(spark)
    build_raw(spark, store, YELLOW, landing, feed_glob("yellow"))
    return read_raw(store, YELLOW)


def stack_renamed_green(spark: SparkSession, landing: str) -> DataFrame:
    """Green trips of the first files and of later ones whose columns were renamed in place."""
    return raw_rows(spark, landing, GREEN, "green_trips{,_renamed}.parquet", by="position")


def build_raw_green(spark: SparkSession, landing: str) -> DataFrame:
    """Normalise the green files into ``raw.green`` and return it."""
    store = TableStore.fresh(spark)
    build_raw(spark, store, GREEN, landing, feed_glob("green"))
    return read_raw(store, GREEN)


def _clean_job(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    store = TableStore.fresh(spark)
    build_raw(spark, store, feed, landing, feed_glob(feed.name))
    build_trusted(store, feed)
    return read_trusted(store, feed)


def clean_yellow(spark: SparkSession, landing: str) -> DataFrame:
    """Build ``trusted.yellow`` from the yellow files and return it."""
    return _clean_job(spark, landing, YELLOW)


def clean_green(spark: SparkSession, landing: str) -> DataFrame:
    """Build ``trusted.green`` from the green files and return it."""
    return _clean_job(spark, landing, GREEN)


def _through_unified(spark: SparkSession, landing: str) -> TableStore:
    store = TableStore.fresh(spark)

    def feed_tables(feed: Feed) -> None:
        build_raw(spark, store, feed, landing, feed_glob(feed.name))
        build_trusted(store, feed)

    side_by_side(*[lambda f=f: feed_tables(f) for f in (YELLOW, GREEN)])
    build_unified(store)
    return store


def unify_trips(spark: SparkSession, landing: str) -> DataFrame:
    """Build the unified fact table from both feeds and return it."""
    return read_unified(_through_unified(spark, landing))


def hourly_mart(spark: SparkSession, landing: str) -> DataFrame:
    """Build the month-by-hour passenger mart and return it."""
    store = _through_unified(spark, landing)
    build_hourly_mart(store)
    return read_mart(store)


def trip_tables_end_to_end(spark: SparkSession, landing: str) -> DataFrame:
    """Run the whole build and return the yellow monthly average amounts."""
    return build_all(spark, TableStore.fresh(spark), landing)


# Checks after a build ---------------------------------------------------------------------

CHECK_NAMES = (
    "raw_rows", "kept_plus_rejected", "unified_rows", "cab_type_values",
    "mart_matches_report", "period_respected",
)


def _input_rows(spark: SparkSession, landing: str | dict[str, str], feed: Feed) -> int:
    """Rows in the feed's landed files, by Spark's own listing and the files' footers."""
    folder, pattern = feed_folder(landing, feed)
    if list_parquet_files(spark, folder, pattern).isEmpty():
        return 0
    # Counting needs no column, so files of all layouts can be read as one.
    return spark.read.schema("VendorID double").parquet(f"{folder.rstrip('/')}/{pattern}").count()


def invariant_checks(
    spark: SparkSession, store: TableStore, landing: str | dict[str, str], period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Pass or fail per check that the written tables agree with each other and the input."""
    feeds = (YELLOW, GREEN)

    def feed_counts(feed: Feed) -> tuple[int, int, int, int]:
        raw = store.read(store.raw(feed.name))
        counts = raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(first_failed_rule(feed, period).isNotNull()).alias("rejected"),
        ).first()
        trusted = store.read(store.trusted(feed.name)).count()
        return counts["rows"], counts["rejected"], trusted, _input_rows(spark, landing, feed)

    raw_ok = kept_ok = True
    trusted_total = 0
    for rows, rejected_rows, trusted, input_rows in side_by_side(*[lambda f=f: feed_counts(f) for f in feeds]):
        trusted_total += trusted
        raw_ok &= rows == input_rows
        kept_ok &= trusted + rejected_rows == rows
    unified = read_unified(store)
    facts = unified.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.col("cab_type").isin("yellow", "green"), F.lit(False))).alias("bad_type"),
        F.count_if(~F.coalesce(in_period("pickup_datetime", period), F.lit(False))).alias("outside"),
    ).first()
    mart_may = read_mart(store).where("month = 5").select("hour", "average_count")
    report_may = reports.hourly_average_passengers(unified, 2023, 5)
    mart_ok = mart_may.exceptAll(report_may).union(report_may.exceptAll(mart_may)).isEmpty()
    results = {
        "raw_rows": raw_ok,
        "kept_plus_rejected": kept_ok,
        "unified_rows": facts["rows"] == trusted_total,
        "cab_type_values": facts["bad_type"] == 0,
        "mart_matches_report": mart_ok,
        "period_respected": facts["outside"] == 0,
    }
    return spark.createDataFrame(
        [(name, bool(results[name])) for name in CHECK_NAMES], "check_name string, passed boolean"
    )


def build_invariant_checks(spark: SparkSession, landing: str) -> DataFrame:
    """Run the whole build, then check its tables against each other and the input."""
    store = TableStore.fresh(spark)
    build_all(spark, store, landing)
    return invariant_checks(spark, store, landing)
