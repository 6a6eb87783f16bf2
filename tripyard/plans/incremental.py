"""Incremental loads: apply batches of newly landed files or log rows.

Each batch replaces exactly the parts of a table it touches and nothing
else, so loading the same batch again changes nothing and the batches may
arrive in any order.

- ``RawIncrement`` keeps a feed's raw table partitioned by source file; a
  batch of whole files overwrites those files' partitions only.
- ``FactRefresh`` keeps the unified fact partitioned by feed, month and
  source file and rewrites just the parts of the batch's files.
- ``LandingStatusTable`` upserts per-file landing status as copy-log rows
  arrive, keeping the attempts seen so far so that copies count once; it
  reads and rewrites only the parts that hold a batch's runs.

Parts are swapped with Spark's dynamic partition overwrite, which stages
a batch's files and moves them into place when the write commits.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_PERIOD, FEEDS, Feed, Period
from tripyard.functions.rules import keeps_row
from tripyard.operators import landing as landing_ops
from tripyard.operators import reports
from tripyard.operators.reconcile import order_columns, reconcile_feed
from tripyard.operators.unify import FACT_COLUMNS, add_calendar, label_and_conform
from tripyard.plans.build import side_by_side
from tripyard.sources.files import list_parquet_files, path_exists, scan_drifted

FILE_PART = "file_part"


def read_batched_table(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a raw table whose parts were written batch by batch, in raw column order."""
    frames = scan_drifted(spark, list_parquet_files(spark, path, recursive=True))
    return order_columns(reconcile_feed(frames, feed), (*feed.layout, "source_file"))


def _overwrite_parts(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    (
        df.write.format("parquet")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


class RawIncrement:
    """A feed's raw table that grows by whole source files."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.spark, self.path, self.feed = spark, path.rstrip("/"), feed

    def load(self, batch: DataFrame) -> None:
        """Replace the rows of every source file in ``batch`` with the batch's rows.

        ``batch`` holds reconciled raw rows of whole files (see
        ``tripyard.operators.reconcile``), with a ``source_file`` column.
        """
        _overwrite_parts(batch.withColumn(FILE_PART, F.col("source_file")), self.path, (FILE_PART,))

    def exists(self) -> bool:
        return path_exists(self.path)

    def read(self) -> DataFrame:
        """The table's rows; a column first seen in a later file is NULL for earlier ones.

        Files written by different batches may differ in layout, so they are
        read like landed files: grouped by layout and stacked by name.
        """
        return read_batched_table(self.spark, self.path, self.feed)


class FactRefresh:
    """The unified fact, refreshed part by part as batches of files arrive.

    The fact is partitioned by feed, month and source file. A batch of whole
    files rewrites only the parts of its own files, so its cost follows the
    batch, not the table: the rows of a (feed, month) part are the union of
    its files' parts, which is what a full rebuild gives. A redelivered file
    replaces its parts; a part it no longer fills is overwritten empty. The
    mart is recomputed for the touched months only.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD):
        self.spark = spark
        self.root = root.rstrip("/")
        self.period = period
        self.raw = {name: RawIncrement(spark, f"{self.root}/raw/{name}", feed) for name, feed in FEEDS.items()}
        self.fact_path = f"{self.root}/trusted/taxi_data_unified"
        self.mart_path = f"{self.root}/trusted/passenger_by_hour"

    def _fact_rows(self, feed: Feed, rows: DataFrame) -> DataFrame:
        kept = rows.where(keeps_row(feed, self.period))
        return add_calendar(label_and_conform(kept, feed, keep=("source_file",))).withColumnRenamed(
            "source_file", FILE_PART
        )

    def _parts_of(self, files_by_feed: dict[str, list[str]]) -> list[tuple[str, int, str, str]]:
        """``(cab_type, month, file, folder)`` of the fact parts the files fill now."""
        if not path_exists(self.fact_path):
            return []
        fact = self.spark.read.parquet(self.fact_path)
        wanted = None
        for name, files in files_by_feed.items():
            cond = (F.col("cab_type") == name) & F.col(FILE_PART).isin(files)
            wanted = cond if wanted is None else wanted | cond
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]*$", 1)
        parts = fact.where(wanted).select("cab_type", "month", FILE_PART, folder.alias("folder")).distinct()
        return [tuple(r) for r in parts.collect()]

    def apply(self, batch_by_feed: dict[str, DataFrame]) -> list[tuple[str, int]]:
        """Load one batch of whole files per feed and refresh the parts it touches.

        Returns the touched (feed, month) parts, sorted.
        """
        batch_by_feed = {n: b.persist(StorageLevel.MEMORY_AND_DISK) for n, b in batch_by_feed.items()}
        try:
            names = list(batch_by_feed)
            listed = side_by_side(
                *[lambda b=batch_by_feed[n]: sorted(r[0] for r in b.select("source_file").distinct().collect())
                  for n in names]
            )
            files = dict(zip(names, listed))
            before = self._parts_of(files)
            fresh = reduce(
                DataFrame.unionByName, [self._fact_rows(FEEDS[n], b) for n, b in batch_by_feed.items()]
            )
            # The raw loads and the fact write read only the batch, so they run together.
            side_by_side(
                *[lambda n=n, b=b: self.raw[n].load(b) for n, b in batch_by_feed.items()],
                lambda: _overwrite_parts(fresh, self.fact_path, ("cab_type", "month", FILE_PART)),
            )
            now = {tuple(r) for r in fresh.select("cab_type", "month", FILE_PART).distinct().collect()}
            for cab_type, month, file, folder in before:
                if (cab_type, month, file) not in now:
                    # The file no longer has trips in this part: overwrite it with no rows.
                    fresh.limit(0).drop("cab_type", "month", FILE_PART).write.mode("overwrite").parquet(folder)
        finally:
            for b in batch_by_feed.values():
                b.unpersist()
        touched = sorted({(c, m) for c, m, _, _ in before} | {(c, m) for c, m, _ in now})
        self._refresh_mart(sorted({m for _, m in touched}))
        return touched

    def read_fact(self) -> DataFrame:
        return self.spark.read.parquet(self.fact_path).select(*FACT_COLUMNS)

    def _refresh_mart(self, months: list[int]) -> None:
        """Recompute the mart rows of the touched months; other months stay.

        The mart is partitioned by month: touched months are overwritten, and
        a touched month left without trips is overwritten with no rows.
        """
        if not months:
            return
        fact = self.read_fact().where(F.col("month").isin(months))
        fresh = reports.passengers_by_month_hour(fact).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _overwrite_parts(fresh, self.mart_path, ("month",))
            present = {r[0] for r in fresh.select("month").distinct().collect()}
            for month in months:
                if month not in present and path_exists(f"{self.mart_path}/month={month}"):
                    fresh.limit(0).drop("month").write.mode("overwrite").parquet(f"{self.mart_path}/month={month}")
        finally:
            fresh.unpersist()

    def read_mart(self) -> DataFrame:
        return self.spark.read.parquet(self.mart_path).select("month", "hour", "average_count").orderBy("month", "hour")


# Parts that the landing status and its attempts are dealt to by run: their number bounds the files of a merge.
RUN_PARTS = 32
RUN_PART = "run_part"
STATUS_COLUMNS = ("run_id", "file_url", "attempts", "last_attempt_id", "http_status", "bytes_written", "state")


class LandingStatusTable:
    """Per-file landing status, kept current by merging copy-log batches.

    The attempts seen so far and the status rows are dealt to a fixed number of
    parts by run. A batch only reads and rewrites the parts of its runs, each as
    one file, so merging never costs more than the log's size, however many
    runs it names.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seen_path = f"{self.root}/attempts_seen"
        self.status_path = f"{self.root}/file_status"

    def _seen(self, parts: list[int]) -> DataFrame:
        return self.spark.read.parquet(self.seen_path).where(F.col(RUN_PART).isin(parts))

    def merge(self, batch: DataFrame) -> None:
        """Upsert the files of ``batch`` (copy-log rows, possibly repeated, any order).

        Attempts not seen before are appended to the seen attempts; the status
        of every file in the parts of the batch's runs is then recomputed from
        them and replaces those parts' earlier status rows.
        """
        batch = _with_run_part(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parts = sorted(r[0] for r in batch.select(RUN_PART).distinct().collect())
            if not parts:
                return
            fresh = batch.dropDuplicates(["attempt_id"])
            if path_exists(self.seen_path):
                fresh = fresh.join(self._seen(parts).select("attempt_id"), "attempt_id", "left_anti")
            fresh.repartition(RUN_PART).write.mode("append").partitionBy(RUN_PART).parquet(self.seen_path)
        finally:
            batch.unpersist()
        status = _with_run_part(landing_ops.file_status(self._seen(parts)).select(*STATUS_COLUMNS))
        _overwrite_parts(status.repartition(RUN_PART), self.status_path, (RUN_PART,))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.status_path).select(*STATUS_COLUMNS)


def _with_run_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn(RUN_PART, F.pmod(F.xxhash64("run_id"), F.lit(RUN_PARTS)).cast("int"))
