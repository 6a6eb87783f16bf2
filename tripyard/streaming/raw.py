"""Build a feed's raw table continuously from arriving landed files.

The stream's rows are file paths, not file contents: Spark's ``binaryFile``
source lists new files and the content column is never read. Each
micro-batch groups its files by layout, scans them with the Parquet reader
and writes the reconciled rows to a hidden staging folder, which is then
renamed to ``batch=<id>`` in the raw table. A replayed batch finds its folder
in place and skips it, and an interrupted one is written again, so every
file's rows land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.streaming import NEVER_TOO_OLD
from tripyard.feeds import Feed
from tripyard.operators.reconcile import reconcile_feed
from tripyard.plans.incremental import read_batched_table
from tripyard.sources.files import empty_files, move_path, path_exists, scan_drifted

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
BATCH_COLUMN = "batch"


def arriving_files(
    spark: SparkSession, folder: str, name_glob: str = "*.parquet", max_files_per_trigger: int = 16
) -> DataFrame:
    """A stream of ``(path, length, modification_time)`` for files arriving directly in ``folder``.

    The pattern is matched against the names in the folder, as in ``list_parquet_files``,
    so a table that Spark wrote as a folder arrives with its part files. Lookup is
    recursive, so that partition discovery cannot hide files. Braces make a plain name a
    pattern too: Spark streams a single file only by one.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", NEVER_TOO_OLD)
        .load(f"{folder.rstrip('/')}/{{{name_glob}}}")
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )


class RawStream:
    """The raw table of one feed, fed by a stream of arriving files."""

    def __init__(self, spark: SparkSession, feed: Feed, table_path: str, checkpoint: str):
        self.spark = spark
        self.feed = feed
        self.table_path = table_path.rstrip("/")
        self.checkpoint = checkpoint
        self.source: tuple[str, str] | None = None

    def load_batch(self, files: DataFrame, batch_id: int) -> None:
        """Reconcile one micro-batch of files into its own folder of the raw table.

        The rows are written to a hidden staging folder first and renamed into
        place, so readers and downstream streams see the whole batch or none.
        """
        # Spark's file source passes over zero-byte files and counts them as seen. Failing the
        # batch keeps them unseen, so a restart reads the good copy.
        if self.source and (empty := empty_files(self.spark, *self.source)):
            raise ValueError(f"zero-byte files, copy them again: {', '.join(empty)}")
        target = f"{self.table_path}/{BATCH_COLUMN}={batch_id}"
        if path_exists(target) or files.isEmpty():
            return
        staging = f"{self.table_path}/_staging/{BATCH_COLUMN}={batch_id}"
        rows = reconcile_feed(scan_drifted(self.spark, files, name_files=True), self.feed)
        rows.write.mode("overwrite").parquet(staging)
        move_path(staging, target)

    def start(
        self,
        folder: str,
        name_glob: str = "*.parquet",
        available_now: bool = False,
        max_files_per_trigger: int = 16,
    ) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops after the files present now.

        Batches are told by their numbers, which start again with a new
        checkpoint. A table that has rows is therefore refused without its own.
        """
        if path_exists(self.table_path) and not path_exists(self.checkpoint):
            raise ValueError(f"{self.table_path} was loaded with another checkpoint than {self.checkpoint}")
        self.source = (folder, name_glob)
        writer = (
            arriving_files(self.spark, folder, name_glob, max_files_per_trigger)
            .writeStream.foreachBatch(self.load_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, folder: str, name_glob: str = "*.parquet", max_files_per_trigger: int = 16) -> None:
        """Load every file present now, then stop."""
        self.start(folder, name_glob, True, max_files_per_trigger).awaitTermination()

    def read(self) -> DataFrame:
        """The raw rows loaded so far, batches of any layout stacked by name."""
        return read_batched_table(self.spark, self.table_path, self.feed)
