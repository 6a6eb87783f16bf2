"""Keep the landing summary current while copy-log rows arrive.

Copies of an attempt are dropped against the attempt ids seen so far (kept
in the checkpoint); each file keeps its attempt count and its last attempt
as streaming aggregation state, one entry per file. After each micro-batch
the summary by feed and state is recomputed from the per-file state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.streaming import NEVER_TOO_OLD
from tripyard.functions.naming import without_query
from tripyard.operators import landing as ops
from tripyard.streaming.trips import overwrite_output

TRANSFER_LOG_SCHEMA = (
    "attempt_id bigint, run_id bigint, url string, content_disposition string, http_status int, "
    "bytes_written bigint, started_at timestamp_ntz, finished_at timestamp_ntz, error string"
)


def copy_log_stream(
    spark: SparkSession, folder: str, name_glob: str = "*.parquet", max_files_per_trigger: int = 256
) -> DataFrame:
    return (
        spark.readStream.schema(TRANSFER_LOG_SCHEMA)
        .option("pathGlobFilter", name_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", NEVER_TOO_OLD)
        .parquet(folder)
    )


def file_state_stream(log: DataFrame) -> DataFrame:
    """Per file: distinct attempts and the last attempt, as streaming state."""
    last = F.max(F.struct("started_at", "attempt_id", "finished_at", "http_status", "bytes_written"))
    return (
        log.dropDuplicates(["attempt_id"])
        .withColumn("file_url", without_query("url"))
        .groupBy("run_id", "file_url")
        .agg(F.count(F.lit(1)).alias("attempts"), last.alias("last"))
    )


def _summary(per_file: DataFrame) -> DataFrame:
    status = per_file.select(
        "run_id", "file_url", "attempts",
        F.col("last.bytes_written").alias("bytes_written"),
        ops.file_state(F.col("last")).alias("state"),
    )
    return ops.landing_status(status)


def start_landing_status(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    name_glob: str = "*.parquet",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep ``(feed, state, files, landed_bytes)`` current at ``out_path``."""

    writer = (
        file_state_stream(copy_log_stream(spark, folder, name_glob))
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_output(out_path, _summary))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
