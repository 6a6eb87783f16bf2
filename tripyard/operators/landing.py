"""The landing logs: requested files, the copy log and the storage listing.

A landing request names feeds and a month range. It expands to one file per
feed and month. The copy log may hold several attempts per file and copies
of the same attempt; only a file's last attempt decides its state. Every
operator here is a grouped aggregate or an equi-join on file keys.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import LANDING_FEEDS
from tripyard.functions.calendar import MONTH_PATTERN, month_start, months_between_inclusive, valid_month
from tripyard.functions.naming import (
    feed_of_url,
    landing_key,
    response_file_name,
    run_folder_name,
    source_url,
    trip_file_name,
    without_query,
)

FILE_KEY = ("run_id", "file_url")


# Requests ---------------------------------------------------------------------------------


def request_validity(requests: DataFrame) -> DataFrame:
    """``run_id, valid, reason``: a request is valid when both months are well formed."""
    start, end = F.col("start_month"), F.col("end_month")
    reason = (
        F.when(start.isNull(), F.lit("start_month is NULL"))
        .when(end.isNull(), F.lit("end_month is NULL"))
        .when(~valid_month(start), F.concat(F.lit("malformed start_month: "), start))
        .when(~valid_month(end), F.concat(F.lit("malformed end_month: "), end))
    )
    return requests.select("run_id", reason.isNull().alias("valid"), reason.alias("reason"))


def requested_feeds(feeds: str | Column = "feeds") -> Column:
    """The known feeds of a request, trimmed, lower-cased and named once."""
    c = F.col(feeds) if isinstance(feeds, str) else feeds
    known = F.array(*[F.lit(f) for f in LANDING_FEEDS])
    cleaned = F.transform(c, lambda x: F.lower(F.trim(x)))
    return F.array_distinct(F.filter(cleaned, lambda x: F.array_contains(known, x)))


def requested_files(requests: DataFrame) -> DataFrame:
    """One row per valid request, feed and month: ``run_id, feed, period, url, landing_key``.

    Months run from start to end inclusive across years; a start after the
    end gives no rows. Invalid requests give no rows.
    """
    start, end = month_start("start_month"), month_start("end_month")
    valid = valid_month("start_month") & valid_month("end_month")
    expanded = (
        requests.where(valid)
        .select(
            "run_id",
            "base_url",
            F.explode(requested_feeds()).alias("feed"),
            months_between_inclusive(start, end).alias("months"),
        )
        .select("run_id", "base_url", "feed", F.explode("months").alias("month"))
        .withColumn("period", F.date_format("month", "yyyy-MM"))
        .withColumn("file_name", trip_file_name("feed", "period"))
    )
    return expanded.select(
        "run_id",
        "feed",
        "period",
        source_url("base_url", "file_name").alias("url"),
        landing_key("file_name").alias("landing_key"),
    )


# The copy log -----------------------------------------------------------------------------


def attempts_once(attempts: DataFrame) -> DataFrame:
    """One row per attempt: rows with equal attempt_id are copies."""
    return attempts.dropDuplicates(["attempt_id"])


def file_state(last: Column) -> Column:
    """'unfinished', 'landed' or 'failed' from a file's last attempt."""
    return (
        F.when(last["finished_at"].isNull(), F.lit("unfinished"))
        .when(F.coalesce((last["http_status"] == 200) & (last["bytes_written"] > 0), F.lit(False)), F.lit("landed"))
        .otherwise(F.lit("failed"))
    )


def file_status(attempts: DataFrame) -> DataFrame:
    """One row per file ``(run_id, file_url)`` with its attempt count and last attempt.

    The last attempt has the greatest started_at, ties to the greater
    attempt_id. Taking the maximum of a struct makes this a plain
    aggregate: copies of an attempt change nothing, and a file with very
    many attempts is combined map-side like any other.
    """
    last = F.max(
        F.struct(
            F.col("started_at"),
            F.col("attempt_id"),
            F.col("finished_at"),
            F.col("http_status"),
            F.col("bytes_written"),
        )
    )
    per_file = (
        attempts.withColumn("file_url", without_query("url"))
        .groupBy(*FILE_KEY)
        .agg(F.count_distinct("attempt_id").alias("attempts"), last.alias("last"))
    )
    return per_file.select(
        "run_id",
        "file_url",
        "attempts",
        F.col("last.attempt_id").alias("last_attempt_id"),
        F.col("last.http_status").alias("http_status"),
        F.col("last.bytes_written").alias("bytes_written"),
        F.col("last.finished_at").alias("finished_at"),
        file_state(F.col("last")).alias("state"),
    )


def landing_status(status: DataFrame) -> DataFrame:
    """Files and landed bytes per feed and state, from per-file status rows."""
    return (
        status.groupBy(feed_of_url("file_url").alias("feed"), "state")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("bytes_written"), F.lit(0)).cast("bigint").alias("landed_bytes"),
        )
        .orderBy("feed", "state")
    )


def transfer_retry_summary(status: DataFrame) -> DataFrame:
    """How often copies were retried, per feed."""
    return (
        status.groupBy(feed_of_url("file_url").alias("feed"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("attempts").cast("bigint").alias("attempts"),
            F.count_if(F.col("attempts") > 1).alias("retried_files"),
            F.max("attempts").cast("bigint").alias("max_attempts"),
        )
        .orderBy("feed")
    )


def copy_summary(statuses: DataFrame) -> DataFrame:
    """Files and bytes per feed and outcome of one copy run's status rows."""
    return (
        statuses.groupBy("feed", "status")
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"))
        .orderBy("feed", "status")
    )


def landed_file_names(attempts: DataFrame) -> DataFrame:
    """Per attempt, the file name the response chooses and its landing key."""
    named = attempts_once(attempts).select(
        "attempt_id", response_file_name("url", "content_disposition").alias("file_name")
    )
    return named.select("attempt_id", "file_name", landing_key("file_name").alias("landing_key"))


def classify_requested(requested: DataFrame, status: DataFrame) -> DataFrame:
    """Requested files with ``state``: landed, failed, unfinished or never_tried."""
    joined = requested.join(
        status.select(F.col("run_id"), F.col("file_url").alias("url"), "state"),
        on=["run_id", "url"],
        how="left",
    )
    return joined.withColumn("state", F.coalesce(F.col("state"), F.lit("never_tried")))


def resume_list(requested: DataFrame, status: DataFrame) -> DataFrame:
    """The requested files that must be copied again, with the reason."""
    return (
        classify_requested(requested, status)
        .where(F.col("state") != "landed")
        .select("run_id", "feed", "period", "url", F.col("state").alias("reason"))
    )


def run_summary(requests: DataFrame, requested: DataFrame, status: DataFrame) -> DataFrame:
    """One line per landing run with the count of requested files in each state."""
    counts = (
        classify_requested(requested, status)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("requested"),
            *[F.count_if(F.col("state") == s).alias(s) for s in ("landed", "failed", "unfinished", "never_tried")],
        )
    )
    valid = request_validity(requests).select("run_id", "valid")
    zero = F.lit(0).cast("bigint")
    return valid.join(counts, "run_id", "left").select(
        "run_id",
        "valid",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("requested", "landed", "failed", "unfinished", "never_tried")],
    )


# The storage listing ----------------------------------------------------------------------

# A complete trip file: '<feed>/<feed>_tripdata_<YYYY-MM>.parquet' directly under
# 'runs/<13-digit run id>/', the same known feed twice and a valid month.
COMPLETE_TRIP_FILE = (
    r"/runs/[0-9]{13}/("
    + "|".join(f"{f}/{f}" for f in LANDING_FEEDS)
    + r")_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet\z"
)

# Run id, feed folder and file name of an object under 'runs/<13-digit run id>/'.
RUN_OBJECT = r"/runs/([0-9]{13})/([^/]+)/([^/]+)\z"


def list_landed_files(objects: DataFrame) -> DataFrame:
    """The Parquet files directly in each folder, as a non-recursive listing sees them."""
    return objects.where(
        ~F.col("path").endswith("/") & F.col("name").endswith(".parquet")
    ).select(F.regexp_extract("path", r"^(.*/)", 1).alias("folder"), "name", "path", "size")


def run_copies(objects: DataFrame) -> DataFrame:
    """Largest size per (run_id, feed, file name) among objects under a run folder."""
    return (
        objects.where(F.col("path").rlike(RUN_OBJECT))
        .select(
            F.regexp_extract("path", RUN_OBJECT, 1).alias("run_folder"),
            F.regexp_extract("path", RUN_OBJECT, 2).alias("feed"),
            F.regexp_extract("path", RUN_OBJECT, 3).alias("file_name"),
            "size",
        )
        .groupBy("run_folder", "feed", "file_name")
        .agg(F.max("size").alias("size"))
    )


def missing_files(requested: DataFrame, objects: DataFrame) -> DataFrame:
    """Requested files whose copy is absent or empty in storage."""
    wanted = requested.select(
        "run_id",
        "feed",
        "period",
        run_folder_name("run_id").alias("run_folder"),
        trip_file_name("feed", "period").alias("file_name"),
    )
    joined = wanted.join(run_copies(objects), ["run_folder", "feed", "file_name"], "left")
    state = F.when(F.col("size").isNull(), F.lit("absent")).when(F.col("size") == 0, F.lit("empty"))
    return joined.select("run_id", "feed", "period", state.alias("object_state")).where(
        F.col("object_state").isNotNull()
    )


def orphan_objects(objects: DataFrame) -> DataFrame:
    """Objects that are not complete trip files, with what kind of leftover they are."""
    complete = (F.col("size") > 0) & F.col("path").rlike(COMPLETE_TRIP_FILE)
    kind = (
        F.when(F.col("path").endswith("/"), F.lit("folder"))
        .when(F.col("size") == 0, F.lit("empty"))
        .when(F.col("name").contains(".parquet.part-"), F.lit("partial"))
        .otherwise(F.lit("foreign"))
    )
    return objects.where(~F.coalesce(complete, F.lit(False))).select("path", kind.alias("kind"), "size")


# Ad-hoc manifests -------------------------------------------------------------------------


def month_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every month from ``start`` to ``end`` inclusive as ``period`` 'YYYY-MM'.

    Empty when start is after end; a malformed month raises.
    """
    for text in (start, end):
        if not isinstance(text, str) or not re.fullmatch(MONTH_PATTERN, text):
            raise ValueError(f"malformed month {text!r}: write four digits, '-', and a month 1-12")
    bounds = spark.createDataFrame([(start, end)], "start_month string, end_month string")
    months = months_between_inclusive(month_start("start_month"), month_start("end_month"))
    return bounds.select(F.explode(months).alias("m")).select(F.date_format("m", "yyyy-MM").alias("period"))


def build_manifest(
    spark: SparkSession, feeds: list[str], start: str, end: str, base_url: str, run_id: int = 0
) -> DataFrame:
    """The files of ``feeds`` for every month in the range, as a copy manifest."""
    month_range(spark, start, end)
    request = spark.createDataFrame(
        [(run_id, list(feeds), start, end, base_url)],
        "run_id bigint, feeds array<string>, start_month string, end_month string, base_url string",
    )
    return requested_files(request)
