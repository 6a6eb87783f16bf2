"""Row streams over the raw tables: the fact table, the mart, averages and the funnel.

Every arriving raw row is cleaned by its feed's rules. Nothing is dropped
for arriving late: there is no watermark, and the aggregations keep one
state entry per group (month and hour, month, or feed), a bounded number.
Aggregates are written whole after each micro-batch, so a replayed batch
rewrites the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.streaming import NEVER_TOO_OLD
from tripyard.feeds import DEFAULT_PERIOD, FEEDS, Feed, Period
from tripyard.functions.rules import cleaning_rules, passes
from tripyard.operators.clean import clean
from tripyard.operators.unify import FACT_COLUMNS, unify
from tripyard.sources.tables import sql_string


# Raw-table files one micro-batch reads at most, so a backlog is worked off in
# bounded steps instead of one huge batch.
MAX_FILES_PER_TRIGGER = 256


def raw_row_stream(
    spark: SparkSession, feed: Feed, raw_path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """The core columns of a raw table as a stream of rows."""
    schema = (
        f"VendorID double, passenger_count double, total_amount double, "
        f"{feed.pickup_col} timestamp_ntz, {feed.dropoff_col} timestamp_ntz, source_file string"
    )
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxFileAge", NEVER_TOO_OLD).parquet(raw_path)


def unified_stream(spark: SparkSession, raw_paths: dict[str, str], period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Cleaned, labelled trips of every feed with calendar columns, as a stream."""
    return unify(
        [(FEEDS[n], clean(raw_row_stream(spark, FEEDS[n], p), FEEDS[n], period)) for n, p in raw_paths.items()]
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_unified(
    spark: SparkSession, raw_paths: dict[str, str], fact_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append every kept row once to the fact table, partitioned by feed and month.

    Spark's file sink commits each micro-batch in its log, so readers of the
    fact folder see whole batches only and a replay adds nothing.
    """
    writer = (
        unified_stream(spark, raw_paths)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("cab_type", "month")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def register_sink_table(spark: SparkSession, table: str, path: str) -> None:
    """Point catalog table ``table`` at a file sink's folder.

    Reads through the catalog then follow the sink's commit log, so they see
    whole micro-batches only, and filters on the partition columns prune
    folders. Call it once the sink has committed a batch. An earlier table of
    that name is dropped from the catalog first; its files stay where they are.
    """
    namespace = table.split(".")[0]
    beside = path.rstrip("/").rsplit("/", 1)[0]
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {sql_string(f'{beside}/{namespace}.db')}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION {sql_string(path)}")


def overwrite_output(path: str, finish=None, table: str | None = None):
    """A micro-batch writer that replaces the output with the batch's rows.

    With ``table`` the output is also the catalog table of that name, kept at
    ``path``; its namespace is created beside it when missing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        writer = rows.write.format("parquet").mode("overwrite")
        if table:
            namespace = table.split(".")[0]
            beside = path.rstrip("/").rsplit("/", 1)[0]
            location = sql_string(f"{beside}/{namespace}.db")
            batch.sparkSession.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}")
            writer.option("path", path).saveAsTable(table)
        else:
            writer.save(path)

    return write


def _start_complete(
    aggregate: DataFrame, path: str, checkpoint: str, finish, available_now: bool, table: str | None = None
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(overwrite_output(path, finish, table))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def start_hourly_mart(
    spark: SparkSession,
    raw_paths: dict[str, str],
    mart_path: str,
    checkpoint: str,
    available_now: bool = False,
    table: str | None = "trusted.passenger_by_hour",
) -> StreamingQuery:
    """Keep the month-by-hour mean passenger count current, as ``table`` at ``mart_path``."""
    agg = (
        unified_stream(spark, raw_paths)
        .groupBy(F.month("pickup_datetime").alias("month"), F.hour("pickup_datetime").alias("hour"))
        .agg(F.avg("passenger_count").alias("mean"))
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select("month", "hour", F.round("mean", 2).alias("average_count")).orderBy("month", "hour")

    return _start_complete(agg, mart_path, checkpoint, finish, available_now, table)


def start_monthly_average_amount(
    spark: SparkSession, raw_paths: dict[str, str], out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the yellow mean total amount per pickup month current."""
    agg = (
        unified_stream(spark, {"yellow": raw_paths["yellow"]})
        .groupBy(F.month("pickup_datetime").alias("month"))
        .agg(F.avg("total_amount").alias("mean"))
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select("month", F.round("mean", 2).alias("average_amount"))

    return _start_complete(agg, out_path, checkpoint, finish, available_now)


def _funnel_flags(rows: DataFrame, feed: Feed, period: Period) -> DataFrame:
    cols = [F.lit(feed.name).alias("feed")]
    cumulative = None
    for name, rule in cleaning_rules(feed, period):
        ok = passes(rule)
        cumulative = ok if cumulative is None else cumulative & ok
        cols.append(cumulative.alias(name.lower()))
    return rows.select(*cols)


def start_cleaning_funnel(
    spark: SparkSession,
    raw_paths: dict[str, str],
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
    period: Period = DEFAULT_PERIOD,
) -> StreamingQuery:
    """Keep the per-feed counts of rows left after each cleaning rule current."""
    flags = reduce(
        DataFrame.unionByName,
        [_funnel_flags(raw_row_stream(spark, FEEDS[n], p), FEEDS[n], period) for n, p in raw_paths.items()],
    )
    agg = flags.groupBy("feed").agg(
        F.count(F.lit(1)).alias("input_rows"),
        *[F.count_if(F.col(f"f{i}")).alias(f"after_f{i}") for i in range(1, 6)],
    )
    return _start_complete(agg, out_path, checkpoint, lambda df: df, available_now)
