"""Cleaning: keep the valid trips of a feed, or show what was rejected and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_PERIOD, Feed, Period
from tripyard.functions.rules import cleaning_rules, first_failed_rule, keeps_row, passes


def select_core(raw: DataFrame, feed: Feed) -> DataFrame:
    """Vendor, passengers, amount and the feed's two timestamps."""
    return raw.select(*feed.core_columns)


def clean(raw: DataFrame, feed: Feed, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The trusted rows: core columns of the rows that pass every rule."""
    return select_core(raw, feed).where(keeps_row(feed, period))


def with_rejection(raw: DataFrame, feed: Feed, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Add ``rule``: the first rule that rejects the row, NULL when kept."""
    return raw.withColumn("rule", first_failed_rule(feed, period))


def rejected(raw: DataFrame, feed: Feed, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every rejected row, repeated rows each time, with the rule that rejected it."""
    return (
        with_rejection(raw, feed, period)
        .where(F.col("rule").isNotNull())
        .select(
            F.lit(feed.name).alias("feed"),
            "source_file",
            "VendorID",
            "passenger_count",
            "total_amount",
            F.col(feed.pickup_col).alias("pickup_datetime"),
            F.col(feed.dropoff_col).alias("dropoff_datetime"),
            "rule",
        )
    )


def funnel(raw: DataFrame, feed: Feed, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows left after each rule, applied cumulatively, in one aggregation.

    Returns one row: ``feed, input_rows, after_f1 .. after_f5``.
    """
    aggs = [F.count(F.lit(1)).alias("input_rows")]
    cumulative = None
    for name, rule in cleaning_rules(feed, period):
        ok = passes(rule)
        cumulative = ok if cumulative is None else cumulative & ok
        aggs.append(F.count_if(cumulative).alias(f"after_{name.lower()}"))
    return raw.agg(*aggs).select(F.lit(feed.name).alias("feed"), "*")
