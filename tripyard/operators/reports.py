"""Reports over the unified trips and over the cleaned raw rows.

All means are per trip: a group's mean is taken over its rows, never over
other means or totals. Rounding is Spark's ``round`` (halves away from zero).
Every report is a grouped aggregate, so Spark combines partial results on
the map side and only one row per group and task crosses the shuffle; a hot
group (one month, one zone) costs no more than a cold one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.feeds import Period
from tripyard.functions.calendar import duration_minutes
from tripyard.functions.rules import in_period


def _mean2(c: str) -> F.Column:
    return F.round(F.avg(c), 2)


def monthly_average_amount(trips: DataFrame, cab_type: str = "yellow") -> DataFrame:
    """Mean total amount per trip of one feed by pickup month, 2 decimals."""
    return (
        trips.where(F.col("cab_type") == cab_type)
        .groupBy(F.month("pickup_datetime").alias("month"))
        .agg(_mean2("total_amount").alias("average_amount"))
        .orderBy("month")
    )


def month_period(year: int, month: int) -> Period:
    """The wall-clock calendar month as a half-open period."""
    start = date(year, month, 1)
    end = date(year + month // 12, month % 12 + 1, 1)
    return Period(f"{start} 00:00:00", f"{end} 00:00:00")


def hourly_average_passengers(trips: DataFrame, year: int = 2023, month: int = 5) -> DataFrame:
    """Mean passenger count per trip by pickup hour in one month, feeds pooled."""
    return (
        trips.where(in_period("pickup_datetime", month_period(year, month)))
        .groupBy(F.hour("pickup_datetime").alias("hour"))
        .agg(_mean2("passenger_count").alias("average_count"))
        .orderBy("hour")
    )


def passengers_by_month_hour(trips: DataFrame) -> DataFrame:
    """Mean passenger count per trip for every pickup month and hour, feeds pooled."""
    return (
        trips.groupBy(
            F.month("pickup_datetime").alias("month"), F.hour("pickup_datetime").alias("hour")
        )
        .agg(_mean2("passenger_count").alias("average_count"))
        .orderBy("month", "hour")
    )


def monthly_average_amount_by_feed(trips: DataFrame) -> DataFrame:
    """Mean total amount per trip by feed and pickup month, 2 decimals."""
    return (
        trips.groupBy("cab_type", F.month("pickup_datetime").alias("month"))
        .agg(_mean2("total_amount").alias("average_amount"))
        .orderBy("cab_type", "month")
    )


def hourly_average_passengers_by_feed(trips: DataFrame) -> DataFrame:
    """Mean passenger count per trip by feed, pickup month and hour."""
    return (
        trips.groupBy(
            "cab_type",
            F.month("pickup_datetime").alias("month"),
            F.hour("pickup_datetime").alias("hour"),
        )
        .agg(_mean2("passenger_count").alias("average_count"))
        .orderBy("cab_type", "month", "hour")
    )


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips, non-NULL amounts and the unrounded sums behind the monthly means."""
    return (
        trips.groupBy("cab_type", F.month("pickup_datetime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("total_amount").alias("amount_rows"),
            F.sum("total_amount").alias("amount_sum"),
            F.sum("passenger_count").alias("passenger_sum"),
        )
        .orderBy("cab_type", "month")
    )


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and unrounded mean amount per feed and pickup date."""
    return (
        trips.groupBy("cab_type", F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("average_amount"))
        .orderBy("cab_type", "pickup_date")
    )


def vendor_share_by_month(trips: DataFrame) -> DataFrame:
    """Each vendor's share of the trips of its feed and pickup month."""
    per_vendor = trips.groupBy(
        "cab_type", F.month("pickup_datetime").alias("month"), "VendorID"
    ).agg(F.count(F.lit(1)).alias("trips"))
    group = Window.partitionBy("cab_type", "month")
    return per_vendor.withColumn(
        "share", F.col("trips") / F.sum("trips").over(group)
    ).orderBy("cab_type", "month", "VendorID")


def trip_duration_by_month(trips: DataFrame) -> DataFrame:
    """Mean and longest trip duration in minutes per feed and pickup month."""
    minutes = duration_minutes("pickup_datetime", "dropoff_datetime")
    return (
        trips.groupBy("cab_type", F.month("pickup_datetime").alias("month"))
        .agg(F.avg(minutes).alias("mean_minutes"), F.max(minutes).alias("max_minutes"))
        .orderBy("cab_type", "month")
    )


def amount_anomalies_by_month(trips: DataFrame) -> DataFrame:
    """Missing, zero and negative amounts that cleaning keeps, per feed and month."""
    amount = F.col("total_amount")
    return (
        trips.groupBy("cab_type", F.month("pickup_datetime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(amount.isNull()).alias("null_amount"),
            F.count_if(amount == 0).alias("zero_amount"),
            F.count_if(amount < 0).alias("negative_amount"),
        )
        .orderBy("cab_type", "month")
    )


# Rank accuracy of the quantile sketches: rank error at most n / 1000, a tenth of
# what the reports allow, with partial sketches small enough to shuffle per task.
QUANTILE_ACCURACY = 1000


def amount_quantiles_by_month(trips: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of total amount per feed and month.

    A mergeable sketch per group, so a group of any size needs bounded memory.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        trips.groupBy("cab_type", F.month("pickup_datetime").alias("month"))
        .agg(q.alias("q"))
        .select(
            "cab_type",
            "month",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
        .orderBy("cab_type", "month")
    )


def duration_quantiles_by_hour(trips: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile trip duration in minutes by pickup hour."""
    minutes = duration_minutes("pickup_datetime", "dropoff_datetime")
    q = F.percentile_approx(minutes, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        trips.groupBy(F.hour("pickup_datetime").alias("hour"))
        .agg(q.alias("q"))
        .select("hour", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
        .orderBy("hour")
    )


# Relative standard deviation of the distinct-count sketch (HyperLogLog++): 1%,
# so the 5% the report allows is five deviations away. Each partial sketch is
# about 16 KB per task and group.
DISTINCT_RSD = 0.01


def approx_distinct_routes_by_month(kept: DataFrame) -> DataFrame:
    """Estimated distinct (pickup zone, drop-off zone) pairs per feed and month.

    ``kept`` holds cleaned raw rows with ``feed``, ``pickup_datetime``,
    ``PULocationID`` and ``DOLocationID``.
    """
    return (
        kept.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("feed", F.month("pickup_datetime").alias("month"))
        .agg(
            F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), DISTINCT_RSD)
            .cast("bigint")
            .alias("distinct_routes")
        )
        .orderBy("feed", "month")
    )


def top_pickup_zones_by_month(kept: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` busiest pickup zones per feed and month, ties to the smaller id.

    Zones are counted first, so the ranking window only sees one row per
    (feed, month, zone).
    """
    counts = (
        kept.where(F.col("PULocationID").isNotNull())
        .groupBy("feed", F.month("pickup_datetime").alias("month"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    rank = Window.partitionBy("feed", "month").orderBy(F.desc("trips"), F.asc("PULocationID"))
    return (
        counts.withColumn("zone_rank", F.row_number().over(rank))
        .where(F.col("zone_rank") <= top_n)
        .select("feed", "month", "zone_rank", "PULocationID", "trips")
        .orderBy("feed", "month", "zone_rank")
    )


# The charges that make up a trip's total amount, as the raw tables spell them.
FARE_COMPONENTS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "ehail_fee",
)


def components_sum(columns: list[str]) -> F.Column:
    """Sum of the fare components present, a NULL component counting as zero."""
    present = [c for c in FARE_COMPONENTS if c in columns]
    return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in present), F.lit(0.0))


def fare_component_mismatches(kept: DataFrame) -> DataFrame:
    """Trips whose total differs by a cent or more from the sum of its charges.

    ``kept`` holds cleaned raw rows with ``feed``, ``pickup_datetime``,
    ``total_amount`` and a ``components`` column (see ``components_sum``).
    """
    gap = F.round(F.col("total_amount") - F.col("components"), 2)
    return (
        kept.groupBy("feed", F.month("pickup_datetime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("total_amount").alias("with_total"),
            F.count_if(gap != 0).alias("mismatched"),
            F.max(F.abs(gap)).alias("max_gap"),
        )
        .orderBy("feed", "month")
    )


def payment_mix_by_month(kept: DataFrame) -> DataFrame:
    """Trips, share of the month's trips and mean tip per payment type, feed and month."""
    per_type = kept.groupBy("feed", F.month("pickup_datetime").alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("mean_tip")
    )
    group = Window.partitionBy("feed", "month")
    return per_type.select(
        "feed", "month", "payment_type", "trips",
        (F.col("trips") / F.sum("trips").over(group)).alias("share"),
        "mean_tip",
    ).orderBy("feed", "month", "payment_type")
