"""Report jobs: read the landed files, clean and unify lazily, aggregate.

Nothing is written; Catalyst sees the whole plan from the Parquet scans to
the final aggregate, prunes the columns each report needs and pushes the
cleaning predicates into the scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_PERIOD, GREEN, YELLOW, Feed, Period
from tripyard.functions.rules import keeps_row
from tripyard.operators import demand, reports
from tripyard.operators.clean import funnel
from tripyard.plans.build import raw_by_feed, unified_trips
from tripyard.sources.landed import zone_lookup


def kept_raw_rows(
    spark: SparkSession,
    landing: str,
    columns: tuple[str, ...] = ("PULocationID", "DOLocationID"),
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Raw rows of both feeds that pass cleaning: feed, pickup, drop-off and ``columns``.

    The column ``components`` is the sum of the feed's fare components.
    """

    def one(feed: Feed, raw: DataFrame) -> DataFrame:
        extra = {"components": reports.components_sum(raw.columns)}
        return (
            raw.where(keeps_row(feed, period))
            .select(
                F.lit(feed.name).alias("feed"),
                F.col(feed.pickup_col).alias("pickup_datetime"),
                F.col(feed.dropoff_col).alias("dropoff_datetime"),
                *[extra[c].alias(c) if c in extra else F.col(c) for c in columns],
            )
        )

    yellow, green = raw_by_feed(spark, landing, (YELLOW, GREEN))
    return one(YELLOW, yellow).unionByName(one(GREEN, green))


def monthly_average_amount(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean total amount per cleaned yellow trip by pickup month."""
    return reports.monthly_average_amount(unified_trips(spark, landing, period))


def hourly_average_passengers(
    spark: SparkSession, landing: str, year: int = 2023, month: int = 5, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Mean passenger count per trip by pickup hour in one month, feeds pooled."""
    return reports.hourly_average_passengers(unified_trips(spark, landing, period), year, month)


def monthly_average_amount_by_feed(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean total amount per trip by feed and pickup month."""
    return reports.monthly_average_amount_by_feed(unified_trips(spark, landing, period))


def hourly_average_passengers_by_feed(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean passenger count per trip by feed, pickup month and hour."""
    return reports.hourly_average_passengers_by_feed(unified_trips(spark, landing, period))


def monthly_trip_counts(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trip counts and the sums behind the monthly means."""
    return reports.monthly_trip_counts(unified_trips(spark, landing, period))


def daily_trip_counts(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trips and mean amount per feed and pickup date."""
    return reports.daily_trip_counts(unified_trips(spark, landing, period))


def vendor_share_by_month(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Each vendor's share of cleaned trips per feed and month."""
    return reports.vendor_share_by_month(unified_trips(spark, landing, period))


def trip_duration_by_month(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean and longest trip duration per feed and month."""
    return reports.trip_duration_by_month(unified_trips(spark, landing, period))


def amount_anomalies_by_month(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Missing, zero and negative amounts among cleaned trips."""
    return reports.amount_anomalies_by_month(unified_trips(spark, landing, period))


def amount_quantiles_by_month(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Estimated amount quantiles per feed and month."""
    return reports.amount_quantiles_by_month(unified_trips(spark, landing, period))


def duration_quantiles_by_hour(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Estimated duration quantiles per pickup hour."""
    return reports.duration_quantiles_by_hour(unified_trips(spark, landing, period))


def approx_distinct_routes_by_month(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Estimated distinct zone pairs per feed and month."""
    return reports.approx_distinct_routes_by_month(kept_raw_rows(spark, landing, period=period))


def top_pickup_zones_by_month(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Five busiest pickup zones per feed and month."""
    return reports.top_pickup_zones_by_month(kept_raw_rows(spark, landing, period=period))


def cleaning_funnel(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows left after each cleaning rule, per feed."""
    feeds = (YELLOW, GREEN)
    return reduce(
        DataFrame.unionByName,
        [funnel(raw, f, period) for f, raw in zip(feeds, raw_by_feed(spark, landing, feeds))],
    )


def fare_component_mismatches(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Cleaned trips whose total differs from the sum of its charges, per feed and month."""
    return reports.fare_component_mismatches(kept_raw_rows(spark, landing, ("total_amount", "components"), period))


def payment_mix_by_month(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trips, share and mean tip per payment type among cleaned trips, per feed and month."""
    return reports.payment_mix_by_month(kept_raw_rows(spark, landing, ("payment_type", "tip_amount"), period))


def zone_demand_by_hour(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Pickups per zone and hour without gaps, and those of the week before."""
    return demand.zone_demand_by_hour(kept_raw_rows(spark, landing, ("PULocationID",), period), period)


def zone_pair_flows_by_hour(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trips and mean amount per zone pair and pickup hour, with zone names."""
    kept = kept_raw_rows(spark, landing, ("PULocationID", "DOLocationID", "total_amount"), period)
    return demand.zone_pair_flows_by_hour(kept, zone_lookup(spark, landing))


def peak_trips_in_progress(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The most trips under way at once, per feed and day."""
    return demand.peak_trips_in_progress(unified_trips(spark, landing, period))


def trip_speed_by_hour(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Median speed by feed and pickup hour, with zero and absurd distances counted."""
    return demand.trip_speed_by_hour(kept_raw_rows(spark, landing, ("trip_distance",), period))


def shareable_trips_by_zone(spark: SparkSession, landing: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trips per pickup zone and how many pairs of them could have shared a cab."""
    return demand.shareable_trips_by_zone(kept_raw_rows(spark, landing, period=period))


def forecast_zone_demand(
    spark: SparkSession, landing: str, first_day: str = "2023-05-01", period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Expected pickups per zone and hour of the last month, from the months before, beside the actual ones."""
    return demand.forecast_zone_demand(kept_raw_rows(spark, landing, ("PULocationID",), period), first_day, period)
