"""Stack the cleaned feeds into one fact table with calendar columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.feeds import Feed

FACT_COLUMNS = (
    "VendorID", "passenger_count", "total_amount", "pickup_datetime", "dropoff_datetime",
    "cab_type", "month", "trip_hour",
)


def label_and_conform(trusted: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Label rows with the feed and give its timestamps the shared names.

    ``keep`` names further columns to carry along after the fact columns.
    """
    return trusted.select(
        "VendorID",
        "passenger_count",
        "total_amount",
        F.col(feed.pickup_col).alias("pickup_datetime"),
        F.col(feed.dropoff_col).alias("dropoff_datetime"),
        F.lit(feed.name).alias("cab_type"),
        *keep,
    )


def add_calendar(trips: DataFrame) -> DataFrame:
    """Pickup month (1-12) and hour (0-23), wall clock."""
    return trips.withColumns(
        {"month": F.month("pickup_datetime"), "trip_hour": F.hour("pickup_datetime")}
    )


def unify(trusted_by_feed: list[tuple[Feed, DataFrame]]) -> DataFrame:
    """UNION ALL of the labelled feeds, repeated rows kept, plus calendar columns."""
    labelled = [label_and_conform(df, feed) for feed, df in trusted_by_feed]
    return add_calendar(reduce(lambda a, b: a.unionByName(b), labelled))
