"""Demand reports: where and when trips start, which routes they take, how many run at once.

Trips are first counted per group, so that what is sorted, joined or summed up
afterwards is as large as the number of groups, not the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.feeds import DEFAULT_PERIOD, Period
from tripyard.functions.calendar import duration_minutes
from tripyard.functions.rules import wall_clock

WEEK_HOURS = 7 * 24
# Pickups at most so many seconds apart can share a cab.
SHARE_WITHIN_S = 5 * 60
# How many weeks of its own a zone's hour of the week must have to count as much as the common pattern.
PATTERN_WEEKS = 4
# Days before the forecast that set a zone's level.
LEVEL_DAYS = 56
# Speeds are counted in classes this much wider than the one before, so a median is within 1%.
SPEED_CLASS = 1.01


def _hours_since(start: Column, ts: str) -> Column:
    """Whole wall-clock hours from midnight of ``start`` to the hour of ``ts``."""
    return F.datediff(F.to_date(ts), F.to_date(start)) * 24 + F.hour(ts)


def zone_demand_by_hour(kept: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Pickups per zone and hour of the period, hours without any included.

    ``kept`` has ``pickup_datetime`` and ``PULocationID``; rows without a zone
    are left out. ``trips_week_before`` is NULL in the first seven days.
    """
    start = wall_clock(period.start)
    counts = (
        kept.where(F.col("PULocationID").isNotNull())
        .groupBy("PULocationID", _hours_since(start, "pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    last = F.datediff(F.to_date(wall_clock(period.end)), F.to_date(start)) * 24 - 1
    every_hour = (
        counts.select("PULocationID")
        .distinct()
        .select("PULocationID", F.explode(F.sequence(F.lit(0), last)).alias("hour"), F.lit(0).cast("bigint").alias("trips"))
    )
    by_hour = Window.partitionBy("PULocationID").orderBy("hour")
    return (
        counts.unionByName(every_hour)
        .groupBy("PULocationID", "hour")
        .agg(F.sum("trips").alias("trips"))
        .select(
            "PULocationID",
            (start + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("pickup_hour"),
            "trips",
            F.lag("trips", WEEK_HOURS).over(by_hour).alias("trips_week_before"),
        )
    )


def zone_pair_flows_by_hour(kept: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean amount per route and pickup hour, with zone names and the route's total.

    ``zones`` has ``LocationID`` (no value twice) and ``Zone``; a zone it lacks
    has no name.
    """
    flows = (
        kept.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy("PULocationID", "DOLocationID", F.hour("pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("average_amount"))
        .withColumn("route_trips", F.sum("trips").over(Window.partitionBy("PULocationID", "DOLocationID")))
    )
    for end, name in ("PULocationID", "pickup_zone"), ("DOLocationID", "dropoff_zone"):
        named = zones.select(F.col("LocationID").cast("double").alias(end), F.col("Zone").alias(name))
        flows = flows.join(named, end, "left")
    return flows.select(
        "PULocationID", "DOLocationID", "hour", "pickup_zone", "dropoff_zone", "trips", "average_amount", "route_trips"
    )


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """The most trips under way at once per feed and pickup date, and when this was first reached.

    A trip is under way from its pickup until just before its drop-off. Starts
    less ends are summed up within each hour and, apart from that, over the
    hours, so no task sorts a whole feed.
    """
    edges = F.inline(
        F.array(
            F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("start"), F.lit(0).alias("end")),
            F.struct(F.col("dropoff_datetime").alias("at"), F.lit(0).alias("start"), F.lit(1).alias("end")),
        )
    )
    moments = (
        trips.select("cab_type", edges)
        .groupBy("cab_type", F.to_date("at").alias("date"), F.hour("at").alias("hour"), "at")
        .agg(F.sum("start").alias("starts"), F.sum(F.col("start") - F.col("end")).alias("change"))
    )
    hours = moments.groupBy("cab_type", "date", "hour").agg(F.sum("change").alias("total"))
    earlier = Window.partitionBy("cab_type").orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("cab_type", "date", "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("cab_type", "date", "hour").orderBy("at")
    under_way = (
        moments.withColumn("within", F.sum("change").over(so_far))
        .where("starts > 0")
        .join(before, ["cab_type", "date", "hour"])
        .withColumn("under_way", F.col("before") + F.col("within"))
    )
    first_peak = F.min(F.struct((-F.col("under_way")).alias("fewer"), "at"))
    return (
        under_way.groupBy("cab_type", F.col("date").alias("pickup_date"))
        .agg(first_peak.alias("peak"))
        .select("cab_type", "pickup_date", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
    )


def trip_speed_by_hour(kept: DataFrame, longest_miles: float = 500.0) -> DataFrame:
    """Median speed in miles an hour by feed and pickup hour, to within 1%.

    ``kept`` has ``feed``, ``pickup_datetime``, ``dropoff_datetime`` and
    ``trip_distance``. Distances of zero and absurd ones (negative, NaN or above
    ``longest_miles``) are counted and left out of the median.
    """
    miles = F.col("trip_distance")
    absurd = F.coalesce((miles < 0) | F.isnan(miles) | (miles > longest_miles), F.lit(False))
    speed = F.when(~absurd & (miles > 0), miles * 60 / duration_minutes("pickup_datetime", "dropoff_datetime"))
    classes = (
        kept.select("feed", F.hour("pickup_datetime").alias("hour"), (miles == 0).alias("zero"), absurd.alias("absurd"), speed.alias("mph"))
        .groupBy("feed", "hour", F.floor(F.log("mph") / F.log(F.lit(SPEED_CLASS))).alias("class"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if("zero").alias("zero"),
            F.count_if("absurd").alias("absurd"),
            F.count("mph").alias("speeds"),
            F.min("mph").alias("mph"),
        )
    )
    group = Window.partitionBy("feed", "hour")
    up_to = F.sum("speeds").over(group.orderBy("class"))
    return (
        classes.withColumn("upper", 2 * up_to >= F.sum("speeds").over(group))
        .groupBy("feed", "hour")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("zero").alias("zero_distance"),
            F.sum("absurd").alias("absurd_distance"),
            F.min(F.when(F.col("upper"), F.col("mph"))).alias("median_mph"),
        )
    )


def shareable_trips_by_zone(kept: DataFrame, within_s: int = SHARE_WITHIN_S) -> DataFrame:
    """Trips per pickup zone, and the most pairs of them that could have shared a cab.

    Two trips can share one if they agree in both zones and their pickups are at
    most ``within_s`` seconds apart. ``kept`` has ``feed``, both times and both
    zones; rows that agree in all of these are one trip, rows without a zone are
    left out. On a route, pickups that each follow the one before closely enough
    form a chain, and neighbours in a chain can always be paired, so a chain of n
    trips gives n / 2 pairs, rounded down, and no pair joins two chains.
    """
    route = ["PULocationID", "DOLocationID"]
    moments = (
        kept.select("feed", "pickup_datetime", "dropoff_datetime", *route)
        .dropna(subset=route)
        .distinct()
        .groupBy(*route, "pickup_datetime")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    in_order = Window.partitionBy(*route).orderBy("pickup_datetime")
    apart = F.timestamp_diff("MICROSECOND", F.lag("pickup_datetime").over(in_order), F.col("pickup_datetime"))
    chains = (
        moments.withColumn("starts", F.coalesce(apart > within_s * 1_000_000, F.lit(True)).cast("long"))
        .withColumn("chain", F.sum("starts").over(in_order))
        .groupBy(*route, "chain")
        .agg(F.sum("trips").alias("trips"))
    )
    return chains.groupBy("PULocationID").agg(F.sum("trips").alias("trips"), F.sum(F.expr("trips div 2")).alias("shared_pairs"))


def forecast_zone_demand(kept: DataFrame, first_day: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Expected and actual pickups per zone and hour from ``first_day`` to the period's end.

    Only trips before ``first_day`` enter a forecast. It is the zone's own mean in
    that hour of the week, drawn towards the common pattern of all zones at the
    zone's recent level; the fewer weeks there are, the more the pattern counts.
    Zones without an earlier trip are left out.
    """
    start = wall_clock(f"{first_day} 00:00:00")
    hours = zone_demand_by_hour(kept, period).select(
        "PULocationID", "pickup_hour", "trips", (F.weekday("pickup_hour") * 24 + F.hour("pickup_hour")).alias("slot")
    )
    recent = F.col("pickup_hour") >= start - F.make_dt_interval(F.lit(LEVEL_DAYS))
    slots = (
        hours.where(F.col("pickup_hour") < start)
        .groupBy("PULocationID", "slot")
        .agg(
            F.sum("trips").alias("trips"),
            F.count(F.lit(1)).alias("weeks"),
            F.sum(F.when(recent, F.col("trips"))).alias("recent_trips"),
            F.count_if(recent).alias("recent_weeks"),
        )
    )
    # One row per zone and hour of the week is left: small, however many trips there are.
    zone, slot, everywhere = Window.partitionBy("PULocationID"), Window.partitionBy("slot"), Window.partitionBy(F.lit(0))
    level = F.sum("recent_trips").over(zone) / F.sum("recent_weeks").over(zone)
    pattern = (F.sum("trips").over(slot) / F.sum("weeks").over(slot)) / (F.sum("trips").over(everywhere) / F.sum("weeks").over(everywhere))
    expected = slots.withColumn("earlier", F.sum("trips").over(zone)).where("earlier > 0").select(
        "PULocationID", "slot", ((F.col("trips") + PATTERN_WEEKS * level * pattern) / (F.col("weeks") + PATTERN_WEEKS)).alias("forecast")
    )
    return (
        hours.where(F.col("pickup_hour") >= start)
        .join(expected, ["PULocationID", "slot"])
        .select("PULocationID", "pickup_hour", "forecast", "trips")
    )
