"""Feed configuration: what differs between the yellow and green feeds.

A feed is data, not code. Everything that is specific to one feed (its
timestamp column names, its valid vendor codes, the layout the publisher uses
today) lives here, so every operator takes a ``Feed`` and works for both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The numeric columns that the raw tables hold as double, spelled as the raw
# tables spell them. Files may carry them as int, bigint or double and in any
# letter case.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# Feeds the publisher serves; landing requests may name any of them.
LANDING_FEEDS: tuple[str, ...] = ("fhvhv", "yellow", "green", "fhv")


@dataclass(frozen=True)
class Feed:
    """One trip feed.

    ``layout`` is the publisher's current column order. It orders the columns
    of tables that are built batch by batch, where no single first file
    decides the order; columns outside it follow in order of appearance.
    """

    name: str
    pickup_col: str
    dropoff_col: str
    vendor_ids: tuple[int, ...]
    layout: tuple[str, ...]
    numeric_columns: tuple[str, ...] = field(default=NUMERIC_COLUMNS)
    # Zone whose wall clock the trips are recorded in; files that store
    # instants (zone-adjusted timestamps) are converted to it.
    wall_clock_zone: str = "America/New_York"

    @property
    def core_columns(self) -> tuple[str, ...]:
        """The five columns the trusted table keeps, in trusted-table order."""
        return ("VendorID", "passenger_count", "total_amount", self.pickup_col, self.dropoff_col)


# Yellow feed: vendor codes 1, 2, 6 and 7 are valid.
YELLOW = Feed(
    name="yellow",
    pickup_col="tpep_pickup_datetime",
    dropoff_col="tpep_dropoff_datetime",
    vendor_ids=(1, 2, 6, 7),
    layout=(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
        "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    ),
)

# Green feed: vendor codes 1, 2 and 6 are valid (7 is not).
GREEN = Feed(
    name="green",
    pickup_col="lpep_pickup_datetime",
    dropoff_col="lpep_dropoff_datetime",
    vendor_ids=(1, 2, 6),
    layout=(
        "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
        "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
        "improvement_surcharge", "total_amount", "payment_type", "trip_type",
        "congestion_surcharge",
    ),
)

FEEDS: dict[str, Feed] = {"yellow": YELLOW, "green": GREEN}


@dataclass(frozen=True)
class Period:
    """A half-open wall-clock range ``[start, end)`` of pickup times.

    Bounds are ``timestamp_ntz`` text, so the session time zone never moves them.
    """

    start: str = "2023-01-01 00:00:00"
    end: str = "2023-06-01 00:00:00"


# The cleaned period: January to May 2023.
DEFAULT_PERIOD = Period()
