"""File names of the landed trip files and the landing logs in a landing folder.

A landing folder may hold several feeds side by side; each feed's files are
picked by a file-name pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# File-name patterns of each feed's landed trip files: they match the publisher's
# monthly files (yellow_tripdata_2023-01.parquet) and files that gather several
# months (yellow_trips.parquet, yellow_trips_legacy.parquet) alike.
# Files beside them that only begin alike (green_trips_renamed.parquet) are not the feed's.
FEED_FILE_GLOBS = {
    "yellow": "yellow_trip{data*,s,s_legacy}.parquet",
    "green": "green_trip{data*,s,s_legacy}.parquet",
}

# The landing logs: requests typed by users, the copy log and the storage listing.
LANDING_REQUESTS = "landing_requests.parquet"
TRANSFER_ATTEMPTS = "transfer_attempts.parquet"
LANDED_OBJECTS = "landed_objects.parquet"
# The publisher's names of the taxi zones.
ZONE_LOOKUP = "zone_lookup.parquet"


def feed_glob(feed: str) -> str:
    return FEED_FILE_GLOBS[feed]


def read_log(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{file_name}")


def landing_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, LANDING_REQUESTS)


def transfer_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, TRANSFER_ATTEMPTS)


def landed_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, LANDED_OBJECTS)


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, ZONE_LOOKUP)
