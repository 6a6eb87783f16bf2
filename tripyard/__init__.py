"""tripyard: a Spark-native batch and streaming engine for monthly taxi-trip feeds.

It lands monthly Parquet files, reconciles their drifting layouts into raw tables
without losing rows, cleans each feed with its rules, stacks the feeds into one
fact table and reports means per month and hour. Every step is a DataFrame
function; table writes and streams sit in ``plans`` and ``streaming``.
"""

from tripyard.feeds import FEEDS, GREEN, YELLOW, Feed, Period, DEFAULT_PERIOD

__all__ = ["FEEDS", "GREEN", "YELLOW", "Feed", "Period", "DEFAULT_PERIOD"]
