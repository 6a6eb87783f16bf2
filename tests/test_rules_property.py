"""Property: the cleaning rules in Spark agree with a direct Python reading of them."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripyard.feeds import GREEN, YELLOW
from tripyard.operators.clean import with_rejection

EDGES = [
    dt.datetime(2022, 12, 31, 23, 59, 59), dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 12, 2, 30),
    dt.datetime(2023, 5, 31, 23, 59, 59), dt.datetime(2023, 6, 1), dt.datetime(2024, 5, 1, 10),
]

row = st.tuples(
    st.sampled_from([None, 1.0, 2.0, 5.0, 6.0, 7.0]),
    st.sampled_from([None, -1.0, 0.0, 1.0, 9.0, float("nan")]),
    st.sampled_from([None, *EDGES]),
    st.sampled_from([None, -60, 0, 1, 600, 3 * 86400]),
)


def expected_rule(feed, vendor, passengers, pickup, minutes):
    dropoff = None if pickup is None or minutes is None else pickup + dt.timedelta(seconds=minutes)
    if vendor is None:
        return "F1"
    if vendor not in feed.vendor_ids:
        return "F2"
    if passengers is None or not (math.isnan(passengers) or passengers > 0):
        return "F3"
    if pickup is None or not (dt.datetime(2023, 1, 1) <= pickup < dt.datetime(2023, 6, 1)):
        return "F4"
    if dropoff is None or not dropoff > pickup:
        return "F5"
    return None


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.sampled_from([YELLOW, GREEN]))
def test_first_failed_rule_matches_python(spark, rows, feed):
    data = []
    for vendor, passengers, pickup, minutes in rows:
        dropoff = None if pickup is None or minutes is None else pickup + dt.timedelta(seconds=minutes)
        data.append((vendor, passengers, 1.0, pickup, dropoff))
    schema = (
        f"VendorID double, passenger_count double, total_amount double, "
        f"{feed.pickup_col} timestamp_ntz, {feed.dropoff_col} timestamp_ntz"
    )
    got = [r["rule"] for r in with_rejection(spark.createDataFrame(data, schema), feed).collect()]
    assert got == [expected_rule(feed, *r) for r in rows]
