"""Report jobs against DuckDB SQL."""

import pytest

from tests.helpers import assert_same_bag
from tripyard.plans import duckdb_sql, reports

CASES = [
    (reports.monthly_average_amount, duckdb_sql.MONTHLY_AVERAGE_AMOUNT, True),
    (reports.hourly_average_passengers, duckdb_sql.HOURLY_AVERAGE_PASSENGERS, True),
    (reports.cleaning_funnel, duckdb_sql.CLEANING_FUNNEL, False),
    (reports.monthly_average_amount_by_feed, duckdb_sql.MONTHLY_AVERAGE_AMOUNT_BY_FEED, False),
    (reports.hourly_average_passengers_by_feed, duckdb_sql.HOURLY_AVERAGE_PASSENGERS_BY_FEED, False),
    (reports.monthly_trip_counts, duckdb_sql.MONTHLY_TRIP_COUNTS, False),
    (reports.daily_trip_counts, duckdb_sql.DAILY_TRIP_COUNTS, False),
    (reports.vendor_share_by_month, duckdb_sql.VENDOR_SHARE_BY_MONTH, False),
    (reports.trip_duration_by_month, duckdb_sql.TRIP_DURATION_BY_MONTH, False),
    (reports.amount_anomalies_by_month, duckdb_sql.AMOUNT_ANOMALIES_BY_MONTH, False),
    (reports.top_pickup_zones_by_month, duckdb_sql.TOP_PICKUP_ZONES_BY_MONTH, False),
    (reports.fare_component_mismatches, duckdb_sql.FARE_COMPONENT_MISMATCHES, False),
    (reports.payment_mix_by_month, duckdb_sql.PAYMENT_MIX_BY_MONTH, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb_sql(spark, sf01, job, sql, ordered):
    assert_same_bag(job(spark, sf01), sf01, sql, ordered=ordered)
