"""The two reports as Spark SQL over the catalog tables the build writes.

For dashboards and SQL clients: after ``build_all`` the tables
``trusted.taxi_data_unified`` and ``trusted.passenger_by_hour`` exist in the
catalog, and these statements give the same rows as the DataFrame reports.
The filters name the partition columns, so only the needed folders are read.
"""

# Mean total amount per cleaned yellow trip by pickup month, 2 decimals.
MONTHLY_AVERAGE_AMOUNT = """
SELECT month, round(avg(total_amount), 2) AS average_amount
FROM trusted.taxi_data_unified
WHERE cab_type = 'yellow'
GROUP BY month
ORDER BY month
"""

# Mean passenger count per trip by pickup hour in May 2023, both feeds.
HOURLY_AVERAGE_PASSENGERS_MAY_2023 = """
SELECT trip_hour AS hour, round(avg(passenger_count), 2) AS average_count
FROM trusted.taxi_data_unified
WHERE month = 5
  AND pickup_datetime >= TIMESTAMP_NTZ '2023-05-01 00:00:00'
  AND pickup_datetime < TIMESTAMP_NTZ '2023-06-01 00:00:00'
GROUP BY trip_hour
ORDER BY hour
"""

# The stored month-by-hour mart.
PASSENGER_BY_HOUR = """
SELECT month, hour, average_count FROM trusted.passenger_by_hour ORDER BY month, hour
"""
