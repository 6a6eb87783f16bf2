"""Spark SQL over the built catalog tables gives the DataFrame reports' rows."""

from tripyard.plans import build, catalog_sql, reports
from tripyard.sources.tables import TableStore


def test_sql_over_catalog_tables(spark, sf001):
    store = TableStore.fresh(spark)
    build.build_all(spark, store, sf001)
    by_sql = spark.sql(catalog_sql.MONTHLY_AVERAGE_AMOUNT).collect()
    assert by_sql == reports.monthly_average_amount(spark, sf001).collect()
    hourly = spark.sql(catalog_sql.HOURLY_AVERAGE_PASSENGERS_MAY_2023).collect()
    assert hourly == reports.hourly_average_passengers(spark, sf001).collect()
    mart = spark.sql(catalog_sql.PASSENGER_BY_HOUR)
    may = [(r["hour"], r["average_count"]) for r in mart.collect() if r["month"] == 5]
    assert may == [tuple(r) for r in hourly]
    plan = spark.sql(catalog_sql.MONTHLY_AVERAGE_AMOUNT)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "cab_type" in plan
