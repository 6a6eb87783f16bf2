"""The physical plans: filters reach the scan, columns are pruned, one scan per layout."""

import contextlib
import io
import re

from tripyard.operators import reports as report_ops
from tripyard.plans import build, reports
from tripyard.sources.tables import TableStore


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_report_pushes_filters_and_prunes_columns(spark, sf001):
    text = plan_text(reports.monthly_average_amount(spark, sf001))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, re.MULTILINE)
    assert len(scans) == 2  # the two yellow layouts; green is pruned away
    assert "PushedFilters: [IsNotNull(passenger_count)" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)" in text
    assert "fare_amount" not in text and "note" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_every_report_runs_without_python_over_trips(spark, sf001):
    for job in (reports.cleaning_funnel, reports.top_pickup_zones_by_month, reports.amount_quantiles_by_month):
        text = plan_text(job(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_fact_table_prunes_partitions(spark, sf001):
    store = TableStore.fresh(spark)
    for feed in build.YELLOW, build.GREEN:
        build.build_raw(spark, store, feed, sf001, f"{feed.name}_trips*.parquet")
        build.build_trusted(store, feed)
    build.build_unified(store)
    df = report_ops.monthly_average_amount(build.read_unified(store))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(cab_type" in text and "(cab_type" in text
    assert any("/cab_type=yellow/month=1/" in path for path in build.read_unified(store).inputFiles())
