"""Hand-written boundary rows for the cleaning rules, the reports and the name functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.feeds import GREEN, YELLOW
from tripyard.functions.naming import landing_key, response_file_name
from tripyard.operators import reports
from tripyard.operators.clean import clean, funnel, with_rejection
from tripyard.operators.unify import unify

# feed, VendorID, passenger_count, total_amount, pickup, dropoff, first failing rule or None
ROWS = [
    ("yellow", 1, 1, 10.0, "2023-01-01 00:00:00", "2023-01-01 00:10:00", None),
    ("yellow", 7, 2, 20.25, "2023-01-15 00:30:00", "2023-01-15 00:40:00", None),
    ("yellow", 1, 3, None, "2023-03-12 02:30:00", "2023-03-12 03:10:00", None),
    ("yellow", 2, 1, -5.0, "2023-05-31 23:59:59", "2023-06-01 00:20:00", None),
    ("yellow", 6, 2, None, "2023-05-10 23:00:00", "2023-05-10 23:10:00", None),
    ("green", 2, 2, 100.0, "2023-05-10 23:15:00", "2023-05-10 23:25:00", None),
    ("green", 6, 9, 8.0, "2023-05-02 08:00:00", "2023-05-05 08:00:00", None),
    ("yellow", None, 1, 9.0, "2023-02-01 10:00:00", "2023-02-01 10:10:00", "F1"),
    ("yellow", 5, 1, 9.0, "2023-02-01 10:00:00", "2023-02-01 10:10:00", "F2"),
    ("green", 7, 1, 9.0, "2023-02-01 10:00:00", "2023-02-01 10:10:00", "F2"),
    ("yellow", 1, 0, 9.0, "2023-02-01 10:00:00", "2023-02-01 10:10:00", "F3"),
    ("yellow", 1, None, 9.0, "2023-02-01 10:00:00", "2023-02-01 10:10:00", "F3"),
    ("yellow", 1, 1, 9.0, "2022-12-31 23:59:59", "2023-01-01 00:10:00", "F4"),
    ("yellow", 1, 1, 9.0, "2023-06-01 00:00:00", "2023-06-01 00:10:00", "F4"),
    ("yellow", 1, 1, 9.0, "2024-05-01 10:00:00", "2024-05-01 10:10:00", "F4"),
    ("green", 1, 1, 9.0, None, "2023-02-01 10:10:00", "F4"),
    ("yellow", 1, 1, 9.0, "2023-02-01 10:00:00", "2023-02-01 10:00:00", "F5"),
    ("green", 1, 1, 9.0, "2023-02-01 10:00:00", "2023-02-01 09:59:00", "F5"),
    ("green", 1, 1, 9.0, "2023-02-01 10:00:00", None, "F5"),
]


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def raw_frame(spark, feed, copies=1):
    schema = (
        f"VendorID double, passenger_count double, total_amount double, "
        f"{feed.pickup_col} timestamp_ntz, {feed.dropoff_col} timestamp_ntz, source_file string"
    )
    rows = [
        (None if v is None else float(v), None if p is None else float(p), a, _ts(pu), _ts(do), "f")
        for f, v, p, a, pu, do, _ in ROWS
        if f == feed.name
    ] * copies
    return spark.createDataFrame(rows, schema)


def trips(spark, copies=1):
    return unify([(f, clean(raw_frame(spark, f, copies), f)) for f in (YELLOW, GREEN)])


def test_first_failing_rule(spark):
    for feed in (YELLOW, GREEN):
        got = [r["rule"] for r in with_rejection(raw_frame(spark, feed), feed).collect()]
        want = [rule for f, *_, rule in ROWS if f == feed.name]
        assert got == want


def test_funnel_is_cumulative(spark):
    row = funnel(raw_frame(spark, YELLOW), YELLOW).first()
    assert (row["input_rows"], row["after_f1"], row["after_f2"], row["after_f3"], row["after_f4"], row["after_f5"]) == (
        13, 12, 11, 9, 6, 5
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_reports_on_boundary_rows(spark, copies):
    t = trips(spark, copies)
    # January is the exact tie 15.125, which rounds away from zero.
    assert [tuple(r) for r in reports.monthly_average_amount(t).collect()] == [(1, 15.13), (3, None), (5, -5.0)]
    assert [tuple(r) for r in reports.hourly_average_passengers(t).collect()] == [(8, 9.0), (23, 1.67)]
    assert [tuple(r) for r in reports.passengers_by_month_hour(t).collect()] == [
        (1, 0, 1.5), (3, 2, 3.0), (5, 8, 9.0), (5, 23, 1.67)
    ]
    assert t.count() == 7 * copies


@pytest.mark.parametrize(
    "url,header,name,key",
    [
        ("https://h/p/a.parquet", None, "a.parquet", "a.parquet/a.parquet"),
        ("https://h/p/a.parquet", 'attachment; filename="b_x.parquet"', "b_x.parquet", "b/b_x.parquet"),
        ("https://h/p/a.parquet", "attachment; filename=c.parquet", "c.parquet", "c.parquet/c.parquet"),
        ("https://h/p/a.parquet", "inline", "a.parquet", "a.parquet/a.parquet"),
        ("https://h/p/", None, "downloaded_file", "downloaded/downloaded_file"),
        ("https://h/p/y_1.parquet?X-Sig=ab", None, "y_1.parquet?X-Sig=ab", "y/y_1.parquet?X-Sig=ab"),
        ("https://h/p/a.parquet", "attachment; filename=\"\"", "", "/"),
        ("https://h/p/a.parquet", "a; filename='d.parquet'; filename=e", "d.parquet'; ", "d.parquet'; /d.parquet'; "),
        ("https://h/fhvhv_tripdata_2023-01.parquet", None, "fhvhv_tripdata_2023-01.parquet",
         "fhvhv/fhvhv_tripdata_2023-01.parquet"),
    ],
)
def test_response_file_names(spark, url, header, name, key):
    df = spark.createDataFrame([(url, header)], "url string, cd string")
    row = df.select(response_file_name("url", "cd").alias("n")).select("n", landing_key("n").alias("k")).first()
    assert (row["n"], row["k"]) == (name, key)


def test_nan_passengers_pass_and_poison_the_mean(spark):
    schema = "VendorID double, passenger_count double, total_amount double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    t0 = dt.datetime(2023, 5, 1, 8)
    df = spark.createDataFrame(
        [(1.0, float("nan"), 1.0, t0, t0 + dt.timedelta(minutes=1)), (1.0, 2.0, 1.0, t0, t0 + dt.timedelta(minutes=1))],
        schema,
    )
    kept = clean(df, YELLOW)
    assert kept.count() == 2
    row = reports.hourly_average_passengers(unify([(YELLOW, kept)])).first()
    assert row["hour"] == 8 and row["average_count"] != row["average_count"]
    assert kept.where(F.isnan("passenger_count")).count() == 1
