"""Data-quality jobs: DuckDB SQL, brute-force checks and laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_same_bag, duck_rows
from tripyard.plans import build, duckdb_sql, quality, reports

CASES = [
    (quality.file_row_reconciliation, duckdb_sql.FILE_ROW_RECONCILIATION),
    (quality.rejected_trips, duckdb_sql.REJECTED_TRIPS),
    (quality.late_trip_rows, duckdb_sql.LATE_TRIP_ROWS),
    (quality.vendor_code_counts, duckdb_sql.VENDOR_CODE_COUNTS),
    (quality.pickup_month_coverage, duckdb_sql.PICKUP_MONTH_COVERAGE),
    (quality.duplicate_trip_rows, duckdb_sql.DUPLICATE_TRIP_ROWS),
    (quality.schema_drift_report, duckdb_sql.SCHEMA_DRIFT_REPORT),
    (quality.raw_column_profile, duckdb_sql.RAW_COLUMN_PROFILE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_duckdb_sql(spark, sf01, job, sql):
    assert_same_bag(job(spark, sf01), sf01, sql)


def test_rejected_plus_kept_equals_raw(spark, sf001):
    rej = quality.rejected_trips(spark, sf001).groupBy("feed").count().collect()
    funnel = {r["feed"]: r for r in reports.cleaning_funnel(spark, sf001).collect()}
    for r in rej:
        assert r["count"] + funnel[r["feed"]]["after_f5"] == funnel[r["feed"]]["input_rows"]


def test_raw_column_profile_brute_force(spark, sf001):
    got = {(r["feed"], r["column_name"]): r for r in quality.raw_column_profile(spark, sf001).collect()}
    raw = build.build_raw_yellow(spark, sf001).toPandas()
    for col in ["VendorID", "passenger_count", "total_amount", "airport_fee", "trip_distance"]:
        s = raw[col]
        r = got[("yellow", col)]
        assert r["row_count"] == len(s)
        assert r["nulls"] == int(s.isna().sum())
        assert r["negatives"] == int((s < 0).sum())
        finite = s.dropna()
        assert math.isclose(r["min_value"], finite.min()) and math.isclose(r["max_value"], finite.max())
    green_cols = {c for f, c in got if f == "green"}
    assert "airport_fee" not in green_cols and "ehail_fee" in green_cols
    assert got[("green", "ehail_fee")]["min_value"] is None


def test_schema_drift_report(spark, sf001):
    rows = {(r["layout"], r["raw_column"]): r for r in quality.schema_drift_report(spark, sf001).collect()}
    fee = rows[("yellow_trips", "airport_fee")]
    assert fee["column_in_file"] == "Airport_fee" and fee["renamed"] and not fee["retyped"]
    vendor = rows[("yellow_trips_legacy", "VendorID")]
    assert vendor["type_in_file"] == "int" and vendor["raw_type"] == "double" and vendor["retyped"]
    note = rows[("yellow_trips", "note")]
    assert note["missing"] and note["column_in_file"] is None and not note["renamed"]
    assert ("green_trips", "airport_fee") not in rows
    assert len([k for k in rows if k[0] == "yellow_trips"]) == 21
    assert len([k for k in rows if k[0] == "green_trips"]) == 21


def test_invariant_checks_all_pass(spark, sf001):
    rows = build.build_invariant_checks(spark, sf001).collect()
    assert len(rows) == 6 and all(r["passed"] for r in rows), rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_allowed_error(spark, data_root, scale):
    sf01 = os.path.join(data_root, scale)
    got = reports.amount_quantiles_by_month(spark, sf01).collect()
    cols, exact = duck_rows(sf01, duckdb_sql.AMOUNT_QUANTILES_EXACT)
    exact = {(r[0], r[1]): r for r in exact}
    _, values = duck_rows(sf01, duckdb_sql.UNIFY_TRIPS)
    df = pd.DataFrame(values, columns=["VendorID", "passenger_count", "total_amount", "p", "d", "cab_type", "month", "h"])
    for r in got:
        v = df[(df.cab_type == r["cab_type"]) & (df.month == r["month"])].total_amount.dropna()
        n = len(v)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, est, ex in [(0.5, r["p50"], exact[(r["cab_type"], r["month"])][2]),
                           (0.9, r["p90"], exact[(r["cab_type"], r["month"])][3]),
                           (0.99, r["p99"], exact[(r["cab_type"], r["month"])][4])]:
            rank = int((v <= est).sum())
            assert abs(rank - q * n) <= 0.01 * n or abs(est - ex) <= 0.05 * abs(ex)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_routes_within_five_percent(spark, data_root, scale):
    sf01 = os.path.join(data_root, scale)
    got = {(r["feed"], r["month"]): r["distinct_routes"] for r in reports.approx_distinct_routes_by_month(spark, sf01).collect()}
    _, exact = duck_rows(sf01, duckdb_sql.APPROX_DISTINCT_ROUTES_EXACT)
    assert len(got) == len(exact)
    for feed, month, n in exact:
        assert abs(got[(feed, month)] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_within_allowed_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = reports.duration_quantiles_by_hour(spark, folder).collect()
    assert [r["hour"] for r in rows] == sorted(r["hour"] for r in rows)
    _, durations = duck_rows(folder, duckdb_sql.TRIP_DURATIONS)
    df = pd.DataFrame(durations, columns=["hour", "minutes"])
    assert sorted(df.hour.unique()) == [r["hour"] for r in rows]
    for r in rows:
        v = np.sort(df[df.hour == r["hour"]].minutes.to_numpy())
        n = len(v)
        assert r["p50"] <= r["p90"]
        for q, est in [(0.5, r["p50"]), (0.9, r["p90"])]:
            exact = v[max(0, math.ceil(q * n) - 1)]
            rank = int((v <= est).sum())
            assert abs(rank - q * n) <= 0.01 * n or abs(est - exact) <= 0.05 * abs(exact)
