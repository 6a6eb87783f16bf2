"""Demand reports against DuckDB SQL and hand-made trips."""

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache

import pytest

from tests.helpers import assert_same_bag, duck_rows
from tripyard.operators import demand
from tripyard.plans import duckdb_sql, reports

CASES = [
    (reports.zone_demand_by_hour, duckdb_sql.ZONE_DEMAND_BY_HOUR),
    (reports.zone_pair_flows_by_hour, duckdb_sql.ZONE_PAIR_FLOWS_BY_HOUR),
    (reports.peak_trips_in_progress, duckdb_sql.PEAK_TRIPS_IN_PROGRESS),
    (reports.shareable_trips_by_zone, duckdb_sql.SHAREABLE_TRIPS_BY_ZONE),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("these tables are not there")
    assert_same_bag(job(spark, folder), folder, sql)


def test_median_speed_is_close_and_counts_are_exact(spark, sf01):
    _, exact = duck_rows(sf01, duckdb_sql.TRIP_SPEED_BY_HOUR_EXACT)
    want = {row[:2]: row[2:] for row in exact}
    found = {tuple(row[:2]): tuple(row[2:]) for row in reports.trip_speed_by_hour(spark, sf01).collect()}
    assert found.keys() == want.keys()
    for group, (*counts, median) in want.items():
        assert list(found[group][:3]) == counts
        assert found[group][3] == pytest.approx(median, rel=0.0101)


def test_speed_of_odd_distances(spark):
    start, end = datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 3, 30)
    rows = [("green", start, end, d) for d in (None, 0.0, -1.0, float("nan"), 501.0)]
    kept = spark.createDataFrame(rows, "feed string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double")
    assert [tuple(r) for r in demand.trip_speed_by_hour(kept).collect()] == [("green", 1, 5, 1, 3, None)]


def test_trips_that_touch_or_last_for_days(spark):
    def at(day, hour, minute=0):
        return datetime(2023, 1, day, hour, minute)

    # One trip lasts two days; another ends the moment the next one starts.
    rows = [(at(1, 5), at(3, 5)), (at(1, 6), at(1, 7)), (at(1, 7), at(1, 8)), (at(2, 9), at(2, 10)), (at(2, 9), at(2, 10)), (at(4, 0), at(4, 1))]
    trips = spark.createDataFrame([("yellow", *r) for r in rows], "cab_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = demand.peak_trips_in_progress(trips).orderBy("pickup_date").collect()
    assert [(r.pickup_date.day, r.peak_trips, r.peak_at) for r in found] == [(1, 2, at(1, 6)), (2, 3, at(2, 9)), (4, 1, at(4, 0))]


def test_shared_pairs_are_the_most_that_can_be_formed(spark):
    own, start = random.Random(2), datetime(2023, 1, 1)
    rows = [
        (own.choice(["yellow", "green"]), start + timedelta(seconds=60 * own.randint(0, 60)), start + timedelta(days=1), float(own.randint(1, 3)), float(own.randint(1, 3)))
        for _ in range(70)
    ]
    rows += rows[:9] + [("green", start, start, None, 1.0), ("green", start, start, 1.0, None)]
    schema = "feed string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID double, DOLocationID double"
    routes = defaultdict(list)
    for _, at, _, pickup, dropoff in {r for r in rows if None not in r}:
        routes[pickup, dropoff].append(at)

    @cache
    def most(trips):
        """Tries every partner of the first trip."""
        if len(trips) < 2:
            return 0
        first, rest = trips[0], trips[1:]
        near = [i for i, at in enumerate(rest) if abs(at - first) <= timedelta(minutes=5)]
        return max([most(rest), *(1 + most(rest[:i] + rest[i + 1 :]) for i in near)])

    want = defaultdict(lambda: (0, 0))
    for (pickup, _), times in routes.items():
        want[pickup] = (want[pickup][0] + len(times), want[pickup][1] + most(tuple(sorted(times))))
    found = demand.shareable_trips_by_zone(spark.createDataFrame(rows, schema)).collect()
    assert {r.PULocationID: (r.trips, r.shared_pairs) for r in found} == want


def test_forecast_beats_last_week(spark, sf01):
    found = {(r.PULocationID, r.pickup_hour): (r.forecast, r.trips) for r in reports.forecast_zone_demand(spark, sf01).collect()}
    _, hours = duck_rows(sf01, duckdb_sql.ZONE_DEMAND_BY_HOUR)
    may, actual = datetime(2023, 5, 1), {row[:2]: row[2] for row in hours}
    zones = {zone for (zone, at), trips in actual.items() if at < may and trips}
    assert found.keys() == {key for key in actual if key[1] >= may and key[0] in zones}
    assert all(trips == actual[key] and 0 <= forecast < math.inf for key, (forecast, trips) in found.items())
    ours = naive = 0
    for (zone, at), (forecast, trips) in found.items():
        ours += (forecast - trips) ** 2
        naive += (actual[zone, at - timedelta(days=7 * ((at - may).days // 7 + 1))] - trips) ** 2
    assert math.sqrt(ours / naive) < 0.8
    assert sum(f for f, _ in found.values()) == pytest.approx(sum(t for _, t in found.values()), rel=0.2)


def test_forecast_uses_earlier_trips_only(spark):
    earlier = [(datetime(2023, 4, day, 8), 1.0) for day in range(1, 30)]
    later = [(datetime(2023, 5, 3, 8), zone) for zone in (1.0, 1.0, 2.0)]
    schema = "pickup_datetime timestamp_ntz, PULocationID double"
    found = [
        {(r.PULocationID, r.pickup_hour): r.forecast for r in demand.forecast_zone_demand(spark.createDataFrame(rows, schema), "2023-05-01").collect()}
        for rows in (earlier, earlier + later)
    ]
    assert len(found[0]) == 31 * 24 and found[0].keys() == found[1].keys()
    assert all(found[1][key] == pytest.approx(value) for key, value in found[0].items())
