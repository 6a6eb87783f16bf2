"""Property: request expansion agrees with a direct Python reading of the rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripyard.operators.landing import requested_files

MONTHS = ["2022-11", "2022-12", "2023-1", "2023-01", "2023-02", "2023-9", "2023-12", "2024-01",
          "2023-13", "2023-00", " 2023-01", "2023/01", "2023-001", "23-01", "", None]
FEEDS = ["yellow", " Yellow", "GREEN", "green", "fhv", "fhvhv", "", "taxi", None]


def expand(start, end, feeds, base):
    ok = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2]|[1-9])")
    if start is None or end is None or not ok.fullmatch(start) or not ok.fullmatch(end):
        return []
    (y0, m0), (y1, m1) = (map(int, start.split("-")), map(int, end.split("-")))
    months = []
    while (y0, m0) <= (y1, m1):
        months.append(f"{y0:04d}-{m0:02d}")
        y0, m0 = (y0 + 1, 1) if m0 == 12 else (y0, m0 + 1)
    known = []
    for f in feeds:
        f = None if f is None else f.strip().lower()
        if f in ("fhvhv", "yellow", "green", "fhv") and f not in known:
            known.append(f)
    sep = "" if base.endswith("/") else "/"
    return sorted(
        (f, p, f"{base}{sep}{f}_tripdata_{p}.parquet", f"{f}/{f}_tripdata_{p}.parquet") for f in known for p in months
    )


request = st.tuples(
    st.sampled_from(MONTHS), st.sampled_from(MONTHS), st.lists(st.sampled_from(FEEDS), max_size=5),
    st.sampled_from(["https://h/d", "https://h/d/"]),
)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=20))
def test_expansion_matches_direct_reading(spark, requests):
    rows = [(i, dt.datetime(2023, 6, 1), feeds, s, e, b) for i, (s, e, feeds, b) in enumerate(requests)]
    df = spark.createDataFrame(
        rows, "run_id bigint, requested_at timestamp_ntz, feeds array<string>, start_month string, end_month string, base_url string"
    )
    got = {}
    for r in requested_files(df).collect():
        got.setdefault(r["run_id"], []).append((r["feed"], r["period"], r["url"], r["landing_key"]))
    for i, (s, e, feeds, b) in enumerate(requests):
        assert sorted(got.get(i, [])) == expand(s, e, feeds, b)
