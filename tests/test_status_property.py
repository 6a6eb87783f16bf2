"""Property: per-file status from the copy log agrees with a direct reading of the rule."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripyard.operators.landing import file_status

T0 = dt.datetime(2023, 6, 1, 12)
# Made-up copy-log attempts: a few files, clashing start times, copies of attempts.
attempt = st.tuples(
    st.integers(1, 30),
    st.sampled_from(["https://h/d/yellow_tripdata_2023-01.parquet", "https://h/d/green_tripdata_2023-02.parquet?X-Sig=1",
                     "https://h/d/green_tripdata_2023-02.parquet"]),
    st.sampled_from([200, 404, None]),
    st.sampled_from([None, 0, 10]),
    st.integers(0, 3),
    st.booleans(),
)


def expected(rows):
    by_id = {}
    for a in rows:
        by_id.setdefault(a[0], a)
    files = {}
    for attempt_id, url, status, size, minute, finished in by_id.values():
        files.setdefault(url.split("?")[0], []).append((minute, attempt_id, status, size, finished))
    out = {}
    for url, attempts in files.items():
        minute, attempt_id, status, size, finished = max(attempts, key=lambda a: (a[0], a[1]))
        state = "unfinished" if not finished else "landed" if status == 200 and (size or 0) > 0 else "failed"
        out[url] = (len(attempts), attempt_id, status, size, state)
    return out


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(attempt, min_size=1, max_size=40))
def test_last_attempt_decides(spark, rows):
    # An attempt id always names the same attempt: later rows with the id repeat the first.
    first = {}
    log = [first.setdefault(r[0], r) for r in rows]
    data = [
        (a, 1, url, None, status, size, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 1) if fin else None, None)
        for a, url, status, size, m, fin in log
    ]
    df = spark.createDataFrame(
        data,
        "attempt_id bigint, run_id bigint, url string, content_disposition string, http_status int, "
        "bytes_written bigint, started_at timestamp_ntz, finished_at timestamp_ntz, error string",
    )
    got = {
        r["file_url"]: (r["attempts"], r["last_attempt_id"], r["http_status"], r["bytes_written"], r["state"])
        for r in file_status(df).collect()
    }
    assert got == expected(log)
