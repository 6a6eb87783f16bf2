"""Landing: the copy log and storage listing against DuckDB SQL, and the copy job."""

import datetime as dt
import filecmp
import os

import pytest

from tests.helpers import assert_same_bag
from tripyard.operators import landing as ops
from tripyard.plans import duckdb_sql, landing
from tripyard.sources.landed import landing_requests
from tripyard.sources.tables import TableStore

CASES = [
    (landing.landing_status, duckdb_sql.LANDING_STATUS),
    (landing.transfer_retry_summary, duckdb_sql.TRANSFER_RETRY_SUMMARY),
    (landing.landed_file_names, duckdb_sql.LANDED_FILE_NAMES),
    (landing.list_landed_files, duckdb_sql.LIST_LANDED_FILES),
    (landing.orphan_objects, duckdb_sql.ORPHAN_OBJECTS),
    (landing.missing_landed_files, duckdb_sql.MISSING_LANDED_FILES),
    (landing.resume_landing, duckdb_sql.RESUME_LANDING),
    (landing.landing_run_summary, duckdb_sql.LANDING_RUN_SUMMARY),
    (lambda s, d: ops.requested_files(landing_requests(s, d)), duckdb_sql.REQUESTED_FILES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "__name__", "requested") for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_matches_duckdb_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_same_bag(job(spark, folder), folder, sql)


REQ_SCHEMA = "run_id bigint, requested_at timestamp_ntz, feeds array<string>, start_month string, end_month string, base_url string"


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQ_SCHEMA)


def test_month_expansion_rules(spark):
    t = dt.datetime(2023, 6, 1)
    rows = [
        (1, t, ["yellow"], "2022-11", "2023-2", "http://h/x"),
        (2, t, ["yellow"], "2023-03", "2023-03", "http://h/x/"),
        (3, t, ["yellow"], "2023-05", "2023-01", "http://h/x/"),
        (4, t, ["yellow"], "2023-13", "2024-01", "http://h/x/"),
        (5, t, [" Yellow", "GREEN", "yellow", "", "taxi"], "2023-01", "2023-01", "http://h/x/"),
        (6, t, ["yellow"], " 2023-01", "2023-01", "http://h/x/"),
        (7, t, ["yellow"], "2023-01", None, "http://h/x/"),
    ]
    got = ops.requested_files(_requests(spark, rows)).collect()
    by_run = {}
    for r in got:
        by_run.setdefault(r["run_id"], []).append(r)
    assert [r["period"] for r in by_run[1]] == ["2022-11", "2022-12", "2023-01", "2023-02"]
    assert by_run[1][0]["url"] == "http://h/x/yellow_tripdata_2022-11.parquet"
    assert len(by_run[2]) == 1 and by_run[2][0]["landing_key"] == "yellow/yellow_tripdata_2023-03.parquet"
    assert 3 not in by_run and 4 not in by_run and 6 not in by_run and 7 not in by_run
    assert sorted(r["feed"] for r in by_run[5]) == ["green", "yellow"]
    validity = {r["run_id"]: r for r in ops.request_validity(_requests(spark, rows)).collect()}
    assert validity[3]["valid"] and not validity[4]["valid"] and not validity[7]["valid"]
    assert "2023-13" in validity[4]["reason"]


def test_copy_job_lands_whole_files_and_reports_failures(spark, scratch):
    src = os.path.join(scratch, "publisher")
    os.makedirs(src)
    for feed in ("yellow", "green"):
        for m in range(1, 6):
            with open(os.path.join(src, f"{feed}_tripdata_2023-{m:02d}.parquet"), "wb") as f:
                f.write(os.urandom(1000 + m))
    requests = _requests(
        spark, [(1, dt.datetime(2023, 6, 1), ["fhvhv", "yellow", "green", "fhv"], "2023-01", "2023-05", f"file://{src}")]
    )
    root = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    for _ in range(2):
        rows = landing.land(spark, requests, root, store, timeout_s=5).collect()
        assert len(rows) == 20
        landed = [r for r in rows if r["status"] == "landed"]
        failed = [r for r in rows if r["status"] == "failed"]
        assert len(landed) == 10 and len(failed) == 10
        assert all(r["feed"] in ("fhv", "fhvhv") and r["error"] and r["n_bytes"] is None for r in failed)
        for r in landed:
            dest = os.path.join(root, "runs", "0000000000001", r["landing_key"])
            assert filecmp.cmp(dest, os.path.join(src, os.path.basename(dest)), shallow=False)
            assert r["n_bytes"] == os.path.getsize(dest) and r["error"] is None
    leftovers = [f for _, _, fs in os.walk(os.path.join(root, "runs")) for f in fs if ".part-" in f]
    assert leftovers == []
    assert not os.path.exists(os.path.join(root, "runs", "0000000000001", "fhv"))


def test_empty_body_is_a_failed_copy(spark, scratch):
    src = os.path.join(scratch, "publisher")
    os.makedirs(src)
    open(os.path.join(src, "yellow_tripdata_2023-01.parquet"), "wb").close()
    requests = _requests(spark, [(9, dt.datetime(2023, 6, 1), ["yellow"], "2023-01", "2023-01", f"file://{src}/")])
    root = os.path.join(scratch, "landing")
    rows = landing.land(spark, requests, root, TableStore(spark, os.path.join(scratch, "t")), timeout_s=5).collect()
    assert rows[0]["status"] == "failed" and rows[0]["error"] == "empty body"
    assert not os.path.exists(os.path.join(root, "runs", "0000000000009", "yellow", "yellow_tripdata_2023-01.parquet"))


def test_resume_copies_only_what_is_missing(spark, scratch):
    src = os.path.join(scratch, "publisher")
    os.makedirs(src)
    for m in (1, 2):
        with open(os.path.join(src, f"yellow_tripdata_2023-{m:02d}.parquet"), "wb") as f:
            f.write(os.urandom(500))
    requests = _requests(spark, [(3, dt.datetime(2023, 6, 1), ["yellow", "green"], "2023-01", "2023-02", f"file://{src}")])
    root, log = os.path.join(scratch, "landing"), os.path.join(scratch, "log")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    first = landing.land(spark, requests, root, store, timeout_s=5, log_path=log).collect()
    assert sorted(r["status"] for r in first) == ["failed", "failed", "landed", "landed"]
    yellow_copy = os.path.join(root, "runs", "0000000000003", "yellow", "yellow_tripdata_2023-01.parquet")
    before = os.stat(yellow_copy).st_mtime_ns
    # The green files are published late.
    for m in (1, 2):
        with open(os.path.join(src, f"green_tripdata_2023-{m:02d}.parquet"), "wb") as f:
            f.write(os.urandom(700))
    again = landing.resume(spark, requests, landing.read_copy_log(spark, log), root, store, 5, log).collect()
    assert sorted((r["feed"], r["status"]) for r in again) == [("green", "landed"), ("green", "landed")]
    assert os.stat(yellow_copy).st_mtime_ns == before
    status = store.read("landing.file_status").collect()
    assert sorted((r["feed"], r["status"]) for r in status) == [("green", "landed")] * 2 + [("yellow", "landed")] * 2
    requested = ops.requested_files(requests)
    left = ops.resume_list(requested, ops.file_status(landing.read_copy_log(spark, log)))
    assert left.count() == 0
    log_rows = landing.read_copy_log(spark, log).collect()
    assert len(log_rows) == 6 and all(r["finished_at"] >= r["started_at"] for r in log_rows)
    assert {r["http_status"] for r in log_rows if r["error"] is None} == {200}


def test_month_range_and_manifest(spark):
    def periods(a, b):
        return [r["period"] for r in ops.month_range(spark, a, b).collect()]

    assert periods("2022-11", "2023-2") == ["2022-11", "2022-12", "2023-01", "2023-02"]
    assert periods("2023-03", "2023-03") == ["2023-03"]
    assert periods("2023-05", "2023-01") == []
    with pytest.raises(ValueError):
        ops.month_range(spark, "2023-13", "2024-01")
    manifest = ops.build_manifest(spark, ["fhvhv", "yellow", "green", "fhv"], "2023-01", "2023-05", "https://h/d/")
    rows = manifest.collect()
    assert len(rows) == 20 and len({r["url"] for r in rows}) == 20
    assert {"fhvhv/fhvhv_tripdata_2023-01.parquet", "yellow/yellow_tripdata_2023-05.parquet"} <= {r["landing_key"] for r in rows}


def test_month_with_line_break_is_malformed(spark):
    t = dt.datetime(2023, 6, 1)
    rows = [(1, t, ["yellow"], "2023-01\n", "2023-02", "http://h/x/"), (2, t, ["yellow"], "2023-01", "2023-02\r\n", "http://h/x/")]
    requests = _requests(spark, rows)
    assert ops.requested_files(requests).count() == 0
    assert [r["valid"] for r in ops.request_validity(requests).orderBy("run_id").collect()] == [False, False]
    with pytest.raises(ValueError):
        ops.month_range(spark, "2023-01\n", "2023-02")


def test_land_months(spark, scratch):
    src = os.path.join(scratch, "publisher")
    os.makedirs(src)
    with open(os.path.join(src, "fhv_tripdata_2023-12.parquet"), "wb") as f:
        f.write(os.urandom(64))
    root = os.path.join(scratch, "landing")
    rows = landing.land_months(
        spark, ["fhv"], "2023-12", "2024-01", f"file://{src}", root, TableStore(spark, os.path.join(scratch, "t")), run_id=42
    ).collect()
    assert sorted((r["period"], r["status"]) for r in rows) == [("2023-12", "landed"), ("2024-01", "failed")]
    assert os.path.exists(os.path.join(root, "runs", "0000000000042", "fhv", "fhv_tripdata_2023-12.parquet"))
    with pytest.raises(ValueError):
        landing.land_months(spark, ["fhv"], "2023-1-", "2024-01", f"file://{src}", root, TableStore(spark, scratch))


def test_unresolvable_host_fails_every_file_quickly(spark, scratch):
    import time

    root = os.path.join(scratch, "landing")
    start = time.monotonic()
    # A made-up host under the reserved .invalid domain, which never resolves.
    rows = landing.land_months(
        spark, ["yellow", "green"], "2023-01", "2023-03", "http://trip-files.invalid/data/", root,
        TableStore(spark, os.path.join(scratch, "t")), run_id=7, timeout_s=5,
    ).collect()
    assert len(rows) == 6 and all(r["status"] == "failed" and r["error"] for r in rows)
    assert time.monotonic() - start < 60
    assert not os.path.exists(os.path.join(root, "runs"))


def _one_file(tmp):
    import pandas as pd

    return pd.DataFrame(
        [(1, "yellow", "2023-01", "file:///made-up/yellow_tripdata_2023-01.parquet", "yellow/yellow_tripdata_2023-01.parquet")],
        columns=["run_id", "feed", "period", "url", "landing_key"],
    )


def test_copier_retries_passing_failures(monkeypatch, tmp_path):
    import urllib.request

    import pandas as pd

    from tripyard.plans.landing import _copier

    calls = []

    class Response:
        status = 200
        headers = {}

        def __init__(self):
            self.chunks = [b"abc", b""]

        def read(self, n):
            return self.chunks.pop(0)

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def flaky(url, timeout):
        calls.append(url)
        if len(calls) < 3:
            raise TimeoutError("made-up slow response")
        return Response()

    monkeypatch.setattr(urllib.request, "urlopen", flaky)
    out = pd.concat(list(_copier(str(tmp_path), 5, 1024, retries=2, backoff_s=0)(iter([_one_file(tmp_path)]))))
    assert list(out["status"]) == ["failed", "failed", "landed"]
    assert list(out["is_last"]) == [False, False, True]
    assert (tmp_path / "runs" / "0000000000001" / "yellow" / "yellow_tripdata_2023-01.parquet").read_bytes() == b"abc"


def test_copier_does_not_retry_missing_files(monkeypatch, tmp_path):
    import urllib.error
    import urllib.request

    import pandas as pd

    from tripyard.plans.landing import _copier

    def missing(url, timeout):
        raise urllib.error.HTTPError(url, 404, "Not Found", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", missing)
    out = pd.concat(list(_copier(str(tmp_path), 5, 1024, retries=2, backoff_s=0)(iter([_one_file(tmp_path)]))))
    assert list(out["status"]) == ["failed"] and list(out["http_status"]) == [404] and list(out["is_last"]) == [True]


def test_copier_gives_up_a_body_that_trickles(monkeypatch, tmp_path):
    import io
    import time
    import urllib.request

    import pandas as pd

    from tripyard.plans.landing import _copier

    class Trickle(io.BytesIO):
        status, headers = 200, {}

        def read1(self, n):
            time.sleep(0.02)
            return b"x"

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Trickle())
    out = pd.concat(list(_copier(str(tmp_path), 5, 1024, limit_s=0.1)(iter([_one_file(tmp_path)]))))
    assert list(out["status"]) == ["failed"] and "took over" in out["error"][0]
    assert not [f for _, _, files in os.walk(tmp_path) for f in files]


def test_copier_looks_a_host_up_again(monkeypatch, tmp_path):
    import io
    import socket
    import urllib.request

    import pandas as pd

    from tripyard.plans.landing import _copier

    tries = []

    def lookup(*where):
        tries.append(where)
        if len(tries) <= 2:
            raise socket.gaierror("made-up passing failure")

    class Body(io.BytesIO):
        status, headers = 200, {}

    monkeypatch.setattr(socket, "getaddrinfo", lookup)
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Body(b"abc"))
    files = pd.concat([_one_file(tmp_path)] * 3).assign(url="http://trip-files.invalid/a.parquet")
    out = pd.concat(list(_copier(str(tmp_path), 5, 1024, lookup_memory_s=0)(iter([files]))))
    assert list(out["status"]) == ["failed", "landed", "landed"] and len(tries) == 3


def test_copy_summary(spark):
    rows = [
        (1, "yellow", "2023-01", "u1", "k1", "landed", 10, None),
        (1, "yellow", "2023-02", "u2", "k2", "landed", 5, None),
        (1, "yellow", "2023-03", "u3", "k3", "failed", None, "HTTPError"),
        (1, "fhv", "2023-01", "u4", "k4", "failed", None, "HTTPError"),
    ]
    statuses = spark.createDataFrame(
        rows, "run_id bigint, feed string, period string, url string, landing_key string, status string, n_bytes bigint, error string"
    )
    got = [tuple(r) for r in ops.copy_summary(statuses).collect()]
    assert got == [("fhv", "failed", 1, 0), ("yellow", "failed", 1, 0), ("yellow", "landed", 2, 15)]


def test_copy_log_does_not_get_a_file_for_every_run(spark, scratch):
    when = dt.datetime(2023, 6, 1)
    # Nothing is published there: every copy fails and is logged.
    requests = _requests(spark, [(n, when, ["yellow"], "2023-01", "2023-01", f"file://{scratch}/none") for n in range(40)])
    log = os.path.join(scratch, "log")
    landing.land(spark, requests, os.path.join(scratch, "landing"), TableStore(spark, f"{scratch}/tables"), 5, log)
    assert landing.read_copy_log(spark, log).select("run_id").distinct().count() == 40
    assert sum(f.startswith("part-") for _, _, names in os.walk(log) for f in names) < 10
