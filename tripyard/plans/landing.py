"""Landing jobs: copy requested files into storage and report on the landing logs.

The copy runs on the executors, one task per group of files, so many files
move in parallel and their bytes never pass through the driver. Each file
is streamed in chunks to a temporary name beside its landing key and renamed
into place only when complete, so a partial or empty object never appears
under the final key and a retried task simply copies the file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.naming import landing_key, trip_file_name
from tripyard.operators import landing as ops
from tripyard.session import run_folder
from tripyard.sources.landed import landed_objects, landing_requests, transfer_attempts
from tripyard.sources.tables import TableStore

STATUS_COLUMNS = ("run_id", "feed", "period", "url", "landing_key", "status", "n_bytes", "error")
ATTEMPT_COLUMNS = (
    "attempt_id", "run_id", "url", "content_disposition", "http_status", "bytes_written",
    "started_at", "finished_at", "error",
)
COPY_SCHEMA = (
    "run_id bigint, feed string, period string, url string, landing_key string, "
    "status string, n_bytes bigint, error string, attempt_id bigint, content_disposition string, "
    "http_status int, started_at timestamp_ntz, finished_at timestamp_ntz, is_last boolean"
)

# Tries after the first for a copy that failed for a passing reason, and the first wait.
RETRIES = 2
BACKOFF_S = 1.0

# Bytes read from a response and written to storage at a time.
CHUNK_BYTES = 16 * 1024 * 1024
# Seconds each request may wait on the remote side, and seconds it may take in all.
REQUEST_TIMEOUT_S = 30.0
REQUEST_LIMIT_S = 3600.0
# Seconds for which a task takes a host's failed name lookup as final.
LOOKUP_MEMORY_S = 30.0


# Files that one task of the copy job fetches, about.
FILES_PER_TASK = 16


def _copier(
    root: str,
    timeout_s: float,
    chunk_bytes: int,
    retries: int = 0,
    backoff_s: float = 1.0,
    limit_s: float = REQUEST_LIMIT_S,
    lookup_memory_s: float = LOOKUP_MEMORY_S,
):
    """Build the executor-side copy function; self-contained, needing only pyarrow.

    A copy that fails for a passing reason (a timeout, a dropped connection,
    HTTP 429 or 5xx) is tried again up to ``retries`` times, waiting
    ``backoff_s`` and then twice as long each time; every try is one attempt row.
    A try that takes over ``limit_s`` is given up, even if bytes still trickle in.
    """

    def copy_batches(batches):
        import datetime
        import socket
        import threading
        import time
        import urllib.error
        import urllib.parse
        import urllib.request
        import uuid

        import pandas as pd
        from pyarrow import fs

        def filesystem_of(uri):
            if uri.startswith("file:"):
                return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
            if uri.startswith(("s3a://", "s3n://")):
                uri = "s3://" + uri.split("://", 1)[1]
            if "://" not in uri:
                return fs.LocalFileSystem(), uri
            return fs.FileSystem.from_uri(uri)

        lookups = {}

        def host_error(url):
            """Why the URL's host cannot be resolved within the time limit, or None.

            Socket timeouts do not cover name resolution, so a task resolves each
            host under the same limit. A failure is looked up twice, and again
            for files that come ``lookup_memory_s`` or more later.
            """
            parts = urllib.parse.urlsplit(url)
            if not parts.hostname:
                return None
            error, until = lookups.get(parts.hostname, ("not looked up", 0.0))
            for _ in range(2 if error and time.monotonic() >= until else 0):
                outcome = {}

                def resolve(outcome=outcome):
                    try:
                        socket.getaddrinfo(parts.hostname, parts.port or 443)
                    except Exception as exc:
                        outcome["error"] = f"{type(exc).__name__}: {exc}"

                probe = threading.Thread(target=resolve, daemon=True)
                probe.start()
                probe.join(timeout_s)
                if probe.is_alive():
                    outcome["error"] = f"TimeoutError: resolving {parts.hostname} took over {timeout_s} s"
                error = outcome.get("error")
                lookups[parts.hostname] = error, time.monotonic() + lookup_memory_s
                if not error:
                    break
            return error

        def passing(exc, code):
            """Whether a failure may go away when the copy is tried again."""
            if code is not None:
                return code == 429 or code >= 500
            if isinstance(exc, urllib.error.URLError) and not isinstance(exc, urllib.error.HTTPError):
                exc = exc.reason
            return isinstance(exc, (TimeoutError, socket.timeout, ConnectionError))

        def copy_one(url, dest):
            """(status, n_bytes, error, http_status, content_disposition, passing) of one copy."""
            reason = host_error(url)
            if reason:
                return "failed", None, reason, None, None, False
            filesystem, path = filesystem_of(dest)
            tmp = f"{path}.part-{uuid.uuid4().hex}"
            written = False
            code = header = None
            deadline = time.monotonic() + limit_s
            try:
                with urllib.request.urlopen(url, timeout=timeout_s) as response:
                    code = getattr(response, "status", None)
                    header = response.headers.get("Content-Disposition") if response.headers else None
                    if code not in (None, 200):
                        raise OSError(f"HTTP status {code}")
                    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    n = 0
                    # read1 returns what has arrived, so the limit is checked while a slow body comes in.
                    read = getattr(response, "read1", response.read)
                    with filesystem.open_output_stream(tmp) as out:
                        written = True
                        while True:
                            chunk = read(chunk_bytes)
                            if not chunk:
                                break
                            if time.monotonic() > deadline:
                                raise TimeoutError(f"the copy took over {limit_s} s")
                            out.write(chunk)
                            n += len(chunk)
                    # A connection that closes early reads like a normal end.
                    promised = response.headers.get("Content-Length") if response.headers else None
                    if promised is not None and n != int(promised):
                        raise ConnectionError(f"the body ended after {n} of {promised} bytes")
                if n == 0:
                    filesystem.delete_file(tmp)
                    return "failed", None, "empty body", code, header, False
                filesystem.move(tmp, path)
                return "landed", n, None, code, header, False
            except Exception as exc:
                if isinstance(exc, urllib.error.HTTPError):
                    code = exc.code
                if written:
                    try:
                        filesystem.delete_file(tmp)
                    except Exception:
                        pass
                return "failed", None, f"{type(exc).__name__}: {exc}", code, header, passing(exc, code)

        def now():
            return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)

        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                dest = f"{root}/runs/{int(r.run_id):013d}/{r.landing_key}"
                for attempt in range(retries + 1):
                    started = now()
                    status, n_bytes, error, code, header, again = copy_one(r.url, dest)
                    finished = now()
                    # A file copied from file:// has no HTTP status; a whole copy counts as 200.
                    if code is None and status == "landed":
                        code = 200
                    last = not again or attempt == retries
                    rows.append(
                        (r.run_id, r.feed, r.period, r.url, r.landing_key, status, n_bytes, error,
                         uuid.uuid4().int >> 65, header, code, started, finished, last)
                    )
                    if last:
                        break
                    time.sleep(backoff_s * 2**attempt)
            yield pd.DataFrame(
                rows,
                columns=[
                    "run_id", "feed", "period", "url", "landing_key", "status", "n_bytes", "error",
                    "attempt_id", "content_disposition", "http_status", "started_at", "finished_at",
                    "is_last",
                ],
            ).astype({"n_bytes": "Int64", "http_status": "Int32"})

    return copy_batches


def copy_files(
    spark: SparkSession,
    manifest: DataFrame,
    root: str,
    timeout_s: float = REQUEST_TIMEOUT_S,
    chunk_bytes: int = CHUNK_BYTES,
    retries: int = RETRIES,
    backoff_s: float = BACKOFF_S,
) -> DataFrame:
    """Copy every manifest row's URL to ``<root>/runs/<run id>/<landing key>``.

    ``manifest`` has ``run_id, feed, period, url, landing_key``. Returns one
    row per attempt, ``is_last`` marking the one that decides the file
    (lazily: the copies happen when it is computed, so write it once and
    read the written rows).
    """
    # Rows are dealt out evenly: many runs may ask for the same file. The number of tasks
    # follows the manifest, not the cores that happen to be there now.
    spread = manifest.repartition(1 + manifest.count() // FILES_PER_TASK)
    copier = _copier(root.rstrip("/"), timeout_s, chunk_bytes, retries, backoff_s)
    return spread.mapInPandas(copier, COPY_SCHEMA)


def _record(
    spark: SparkSession, results: DataFrame, store: TableStore, log_path: str, keep_others: bool = False
) -> DataFrame:
    """Store a copy run's attempts once, then its per-file status; extend the copy log.

    ``keep_others`` keeps the earlier status rows of files that this run did not copy.
    """
    store.replace(results, "landing.copy_attempts")
    written = store.read("landing.copy_attempts")
    status = written.where("is_last").select(*STATUS_COLUMNS)
    if keep_others and store.exists("landing.file_status"):
        others = store.read("landing.file_status").join(status, ["run_id", "feed", "period", "url"], "left_anti")
        status = status.unionByName(others)
    store.replace(status, "landing.file_status")
    attempts = written.withColumn("bytes_written", F.col("n_bytes")).select(*ATTEMPT_COLUMNS)
    # Not partitioned by run: every task would write a file for each of its runs.
    attempts.write.mode("append").parquet(log_path)
    return store.read("landing.file_status")


def read_copy_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The copy log the copy runs appended to, in the landing log's columns."""
    return spark.read.parquet(log_path).select(*ATTEMPT_COLUMNS)


def land(
    spark: SparkSession,
    requests: DataFrame,
    root: str,
    store: TableStore,
    timeout_s: float = REQUEST_TIMEOUT_S,
    log_path: str | None = None,
) -> DataFrame:
    """Land every requested file, store the status rows once and log the attempts.

    Requests with a malformed or NULL month land nothing; they are stored
    with their reason in ``landing.rejected_requests``. Attempts are
    appended to the copy log at ``log_path`` (default ``<root>/copy_log``).
    """
    rejected = ops.request_validity(requests).where("NOT valid").select("run_id", "reason")
    store.replace(rejected, "landing.rejected_requests")
    results = copy_files(spark, ops.requested_files(requests), root, timeout_s)
    return _record(spark, results, store, log_path or f"{root.rstrip('/')}/copy_log")


def land_months(
    spark: SparkSession,
    feeds: list[str],
    start: str,
    end: str,
    base_url: str,
    root: str,
    store: TableStore,
    run_id: int = 0,
    timeout_s: float = REQUEST_TIMEOUT_S,
) -> DataFrame:
    """Land every file of ``feeds`` for the months ``start`` to ``end`` as one run.

    A malformed month raises before anything is copied.
    """
    manifest = ops.build_manifest(spark, feeds, start, end, base_url, run_id)
    results = copy_files(spark, manifest, root, timeout_s)
    return _record(spark, results, store, f"{root.rstrip('/')}/copy_log")


def resume(
    spark: SparkSession,
    requests: DataFrame,
    attempts: DataFrame,
    root: str,
    store: TableStore,
    timeout_s: float = REQUEST_TIMEOUT_S,
    log_path: str | None = None,
) -> DataFrame:
    """Copy again exactly the requested files the copy log does not show as landed.

    Landed files are not touched and keep their rows in ``landing.file_status``.
    Returns the status rows of the files copied.
    """
    to_copy = ops.resume_list(ops.requested_files(requests), ops.file_status(attempts))
    manifest = to_copy.select(
        "run_id", "feed", "period", "url", landing_key(trip_file_name("feed", "period")).alias("landing_key")
    )
    results = copy_files(spark, manifest, root, timeout_s)
    _record(spark, results, store, log_path or f"{root.rstrip('/')}/copy_log", keep_others=True)
    return store.read("landing.copy_attempts").where("is_last").select(*STATUS_COLUMNS)


def land_trip_files(spark: SparkSession, landing: str) -> DataFrame:
    """Copy every file the landing requests name and return one status row per file."""
    store = TableStore.fresh(spark)
    return land(spark, landing_requests(spark, landing), run_folder(spark, "landing"), store)


def _status(spark: SparkSession, landing: str) -> DataFrame:
    return ops.file_status(transfer_attempts(spark, landing))


def landing_status(spark: SparkSession, landing: str) -> DataFrame:
    """Files and landed bytes per feed and final state, from the copy log."""
    return ops.landing_status(_status(spark, landing))


def transfer_retry_summary(spark: SparkSession, landing: str) -> DataFrame:
    """How often copies were retried, per feed."""
    return ops.transfer_retry_summary(_status(spark, landing))


def landed_file_names(spark: SparkSession, landing: str) -> DataFrame:
    """The file name and landing key each copy attempt's response chooses."""
    return ops.landed_file_names(transfer_attempts(spark, landing))


def list_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Parquet files directly in each folder of the landing storage."""
    return ops.list_landed_files(landed_objects(spark, landing))


def missing_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Requested files with no complete copy in the landing storage."""
    return ops.missing_files(ops.requested_files(landing_requests(spark, landing)), landed_objects(spark, landing))


def orphan_objects(spark: SparkSession, landing: str) -> DataFrame:
    """Objects in the landing storage that are not complete trip files."""
    return ops.orphan_objects(landed_objects(spark, landing))


def resume_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Copy again the requested files that a stopped or failed run left out; return which and why."""
    requests, attempts = landing_requests(spark, landing), transfer_attempts(spark, landing)
    resume(spark, requests, attempts, run_folder(spark, "landing"), TableStore.fresh(spark))
    return ops.resume_list(ops.requested_files(requests), ops.file_status(attempts))


def landing_run_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per landing run: files requested, landed, failed, unfinished and never tried."""
    requests = landing_requests(spark, landing)
    return ops.run_summary(requests, ops.requested_files(requests), _status(spark, landing))
