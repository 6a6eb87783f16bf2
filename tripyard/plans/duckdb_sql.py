"""DuckDB SQL, used to test the Spark jobs.

Each constant is a DuckDB query over the landed tables registered as views
under their file names (``yellow_trips``, ``yellow_trips_legacy``,
``green_trips``, ``landing_requests``, ``transfer_attempts``,
``landed_objects``, ``zone_lookup``) and states what the job of the same name returns.
Means are rounded through DECIMAL so that halves round away from zero as
Spark's ``round`` does on doubles; DuckDB's BIGINT calendar parts and
HUGEINT sums are cast back to Spark's types.
"""

from __future__ import annotations

# Both yellow layouts stacked by name, numerics as double.
_RAW_YELLOW = """
raw_yellow AS (
  SELECT CAST(VendorID AS DOUBLE) AS VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(total_amount AS DOUBLE) AS total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
         source_file
  FROM yellow_trips
  UNION ALL
  SELECT CAST(VendorID AS DOUBLE), CAST(passenger_count AS DOUBLE), CAST(total_amount AS DOUBLE),
         tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS DOUBLE),
         CAST(DOLocationID AS DOUBLE), source_file
  FROM yellow_trips_legacy
)"""

_RAW_GREEN = """
raw_green AS (
  SELECT CAST(VendorID AS DOUBLE) AS VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(total_amount AS DOUBLE) AS total_amount, lpep_pickup_datetime, lpep_dropoff_datetime,
         CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
         source_file
  FROM green_trips
)"""

# Both feeds in one shape, with the feed's rule outcome.
_RAW_TRIPS = f"""
{_RAW_YELLOW.strip()},
{_RAW_GREEN.strip()},
raw_trips AS (
  SELECT 'yellow' AS feed, VendorID, passenger_count, total_amount,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         PULocationID, DOLocationID, source_file, VendorID IN (1, 2, 6, 7) AS vendor_known
  FROM raw_yellow
  UNION ALL
  SELECT 'green', VendorID, passenger_count, total_amount, lpep_pickup_datetime,
         lpep_dropoff_datetime, PULocationID, DOLocationID, source_file, VendorID IN (1, 2, 6)
  FROM raw_green
),
kept AS (
  SELECT * FROM raw_trips
  WHERE vendor_known AND passenger_count > 0
    AND pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
    AND pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
    AND dropoff_datetime > pickup_datetime
),
unified AS (
  SELECT VendorID, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
         feed AS cab_type, CAST(month(pickup_datetime) AS INTEGER) AS month,
         CAST(hour(pickup_datetime) AS INTEGER) AS trip_hour
  FROM kept
)"""


def _round2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), 2) AS DOUBLE)"


MONTHLY_AVERAGE_AMOUNT = f"""
WITH {_RAW_TRIPS.strip()}
SELECT month, {_round2('avg(total_amount)')} AS average_amount
FROM unified WHERE cab_type = 'yellow'
GROUP BY month ORDER BY month
"""

HOURLY_AVERAGE_PASSENGERS = f"""
WITH {_RAW_TRIPS.strip()}
SELECT trip_hour AS hour, {_round2('avg(passenger_count)')} AS average_count
FROM unified
WHERE pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00' AND pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
GROUP BY trip_hour ORDER BY hour
"""

HOURLY_MART = f"""
WITH {_RAW_TRIPS.strip()}
SELECT month, trip_hour AS hour, {_round2('avg(passenger_count)')} AS average_count
FROM unified GROUP BY month, trip_hour ORDER BY month, hour
"""

TRIP_TABLES_END_TO_END = MONTHLY_AVERAGE_AMOUNT

CLEAN_YELLOW = f"""
WITH {_RAW_TRIPS.strip()}
SELECT VendorID, passenger_count, total_amount, pickup_datetime AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime
FROM kept WHERE feed = 'yellow'
"""

CLEAN_GREEN = f"""
WITH {_RAW_TRIPS.strip()}
SELECT VendorID, passenger_count, total_amount, pickup_datetime AS lpep_pickup_datetime,
       dropoff_datetime AS lpep_dropoff_datetime
FROM kept WHERE feed = 'green'
"""

UNIFY_TRIPS = f"""
WITH {_RAW_TRIPS.strip()}
SELECT * FROM unified
"""

CLEANING_FUNNEL = f"""
WITH {_RAW_TRIPS.strip()},
steps AS (
  SELECT feed,
         VendorID IS NOT NULL AS f1,
         coalesce(vendor_known, false) AS f2,
         coalesce(passenger_count > 0, false) AS f3,
         coalesce(pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
                  AND pickup_datetime < TIMESTAMP '2023-06-01 00:00:00', false) AS f4,
         coalesce(dropoff_datetime > pickup_datetime, false) AS f5
  FROM raw_trips
)
SELECT feed, count(*) AS input_rows,
       count(*) FILTER (WHERE f1) AS after_f1,
       count(*) FILTER (WHERE f1 AND f2) AS after_f2,
       count(*) FILTER (WHERE f1 AND f2 AND f3) AS after_f3,
       count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4) AS after_f4,
       count(*) FILTER (WHERE f1 AND f2 AND f3 AND f4 AND f5) AS after_f5
FROM steps GROUP BY feed
"""

MONTHLY_AVERAGE_AMOUNT_BY_FEED = f"""
WITH {_RAW_TRIPS.strip()}
SELECT cab_type, month, {_round2('avg(total_amount)')} AS average_amount
FROM unified GROUP BY cab_type, month
"""

HOURLY_AVERAGE_PASSENGERS_BY_FEED = f"""
WITH {_RAW_TRIPS.strip()}
SELECT cab_type, month, trip_hour AS hour, {_round2('avg(passenger_count)')} AS average_count
FROM unified GROUP BY cab_type, month, trip_hour
"""

MONTHLY_TRIP_COUNTS = f"""
WITH {_RAW_TRIPS.strip()}
SELECT cab_type, month, count(*) AS trips, count(total_amount) AS amount_rows,
       sum(total_amount) AS amount_sum, sum(passenger_count) AS passenger_sum
FROM unified GROUP BY cab_type, month
"""

DAILY_TRIP_COUNTS = f"""
WITH {_RAW_TRIPS.strip()}
SELECT cab_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       avg(total_amount) AS average_amount
FROM unified GROUP BY cab_type, CAST(pickup_datetime AS DATE)
"""

VENDOR_SHARE_BY_MONTH = f"""
WITH {_RAW_TRIPS.strip()},
per_vendor AS (SELECT cab_type, month, VendorID, count(*) AS trips FROM unified GROUP BY ALL)
SELECT cab_type, month, VendorID, trips,
       trips / sum(trips) OVER (PARTITION BY cab_type, month) AS share
FROM per_vendor
"""

TRIP_DURATION_BY_MONTH = f"""
WITH {_RAW_TRIPS.strip()},
d AS (SELECT cab_type, month,
             date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS minutes
      FROM unified)
SELECT cab_type, month, avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM d GROUP BY cab_type, month
"""

AMOUNT_ANOMALIES_BY_MONTH = f"""
WITH {_RAW_TRIPS.strip()}
SELECT cab_type, month, count(*) AS trips,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE total_amount = 0) AS zero_amount,
       count(*) FILTER (WHERE total_amount < 0) AS negative_amount
FROM unified GROUP BY cab_type, month
"""

TOP_PICKUP_ZONES_BY_MONTH = f"""
WITH {_RAW_TRIPS.strip()},
counts AS (
  SELECT feed, CAST(month(pickup_datetime) AS INTEGER) AS month, PULocationID, count(*) AS trips
  FROM kept WHERE PULocationID IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY feed, month ORDER BY trips DESC, PULocationID)
                 AS INTEGER) AS zone_rank
  FROM counts
)
SELECT feed, month, zone_rank, PULocationID, trips FROM ranked WHERE zone_rank <= 5
"""

FILE_ROW_RECONCILIATION = f"""
WITH {_RAW_TRIPS.strip()}
SELECT r.feed, r.source_file, count(*) AS input_rows,
       count(*) FILTER (WHERE coalesce(r.vendor_known AND r.passenger_count > 0
              AND r.pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
              AND r.pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
              AND r.dropoff_datetime > r.pickup_datetime, false)) AS kept_rows,
       count(*) - count(*) FILTER (WHERE coalesce(r.vendor_known AND r.passenger_count > 0
              AND r.pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
              AND r.pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
              AND r.dropoff_datetime > r.pickup_datetime, false)) AS rejected_rows
FROM raw_trips r GROUP BY r.feed, r.source_file
"""

REJECTED_TRIPS = f"""
WITH {_RAW_TRIPS.strip()},
ruled AS (
  SELECT *, CASE
      WHEN VendorID IS NULL THEN 'F1'
      WHEN NOT coalesce(vendor_known, false) THEN 'F2'
      WHEN NOT coalesce(passenger_count > 0, false) THEN 'F3'
      WHEN NOT coalesce(pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
                        AND pickup_datetime < TIMESTAMP '2023-06-01 00:00:00', false) THEN 'F4'
      WHEN NOT coalesce(dropoff_datetime > pickup_datetime, false) THEN 'F5'
    END AS rule
  FROM raw_trips
)
SELECT feed, source_file, VendorID, passenger_count, total_amount, pickup_datetime,
       dropoff_datetime, rule
FROM ruled WHERE rule IS NOT NULL
"""

LATE_TRIP_ROWS = f"""
WITH {_RAW_TRIPS.strip()},
tagged AS (
  SELECT feed, source_file, nullif(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1), '') AS file_month,
         strftime(pickup_datetime, '%Y-%m') AS pickup_month
  FROM raw_trips
)
SELECT feed, source_file, file_month, pickup_month, count(*) AS row_count
FROM tagged WHERE pickup_month IS DISTINCT FROM file_month
GROUP BY ALL
"""

VENDOR_CODE_COUNTS = f"""
WITH {_RAW_TRIPS.strip()}
SELECT feed, VendorID, count(*) AS row_count, coalesce(bool_or(vendor_known), false) AS valid
FROM raw_trips GROUP BY feed, VendorID
"""

PICKUP_MONTH_COVERAGE = f"""
WITH {_RAW_TRIPS.strip()},
m AS (SELECT feed, strftime(pickup_datetime, '%Y-%m') AS pickup_month FROM raw_trips)
SELECT feed, pickup_month, count(*) AS row_count,
       coalesce(pickup_month BETWEEN '2023-01' AND '2023-05', false) AS in_period
FROM m GROUP BY feed, pickup_month
"""

AMOUNT_QUANTILES_EXACT = f"""
WITH {_RAW_TRIPS.strip()}
SELECT cab_type, month,
       quantile_disc(total_amount, 0.5) AS p50,
       quantile_disc(total_amount, 0.9) AS p90,
       quantile_disc(total_amount, 0.99) AS p99
FROM unified GROUP BY cab_type, month
"""

APPROX_DISTINCT_ROUTES_EXACT = f"""
WITH {_RAW_TRIPS.strip()}
SELECT feed, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(DISTINCT (PULocationID, DOLocationID)) AS distinct_routes
FROM kept WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY ALL
"""

# Every raw column of both feeds, numerics as double, for whole-row comparisons.
_NUMERIC_YELLOW = (
    "CAST(VendorID AS DOUBLE) AS VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count, "
    "CAST(RatecodeID AS DOUBLE) AS RatecodeID, CAST(PULocationID AS DOUBLE) AS PULocationID, "
    "CAST(DOLocationID AS DOUBLE) AS DOLocationID, CAST(payment_type AS DOUBLE) AS payment_type"
)

DUPLICATE_TRIP_ROWS = f"""
WITH full_yellow AS (
  SELECT * REPLACE ({_NUMERIC_YELLOW}) FROM yellow_trips
  UNION ALL BY NAME
  SELECT * REPLACE ({_NUMERIC_YELLOW}) FROM yellow_trips_legacy
),
full_green AS (
  SELECT * REPLACE (CAST(VendorID AS DOUBLE) AS VendorID, CAST(PULocationID AS DOUBLE) AS PULocationID,
                    CAST(DOLocationID AS DOUBLE) AS DOLocationID)
  FROM green_trips
),
copies AS (
  SELECT 'yellow' AS feed, source_file, c FROM (SELECT *, count(*) AS c FROM full_yellow GROUP BY ALL)
  UNION ALL
  SELECT 'green' AS feed, source_file, c FROM (SELECT *, count(*) AS c FROM full_green GROUP BY ALL)
)
SELECT feed, source_file, CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(c) AS BIGINT) - count(*) AS extra_copies
FROM copies GROUP BY feed, source_file
"""

# Landing logs -----------------------------------------------------------------------------

# Per file of the copy log: attempt count and last attempt.
_FILE_STATUS = """
att AS (SELECT DISTINCT ON (attempt_id) * FROM transfer_attempts ORDER BY attempt_id),
ranked AS (
  SELECT *, split_part(url, '?', 1) AS file_url,
         row_number() OVER (PARTITION BY run_id, split_part(url, '?', 1)
                            ORDER BY started_at DESC, attempt_id DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, split_part(url, '?', 1)) AS attempts
  FROM att
),
status AS (
  SELECT run_id, file_url, attempts, attempt_id AS last_attempt_id, http_status, bytes_written,
         CASE WHEN finished_at IS NULL THEN 'unfinished'
              WHEN http_status = 200 AND bytes_written > 0 THEN 'landed'
              ELSE 'failed' END AS state,
         split_part(regexp_extract(file_url, '[^/]*$'), '_', 1) AS feed
  FROM ranked WHERE rn = 1
)"""

# Requested files of the valid landing requests.
_REQUESTED = """
req AS (
  SELECT run_id, base_url, feeds, start_month, end_month,
         coalesce(regexp_full_match(start_month, '[0-9]{4}-(0[1-9]|1[0-2]|[1-9])'), false)
         AND coalesce(regexp_full_match(end_month, '[0-9]{4}-(0[1-9]|1[0-2]|[1-9])'), false) AS valid
  FROM landing_requests
),
req_feeds AS (
  SELECT run_id, base_url, start_month, end_month,
         unnest(list_distinct(list_filter(list_transform(feeds, lambda x: lower(trim(x))),
                                          lambda x: x IN ('fhvhv', 'yellow', 'green', 'fhv')))) AS feed
  FROM req WHERE valid
),
req_months AS (
  SELECT run_id, base_url, feed,
         unnest(generate_series(
           make_date(CAST(split_part(start_month, '-', 1) AS INTEGER), CAST(split_part(start_month, '-', 2) AS INTEGER), 1),
           make_date(CAST(split_part(end_month, '-', 1) AS INTEGER), CAST(split_part(end_month, '-', 2) AS INTEGER), 1),
           INTERVAL 1 MONTH)) AS m
  FROM req_feeds
),
requested AS (
  SELECT run_id, feed, strftime(m, '%Y-%m') AS period,
         base_url || CASE WHEN ends_with(base_url, '/') THEN '' ELSE '/' END
           || feed || '_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS url,
         feed || '/' || feed || '_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS landing_key
  FROM req_months
),
classified AS (
  SELECT r.*, coalesce(s.state, 'never_tried') AS state
  FROM requested r LEFT JOIN status s ON s.run_id = r.run_id AND s.file_url = r.url
)"""

LANDING_STATUS = f"""
WITH {_FILE_STATUS.strip()}
SELECT feed, state, count(*) AS files, CAST(coalesce(sum(bytes_written), 0) AS BIGINT) AS landed_bytes
FROM status GROUP BY feed, state ORDER BY feed, state
"""

TRANSFER_RETRY_SUMMARY = f"""
WITH {_FILE_STATUS.strip()}
SELECT feed, count(*) AS files, CAST(sum(attempts) AS BIGINT) AS attempts,
       count(*) FILTER (WHERE attempts > 1) AS retried_files, max(attempts) AS max_attempts
FROM status GROUP BY feed ORDER BY feed
"""

MERGE_LANDING_STATUS = f"""
WITH {_FILE_STATUS.strip()}
SELECT run_id, file_url, attempts, last_attempt_id, http_status, bytes_written, state FROM status
"""

LANDED_FILE_NAMES = """
WITH att AS (SELECT DISTINCT ON (attempt_id) * FROM transfer_attempts ORDER BY attempt_id),
named AS (
  SELECT attempt_id,
         CASE WHEN coalesce(contains(content_disposition, 'filename='), false)
              THEN regexp_replace(split_part(content_disposition, 'filename=', 2), '^[''"]+|[''"]+$', '', 'g')
              WHEN regexp_extract(url, '[^/]*$') = '' THEN 'downloaded_file'
              ELSE regexp_extract(url, '[^/]*$') END AS file_name
  FROM att
)
SELECT attempt_id, file_name, split_part(file_name, '_', 1) || '/' || file_name AS landing_key FROM named
"""

LIST_LANDED_FILES = """
SELECT regexp_extract(path, '^(.*/)', 1) AS folder, name, path, size
FROM landed_objects WHERE NOT ends_with(path, '/') AND ends_with(name, '.parquet')
"""

ORPHAN_OBJECTS = """
SELECT path,
       CASE WHEN ends_with(path, '/') THEN 'folder' WHEN size = 0 THEN 'empty'
            WHEN contains(name, '.parquet.part-') THEN 'partial' ELSE 'foreign' END AS kind,
       size
FROM landed_objects
WHERE NOT (size > 0 AND regexp_matches(path,
  '/runs/[0-9]{13}/(fhvhv/fhvhv|yellow/yellow|green/green|fhv/fhv)_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\\.parquet$'))
"""

MISSING_LANDED_FILES = f"""
WITH {_FILE_STATUS.strip()},
{_REQUESTED.strip()},
copies AS (
  SELECT regexp_extract(path, '/runs/([0-9]{{13}})/([^/]+)/([^/]+)$', 1) AS run_folder,
         regexp_extract(path, '/runs/([0-9]{{13}})/([^/]+)/([^/]+)$', 2) AS feed,
         regexp_extract(path, '/runs/([0-9]{{13}})/([^/]+)/([^/]+)$', 3) AS file_name,
         max(size) AS size
  FROM landed_objects WHERE regexp_matches(path, '/runs/([0-9]{{13}})/([^/]+)/([^/]+)$')
  GROUP BY ALL
)
SELECT r.run_id, r.feed, r.period, CASE WHEN c.size IS NULL THEN 'absent' ELSE 'empty' END AS object_state
FROM requested r LEFT JOIN copies c
  ON c.run_folder = lpad(CAST(r.run_id AS VARCHAR), 13, '0') AND c.feed = r.feed
 AND c.file_name = r.feed || '_tripdata_' || r.period || '.parquet'
WHERE c.size IS NULL OR c.size = 0
"""

RESUME_LANDING = f"""
WITH {_FILE_STATUS.strip()},
{_REQUESTED.strip()}
SELECT run_id, feed, period, url, state AS reason FROM classified WHERE state <> 'landed'
"""

LANDING_RUN_SUMMARY = f"""
WITH {_FILE_STATUS.strip()},
{_REQUESTED.strip()}
SELECT q.run_id, q.valid, count(c.url) AS requested,
       count(*) FILTER (WHERE c.state = 'landed') AS landed,
       count(*) FILTER (WHERE c.state = 'failed') AS failed,
       count(*) FILTER (WHERE c.state = 'unfinished') AS unfinished,
       count(*) FILTER (WHERE c.state = 'never_tried') AS never_tried
FROM req q LEFT JOIN classified c ON c.run_id = q.run_id
GROUP BY q.run_id, q.valid
"""

REQUESTED_FILES = f"""
WITH {_FILE_STATUS.strip()},
{_REQUESTED.strip()}
SELECT run_id, feed, period, url, landing_key FROM requested
"""

# Raw tables: every row of every layout, numerics as double, in raw column order.
BUILD_RAW_YELLOW = """
WITH stacked AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, Airport_fee AS airport_fee, source_file, CAST(NULL AS VARCHAR) AS note
  FROM yellow_trips
  UNION ALL BY NAME
  SELECT * FROM yellow_trips_legacy
)
SELECT CAST(VendorID AS DOUBLE) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
       CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
       CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       source_file, note
FROM stacked
"""

BUILD_RAW_GREEN = """
SELECT CAST(VendorID AS DOUBLE) AS VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       store_and_fwd_flag, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       CAST(payment_type AS DOUBLE) AS payment_type, trip_type, congestion_surcharge, source_file
FROM green_trips
"""

# Exact durations per pickup hour, for checking the sketched quantiles.
TRIP_DURATIONS = f"""
WITH {_RAW_TRIPS.strip()}
SELECT trip_hour AS hour,
       date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS minutes
FROM unified
"""

# Cleaned rows of both feeds with their charges; a NULL charge counts as zero.
_KEPT_CHARGES = """
charges AS (
  SELECT 'yellow' AS feed, CAST(VendorID AS DOUBLE) AS VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, total_amount,
         CAST(payment_type AS DOUBLE) AS payment_type, tip_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
           + coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0) AS components
  FROM yellow_trips
  UNION ALL
  SELECT 'yellow', CAST(VendorID AS DOUBLE), CAST(passenger_count AS DOUBLE), tpep_pickup_datetime,
         tpep_dropoff_datetime, total_amount, CAST(payment_type AS DOUBLE), tip_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
           + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0)
  FROM yellow_trips_legacy
  UNION ALL
  SELECT 'green', CAST(VendorID AS DOUBLE), CAST(passenger_count AS DOUBLE), lpep_pickup_datetime,
         lpep_dropoff_datetime, total_amount, CAST(payment_type AS DOUBLE), tip_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
           + coalesce(congestion_surcharge, 0) + coalesce(ehail_fee, 0)
  FROM green_trips
),
kept_charges AS (
  SELECT * FROM charges
  WHERE (CASE WHEN feed = 'yellow' THEN VendorID IN (1, 2, 6, 7) ELSE VendorID IN (1, 2, 6) END)
    AND passenger_count > 0
    AND pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
    AND pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
    AND dropoff_datetime > pickup_datetime
)"""

FARE_COMPONENT_MISMATCHES = f"""
WITH {_KEPT_CHARGES.strip()},
gaps AS (
  SELECT feed, CAST(month(pickup_datetime) AS INTEGER) AS month, total_amount,
         {_round2('total_amount - components')} AS gap
  FROM kept_charges
)
SELECT feed, month, count(*) AS trips, count(total_amount) AS with_total,
       count(*) FILTER (WHERE gap <> 0) AS mismatched, max(abs(gap)) AS max_gap
FROM gaps GROUP BY feed, month
"""

PAYMENT_MIX_BY_MONTH = f"""
WITH {_KEPT_CHARGES.strip()},
per_type AS (
  SELECT feed, CAST(month(pickup_datetime) AS INTEGER) AS month, payment_type, count(*) AS trips,
         avg(tip_amount) AS mean_tip
  FROM kept_charges GROUP BY ALL
)
SELECT feed, month, payment_type, trips, trips / sum(trips) OVER (PARTITION BY feed, month) AS share, mean_tip
FROM per_type
"""

# Raw table columns and Spark types, per feed, in raw column order.
_RAW_COLUMNS = """
raw_columns(feed, position, raw_column, raw_type) AS (
  VALUES
    ('yellow', 1, 'VendorID', 'double'), ('yellow', 2, 'tpep_pickup_datetime', 'timestamp_ntz'),
    ('yellow', 3, 'tpep_dropoff_datetime', 'timestamp_ntz'), ('yellow', 4, 'passenger_count', 'double'),
    ('yellow', 5, 'trip_distance', 'double'), ('yellow', 6, 'RatecodeID', 'double'),
    ('yellow', 7, 'store_and_fwd_flag', 'string'), ('yellow', 8, 'PULocationID', 'double'),
    ('yellow', 9, 'DOLocationID', 'double'), ('yellow', 10, 'payment_type', 'double'),
    ('yellow', 11, 'fare_amount', 'double'), ('yellow', 12, 'extra', 'double'),
    ('yellow', 13, 'mta_tax', 'double'), ('yellow', 14, 'tip_amount', 'double'),
    ('yellow', 15, 'tolls_amount', 'double'), ('yellow', 16, 'improvement_surcharge', 'double'),
    ('yellow', 17, 'total_amount', 'double'), ('yellow', 18, 'congestion_surcharge', 'double'),
    ('yellow', 19, 'airport_fee', 'double'), ('yellow', 20, 'source_file', 'string'),
    ('yellow', 21, 'note', 'string'),
    ('green', 1, 'VendorID', 'double'), ('green', 2, 'lpep_pickup_datetime', 'timestamp_ntz'),
    ('green', 3, 'lpep_dropoff_datetime', 'timestamp_ntz'), ('green', 4, 'store_and_fwd_flag', 'string'),
    ('green', 5, 'RatecodeID', 'double'), ('green', 6, 'PULocationID', 'double'),
    ('green', 7, 'DOLocationID', 'double'), ('green', 8, 'passenger_count', 'double'),
    ('green', 9, 'trip_distance', 'double'), ('green', 10, 'fare_amount', 'double'),
    ('green', 11, 'extra', 'double'), ('green', 12, 'mta_tax', 'double'),
    ('green', 13, 'tip_amount', 'double'), ('green', 14, 'tolls_amount', 'double'),
    ('green', 15, 'ehail_fee', 'double'), ('green', 16, 'improvement_surcharge', 'double'),
    ('green', 17, 'total_amount', 'double'), ('green', 18, 'payment_type', 'double'),
    ('green', 19, 'trip_type', 'double'), ('green', 20, 'congestion_surcharge', 'double'),
    ('green', 21, 'source_file', 'string')
)"""

SCHEMA_DRIFT_REPORT = f"""
WITH {_RAW_COLUMNS.strip()},
layouts(layout, feed) AS (
  VALUES ('yellow_trips', 'yellow'), ('yellow_trips_legacy', 'yellow'), ('green_trips', 'green')
),
file_columns AS (
  SELECT table_name AS layout, column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS type_in_file
  FROM information_schema.columns
  WHERE table_name IN ('yellow_trips', 'yellow_trips_legacy', 'green_trips')
)
SELECT l.layout, r.raw_column, f.column_name AS column_in_file, f.type_in_file, r.raw_type,
       coalesce(f.column_name <> r.raw_column, false) AS renamed,
       coalesce(f.type_in_file <> r.raw_type, false) AS retyped,
       f.column_name IS NULL AS missing
FROM layouts l
JOIN raw_columns r ON r.feed = l.feed
LEFT JOIN file_columns f ON f.layout = l.layout AND lower(f.column_name) = lower(r.raw_column)
"""

_YELLOW_DOUBLES = (
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)
_GREEN_DOUBLES = (
    "VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
)


def _long(feed: str, table: str, columns: tuple[str, ...]) -> str:
    return "\n  UNION ALL\n  ".join(
        f"SELECT '{feed}' AS feed, '{c}' AS column_name, {c} AS v FROM {table}" for c in columns
    )


RAW_COLUMN_PROFILE = f"""
WITH raw_yellow_full AS ({BUILD_RAW_YELLOW.strip()}),
raw_green_full AS ({BUILD_RAW_GREEN.strip()}),
long AS (
  {_long('yellow', 'raw_yellow_full', _YELLOW_DOUBLES)}
  UNION ALL
  {_long('green', 'raw_green_full', _GREEN_DOUBLES)}
)
SELECT feed, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(v)) AS nans,
       count(*) FILTER (WHERE v < 0) AS negatives,
       min(v) FILTER (WHERE NOT isnan(v)) AS min_value,
       max(v) FILTER (WHERE NOT isnan(v)) AS max_value
FROM long GROUP BY feed, column_name
"""

# On a correct build every check passes.
BUILD_INVARIANT_CHECKS = """
SELECT check_name, passed FROM (VALUES
  ('raw_rows', true), ('kept_plus_rejected', true), ('unified_rows', true),
  ('cab_type_values', true), ('mart_matches_report', true), ('period_respected', true)
) AS checks(check_name, passed)
"""

# Every zone with a pickup and every hour of the period.
ZONE_DEMAND_BY_HOUR = f"""
WITH {_RAW_TRIPS.strip()},
counts AS (
  SELECT PULocationID, date_trunc('hour', pickup_datetime) AS pickup_hour, count(*) AS trips
  FROM kept WHERE PULocationID IS NOT NULL GROUP BY ALL
),
hours AS (
  SELECT PULocationID, unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31 23:00:00', INTERVAL 1 HOUR)) AS pickup_hour
  FROM (SELECT DISTINCT PULocationID FROM counts)
)
SELECT h.PULocationID, h.pickup_hour, coalesce(c.trips, 0) AS trips,
       CASE WHEN h.pickup_hour >= TIMESTAMP '2023-01-08' THEN coalesce(w.trips, 0) END AS trips_week_before
FROM hours h
LEFT JOIN counts c ON c.PULocationID = h.PULocationID AND c.pickup_hour = h.pickup_hour
LEFT JOIN counts w ON w.PULocationID = h.PULocationID AND w.pickup_hour = h.pickup_hour - INTERVAL 7 DAY
"""

ZONE_PAIR_FLOWS_BY_HOUR = f"""
WITH {_RAW_TRIPS.strip()},
routes AS (SELECT * FROM kept WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
totals AS (SELECT PULocationID, DOLocationID, count(*) AS route_trips FROM routes GROUP BY ALL),
flows AS (
  SELECT PULocationID, DOLocationID, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
         avg(total_amount) AS average_amount
  FROM routes GROUP BY ALL
)
SELECT f.PULocationID, f.DOLocationID, hour, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, trips, average_amount, route_trips
FROM flows f JOIN totals t ON t.PULocationID = f.PULocationID AND t.DOLocationID = f.DOLocationID
LEFT JOIN zone_lookup p ON p.LocationID = f.PULocationID
LEFT JOIN zone_lookup d ON d.LocationID = f.DOLocationID
"""

# Starts up to a pickup less ends up to it, over the feed's whole history.
PEAK_TRIPS_IN_PROGRESS = f"""
WITH {_RAW_TRIPS.strip()},
edges AS (
  SELECT cab_type, pickup_datetime AS moment, 1 AS change, 1 AS starts FROM unified
  UNION ALL SELECT cab_type, dropoff_datetime, -1, 0 FROM unified
),
moments AS (SELECT cab_type, moment, sum(change) AS change, sum(starts) AS starts FROM edges GROUP BY ALL),
running AS (SELECT *, sum(change) OVER (PARTITION BY cab_type ORDER BY moment) AS under_way FROM moments)
SELECT cab_type, CAST(moment AS DATE) AS pickup_date, CAST(max(under_way) AS BIGINT) AS peak_trips,
       arg_min(moment, (-under_way, moment)) AS peak_at
FROM running WHERE starts > 0 GROUP BY ALL
"""

# Exact medians, for checking the estimated ones.
TRIP_SPEED_BY_HOUR_EXACT = f"""
WITH raw AS (
  SELECT 'yellow' AS feed, VendorID IN (1, 2, 6, 7) AS known, passenger_count, trip_distance,
         tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
  UNION ALL
  SELECT 'yellow', VendorID IN (1, 2, 6, 7), passenger_count, trip_distance, tpep_pickup_datetime, tpep_dropoff_datetime
  FROM yellow_trips_legacy
  UNION ALL
  SELECT 'green', VendorID IN (1, 2, 6), passenger_count, trip_distance, lpep_pickup_datetime, lpep_dropoff_datetime
  FROM green_trips
),
kept AS (
  SELECT *, coalesce(trip_distance < 0 OR isnan(trip_distance) OR trip_distance > 500, false) AS absurd FROM raw
  WHERE known AND passenger_count > 0 AND pickup >= TIMESTAMP '2023-01-01' AND pickup < TIMESTAMP '2023-06-01' AND dropoff > pickup
)
SELECT feed, CAST(hour(pickup) AS INTEGER) AS hour, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance, count(*) FILTER (WHERE absurd) AS absurd_distance,
       quantile_disc(trip_distance * 3600000000.0 / date_diff('microsecond', pickup, dropoff), 0.5)
         FILTER (WHERE trip_distance > 0 AND NOT absurd) AS median_mph
FROM kept GROUP BY ALL
"""

# Pickups of a route in order; a new chain starts where one comes over five minutes after the last.
SHAREABLE_TRIPS_BY_ZONE = f"""
WITH {_RAW_TRIPS.strip()},
rides AS (
  SELECT DISTINCT feed, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID
  FROM kept WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime, feed, dropoff_datetime) AS n FROM rides),
chained AS (
  SELECT r.*, count(*) FILTER (p.n IS NULL OR r.pickup_datetime > p.pickup_datetime + INTERVAL 5 MINUTE)
         OVER (PARTITION BY r.PULocationID, r.DOLocationID ORDER BY r.n) AS chain
  FROM numbered r LEFT JOIN numbered p ON p.PULocationID = r.PULocationID AND p.DOLocationID = r.DOLocationID AND p.n = r.n - 1
),
chains AS (SELECT PULocationID, DOLocationID, chain, count(*) AS trips FROM chained GROUP BY ALL)
SELECT PULocationID, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS shared_pairs
FROM chains GROUP BY PULocationID
"""
